"""Blocked scoring of every (query, candidate) pair without materialising the pairs.

Ranking a whole catalogue for every member, or finding the nearest films of
every film, needs a score for each pair of a query vector and a candidate
vector.  Emitting those pairs as rows and sorting them per query would move
``queries x candidates`` rows through a shuffle.  Instead:

* candidates are packed into blocks of at most ``candidate_block`` vectors,
  queries into blocks of about ``query_block`` vectors (each block is one row
  holding flat arrays, so a block's size is bounded by construction);
* every query block meets every candidate block through an equi-join on the
  candidate block number (query blocks are replicated once per candidate block;
  candidate blocks are broadcast when their total size is below a checked
  limit, otherwise replicated over ``salt`` copies and shuffled);
* a ``mapInPandas`` task multiplies the two blocks with numpy and emits only
  what the caller needs: the top k per query, the number of candidates that
  beat given (query, candidate) pairs, or, on request, every scored pair;
* per-block results are merged with an ordinary aggregation or a small window.

Scores are sums of element products taken from the first element to the last
in double precision, the same order as ``functions.vectors.dot``; so a pair's
score here equals the score Spark computes for it, and ties break by id.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.window import Window

from reelrank.functions.vectors import cosine, dot

# Ship this module's kernels to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidates per block; a block of rank-10 float vectors is then at most 10 MiB.  A catalogue
# of one block needs no merging, so nothing but the result leaves a task.
DEFAULT_CANDIDATE_BLOCK = 262144
# Queries per block (small tables still get two blocks per core).  Large blocks
# amortise each joined row's copy of a candidate block over many products.
DEFAULT_QUERY_BLOCK = 4096
# Candidate blocks are broadcast only when all of them together stay below this.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Memory budget for one Arrow batch of block pairs sent to a Python worker.
ARROW_BATCH_BUDGET_BYTES = 256 * 1024 * 1024
# Scores computed at once inside a task (query rows x block candidates); small
# enough to stay in cache, which bounds the memory a task holds as well.
_CHUNK_CELLS = 256 * 1024
# Queries and candidates whose rough scores are computed at once by ``near_best``.
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048


@dataclass(frozen=True)
class Layout:
    """How queries and candidates are cut into blocks."""

    query_blocks: int
    candidate_blocks: int
    salt: int
    broadcast: bool
    partitions: int
    pair_bytes: int


def plan_layout(
    n_queries: int,
    n_candidates: int,
    rank: int,
    parallelism: int,
    query_block: int = DEFAULT_QUERY_BLOCK,
    candidate_block: int = DEFAULT_CANDIDATE_BLOCK,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> Layout:
    """Block counts from table sizes; broadcast only below ``broadcast_limit`` bytes."""
    cb = max(1, math.ceil(n_candidates / candidate_block))
    qb = max(1, math.ceil(n_queries / query_block), 2 * parallelism)
    qb = min(qb, max(1, n_queries))
    vector_bytes = rank * 4 + 16
    candidate_bytes = n_candidates * vector_bytes
    broadcast = candidate_bytes <= broadcast_limit
    salt = 1 if broadcast else max(1, min(qb, -(-2 * parallelism // cb)))
    partitions = min(qb, 4 * parallelism)
    pair_bytes = (min(query_block, max(1, n_queries)) + min(candidate_block, max(1, n_candidates))) * vector_bytes
    return Layout(qb, cb, salt, broadcast, partitions, pair_bytes)


def limit_arrow_batches(spark, layout: Layout, budget: int = ARROW_BATCH_BUDGET_BYTES) -> None:
    """Lower the session's Arrow batch size so one batch of block pairs fits ``budget``.

    Each row handed to a kernel carries a query block and a candidate block;
    without this a batch of the default 10,000 rows could hold gigabytes.
    The setting is only ever lowered.
    """
    want = max(1, budget // max(1, 2 * layout.pair_bytes))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current <= 0 or current > want:
        spark.conf.set(key, str(want))


def _block_of(id_col: str, n: int):
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(n)).cast("int")


def pack_candidates(cands: DataFrame, layout: Layout) -> DataFrame:
    """Candidate blocks ``(cblk, salt, c_ids, c_feats)``, ids ascending within a block.

    ``cands`` has columns ``id`` and ``features``.
    """
    packed = (
        cands.withColumn("cblk", _block_of("id", layout.candidate_blocks))
        .groupBy("cblk")
        .agg(F.array_sort(F.collect_list(F.struct("id", "features"))).alias("_c"))
        .select(
            "cblk",
            F.transform("_c", lambda x: x["id"]).alias("c_ids"),
            F.flatten(F.transform("_c", lambda x: x["features"])).alias("c_feats"),
        )
    )
    if layout.salt > 1:
        packed = packed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(layout.salt - 1))))
    else:
        packed = packed.withColumn("salt", F.lit(0))
    return packed


def pack_queries(queries: DataFrame, layout: Layout) -> DataFrame:
    """Query blocks ``(qblk, q_ids, q_feats[, t_len, t_ids[, t_scores]])``.

    ``queries`` has ``id`` and ``features`` and, if the caller wants the rank of some
    candidates, the array ``t_ids``; ``t_scores`` holds their scores if blocks need them.
    """
    fields = [c for c in ("id", "features", "t_ids", "t_scores") if c in queries.columns]
    cols = [
        "qblk",
        F.transform("_q", lambda x: x["id"]).alias("q_ids"),
        F.flatten(F.transform("_q", lambda x: x["features"])).alias("q_feats"),
    ]
    if "t_ids" in fields:
        cols.append(F.transform("_q", lambda x: F.size(x["t_ids"])).alias("t_len"))
        cols += [F.flatten(F.col(f"_q.{c}")).alias(c) for c in fields[2:]]
    packed = (
        queries.withColumn("qblk", _block_of("id", layout.query_blocks))
        .groupBy("qblk")
        .agg(F.collect_list(F.struct(*fields)).alias("_q"))
        .select(*cols)
        # Round-robin over a bounded number of partitions spreads the blocks evenly.
        .repartition(layout.partitions)
        .withColumn("salt", F.pmod(F.col("qblk"), F.lit(layout.salt)))
        .withColumn("cblk", F.explode(F.sequence(F.lit(0), F.lit(layout.candidate_blocks - 1))))
    )
    return packed


def block_pairs(qpacked: DataFrame, cpacked: DataFrame, layout: Layout) -> DataFrame:
    """Every query block next to every candidate block, via an equi-join on the block number."""
    limit_arrow_batches(qpacked.sparkSession, layout)
    right = F.broadcast(cpacked) if layout.broadcast else cpacked
    return qpacked.join(right, ["cblk", "salt"])


# ----------------------------------------------------------------------------
# numpy kernels (run inside tasks)
# ----------------------------------------------------------------------------


def _matrix(flat, rank: int) -> np.ndarray:
    return np.asarray(flat, dtype=np.float64).reshape(-1, rank)


def _seq_dot(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """q @ c.T with products added first to last, matching Spark's dot.

    Callers pass a few query rows at a time, so the score matrix and the
    product buffer stay in cache across the ``rank`` passes.
    """
    s = np.multiply.outer(q[:, 0], c[:, 0])
    tmp = np.empty_like(s)
    ct = np.ascontiguousarray(c.T)
    for i in range(1, q.shape[1]):
        np.multiply.outer(q[:, i], ct[i], out=tmp)
        s += tmp
    return s


def _seq_norm(m: np.ndarray) -> np.ndarray:
    acc = m[:, 0] * m[:, 0]
    for i in range(1, m.shape[1]):
        acc = acc + m[:, i] * m[:, i]
    return np.sqrt(acc)


def _scores(q: np.ndarray, c: np.ndarray, metric: str, cnorm: np.ndarray | None) -> np.ndarray:
    s = _seq_dot(q, c)
    if metric == "cosine":
        qn = _seq_norm(q)
        with np.errstate(divide="ignore", invalid="ignore"):
            s = s / np.multiply.outer(qn, cnorm)
        s[(qn == 0)[:, None] | (cnorm == 0)[None, :]] = np.nan
    return s


def _row_top_k(s: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k best entries of each row: score descending, index ascending.

    NaN scores come last.  Candidate ids are ascending within a block, so the
    index order is the id order.
    """
    m, n = s.shape
    key = np.where(np.isnan(s), -np.inf, s)
    if n <= k:
        return np.argsort(-key, axis=1, kind="stable")
    part = np.argpartition(-key, k - 1, axis=1)[:, :k]
    vals = np.take_along_axis(key, part, axis=1)
    thr = vals.min(axis=1)
    greater = (key > thr[:, None]).sum(axis=1)
    equal = (key == thr[:, None]).sum(axis=1)
    # Rows where entries tied at the threshold did not all fit: keep the lowest indices.
    for i in np.flatnonzero(equal > k - greater):
        above = np.flatnonzero(key[i] > thr[i])
        at = np.flatnonzero(key[i] == thr[i])[: k - greater[i]]
        part[i] = np.concatenate([above, at])
    vals = np.take_along_axis(key, part, axis=1)
    rows = np.repeat(np.arange(m), k)
    order = np.lexsort((part.ravel(), -vals.ravel(), rows))
    return part.ravel()[order].reshape(m, k)


def _ahead_of_others(query: np.ndarray, cand: np.ndarray, score: np.ndarray, k: int, slack: float, limit: np.ndarray):
    """The pairs that are among the k best of their query or, with ``slack``, so close to the k-th best.

    Sorted by query, score descending and candidate.  Raises ``limit``, the least score that
    still counts, for queries with k pairs.
    """
    order = np.lexsort((cand, -score, query))
    query, cand, score = query[order], cand[order], score[order]
    begins = np.searchsorted(query, np.arange(len(limit) + 1))
    full = np.flatnonzero(np.diff(begins) >= k)
    limit[full] = score[begins[full] + k - 1] - slack
    keep = score >= limit[query] if slack else np.arange(len(query)) - begins[query] < k
    return query[keep], cand[keep], score[keep]


def near_best(q: np.ndarray, c: np.ndarray, k: int, slack: float = 0.0, seen: tuple[np.ndarray, np.ndarray] | None = None):
    """The k best candidates of each query by score, or all that score within ``slack`` of the k-th best.

    Yields ``(query, candidate, score)`` arrays for a few queries at a time, sorted by query,
    score descending and candidate.  Pairs in ``seen``, sorted by query, take no part.  All
    values must be finite.

    Single-precision products with a known error tell which pairs may count, and only those
    get their exact score.  Candidates come longest first: a score is at most the product of
    both lengths, so a query is done once the rest are too short to matter.
    """
    n = len(c)
    lengths = np.sqrt((c * c).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    rough = c[order].astype(np.float32)
    # A small first tile finds the limits that later tiles are held against.
    starts = [0, *range(min(n, max(k, _TILE_CANDIDATES // 8)), n, _TILE_CANDIDATES)]
    room = np.empty(max(starts[1:2] + [_TILE_CANDIDATES, min(n, k)]) * _TILE_QUERIES, dtype=np.float32)
    for lo in range(0, len(q), _TILE_QUERIES):
        mine = q[lo : lo + _TILE_QUERIES]
        rough_mine = np.ascontiguousarray(mine.T, dtype=np.float32)
        reach = np.sqrt((mine * mine).sum(axis=1)) * (1 + 1e-9)
        error = reach * lengths[order[0]] * (q.shape[1] + 4) * 2.0**-23 + 1e-30
        limit = np.full(len(mine), -np.inf)
        if seen is not None:
            a, b = np.searchsorted(seen[0], [lo, lo + len(mine)])
            at = place[seen[1][a:b]]
            by_place = np.argsort(at)
            skipped, skipped_at = seen[0][a:b][by_place] - lo, at[by_place]
        best, new, waiting = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), [], 0
        for start, end in zip(starts, [*starts[1:], n]):
            going = np.flatnonzero(reach * lengths[order[start]] >= limit)
            if not len(going):
                break
            s = room[: (end - start) * len(going)].reshape(end - start, len(going))
            np.matmul(rough[start:end], rough_mine[:, going], out=s)
            if seen is not None:
                a, b = np.searchsorted(skipped_at, [start, end])
                column = np.minimum(np.searchsorted(going, skipped[a:b]), len(going) - 1)
                here = going[column] == skipped[a:b]
                s[skipped_at[a:b][here] - start, column[here]] = -np.inf
            if start == 0 and end >= k:
                limit = np.partition(s, end - k, axis=0)[end - k].astype(np.float64) - error - slack
            # Pairs that were seen stay below the least of all numbers.
            least = np.maximum(np.nextafter((limit - error)[going].astype(np.float32), np.float32(-np.inf)), np.finfo(np.float32).min)
            cand, query = np.divmod(np.flatnonzero(s >= least), len(going))
            if not len(cand):
                continue
            cand, query = order[start + cand], going[query]
            score = mine[query, 0] * c[cand, 0]
            for i in range(1, q.shape[1]):
                score += mine[query, i] * c[cand, i]
            new.append((query, cand, score))
            waiting += len(cand)
            if waiting > len(best[0]):
                best, new, waiting = _ahead_of_others(*map(np.concatenate, zip(best, *new)), k, slack, limit), [], 0
        query, cand, score = _ahead_of_others(*map(np.concatenate, zip(best, *new)), k, slack, limit) if new else best
        yield query + lo, cand, score


def _can_be_rough(q: np.ndarray, c: np.ndarray) -> bool:
    """Whether single precision holds all products: no value is missing, infinite or huge."""
    return bool(len(q) and len(c) and np.abs(q).max() < 1e15 and np.abs(c).max() < 1e15)


def _positions(query: np.ndarray) -> np.ndarray:
    """1, 2, 3 and so on within each run of equal values."""
    return (np.arange(len(query)) - np.searchsorted(query, query) + 1).astype(np.int32)


def _iter_blocks(batches, rank: int, with_targets: bool):
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            q_ids = np.asarray(row.q_ids, dtype=np.int64)
            c_ids = np.asarray(row.c_ids, dtype=np.int64)
            q = _matrix(row.q_feats, rank)
            c = _matrix(row.c_feats, rank)
            targets = None
            if with_targets:
                lens = np.asarray(row.t_len, dtype=np.int64)
                t_scores = np.asarray(row.t_scores, dtype=np.float64) if "t_scores" in pdf else None
                targets = (np.concatenate([[0], np.cumsum(lens)]), np.asarray(row.t_ids, dtype=np.int64), t_scores)
            yield q_ids, q, c_ids, c, targets


def top_k_kernel(rank: int, k: int, metric: str):
    """Per block pair: the k best candidates of each query."""

    def run(batches):
        for q_ids, q, c_ids, c, _ in _iter_blocks(batches, rank, False):
            if metric == "dot" and _can_be_rough(q, c):
                for query, cand, score in near_best(q, c, k):
                    yield pd.DataFrame({"q_id": q_ids[query], "c_id": c_ids[cand], "score": score, "pos": _positions(query)})
                continue
            cnorm = _seq_norm(c) if metric == "cosine" else None
            step = max(1, _CHUNK_CELLS // max(1, len(c_ids)))
            for lo in range(0, len(q_ids), step):
                s = _scores(q[lo : lo + step], c, metric, cnorm)
                idx = _row_top_k(s, k)
                kk = idx.shape[1]
                yield pd.DataFrame(
                    {
                        "q_id": np.repeat(q_ids[lo : lo + step], kk),
                        "c_id": c_ids[idx].ravel(),
                        "score": np.take_along_axis(s, idx, axis=1).ravel(),
                        "pos": np.tile(np.arange(1, kk + 1, dtype=np.int32), len(idx)),
                    }
                )

    return run


def unseen_top_k_kernel(rank: int, k: int):
    """Per block pair: the k best candidates of each query, without the pairs in ``x_q`` and ``x_c``."""

    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                q_ids, c_ids = np.asarray(row.q_ids, dtype=np.int64), np.asarray(row.c_ids, dtype=np.int64)
                q, c = _matrix(row.q_feats, rank), _matrix(row.c_feats, rank)
                skipped = [np.asarray([] if x is None else x, dtype=np.int64) for x in (row.x_q, row.x_c)]
                by_id = np.argsort(q_ids)
                which = by_id[np.minimum(np.searchsorted(q_ids, skipped[0], sorter=by_id), len(q_ids) - 1)]
                at = np.minimum(np.searchsorted(c_ids, skipped[1]), len(c_ids) - 1)
                known = (q_ids[which] == skipped[0]) & (c_ids[at] == skipped[1])
                order = np.argsort(which[known], kind="stable")
                which, at = which[known][order], at[known][order]
                if _can_be_rough(q, c):
                    for query, cand, score in near_best(q, c, k, seen=(which, at)):
                        yield pd.DataFrame({"q_id": q_ids[query], "c_id": c_ids[cand], "score": score, "pos": _positions(query)})
                    continue
                step = max(1, _CHUNK_CELLS // max(1, len(c_ids)))
                for lo in range(0, len(q_ids), step):
                    s = _seq_dot(q[lo : lo + step], c)
                    a, b = np.searchsorted(which, [lo, lo + len(s)])
                    s[which[a:b] - lo, at[a:b]] = -np.inf
                    idx = _row_top_k(s, k)
                    score, ids = np.take_along_axis(s, idx, axis=1), c_ids[idx]
                    query, place = np.nonzero(score > -np.inf)
                    yield pd.DataFrame({"q_id": q_ids[lo + query], "c_id": ids[query, place], "score": score[query, place], "pos": (place + 1).astype(np.int32)})

    return run


def all_pairs_kernel(rank: int, metric: str, with_rank: bool):
    """Per block pair: every scored pair, ranked within the block when asked."""

    def run(batches):
        for q_ids, q, c_ids, c, _ in _iter_blocks(batches, rank, False):
            cnorm = _seq_norm(c) if metric == "cosine" else None
            n = len(c_ids)
            step = max(1, (_CHUNK_CELLS // 4) // max(1, n))
            for lo in range(0, len(q_ids), step):
                s = _scores(q[lo : lo + step], c, metric, cnorm)
                m = s.shape[0]
                if with_rank:
                    key = np.where(np.isnan(s), -np.inf, s)
                    order = np.argsort(-key, axis=1, kind="stable")
                    cids = c_ids[order].ravel()
                    sc = np.take_along_axis(s, order, axis=1).ravel()
                    pos = np.tile(np.arange(1, n + 1, dtype=np.int32), m)
                else:
                    cids = np.tile(c_ids, m)
                    sc = s.ravel()
                    pos = np.zeros(m * n, dtype=np.int32)
                yield pd.DataFrame({"q_id": np.repeat(q_ids[lo : lo + step], n), "c_id": cids, "score": sc, "pos": pos})

    return run


def ahead_kernel(rank: int, metric: str):
    """Per block pair: for each target (query, candidate), how many candidates of
    the block come before it (higher score, or equal score and lower id).  The
    target itself is never counted.  Targets without given scores are scored here;
    those that are not in the block then have none."""

    def run(batches):
        for q_ids, q, c_ids, c, (offs, t_ids, t_scores) in _iter_blocks(batches, rank, True):
            if len(t_ids) == 0:
                continue
            cnorm = _seq_norm(c) if metric == "cosine" else None
            n = len(c_ids)
            step = max(1, _CHUNK_CELLS // max(1, n))
            out_a = np.zeros(len(t_ids), dtype=np.int64)
            # Where each target sits in this block, if it is one of its candidates.
            pos = np.minimum(np.searchsorted(c_ids, t_ids), n - 1)
            inside = c_ids[pos] == t_ids
            for lo in range(0, len(q_ids), step):
                s = _scores(q[lo : lo + step], c, metric, cnorm)
                srt = np.sort(s, axis=1)
                for j in range(s.shape[0]):
                    a, b = offs[lo + j], offs[lo + j + 1]
                    if a == b:
                        continue
                    row, tid, mine = s[j], t_ids[a:b], inside[a:b]
                    own_score = row[pos[a:b]]
                    tsc = np.where(mine, own_score, np.nan) if t_scores is None else t_scores[a:b]
                    lo_i = np.searchsorted(srt[j], tsc, side="left")
                    hi_i = np.searchsorted(srt[j], tsc, side="right")
                    # Candidates scoring strictly higher; the target itself never counts.
                    ahead = (n - hi_i) - (mine & (own_score > tsc))
                    # Equal scores other than the target itself: lower ids come first.
                    others = (hi_i - lo_i) - (mine & (own_score == tsc))
                    for t in np.flatnonzero(others > 0):
                        eq = c_ids[row == tsc[t]]
                        ahead[t] += int(np.count_nonzero(eq < tid[t]))
                    # Targets without a score (not among the candidates) get no rank.
                    out_a[a:b] = np.where(np.isnan(tsc), -1, ahead)
            keep = np.diff(offs) > 0
            yield pd.DataFrame(
                {
                    "q_id": np.repeat(q_ids, np.diff(offs)),
                    "c_id": t_ids,
                    "ahead": out_a,
                }
            ) if keep.any() else pd.DataFrame({"q_id": np.array([], np.int64), "c_id": np.array([], np.int64), "ahead": np.array([], np.int64)})

    return run


_TOPK_SCHEMA = T.StructType(
    [
        T.StructField("q_id", T.LongType()),
        T.StructField("c_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
_AHEAD_SCHEMA = T.StructType(
    [
        T.StructField("q_id", T.LongType()),
        T.StructField("c_id", T.LongType()),
        T.StructField("ahead", T.LongType()),
    ]
)


# ----------------------------------------------------------------------------
# DataFrame entry points
# ----------------------------------------------------------------------------


def _sizes(queries: DataFrame, cands: DataFrame, rank: int | None):
    """Row counts of both sides and the vector length, in two small jobs."""
    n_q = queries.count()
    c = cands.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("r")).first()
    n_c = c["n"]
    if rank is None:
        rank = c["r"] or 1
    par = queries.sparkSession.sparkContext.defaultParallelism
    return n_q, n_c, rank, par


def _norm_nan_to_null(col: str):
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col))


def top_k(
    queries: DataFrame,
    cands: DataFrame,
    k: int,
    metric: str = "dot",
    rank: int | None = None,
    query_block: int = DEFAULT_QUERY_BLOCK,
    candidate_block: int = DEFAULT_CANDIDATE_BLOCK,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """The k best candidates per query as ``(q_id, pos, c_id, score)``.

    Order: score descending, candidate id ascending; for ``metric='cosine'``
    null scores (zero vectors) come last.  Inputs have ``id`` and ``features``.
    """
    n_q, n_c, rank, par = _sizes(queries, cands, rank)
    layout = plan_layout(n_q, n_c, rank, par, query_block, candidate_block, broadcast_limit)
    pairs = block_pairs(pack_queries(queries, layout), pack_candidates(cands, layout), layout)
    partial = pairs.mapInPandas(top_k_kernel(rank, k, metric), _TOPK_SCHEMA)
    if layout.candidate_blocks > 1:
        order = F.col("score").desc_nulls_last() if metric != "cosine" else F.when(F.isnan("score"), None).otherwise(F.col("score")).desc_nulls_last()
        w = Window.partitionBy("q_id").orderBy(order, F.col("c_id").asc())
        partial = partial.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return partial.select("q_id", F.col("pos").cast("int").alias("pos"), "c_id", _norm_nan_to_null("score").alias("score"))


#: Excluded pairs of a query block, on average.
DEFAULT_EXCLUDED = 500_000


def top_k_unseen(queries: DataFrame, cands: DataFrame, seen: DataFrame, k: int, rank: int | None = None, excluded: int = DEFAULT_EXCLUDED) -> DataFrame:
    """As ``top_k`` by score, without the pairs in ``seen(q_id, c_id)``: ``(q_id, pos, c_id, score)``.

    Seen pairs travel to the one pair of blocks that could score them.  Query blocks shrink
    when there are many, so a block pair holds about ``excluded`` of them.
    """
    n_q, n_c, rank, par = _sizes(queries, cands, rank)
    # A member's pairs are one list for each candidate block, so its length is bounded by the block.
    fits = max(1, min(DEFAULT_QUERY_BLOCK, n_q * excluded // max(1, seen.count())))
    layout = plan_layout(n_q, n_c, rank, par, query_block=fits)
    lists = (
        seen.select(_block_of("q_id", layout.query_blocks).alias("qblk"), _block_of("c_id", layout.candidate_blocks).alias("cblk"), "q_id", "c_id")
        .groupBy("qblk", "cblk")
        .agg(F.collect_list(F.struct("q_id", "c_id")).alias("_x"))
        .select("qblk", "cblk", F.col("_x.q_id").alias("x_q"), F.col("_x.c_id").alias("x_c"))
    )
    asked = pack_queries(queries, layout).join(lists, ["qblk", "cblk"], "left")
    partial = block_pairs(asked, pack_candidates(cands, layout), layout).mapInPandas(unseen_top_k_kernel(rank, k), _TOPK_SCHEMA)
    if layout.candidate_blocks > 1:
        partial = partial.withColumn("pos", F.row_number().over(Window.partitionBy("q_id").orderBy(F.desc("score"), "c_id"))).where(F.col("pos") <= k)
    return partial.select("q_id", F.col("pos").cast("int").alias("pos"), "c_id", "score")


def all_pairs(
    queries: DataFrame,
    cands: DataFrame,
    metric: str = "dot",
    with_rank: bool = False,
    rank: int | None = None,
    query_block: int = DEFAULT_QUERY_BLOCK,
    candidate_block: int = DEFAULT_CANDIDATE_BLOCK,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Every (query, candidate) score as ``(q_id, c_id, score[, pos])``.

    With ``with_rank`` each pair also gets its 1-based position in the query's
    ranking.  When all candidates fit one block the position comes from the
    numpy sort; otherwise a window per query ranks the merged rows.
    """
    n_q, n_c, rank, par = _sizes(queries, cands, rank)
    layout = plan_layout(n_q, n_c, rank, par, query_block, candidate_block, broadcast_limit)
    pairs = block_pairs(pack_queries(queries, layout), pack_candidates(cands, layout), layout)
    single = layout.candidate_blocks == 1
    scored = pairs.mapInPandas(all_pairs_kernel(rank, metric, with_rank and single), _TOPK_SCHEMA)
    if with_rank and not single:
        w = Window.partitionBy("q_id").orderBy(F.col("score").desc_nulls_last(), F.col("c_id").asc())
        scored = scored.withColumn("pos", F.row_number().over(w))
    cols = ["q_id", "c_id", _norm_nan_to_null("score").alias("score")]
    if with_rank:
        cols.append(F.col("pos").cast("int").alias("pos"))
    return scored.select(*cols)


def _scored_targets(queries: DataFrame, cands: DataFrame, targets: DataFrame, metric: str, rank: int) -> DataFrame:
    """Per query its targets and their scores, for blocks that don't hold a target's vector."""
    pairs = (
        targets.select("q_id", "c_id")
        .distinct()
        .join(queries.select(F.col("id").alias("q_id"), F.col("features").alias("_q")), "q_id")
        .join(cands.select(F.col("id").alias("c_id"), F.col("features").alias("_c")), "c_id", "left")
    )
    score = (cosine if metric == "cosine" else dot)(F.col("_q"), F.col("_c"), rank=rank)
    scored = pairs.select("q_id", "c_id", F.coalesce(score, F.lit(float("nan"))).alias("score"))
    per_query = scored.groupBy("q_id").agg(F.collect_list(F.struct("c_id", "score")).alias("_t"))
    return per_query.select("q_id", F.col("_t.c_id").alias("t_ids"), F.col("_t.score").alias("t_scores"))


def target_ranks(
    queries: DataFrame,
    cands: DataFrame,
    targets: DataFrame,
    metric: str = "dot",
    rank: int | None = None,
    query_block: int = DEFAULT_QUERY_BLOCK,
    candidate_block: int = DEFAULT_CANDIDATE_BLOCK,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """1-based rank of given (query, candidate) pairs in the query's full ranking.

    ``targets`` has ``q_id`` and ``c_id``; repeated pairs count once.  A target whose
    candidate has no vector gets a null rank.  The rank is one plus the number of candidates
    that beat the target, counted block by block and summed, so no ranking is materialised.
    Output ``(q_id, c_id, rank)``.
    """
    n_q, n_c, rank, par = _sizes(queries, cands, rank)
    layout = plan_layout(n_q, n_c, rank, par, query_block, candidate_block, broadcast_limit)
    if layout.candidate_blocks == 1:
        per_query = targets.groupBy("q_id").agg(F.collect_set("c_id").alias("t_ids"))
    else:
        per_query = _scored_targets(queries, cands, targets, metric, rank)
    q = queries.join(per_query, queries["id"] == per_query["q_id"]).drop("q_id")
    pairs = block_pairs(pack_queries(q, layout), pack_candidates(cands, layout), layout)
    ahead = pairs.mapInPandas(ahead_kernel(rank, metric), _AHEAD_SCHEMA)
    if layout.candidate_blocks > 1:
        ahead = ahead.groupBy("q_id", "c_id").agg(F.min("ahead").alias("_unranked"), F.sum("ahead").alias("ahead")).select(
            "q_id", "c_id", F.when(F.col("_unranked") >= 0, F.col("ahead")).otherwise(F.lit(-1)).alias("ahead")
        )
    rank = F.when(F.col("ahead") >= 0, F.col("ahead") + 1).cast("int")
    return ahead.select("q_id", "c_id", rank.alias("rank"))


def grouped_top_k(
    queries: DataFrame,
    cands: DataFrame,
    k: int,
    metric: str = "dot",
    rank: int | None = None,
    query_block: int = DEFAULT_QUERY_BLOCK,
    candidate_block: int = DEFAULT_CANDIDATE_BLOCK,
) -> DataFrame:
    """Top k per query, scoring each query only against candidates of the same group.

    ``queries`` has ``id, features, grp`` (a query may appear in several
    groups); ``cands`` has ``id, features, grp``.  Within a group both sides
    are cut into blocks sized from the group's counts (one small row per
    group), so a large group becomes many block pairs rather than one task.
    Output ``(q_id, pos, c_id, score)`` merged over all of a query's groups.
    """
    spark = queries.sparkSession
    if rank is None:
        first = cands.select(F.size("features").alias("r")).limit(1).collect()
        rank = first[0]["r"] if first else 1
    q_counts = queries.groupBy("grp").agg(F.count(F.lit(1)).alias("_nq"))
    c_counts = cands.groupBy("grp").agg(F.count(F.lit(1)).alias("_nc"))
    shape = q_counts.join(c_counts, "grp").select(
        "grp",
        F.greatest(F.lit(1), F.ceil(F.col("_nq") / query_block)).cast("int").alias("_qb"),
        F.greatest(F.lit(1), F.ceil(F.col("_nc") / candidate_block)).cast("int").alias("_cb"),
    )
    # One row per group: small enough to broadcast (groups are far fewer than rows).
    shape = F.broadcast(shape)
    cpacked = (
        cands.join(shape, "grp")
        .withColumn("csub", F.pmod(F.xxhash64("id"), F.col("_cb")).cast("int"))
        .groupBy("grp", "csub")
        .agg(F.array_sort(F.collect_list(F.struct("id", "features"))).alias("_c"))
        .select(
            "grp",
            "csub",
            F.transform("_c", lambda x: x["id"]).alias("c_ids"),
            F.flatten(F.transform("_c", lambda x: x["features"])).alias("c_feats"),
        )
    )
    qpacked = (
        queries.join(shape, "grp")
        .withColumn("qsub", F.pmod(F.xxhash64("id"), F.col("_qb")).cast("int"))
        .groupBy("grp", "qsub", "_cb")
        .agg(F.collect_list(F.struct("id", "features")).alias("_q"))
        .select(
            "grp",
            F.transform("_q", lambda x: x["id"]).alias("q_ids"),
            F.flatten(F.transform("_q", lambda x: x["features"])).alias("q_feats"),
            F.explode(F.sequence(F.lit(0), F.col("_cb") - 1)).alias("csub"),
        )
    )
    pairs = qpacked.join(cpacked, ["grp", "csub"])
    pair_bytes = (query_block + candidate_block) * (rank * 4 + 16)
    limit_arrow_batches(spark, Layout(1, 1, 1, False, 1, pair_bytes))
    partial = pairs.mapInPandas(top_k_kernel(rank, k, metric), _TOPK_SCHEMA)
    # A query meets a candidate in at most one group, so no pair repeats.
    nulls_last = F.when(F.isnan("score"), None).otherwise(F.col("score")).desc_nulls_last()
    w = Window.partitionBy("q_id").orderBy(nulls_last, F.col("c_id").asc())
    merged = partial.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return merged.select("q_id", F.col("pos").cast("int").alias("pos"), "c_id", _norm_nan_to_null("score").alias("score"))
