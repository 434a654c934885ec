"""The blocked scorer against brute force, on every layout path.

Inputs are small made-up vectors with ties, zero vectors and duplicates; the
block sizes are forced tiny so that candidates span many blocks, and the
broadcast limit is forced to zero so that the salted shuffle path runs too.
"""

import itertools
import math
import random

import numpy as np
import pytest

from reelrank.operators import blocks

LAYOUTS = [
    dict(),
    dict(query_block=3, candidate_block=4),
    dict(query_block=2, candidate_block=5, broadcast_limit=0),
]


def _vectors(seed, n, rank=3, start=0, step=1):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        v = [float(rnd.choice([-2, -1, 0, 1, 2])) for _ in range(rank)]
        out.append((start + i * step, v))
    out[0] = (out[0][0], [0.0] * rank)  # a zero vector
    out[1] = (out[1][0], list(out[2][1]))  # a duplicate vector
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, features array<float>")


def _dot(a, b):
    acc = 0.0
    for x, y in zip(a, b):
        acc = acc + float(x) * float(y)
    return acc


def _cos(a, b):
    na, nb = math.sqrt(_dot(a, a)), math.sqrt(_dot(b, b))
    if na == 0 or nb == 0:
        return None
    return _dot(a, b) / (na * nb)


def _ranked(q, cands, metric):
    f = _dot if metric == "dot" else _cos
    scored = [(cid, f(q, v)) for cid, v in cands]
    return sorted(scored, key=lambda t: (t[1] is None, -(t[1] if t[1] is not None else 0), t[0]))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_top_k(spark, layout, metric):
    qs, cs = _vectors(1, 9), _vectors(2, 17, start=100, step=3)
    got = blocks.top_k(_df(spark, qs), _df(spark, cs), 4, metric=metric, **layout).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.q_id, []).append((r.pos, r.c_id, r.score))
    for qid, v in qs:
        want = _ranked(v, cs, metric)[:4]
        have = sorted(by_q[qid])
        assert [c for _, c, _ in have] == [c for c, _ in want]
        for (_, _, s1), (_, s2) in zip(have, want):
            assert (s1 is None and s2 is None) or abs(s1 - s2) < 1e-12


@pytest.mark.parametrize("layout", LAYOUTS)
def test_all_pairs_with_rank(spark, layout):
    qs, cs = _vectors(3, 5), _vectors(4, 11, start=7)
    got = blocks.all_pairs(_df(spark, qs), _df(spark, cs), with_rank=True, **layout).collect()
    assert len(got) == len(qs) * len(cs)
    for qid, v in qs:
        want = [c for c, _ in _ranked(v, cs, "dot")]
        have = [r.c_id for r in sorted((r for r in got if r.q_id == qid), key=lambda r: r.pos)]
        assert have == want


@pytest.mark.parametrize("layout", LAYOUTS)
def test_target_ranks(spark, layout):
    qs, cs = _vectors(5, 6), _vectors(6, 13, start=50)
    targets = [(qid, cid, _dot(qv, cv)) for (qid, qv), (cid, cv) in itertools.product(qs, cs) if (qid + cid) % 3 == 0]
    tdf = spark.createDataFrame(targets, "q_id bigint, c_id bigint, score double")
    got = {(r.q_id, r.c_id): r.rank for r in blocks.target_ranks(_df(spark, qs), _df(spark, cs), tdf, **layout).collect()}
    for qid, cid, _ in targets:
        order = [c for c, _ in _ranked(dict(qs)[qid], cs, "dot")]
        assert got[(qid, cid)] == order.index(cid) + 1


def test_grouped_top_k(spark):
    qs, cs = _vectors(7, 8), _vectors(8, 12, start=30)
    qrows = [(i, v, g) for i, v in qs for g in (i % 2, 2)]
    crows = [(i, v, i % 3) for i, v in cs]
    q = spark.createDataFrame(qrows, "id bigint, features array<float>, grp int")
    c = spark.createDataFrame(crows, "id bigint, features array<float>, grp int")
    got = blocks.grouped_top_k(q, c, 3, metric="cosine", query_block=2, candidate_block=2).collect()
    for qid, v in qs:
        pool = [(i, w) for i, w, g in crows if g in (qid % 2, 2)]
        want = [cid for cid, _ in _ranked(v, pool, "cosine")[:3]]
        have = [r.c_id for r in sorted((r for r in got if r.q_id == qid), key=lambda r: r.pos)]
        assert have == want


@pytest.mark.parametrize("layout", LAYOUTS)
def test_target_without_vector_gets_no_rank(spark, layout):
    qs, cs = _vectors(9, 4), _vectors(10, 9, start=20)
    targets = [(qid, 20, _dot(qv, cs[0][1])) for qid, qv in qs] + [(qid, 999, None) for qid, _ in qs]
    tdf = spark.createDataFrame(targets, "q_id bigint, c_id bigint, score double")
    got = {(r.q_id, r.c_id): r.rank for r in blocks.target_ranks(_df(spark, qs), _df(spark, cs), tdf, **layout).collect()}
    for qid, qv in qs:
        assert got[(qid, 999)] is None
        order = [c for c, _ in _ranked(qv, cs, "dot")]
        assert got[(qid, 20)] == order.index(20) + 1


@pytest.mark.parametrize("layout", LAYOUTS)
def test_repeated_targets_count_once_and_unknown_queries_are_left_out(spark, layout):
    qs, cs = _vectors(11, 5), _vectors(12, 9, start=20)
    pairs = [(qid, cid) for (qid, _), (cid, _) in itertools.product(qs, cs[2:])]
    tdf = spark.createDataFrame([*pairs, *pairs, (77, 22), (1, 999)], "q_id bigint, c_id bigint")
    got = [tuple(r) for r in blocks.target_ranks(_df(spark, qs), _df(spark, cs), tdf, **layout).collect()]
    want = {(qid, cid, 1 + [c for c, _ in _ranked(dict(qs)[qid], cs, "dot")].index(cid)) for qid, cid in pairs}
    assert set(got) == want | {(1, 999, None)} and len(got) == len(want) + 1


def test_targets_travel_without_vectors(spark):
    targets = spark.createDataFrame([(1, 2)], "q_id bigint, c_id bigint")
    ranks = blocks.target_ranks(_df(spark, _vectors(1, 3)), _df(spark, _vectors(2, 4)), targets)
    plan = ranks._jdf.queryExecution().optimizedPlan().toString()
    # One join gives each query its list of targets, the other brings the blocks together.
    assert plan.count("Join Inner") == 2 and "Join LeftOuter" not in plan


@pytest.mark.parametrize("values", ["different", "equal"])
@pytest.mark.parametrize("with_seen", [False, True])
def test_near_best_equals_a_full_ranking(values, with_seen):
    rng = np.random.default_rng(5)
    draw = (lambda *size: rng.normal(size=size)) if values == "different" else (lambda *size: rng.integers(0, 3, size).astype("f8"))
    queries, candidates, k = draw(150, 4), draw(3000, 4), 10
    queries[3] = 0
    scores = blocks._seq_dot(queries, candidates)
    seen = None
    if with_seen:
        best = np.sort(np.argsort(-scores, axis=1)[:, :30], axis=1)
        seen = np.repeat(np.arange(150), 30), best.ravel()
        scores[seen] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")
    query, candidate, score = map(np.concatenate, zip(*blocks.near_best(queries, candidates, k, seen=seen)))
    assert query.tolist() == np.repeat(np.arange(150), k).tolist()
    assert candidate.tolist() == order[:, :k].ravel().tolist()
    assert score.tolist() == np.take_along_axis(scores, order[:, :k], axis=1).ravel().tolist()
    near = scores >= np.take_along_axis(scores, order[:, k - 1 : k], axis=1) - 0.5
    assert sum(len(found[0]) for found in blocks.near_best(queries, candidates, k, 0.5, seen)) == near.sum()


def test_a_catalogue_of_usual_size_is_one_block():
    layout = blocks.plan_layout(3_000_000, 150_000, 10, 12)
    assert layout.candidate_blocks == 1 and layout.broadcast
