"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Every vector is cut into segments, and each segment is summed up by its mean and its
deviation.  The product of two means, plus or minus that of the deviations, bounds a
segment's share of the inner product.  A search first bounds all vectors by few long
segments, refines those that remain with shorter ones, and multiplies out only what can
still be among the results.

Anchors are cut into parts and vectors into lanes.  Each part meets each lane in one task,
which holds the part's anchors while the lane's vectors stream past.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.llm.groups import small_to_all
from reelrank.plans.output import write_and_read

#: Segments per vector, from the coarsest summary to the finest.
SEGMENTS = (1, 4, 16)
#: Anchors that a task holds, vectors that stream past them, and lanes that even a small table is cut into.
PART_ANCHORS, LANE_VECTORS, SMALL_LANES, SMALL_LANE = 100_000, 500_000, 64, 5_000
POSITIVES = NEGATIVES = 5
#: Scores of negatives in hundredths of the positive's score.
LEAST_PERCENT = 80
FOUND = "anchor_id bigint, place int, vec_id bigint, score double"


class Summaries:
    """Means and deviations of the segments of some vectors, level by level.

    Both are scaled by the root of the segment's length, so that plain products of them
    add up to the bounds.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        self.levels = []
        for count in SEGMENTS:
            starts = np.unique(np.linspace(0, vectors.shape[1], min(count, vectors.shape[1]), endpoint=False).astype(int))
            sizes = np.diff(starts, append=vectors.shape[1])
            means = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(sizes)
            squares = np.add.reduceat(vectors * vectors, starts, axis=1) - means * means
            self.levels.append((means, np.sqrt(np.maximum(squares, 0.0))))

    def within(self, some: np.ndarray, anchor: Summaries, place: int, least: float, most: float) -> np.ndarray:
        """Those of ``some`` vectors whose product with one anchor can lie from ``least`` to ``most``."""
        for (means, deviations), (own_means, own_deviations) in zip(self.levels, anchor.levels):
            if not len(some):
                break
            middle = means[some] @ own_means[place]
            spread = deviations[some] @ own_deviations[place] + 1e-9 * anchor.length[place] * self.length[some]  # for rounding
            some = some[(middle + spread >= least) & (middle - spread <= most)]
        return some


class Best:
    """The highest scores from ``least`` to ``most``, in hundredths; ties go to smaller ids."""

    def __init__(self, size: int, least: float = -np.inf, most: float = np.inf):
        self.size, self.least, self.most = size, least, most
        self.ids, self.scores = np.zeros(0, dtype="i8"), np.zeros(0)

    def needed(self) -> float:
        """The score in hundredths that a further vector needs at least."""
        return max(self.least, 100 * self.scores[-1]) if len(self.scores) == self.size else self.least

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (100 * scores >= self.needed()) & (100 * scores <= self.most)
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            order = np.lexsort((ids, -scores))[: self.size]
            self.ids, self.scores = ids[order], scores[order]


class Search:
    """The anchors of one part and the best vectors found for each so far."""

    def __init__(self, anchors: pd.DataFrame, size: int):
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.summaries = Summaries(np.stack(anchors["embedding"]).astype("f8"))
        self.other_labels = anchors["positives"].notna().to_numpy()
        self.best = [[Best(size)] if p is None else [Best(size, LEAST_PERCENT * x, 100 * x) for x in p] for p in anchors["positives"]]

    def add(self, rows: pd.DataFrame) -> None:
        ids, labels, summaries = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Summaries(np.stack(rows["embedding"]).astype("f8"))
        for place, best in enumerate(self.best):
            least, most = min(b.needed() for b in best), max(b.most for b in best)
            allowed = labels != self.labels[place] if self.other_labels[place] else ids != self.ids[place]
            some = summaries.within(np.flatnonzero(allowed), self.summaries, place, least / 100, most / 100)
            scores = summaries.vectors[some] @ self.summaries.vectors[place]
            for one in best:
                one.add(ids[some], scores)

    def found(self) -> pd.DataFrame:
        rows = [(anchor, place, i, s) for anchor, best in zip(self.ids.tolist(), self.best) for place, b in enumerate(best) for i, s in zip(b.ids.tolist(), b.scores.tolist())]
        return pd.DataFrame(rows, columns=["anchor_id", "place", "vec_id", "score"])


def _search_rows(frames: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Each cell's anchors come first, then its vectors."""
    cell, anchors, search = None, [], None
    for frame in frames:
        for (key, is_row), some in frame.groupby(["cell", "is_row"]):
            if key != cell:
                if search:
                    yield search.found()
                cell, anchors, search = key, [], None
            if not is_row:
                anchors.append(some)
                continue
            search = search or Search(pd.concat(anchors, ignore_index=True), size)
            search.add(some)
    if search:
        yield search.found()


def best_matches(vectors: DataFrame, anchors: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The best vectors for each anchor and place, among those with equal ``keys``."""
    counts = vectors.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).join(anchors.groupBy(*keys).agg(F.count(F.lit(1)).alias("m")), keys)
    lanes = F.greatest(F.least(F.ceil(F.col("n") / SMALL_LANE), F.lit(SMALL_LANES)), F.ceil(F.col("n") / LANE_VECTORS))
    grid = small_to_all(write_and_read(counts.select(*keys, lanes.cast("int").alias("lanes"), F.ceil(F.col("m") / PART_ANCHORS).cast("int").alias("parts")), "search-grid"))
    every, one = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)), lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    columns = ["vec_id", "label", "embedding", "positives"]
    rows = vectors.withColumn("positives", F.lit(None).cast("array<double>")).join(grid, keys).select(*keys, *[c for c in columns if c not in keys], one("lanes").alias("lane"), every("parts").alias("part"), F.lit(True).alias("is_row"))
    asked = anchors.join(grid, keys).select(*keys, *[c for c in columns if c not in keys], every("lanes").alias("lane"), one("parts").alias("part"), F.lit(False).alias("is_row"))
    cells = rows.unionByName(asked).withColumn("cell", F.concat_ws("/", *keys, "part", "lane"))
    found = cells.select("cell", "is_row", *columns).repartition("cell").sortWithinPartitions("cell", "is_row").mapInPandas(partial(_search_rows, size=size), FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchor_ids: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors(vec_id, label, embedding)`` has whole numbers as labels.  An anchor's
    positives are the other vectors of its label with the highest inner products.  For each
    of them come the best vectors of other labels that reach ``LEAST_PERCENT`` of its score
    and don't exceed it.  Ties go to the smaller ``vec_id``; repeated rows count each.

    Rows without an id or label, and vectors that are null, empty, or hold null or
    non-finite components take no part.  Only vectors of equal length meet.  Of rows with
    an anchor's id, the one with the smallest label and vector is the anchor.
    """
    finite = "embedding IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding").where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite}").withColumn("size", F.size("embedding"))
    chosen = rows.join(anchor_ids.select("vec_id").distinct(), "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "size")).alias("row"))
    anchors = write_and_read(chosen.select("vec_id", "row.*").withColumn("positives", F.lit(None).cast("array<double>")), "anchors")
    near = write_and_read(best_matches(rows, anchors, ["size", "label"], positives), "positives")
    # At most ``positives`` rows for each anchor are gathered.
    scores = near.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives"))
    asked = anchors.drop("positives").join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = best_matches(rows, asked, ["size"], negatives)
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), (F.col("rank") - 1).alias("place"), F.col("score").alias("positive_score"))
    return pairs.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
