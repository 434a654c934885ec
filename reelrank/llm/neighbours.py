"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each random
plane that it lies on, and keeps the strings in a sorted array.  A search descends all
trees to the longest prefixes that match the query and then ascends in all of them at
once, one bit a step, until enough vectors are below.  Those are ranked by their exact
cosine; of a few hundred vectors that is all of them.  Vectors are dealt to blocks with a forest each, and every query visits every
block, so no task holds more than a block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.sources.tables import read_table

TREES, BITS = 64, 24
#: Entries over all trees, as a share of a block's vectors, at which the ascent ends.
ENOUGH = 1.2
#: Different vectors besides the nearest that a search ranks at least, or all there are.
LEAST_RANKED = 512
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
NEAREST = 5


class PrefixForest:
    """Sorted bit strings of different vectors in every tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS))
        self.planes, self.size = planes, len(vectors)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One number per vector and tree, whose leading bit is that of the first plane."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return sides @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, enough: float, least: int):
        """For each query the vectors below the nodes where the common ascent ends: ``least`` or all at least."""
        strings = self.strings(queries)
        low, high = (np.zeros((BITS + 1, len(queries), TREES), dtype="int32") for _ in range(2))
        for tree, keys in enumerate(self.sorted):
            for level in range(BITS + 1):
                prefix = strings[:, tree] >> (BITS - level) << (BITS - level)
                low[level, :, tree] = np.searchsorted(keys, prefix)
                high[level, :, tree] = np.searchsorted(keys, prefix + (1 << (BITS - level)))
        # A query's own vector is below every node that it descends to, so it doesn't count.
        reached = (high - low).sum(axis=2) >= enough + TREES
        reached[0] = True
        level = BITS - reached[::-1].argmax(axis=0)  # the deepest level with enough below
        for query, at in enumerate(level):
            found = np.zeros(self.size, dtype=bool)
            for at in range(at, -1, -1):
                for tree in range(TREES):
                    found[self.order[tree, low[at, query, tree] : high[at, query, tree]]] = True
                if np.count_nonzero(found) >= least:
                    break
            yield np.flatnonzero(found)


def exact_cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    found = []
    if len(vectors) and len(queries):
        for size, some in queries.groupby(queries["embedding"].str.len()):
            rows = vectors[vectors["embedding"].str.len() == size]
            if len(rows):
                found += _search(rows.sort_values("vec_id"), some, nearest)
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> list[tuple]:
    ids, asked = vectors["vec_id"].to_numpy(), np.stack(queries["embedding"]).astype("f8")
    # Equal vectors share one place in the forest, so that copies don't crowd out others.
    different, group = np.unique(np.stack(vectors["embedding"]), axis=0, return_inverse=True)
    different, members = different.astype("f8"), np.argsort(group, kind="stable")
    first = np.searchsorted(group[members], np.arange(len(different) + 1))
    unit = lambda x: x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    forest, out = PrefixForest(unit(different)), []
    for query_id, query, some in zip(queries["vec_id"], asked, forest.candidates(unit(asked), ENOUGH * len(different), nearest + LEAST_RANKED)):
        scores = exact_cosines(different[some], query)
        if len(some) > nearest + 1:
            least = np.partition(scores, -nearest - 1)[-nearest - 1]
            some, scores = some[scores >= least], scores[scores >= least]
        rows = [(-score, int(i)) for k, score in zip(some, scores.tolist()) for i in _firsts(ids[members[first[k] : first[k + 1]]], query_id, nearest)]
        out += [(query_id, i, -score) for score, i in sorted(rows)[:nearest]]
    return out


def _firsts(ids: np.ndarray, own: int, n: int) -> np.ndarray:
    """The ``n`` smallest of the sorted ids besides the query's own."""
    return ids[ids != own][:n]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the most similar vectors found, by cosine.

    Ties go to the smaller ``vec_id``; rows with the query's own id are no candidates.
    Rows with a null id and vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do vectors of another length than the query's.  Of
    queries with one id, one counts.
    """
    usable = lambda df: df.select("vec_id", "embedding").where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    sizes = rows.agg(F.count(F.lit(1)).alias("n")).crossJoin(asked.agg(F.count(F.lit(1)).alias("m"))).first()
    blocks, groups = -(-sizes.n // BLOCK_VECTORS) or 1, -(-sizes.m // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int")).withColumn("part", every(groups))
    visits = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    found = dealt.groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInPandas(partial(_search_block, nearest=nearest), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).cast("int")
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
