"""Near-duplicate vectors by spherical caps.

A random code with a word for every pair of shorter codewords gives directions in space.
Each vector lists the caps around those directions that it lies in: since a word's product
with a vector is the sum of two parts, the best words come from the best codewords of both
halves, and the code is never searched as a whole.  The caps' height adapts to the vector,
so that each is in equally many.  Vectors that share a cap are compared exactly.

Equal vectors are one throughout.  A crowded cell of the code is cut into blocks that all
meet, so no task holds more than two blocks and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.groups import join_per_key, small_to_all, whole_groups
from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

LEAST_COSINE = 0.93
#: Caps that each vector lies in.
CAPS = 24
#: Vectors that a cap should hold on average, and neighbouring caps of one task.
CAP_VECTORS, CELL_CAPS = 32, 32
#: Vectors that a task compares at once; larger cells are cut into blocks of half the size.
MOST_COMPARED = 2048


@lru_cache(maxsize=4)
def codewords(length: int, words: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Unit codewords for the first and the second half of a vector, one a column."""
    draw = np.random.default_rng(seed).standard_normal
    halves = [draw((max(1, n), words)) for n in (length - length // 2, length // 2)]
    return tuple(h / np.sqrt((h * h).sum(axis=0)) for h in halves)


def caps_of(vectors: np.ndarray, words: int) -> np.ndarray:
    """The numbers of the ``CAPS`` caps that each vector is deepest in."""
    first, second = codewords(vectors.shape[1], words)
    rest = vectors[:, len(first) :]
    parts = [vectors[:, : len(first)] @ first, rest @ second if rest.shape[1] else np.zeros((len(vectors), words))]
    orders = [np.argsort(-p, axis=1, kind="stable")[:, :CAPS] for p in parts]
    # The n-th best word can't use a pair of codewords with more than n better pairs.
    places = np.arange(1, min(CAPS, words) + 1)
    i, j = np.nonzero(np.multiply.outer(places, places) <= CAPS)
    sums = np.take_along_axis(parts[0], orders[0], 1)[:, i] + np.take_along_axis(parts[1], orders[1], 1)[:, j]
    best = np.argsort(-sums, axis=1, kind="stable")[:, :CAPS]
    return np.take_along_axis(orders[0], i[best], 1) * words + np.take_along_axis(orders[1], j[best], 1)


def unit(vectors: pd.Series) -> np.ndarray:
    out = np.stack(vectors).astype("f8")
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of tiny and huge components stay finite
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _cap_rows(frames: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, some in frame.groupby(frame["embedding"].str.len()):
            yield some.assign(caps=list(caps_of(unit(some["embedding"]), words)))


def groups_of(near: np.ndarray) -> np.ndarray:
    """The first member of each row's group, where ``near`` says who is linked."""
    group, before = np.arange(len(near)), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(near, group, len(near)).min(axis=1))
        group = group[group]
    return group


def share_earlier(caps: np.ndarray, cap: int) -> np.ndarray:
    """Which pairs of vectors also share a cap with a smaller number."""
    member, place = np.nonzero(caps < cap)
    which, column = np.unique(caps[member, place], return_inverse=True)
    inside = np.zeros((len(caps), len(which)), dtype="f4")
    inside[member, column] = 1
    return inside @ inside.T > 0


def compare_cell(cell: pd.DataFrame, least: float) -> pd.DataFrame:
    """``(a, b, links)``: to how many rows vector ``a`` is linked, and links to ``b`` that connect all groups.

    A pair is compared in every cap that it shares, but counts in the first one only.
    """
    nodes, copies, block = (cell[c].to_numpy() for c in ("node", "copies", "block"))
    caps, vectors = np.stack(cell["caps"]), unit(cell["embedding"])
    member, place = np.nonzero(caps // CELL_CAPS == cell["number"].iloc[0])
    inside = caps[member, place]
    order = np.argsort(inside, kind="stable")
    starts = np.flatnonzero(np.diff(inside[order], prepend=-1))
    links, joined, across = np.zeros(len(cell), dtype="i8"), [], cell["across"].iloc[0]
    for some, cap in zip(np.split(member[order], starts[1:]), inside[order][starts]):
        near = vectors[some] @ vectors[some].T >= least
        np.fill_diagonal(near, False)
        if across:
            near &= block[some][:, None] != block[some]
        if near.any():
            near &= ~share_earlier(caps[some], cap)
            links[some] += near @ copies[some]
            group = groups_of(near)
            other = group != np.arange(len(group))
            joined.append(pd.DataFrame({"a": nodes[some[other]], "b": nodes[some[group[other]]], "links": 0}))
    linked = links > 0
    counted = pd.DataFrame({"a": nodes[linked], "b": nodes[linked], "links": links[linked]})
    return pd.concat([counted, *joined], ignore_index=True)


def _link_rows(frames: Iterable[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, "cell"):
        for _, cell in frame.groupby("cell"):
            yield compare_cell(cell, least)


def cap_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(a, b, links)`` as in ``compare_cell`` for different vectors ``(node, copies, family, embedding)``.

    Only vectors of one family are compared.  The number of caps grows with the largest
    family, so that a cap holds about ``CAP_VECTORS`` of unrelated vectors at any size.
    """
    largest = vectors.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    words = max(32, int(np.ceil(np.sqrt(largest * CAPS / CAP_VECTORS))))
    kind = "node bigint, copies bigint, family string, embedding array<double>, caps array<int>"
    listed = write_and_read(vectors.select("node", "copies", "family", "embedding").mapInPandas(partial(_cap_rows, words=words), kind), "vector-caps")
    number = F.explode(F.array_distinct(F.transform("caps", lambda c: F.floor(c / CELL_CAPS).cast("int")))).alias("number")
    crowded = listed.select("family", number).groupBy("family", "number").count().where(F.col("count") > MOST_COMPARED)
    crowded = small_to_all(write_and_read(crowded.select("family", "number", F.ceil(2 * F.col("count") / MOST_COMPARED).cast("int").alias("blocks")), "crowded-cells"))
    placed = listed.select("*", number).join(crowded, ["family", "number"], "left").withColumn("block", F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int"))
    # Each block meets itself and every other one.
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other")
    met = placed.select("*", other).withColumn("across", F.col("other") != F.col("block"))
    cell = F.concat_ws("/", "family", "number", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    rows = met.select(cell, "number", "block", "across", "node", "copies", "embedding", "caps")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(partial(_link_rows, least=least), "a bigint, b bigint, links bigint")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, label, embedding)``.

    Vectors of one label are linked from a cosine of ``least`` on.  ``n_links`` counts the
    other rows linked to a row, copies included; ``component_id`` is the smallest id that
    links reach, and the row with that id is ``kept``.  Rows without an id or label, and
    vectors that are null, zero, or hold null or non-finite components link with nothing.
    """
    usable = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    family, vector = F.concat_ws("/", F.size("embedding"), "label"), F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), family.alias("family"), vector.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    keyed = rows.where("usable").withColumn("key", F.struct("family", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    first = F.min(F.struct("vec_id", "family", "embedding")).alias("first")
    different = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), first).select("key", "copies", F.col("first.vec_id").alias("node"), "first.family", "first.embedding")
    different = write_and_read(different, "different-vectors")
    links = write_and_read(cap_links(different, least), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.where("a <> b").select("a", "b"))
    judged = different.select("key", "node", "copies").join(counts, "node", "left").join(roots, "node", "left")
    found = judged.select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"), F.col("copies").alias("n"))
    linked = join_per_key(keyed.select("vec_id", "key"), found, "key").select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every vector."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"))
