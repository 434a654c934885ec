"""Connected components of links between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.groups import join_per_key
from reelrank.plans.output import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the smallest node it can reach.

    Each step joins every node to the smallest neighbour of its neighbours (first
    through larger, then through smaller ones), which halves long chains.  A node's
    neighbours are only ever reduced to a minimum, and busy nodes' links stay where they
    are, so a large component does not load one task.  Steps are written to the shared folder, so a
    lost executor costs one step at most.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = write_and_read(ordered, "component-links"), None
    while True:
        # Point each node's larger neighbours, and the node, at its smallest neighbour.
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("b").alias("n")).select("a", F.least("a", "m").alias("m"), "n")
        large = join_per_key(both, least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Point each node's smaller neighbours, and the node, at the smallest of them.
        down = large.groupBy("a").agg(F.min("b").alias("m"), F.count("b").alias("n"))
        small = join_per_key(large, down, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s")).select("s.*")
        state = write_and_read(small.where("a != b").distinct(), "component-links")
        # Stars, in which every node points at the smallest, stay as they are.
        now = state.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
