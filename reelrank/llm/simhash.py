"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``radius`` differing bits agree on at least two of
``radius + 2`` bands.  Fingerprints that share a pair of bands meet in one task,
which stores them as vertical bit planes: word ``w`` of plane ``p`` holds bit ``p``
of 64 fingerprints.  XOR of the planes with a shifted copy compares each fingerprint
with a neighbour; carry-save counters add the planes, so that a handful of word
operations moves 64 distances on by one bit.  A block is abandoned as soon as all its
distances exceed the radius.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.llm.components import connected_components
from reelrank.llm.groups import join_per_key, whole_groups
from reelrank.llm.words import WordCodes
from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of a bucket that one task compares at once; larger buckets are cut into blocks that all meet.
BLOCK = 16_384


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the hashes of all word shingles.

    Words are runs without ASCII white space, with A-Z in lower case.  A shorter
    sequence is one shingle; a text without words has fingerprint zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    n = max(1, len(tokens) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, tokens), "int64", len(tokens)) + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), "<u8", n)
    ones = np.zeros(64, dtype="int64")
    for i in range(0, n, 65536):
        ones += np.unpackbits(hashes[i : i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprint_rows(batches, words: int):
    WordCodes.forget()
    for batch in batches:
        prints = np.array([fingerprint(t, words) for t in batch.column(batch.num_columns - 1).to_pylist()], dtype="u8")
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view("i8"))], [*batch.schema.names[:-1], "f"])


def add_plane(counter: list[np.ndarray], plane: np.ndarray) -> None:
    """Add one bit to 64 distances a word; the last counter word keeps what overflows."""
    for level in range(len(counter) - 1):
        counter[level], plane = counter[level] ^ plane, counter[level] & plane
    counter[-1] |= plane


def over_radius(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the distances above ``radius``: a comparison of bit-sliced numbers with a constant."""
    above, equal = counter[-1].copy(), ~counter[-1]
    for level in range(len(counter) - 2, -1, -1):
        if radius >> level & 1:
            equal &= counter[level]
        else:
            above |= equal & counter[level]
            equal &= ~counter[level]
    return above


def shifted(plane: np.ndarray, by: int) -> np.ndarray:
    """The plane with every fingerprint ``by`` places earlier."""
    words, bits = divmod(by, 64)
    out = plane[..., words:]
    if not bits:
        return out
    following = np.zeros_like(out)
    following[..., :-1] = out[..., 1:]
    return (out >> np.uint64(bits)) | (following << np.uint64(64 - bits))


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int):
    """Index pairs within ``radius`` and within one bucket, lag by lag.

    ``ends`` gives the end of each fingerprint's bucket.  Buckets come largest first,
    so that at each lag only a prefix is still compared.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").T
    padded = np.zeros((64, -(-n // 64) * 64), dtype="u1")
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    levels = radius.bit_length() + 1
    place = np.arange(n)
    active = n
    for lag in range(1, n):
        active = int(np.count_nonzero(ends[:active] - place[:active] > lag)) and int(np.flatnonzero(ends[:active] - place[:active] > lag)[-1]) + 1
        if not active:
            return
        words = -(-active // 64)
        ahead = shifted(planes[:, : min(planes.shape[1], words + lag // 64 + 1)], lag)
        differ = planes[:, : min(words, ahead.shape[1])] ^ ahead[:, :words]
        counter = [np.zeros(differ.shape[1], dtype="u8") for _ in range(levels)]
        for p in range(64):
            add_plane(counter, differ[p])
            if p % 16 == 15 and (over := over_radius(counter, radius)).min() == np.uint64(0xFFFFFFFFFFFFFFFF):
                break
        else:
            near = np.flatnonzero(np.unpackbits((~over).view("u1"), bitorder="little")[:active])
            near = near[near + lag < ends[near]]
            if len(near):
                yield near, near + lag


def bucket_links(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first one of its group within its bucket.

    At most one link per fingerprint, however many pairs are close.
    """
    _, which, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    order = np.lexsort((prints, which, -sizes[which]))
    prints, which = prints[order], which[order]
    ends = np.flatnonzero(np.diff(which, append=-1)) + 1
    ends = np.repeat(ends, np.diff(ends, prepend=0))
    root = np.arange(len(prints))
    for left, right in close_pairs(prints, ends, radius):
        for a, b in zip(left[new := root[left] != root[right]].tolist(), right[new].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root != root[root]).any():
            root = root[root]
    linked = root != np.arange(len(root))
    return prints[linked], prints[root[linked]]


def _link_rows(frames, radius: int):
    for frame in whole_groups(frames, "bucket"):
        a, b = bucket_links(frame["f"].to_numpy().view("u8"), frame["bucket"].to_numpy(), radius)
        yield pd.DataFrame({"a": a.view("i8"), "b": b.view("i8")})


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that join all different fingerprints ``f`` within ``radius`` bits of one another.

    A bucket over ``BLOCK`` fingerprints is cut into blocks; each pair of blocks is a
    bucket of its own, so the work spreads and no pair is missed.
    """
    bands = radius + 2
    cuts = [64 * i // bands for i in range(bands + 1)]
    part = [F.shiftrightunsigned("f", cuts[i]).bitwiseAND((1 << (cuts[i + 1] - cuts[i])) - 1) for i in range(bands)]
    keys = [F.lit(k << 58).bitwiseOR(F.shiftleft(part[i], 29)).bitwiseOR(part[j]) for k, (i, j) in enumerate(combinations(range(bands), 2))]
    rows = prints.select("f", F.explode(F.array(*keys)).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("f"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.xxhash64("key", F.least(o, block), F.greatest(o, block)))
    spread = rows.join(large, "key", "left").select("f", F.explode(F.when(F.col("blocks").isNull(), F.array(F.xxhash64("key"))).otherwise(met)).alias("bucket"))
    return (
        spread.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(partial(_link_rows, radius=radius), "a bigint, b bigint")
        .distinct()
    )


def with_fingerprints(docs: DataFrame, columns: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """``columns`` of the documents and the fingerprint ``f`` (64 bits, signed) of the whole text."""
    rows = docs.select(*columns, F.col("text").cast("binary").alias("t"))
    kinds = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes[:-1])
    return rows.mapInArrow(partial(_fingerprint_rows, words=words), f"{kinds}{', ' if kinds else ''}f bigint")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    differing bits reach.  Null and empty texts have fingerprint zero and are linked
    like others.  A null ``doc_id`` never names a group unless all its ids are null.
    """
    rows = write_and_read(with_fingerprints(docs, ["doc_id"], words), "fingerprints")
    different = rows.groupBy("f").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    roots = connected_components(fingerprint_links(different.select("f"), radius)).select(F.col("node").alias("f"), "root")
    joined = write_and_read(different.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f")).withColumnRenamed("n", "documents"), "fingerprint-groups")
    groups = joined.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n"))
    named = join_per_key(joined, groups, "root").select("f", "component_id", F.col("documents").alias("n"))
    return join_per_key(rows, named, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents"))


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that with the smallest ``doc_id``.

    A null id is taken only if the group has no other; of equal ids, any one row stays.
    """
    columns = docs.columns
    rows = with_fingerprints(docs.select(F.struct(*columns).alias("row"), "text"), ["row"], words)
    rows = write_and_read(rows, "fingerprinted-rows")
    roots = connected_components(fingerprint_links(rows.select("f").distinct(), radius)).select(F.col("node").alias("f"), "root")
    grouped = rows.join(roots, "f", "left").withColumn("group", F.coalesce("root", "f"))
    # The first row of each group is picked before the shuffle too, so large groups cost little.
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.asc_nulls_last("row.doc_id")))
    return grouped.withColumn("place", place).where("place = 1").select("row.*")
