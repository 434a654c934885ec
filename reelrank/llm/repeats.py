"""Removal of long passages that occur more than once in a collection.

Every string of ``length`` bytes is assigned to its seed: the ``length // 6`` bytes in
it with the smallest hash.  Equal strings have equal seeds, so only stretches of text
around a seed that occurs twice can hold a repeat.  Those stretches are the documents
of a Burrows-Wheeler construction that works column by column: aligned at their seeds
and read from right to left, each round puts one more symbol in front of every
stretch, re-sorts them by it, and updates the prefix that each has in common with its
neighbour.  A common prefix of ``length`` symbols is a repeat.  Spark's sorted shuffle
files feed the rounds one after another; no task ever holds more than whole seeds.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.groups import join_per_key, whole_groups
from reelrank.llm.words import WordCodes
from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

REPEAT_BYTES = 400
#: Different stretches of one seed that a task sorts; more are counted string by string.
MOST_STRETCHES = 20_000
SLICE_BYTES = 1_000_000
ABSENT = 255  # never occurs in UTF-8
FACTOR = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

STRETCHES = "seed bigint, stretch bigint, text_a bigint, text_b int, start int, starts int, lead int"


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def text_key() -> list[Column]:
    """Two hashes that stand for a text, so that equal texts share one result."""
    return [F.xxhash64(text_bytes()).alias("text_a"), F.hash(text_bytes()).alias("text_b")]


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below n."""
    out = np.full(n, base, dtype="u8")
    out[0] = 1
    return np.multiply.accumulate(out)


def seed_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at every place, from one running sum."""
    n = len(text)
    sums = np.zeros(n + 1, dtype="u8")
    np.cumsum((text.astype("u8") + np.uint64(1)) * powers(FACTOR, n), out=sums[1:])
    out = (sums[size:] - sums[:-size]) * powers(pow(FACTOR, -1, 1 << 64), n - size + 1)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window, from running minima within blocks of its width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.uint64(MASK))
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of starts that share a seed: text number, seed hash, first start, starts, seed's distance."""
    size = max(1, length // 6)
    sizes = np.array([len(t) for t in texts])
    buffer = np.frombuffer(b"".join(texts), dtype="u1")
    if len(buffer) < length:
        return tuple(np.zeros(0, dtype="int64") for _ in range(5))
    hashes = seed_hashes(buffer, size)
    places = np.arange(len(hashes), dtype="u8")
    low = np.uint64(0xFFFFFFFF)
    seeds = (window_minima((hashes & ~low) | places, length - size + 1) & low).astype("int64")
    ends = np.cumsum(sizes)
    document = np.repeat(np.arange(len(texts)), sizes)[: len(seeds)]
    inside = np.arange(len(seeds)) + length <= ends[document]  # strings never cross documents
    new = np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (document[1:] != document[:-1])])
    first = np.flatnonzero(new & inside)
    starts = np.add.reduceat(inside.astype("int64"), np.flatnonzero(new))[inside[np.flatnonzero(new)]]
    owner = document[first]
    return owner, hashes[seeds[first]].view("i8"), first - (ends - sizes)[owner], starts, seeds[first] - first


def _stretch_rows(batches, length: int):
    WordCodes.forget()
    for batch in batches:
        text_a, text_b, texts = batch.column(0), batch.column(1), batch.column(2).to_pylist()
        for lo, hi in byte_slices(texts):
            some = texts[lo:hi]
            owner, seed, start, starts, lead = stretches(some, length)
            content = [xxhash.xxh3_64_intdigest(some[d][a:b]) for d, a, b in zip(owner.tolist(), start.tolist(), (start + starts - 1 + length).tolist())]
            rows = pa.array(owner + lo)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(np.array(content, dtype="u8").view("i8")), text_a.take(rows), text_b.take(rows), *(pa.array(x.astype("int32")) for x in (start, starts, lead))],
                ["seed", "stretch", "text_a", "text_b", "start", "starts", "lead"],
            )


def byte_slices(texts: list[bytes]):
    """Ranges of whole texts of about ``SLICE_BYTES``."""
    lo = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES:
            yield lo, i + 1
            lo, size = i + 1, 0
    if lo < len(texts):
        yield lo, len(texts)


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first..last]`` for each pair, from minima over powers of two."""
    span = last - first + 1
    out = values[first].copy()
    level, table = 0, values
    while len(first):
        here = np.flatnonzero((span >> level) == 1)
        out[here] = np.minimum(table[first[here]], table[last[here] - (1 << level) + 1])
        level += 1
        if (1 << level) > span.max():
            return out
        table = np.minimum(table[: -(1 << (level - 1))], table[1 << (level - 1) :])
    return out


def repeated_starts(texts: list[bytes], leads: np.ndarray, length: int) -> np.ndarray:
    """For each text and distance before its seed, whether the string from there is a neighbour's too.

    Column ``c`` of the result is the start ``max(leads) - c`` bytes before the seed.
    """
    most = int(leads.max())
    width = max(most - int(lead) + len(t) for t, lead in zip(texts, leads))
    rows = np.full((len(texts), width), ABSENT, dtype="u1")
    for row, text, at in zip(rows, texts, (most - leads).tolist()):
        row[at : at + len(text)] = np.frombuffer(text, dtype="u1")
    columns = np.ascontiguousarray(rows.T)
    order, common = np.arange(len(texts)), np.zeros(len(texts), dtype="int32")
    repeated = np.zeros((most + 1, len(texts)), dtype=bool)
    for c in range(width - 1, -1, -1):
        symbols = columns[c][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != ABSENT)) + 1
        after = np.zeros_like(common)
        if len(same):
            after[same] = 1 + range_minima(common, moved[same - 1] + 1, moved[same])
        order, common = order[moved], after
        if c <= most:
            long = common >= length
            repeated[c, order[long | np.append(long[1:], False)]] = True
    return repeated.T


def _repeat_rows(frames, length: int):
    for frame in whole_groups(frames, "seed"):
        # A stretch that occurs more than once is entered twice and finds itself.
        row = np.repeat(np.arange(len(frame)), np.minimum(frame["copies"], 2))
        texts, leads = frame["content"].to_numpy()[row], frame["lead"].to_numpy()[row]
        found = repeated_starts(texts.tolist(), leads, length)[np.unique(row, return_index=True)[1]]
        edges = np.diff(np.pad(found.astype("i1"), ((0, 0), (1, 1))), axis=1)
        (which, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        skipped = leads.max() - frame["lead"].to_numpy()[which]
        yield pd.DataFrame({"seed": frame["seed"].to_numpy()[which], "stretch": frame["stretch"].to_numpy()[which], "first": first - skipped, "last": end - 1 - skipped})


def _compressed(texts: pd.Series) -> pd.Series:
    """Smaller texts for the shuffle; the word-like ones take two thirds of what Spark's own codec needs."""
    return texts.map(zstandard.ZstdCompressor(level=1).compress)


def _content_rows(frames, length: int):
    """The bytes of each stretch, cut from the one text that stands for all its copies."""
    expand = zstandard.ZstdDecompressor().decompress
    for frame in frames:
        for lo in range(0, len(frame), 64):
            some = frame.iloc[lo : lo + 64]
            parts = [(p["seed"], p["stretch"], p["copies"], p["lead"], text[p["start"] : p["start"] + p["starts"] - 1 + length]) for text, found in zip(map(expand, some["content"]), some["parts"]) for p in found]
            yield pd.DataFrame(parts, columns=["seed", "stretch", "copies", "lead", "content"])


def _string_rows(frames, length: int):
    """Every string of a stretch by hash, for seeds with too many stretches to sort in one task."""
    for frame in frames:
        for seed, stretch, copies, text in frame[["seed", "stretch", "copies", "content"]].itertuples(index=False):
            places = range(len(text) - length + 1)
            hashes = [xxhash.xxh3_128_digest(text[i : i + length]) for i in places]
            yield pd.DataFrame({"seed": seed, "stretch": stretch, "copies": copies, "first": places, "string": hashes})


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``(text_a, text_b, spans)`` of each text that holds a repeat.

    ``spans`` are ``(start, end)`` byte ranges, possibly overlapping, that cover every
    byte of a ``length``-byte string that starts more than once in the collection.
    Texts are known by the hashes in ``text_key``; null and short texts have no spans.
    """
    texts = docs.select(*text_key(), text_bytes().alias("content"))
    runs = write_and_read(texts.where(F.length("content") >= length).mapInArrow(partial(_stretch_rows, length=length), STRETCHES), "repeat-stretches")
    shared = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    where = F.struct("text_a", "text_b", "start", "starts", "lead")
    different = write_and_read(
        # Grouping by a struct makes Spark count copies before the shuffle, so a frequent seed is no burden.
        join_per_key(runs, shared, "seed").groupBy(F.struct("seed", "stretch").alias("key")).agg(F.count(F.lit(1)).alias("copies"), F.min(where).alias("at")).select("key.*", "copies", "at.*"),
        "repeat-candidates",
    )
    # Only places within one text are gathered here.
    by_text = different.groupBy("text_a", "text_b").agg(F.collect_list(F.struct("seed", "stretch", "copies", "start", "starts", "lead")).alias("parts"))
    small = F.pandas_udf(_compressed, "binary")("content").alias("content")
    one_each = texts.where(F.length("content") >= length).select("text_a", "text_b", small).dropDuplicates(["text_a", "text_b"])
    content = one_each.join(by_text, ["text_a", "text_b"]).select("content", "parts").mapInPandas(
        partial(_content_rows, length=length), "seed bigint, stretch bigint, copies bigint, lead int, content binary"
    )
    crowded = different.groupBy("seed").count().where(F.col("count") > MOST_STRETCHES).select("seed")
    repeat = "seed bigint, stretch bigint, first int, last int"
    if crowded.isEmpty():
        found = content.repartition("seed").sortWithinPartitions("seed").mapInPandas(partial(_repeat_rows, length=length), repeat)
    else:
        content = write_and_read(content, "repeat-contents")
        found = content.join(crowded, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed").mapInPandas(partial(_repeat_rows, length=length), repeat)
        strings = write_and_read(content.join(crowded, "seed").mapInPandas(partial(_string_rows, length=length), "seed bigint, stretch bigint, copies bigint, first int, string binary"), "repeat-strings")
        twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
        found = found.unionByName(strings.join(twice, "string").select("seed", "stretch", "first", F.col("first").alias("last")))
    spans = runs.join(found, ["seed", "stretch"]).select("text_a", "text_b", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end")).alias("span"))
    return spans.groupBy("text_a", "text_b").agg(F.collect_set("span").alias("spans"))


def kept_parts(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate removed runs."""
    kept, runs, done = [], 0, 0
    end = -1
    for span in sorted((s["start"], s["end"]) for s in (() if spans is None else spans)):
        if span[0] > end:
            kept.append(text[done : span[0]])
            runs += 1
        end = max(end, span[1])
        done = end
    return b"".join([*kept, text[done:]]), runs


def _cut_rows(batches):
    for batch in batches:
        texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        cut = [kept_parts(t, s) for t, s in zip(texts, spans)]
        sizes = np.array([len(t) for t in texts], dtype="int64")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes),
                pa.array(sizes - np.array([len(k) for k, _ in cut], dtype="int64")),
                pa.array(np.array([n for _, n in cut], dtype="int64")),
                pa.array([hashlib.sha256(k).hexdigest() for k, _ in cut], type=pa.string()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    docs = read_table(spark, base, "documents")
    spans = repeated_spans(docs)
    keyed = docs.select("doc_id", text_bytes().alias("content"), *text_key())
    cut = keyed.join(spans, ["text_a", "text_b"], "left").select("doc_id", "content", "spans")
    return cut.mapInArrow(_cut_rows, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def _kept_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
    # A cut inside a character takes the whole character along.
    return pd.Series([kept_parts(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, spans)], dtype=object)


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """The documents, with every repeated passage cut from ``text``; other columns and all rows stay."""
    cut = F.pandas_udf(_kept_text, "string")
    spans = repeated_spans(docs, length)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *text_key())
    joined = keyed.join(spans, ["text_a", "text_b"], "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut(F.coalesce("row.text", F.lit("")), "spans"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
