"""Audit and repair of conversations.

Turns get one fault at most: blank, a repeat of an earlier turn, or cut off before the end
of a sentence.  The cheapest edits then turn each conversation into an optional system
turn and pairs of user and assistant turns (see ``edits``).

The turns of all conversations are put in order over all tasks, so a long conversation is
cut into pieces.  Each piece gives the cheapest edits between any two points of a dialogue,
and these join up to the whole conversation's.  Texts take no part in that; they only
stream once through the task that hashes a conversation, which holds no more than a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm import edits as E
from reelrank.plans.output import write_and_read

SPACES = " \t\n\x0b\f\r"
#: Different turns of a piece.
PIECE_TURNS = 20_000
PROPER = {"su", "ua", "au"}
COUNTS = ["blank", "duplicate", "truncated", "illegal"]
WAY = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
PIECE = pa.schema(
    [("conv_id", pa.int64()), ("piece", pa.int32())]
    + [(c, pa.int64()) for c in ("least", "greatest", "turns", *COUNTS)]
    + [("opening", pa.string()), ("closing", pa.string()), ("ways", pa.list_(WAY))]
)
AUDIT = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", *COUNTS, "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def turn_order() -> list[Column]:
    """Turns by number, those without one first; equal numbers by role and then by text hash."""
    return [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text_a", "text_b")]


def keyed_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, text_a, text_b)``; the hashes stand for role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(role, text).alias("text_a"),
        F.xxhash64(F.lit(1), role, text).alias("text_b"),
    )


def judged_turns(keyed: DataFrame) -> DataFrame:
    """One row for equal turns of one number, with their ``copies`` and whether an earlier turn says the same."""
    seen = F.rtrim(F.col("text"), F.lit(SPACES))
    facts = keyed.select("conv_id", "turn", "role", "text_a", "text_b", (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    # Copies are counted before the shuffle, so a turn that is repeated all over costs little.
    different = write_and_read(facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies")), "turns")
    # As parts of one struct, null conversations equal each other.
    said = different.withColumn("said", F.struct("conv_id", "text_a", "text_b")).withColumn("place", F.struct(F.col("turn").isNotNull(), "turn"))
    first = said.groupBy("said").agg(F.min("place").alias("first"))
    return said.join(first, "said").select(*different.columns, (F.col("place") == F.col("first")).alias("new"))


def audit_piece(conversation: int | None, piece: int, rows: Iterable[tuple], from_start: bool) -> dict:
    """Counts and cheapest edits of turns that follow one another."""
    lanes = {p: E.with_inserts({p: (0, E.Edits())}) for p in ([E.START] if from_start else range(4))}
    out = dict.fromkeys(COUNTS, 0) | {"conv_id": conversation, "piece": piece, "turns": 0, "least": None, "greatest": None, "opening": None}
    before = None
    for turn, role, blank, cut_off, copies, new in rows:
        if turn is not None and turn != out["greatest"]:
            out["turns"] += 1
            out["least"], out["greatest"] = turn if out["least"] is None else out["least"], turn
        speaker = role[:1]
        out["opening"] = speaker if out["opening"] is None else out["opening"]
        for copy in range(copies):
            repeat = not blank and (copy > 0 or not new)
            out["blank"] += blank
            out["duplicate"] += repeat
            truncated = cut_off and not blank and not repeat
            out["truncated"] += truncated
            out["illegal"] += before is not None and before + speaker not in PROPER
            before = speaker
            lanes = {p: E.after_turn(lane, speaker, blank or repeat, truncated) for p, lane in lanes.items()}
    out["closing"] = before
    out["ways"] = [{"start": p, "stop": q, "cost": cost, "edits": found.parts()} for p, lane in lanes.items() for q, (cost, found) in lane.items()]
    return out


def _audit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []
    # Only the first conversation of a task can have begun in another one.
    for number, ((conversation, piece), some) in enumerate(groupby(rows, key=lambda r: r[:2])):
        found.append(audit_piece(conversation, piece, (r[2:] for r in some), number > 0))
        if len(found) == 1000:
            yield pa.RecordBatch.from_pylist(found, schema=PIECE)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema=PIECE)


def joined(pieces: list[dict]) -> dict:
    """The audit of a whole conversation from its pieces in order."""
    out = {c: sum(p[c] for p in pieces) for c in COUNTS}
    out["illegal"] += sum(a["closing"] + b["opening"] not in PROPER for a, b in zip(pieces, pieces[1:]))
    numbered = [p for p in pieces if p["turns"]]
    turns = sum(p["turns"] for p in numbered) - sum(a["greatest"] == b["least"] for a, b in zip(numbered, numbered[1:]))
    out["gaps"] = numbered[-1]["greatest"] - numbered[0]["least"] + 1 - turns if numbered else 0
    out["cost"], out["audit"] = E.join_pieces(p["ways"] for p in pieces)
    return out


def _repair_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's pieces come first and then its turns, which are hashed as they pass."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []
    for conversation, some in groupby(rows, key=lambda r: r[0]):
        pieces, turns = [], iter(())
        for _, piece, role, text in some:
            if piece is None:
                turns = ((r[2], r[3]) for r in some)
                break
            pieces.append(piece)
        audit = joined(pieces) | {"conv_id": conversation}
        digest, separator = hashlib.sha256(), ""
        for role, text in E.apply_edits(_chained((role, text), turns), audit["audit"]):
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        found.append(audit | {"repaired_sha256": digest.hexdigest()})
        if len(found) == 1000:
            yield pa.RecordBatch.from_pylist(found, schema=AUDIT)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema=AUDIT)


def _chained(first: tuple[str, str], others: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    yield first
    yield from others


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults, the cheapest edits, the repaired hash.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours that don't alternate.
    ``audit`` has one letter per edit: Keep, Rerole, Delete or Insert.  Blank and repeated
    turns are always deleted.  Null roles and texts count as empty, a null ``conv_id`` is a
    conversation of its own, and turns without a number come first.  Turns with equal
    numbers are put in order of role and text hash, so the order of rows doesn't matter.
    """
    spark = turns.sparkSession
    keyed = keyed_turns(turns)
    judged = write_and_read(judged_turns(keyed), "judged-turns")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-judged.count() // PIECE_TURNS))
    ordered = judged.repartitionByRange(tasks, *turn_order()).sortWithinPartitions(*turn_order())
    pieces = ordered.select("conv_id", F.spark_partition_id(), "turn", "role", "blank", "cut_off", "copies", "new").mapInArrow(_audit_rows, from_arrow_schema(PIECE))
    audits = pieces.select("conv_id", F.struct(*PIECE.names[1:]).alias("piece"), *[F.lit(None).cast(t).alias(c) for c, t in keyed.dtypes[1:]])
    texts = keyed.select("conv_id", F.lit(None).cast(audits.schema["piece"].dataType).alias("piece"), *keyed.columns[1:])
    together = audits.unionByName(texts).repartition("conv_id")
    by_conversation = together.sortWithinPartitions(F.asc("conv_id"), F.asc_nulls_last("piece.piece"), *turn_order()[1:])
    return by_conversation.select("conv_id", "piece", "role", "text").mapInArrow(_repair_rows, from_arrow_schema(AUDIT))
