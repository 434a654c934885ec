"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before left and returns documents with the
same columns; the last returns their ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, pieces, repeats, simhash, toxicity
from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

#: Passages of about fifty words.
REPEAT_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.without_toxic(docs, read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with similar fingerprints stays."""
    return simhash.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Long passages that occur in several places are cut from the texts."""
    cut = repeats.without_repeats(docs, REPEAT_BYTES)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.without_benchmark(docs, read_table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """What is left becomes SentencePiece ids."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, base), name)
    return docs
