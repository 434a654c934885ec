"""Saving and loading a factor model as two Parquet tables.

A model directory holds ``member_factors`` (member_id, features) and
``film_factors`` (film_id, features).  A directory written by Spark ML's
``ALSModel.save`` (``userFactors`` / ``itemFactors``) can be loaded as well.

``replace_model`` puts a new model at a path that has one.  The new tables are written to
a folder of their own and a small record that names it comes last, in one file, so readers
get the old model or the new one and never a part of each.  Earlier models stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPLACEMENT = "number bigint, folder string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def save_model(member_factors: DataFrame, film_factors: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write both factor tables under ``path``; an existing path is an error unless ``overwrite``."""
    spark = member_factors.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"model path already exists: {path}")
    if path_exists(spark, f"{path}/replacements"):
        return replace_model(member_factors, film_factors, path)
    mode = "overwrite" if overwrite else "errorifexists"
    member_factors.select(F.col("member_id").cast("bigint"), F.col("features").cast("array<float>")).write.mode(mode).parquet(f"{path}/member_factors")
    film_factors.select(F.col("film_id").cast("bigint"), F.col("features").cast("array<float>")).write.mode(mode).parquet(f"{path}/film_factors")


def _last_replacement(spark: SparkSession, path: str):
    records = f"{path}/replacements"
    return spark.read.schema(REPLACEMENT).json(f"{records}/*").orderBy(F.desc("number")).first() if path_exists(spark, records) else None


def replace_model(member_factors: DataFrame, film_factors: DataFrame, path: str) -> None:
    """Make these factors the model at ``path`` in one step; one writer at a time is assumed."""
    spark, folder = member_factors.sparkSession, uuid.uuid4().hex
    save_model(member_factors, film_factors, f"{path}/models/{folder}")
    last = _last_replacement(spark, path)
    record = spark.createDataFrame([(last.number + 1 if last else 1, folder)], REPLACEMENT)
    record.coalesce(1).write.json(f"{path}/replacements/{folder}")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The (member_factors, film_factors) tables of a saved model."""
    if last := _last_replacement(spark, path):
        path = f"{path}/models/{last.folder}"
    if path_exists(spark, f"{path}/member_factors"):
        return spark.read.parquet(f"{path}/member_factors"), spark.read.parquet(f"{path}/film_factors")
    if path_exists(spark, f"{path}/userFactors"):
        users = spark.read.parquet(f"{path}/userFactors")
        items = spark.read.parquet(f"{path}/itemFactors")
        return (
            users.select(F.col("id").cast("bigint").alias("member_id"), "features"),
            items.select(F.col("id").cast("bigint").alias("film_id"), "features"),
        )
    raise FileNotFoundError(f"no factor model at {path}")
