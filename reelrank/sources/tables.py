"""The Parquet tables of a data set, read by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "film_ratings",
    "members",
    "films",
    "genres",
    "occupations",
    "catalog_drops",
    "rating_feed",
    "member_factors",
    "film_factors",
)


def table_path(base: str, name: str) -> str:
    """Where table ``name`` of the data set in folder ``base`` is stored."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names=TABLE_NAMES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
