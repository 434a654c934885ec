"""Moving data between installations as plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.output import new_output_path
from reelrank.sources import delimited
from reelrank.sources.tables import read_table

FIELDS = {
    "dataset": "string", "member_id": "bigint", "film_id": "bigint", "rating": "int", "ts": "bigint", "age": "int", "gender": "string", "occupation": "string",
    "zip_code": "string", "title": "string", "release_date": "string", "video_release_date": "string", "url": "string", "genre_flags": "array<int>",
}


def export_text_files(spark: SparkSession, base: str, path: str) -> None:
    """Write ratings, members and films under ``path`` as text; rows that the layout can't hold go to ``path/set_aside``."""
    for name, table, sep in (("ratings", "film_ratings", "\t"), ("members", "members", "|"), ("films", "films", "|")):
        rows = read_table(spark, base, table)
        fits = delimited.fits_layout(rows)
        delimited.write_delimited(rows.where(fits), f"{path}/{name}", sep)
        rows.where(~fits).write.parquet(f"{path}/set_aside/{name}")


def import_text_files(spark: SparkSession, path: str) -> DataFrame:
    """All three data sets from text files under ``path``, one row a line; columns that a data set lacks are null."""
    readers = {"ratings": delimited.read_ratings_text, "members": delimited.read_members_text, "films": delimited.read_films_text}
    out = None
    for name, read in readers.items():
        rows = read(spark, f"{path}/{name}").withColumn("dataset", F.lit(name))
        rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in FIELDS.items()])
        out = rows if out is None else out.unionByName(rows)
    return out


def exchange_text_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the data set as text files and load it back with fixed types."""
    target = path or new_output_path(spark, "exchange")
    export_text_files(spark, base, target)
    return import_text_files(spark, target)
