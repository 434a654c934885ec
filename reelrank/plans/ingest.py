"""Jobs that ingest raw rating and catalogue files into typed tables.

Each job writes what it produces (typed rows, quarantined lines, merged
tables) under the session's shared output folder and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import history, ingest
from reelrank.plans.output import new_output_path, write_and_read
from reelrank.sources.ratings_table import RatingsTable
from reelrank.sources.tables import read_table, table_path


def ingest_rating_files(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated rating events; rejected lines go to a quarantine table.

    The raw lines are parsed once and kept for the two writes, then released.
    """
    parsed = ingest.parse_rating_lines(read_table(spark, base, "rating_feed")).persist()
    try:
        write_and_read(ingest.rejected_rating_lines(parsed), "rating_quarantine")
        return write_and_read(ingest.rating_events(parsed), "rating_events")
    finally:
        parsed.unpersist()


def rejected_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines that cannot be read as ratings, with the reason; written to quarantine."""
    parsed = ingest.parse_rating_lines(read_table(spark, base, "rating_feed"))
    return write_and_read(ingest.rejected_rating_lines(parsed), "rating_quarantine")


def upsert_ratings_from_feed(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the feed's events into the ratings table, latest rating per pair; written."""
    events = ingest.rating_events(ingest.parse_rating_lines(read_table(spark, base, "rating_feed")))
    merged = ingest.upsert_ratings(read_table(spark, base, "film_ratings"), events)
    return write_and_read(merged, "ratings_merged", path)


def _feed_events(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rating_events(ingest.parse_rating_lines(read_table(spark, base, "rating_feed")))


def compact_ratings_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the feed into the ratings table under ``path`` and fold all changes into a new base.

    A new table starts from ``film_ratings``.  Base and changes are switched in one step, so a
    run that stops midway leaves the merged ratings as they were.
    """
    table = RatingsTable(spark, path or new_output_path(spark, "ratings-table"))
    table.create(table_path(base, "film_ratings"))
    events = _feed_events(spark, base)
    last = events.agg(F.max("received_at").cast("string")).first()[0]
    if last:
        table.merge(last, events)
    table.compact()
    return table.read()


def version_ratings_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Publish a version of the ratings table for each day of arrivals; returns what each version changed.

    The table under ``path`` starts from ``film_ratings``.  Days that it has already are left
    alone, so a later run goes on after them, and ``RatingsTable.read(day)`` gives the
    ratings as of any day.
    """
    table = RatingsTable(spark, path or new_output_path(spark, "ratings-versions"))
    table.create(table_path(base, "film_ratings"))
    arrived = F.to_date("received_at").cast("string")
    events = _feed_events(spark, base).where(arrived > table.latest().label)
    found = table.write_changes(history.daily_changes(table.read(), events).withColumn("arrived", F.col("day")), "arrived")
    every = [r[0] for r in events.select(arrived).distinct().collect()]  # one row per day
    changed = {str(r[0]) for r in spark.read.parquet(found).select("day").distinct().collect()} if every else set()
    table.add({day: f"{found}/arrived={day}" if day in changed else None for day in every})
    changes = "day date, member_id bigint, film_id bigint, change string, rating int, ts bigint, old_rating int, old_ts bigint"
    return spark.read.schema(changes).parquet(*table.latest().changes) if table.latest().changes else spark.createDataFrame([], changes)


def _parsed_drops(spark, base):
    return ingest.parse_catalog_lines(read_table(spark, base, "catalog_drops")).persist()


def ingest_catalog_drops(spark: SparkSession, base: str) -> DataFrame:
    """Typed film records from the catalogue drops; rejected lines go to quarantine."""
    parsed = _parsed_drops(spark, base)
    try:
        write_and_read(ingest.rejected_catalog_lines(parsed), "catalog_quarantine")
        return write_and_read(ingest.catalog_records(parsed), "catalog_records")
    finally:
        parsed.unpersist()


def rejected_catalog_lines(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue lines that cannot be read as film records, with the reason; written to quarantine."""
    parsed = ingest.parse_catalog_lines(read_table(spark, base, "catalog_drops"))
    return write_and_read(ingest.rejected_catalog_lines(parsed), "catalog_quarantine")


def upsert_films_from_catalog(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Apply all catalogue drops to the film table in delivery order; quarantine and write."""
    parsed = _parsed_drops(spark, base)
    try:
        write_and_read(ingest.rejected_catalog_lines(parsed), "catalog_quarantine")
        merged = ingest.upsert_films(read_table(spark, base, "films"), ingest.catalog_records(parsed))
        return write_and_read(merged, "films_merged", path)
    finally:
        parsed.unpersist()


def rating_feed_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: lines, accepted and rejected lines, mean and greatest event delay."""
    return ingest.feed_latency(read_table(spark, base, "rating_feed"))


def ratings_with_film_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every rating with the catalogue entry in force when it was made; the history is written to ``path``."""
    parsed = _parsed_drops(spark, base)
    try:
        write_and_read(ingest.rejected_catalog_lines(parsed), "catalog_quarantine")
        entries = write_and_read(history.film_history(read_table(spark, base, "films"), ingest.catalog_records(parsed)), "film_history", path)
    finally:
        parsed.unpersist()
    return history.with_film_history(read_table(spark, base, "film_ratings"), entries)
