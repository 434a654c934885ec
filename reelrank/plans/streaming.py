"""Jobs that run a recorded rating feed through the streaming ingestion.

The feed table records which lines arrived when.  Its rows land again as files, a
stretch of arrival times after the other; after each stretch the stream starts,
processes what is new and stops, so every job also resumes from a checkpoint.  Jobs that
take ``tables`` read the folder that an earlier ``replay_feed`` returned, if given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import history
from reelrank.operators.scoring import daily_error
from reelrank.plans.output import new_output_path
from reelrank.session import checkpoint_dir
from reelrank.sources.ratings_table import RatingsTable
from reelrank.sources.tables import read_table, table_path
from reelrank.streaming import feed


def replay_feed(spark: SparkSession, base: str, path: str | None = None, stretches: int = 6, ratings: RatingsTable | None = None) -> str:
    """Stream the recorded feed into tables under ``path``, in order of arrival; returns their folder.

    A stretch lands in one write and forms one micro-batch.  Lines that arrived
    together stay together.  ``ratings`` is a table to merge every batch into.
    """
    work = path or f"{checkpoint_dir(spark)}/feed-{uuid.uuid4().hex}"
    sink = feed.FeedSink(feed.FeedLayout(f"{work}/tables"), ratings=ratings)
    arrived = F.col("received_at").cast("double")
    rows = read_table(spark, base, "rating_feed")
    cuts = rows.select(arrived.alias("at")).approxQuantile("at", [i / stretches for i in range(1, stretches)], 0.01)
    number = sum((F.coalesce(arrived > cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    for i in range(stretches):
        rows.where(number == i).write.mode("append").parquet(f"{work}/landing")
        feed.run_feed(spark, f"{work}/landing", f"{work}/tables", f"{work}/checkpoint", files_per_trigger=1_000_000, sink=sink)
    return f"{work}/tables"


def stream_rating_feed(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Accepted events, each once."""
    return feed.events(spark, tables or replay_feed(spark, base))


def stream_rating_quarantine(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Rejected lines with their reasons."""
    return feed.quarantine(spark, tables or replay_feed(spark, base))


def stream_upsert_ratings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The ratings table once every batch of the stream has been merged into it; kept under ``path``."""
    table = RatingsTable(spark, path or new_output_path(spark, "streamed-ratings"))
    table.create(table_path(base, "film_ratings"))
    replay_feed(spark, base, ratings=table)
    return table.read()


def streaming_rating_distribution(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Running count of events per rating."""
    return feed.rating_counts(spark, tables or replay_feed(spark, base))


def hourly_feed_counts(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Events per hour of event time, without those that came too late."""
    return feed.hourly_counts(spark, tables or replay_feed(spark, base))


def streaming_top_films(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The films with the most events."""
    return feed.top_films(spark, tables or replay_feed(spark, base))


def late_feed_events(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Events that arrived more than a day after their time."""
    return feed.late_events(spark, tables or replay_feed(spark, base))


def live_model_error(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Per day of arrival, events and the saved model's error on them, to see when it needs retraining."""
    events = feed.events(spark, tables or replay_feed(spark, base))
    return daily_error(events, read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors"))


def rating_sessions(spark: SparkSession, base: str, tables: str | None = None, gap: int = 1800) -> DataFrame:
    """Each member's sittings: how long they last and what was rated, however late the ratings arrived."""
    return history.sessions(feed.events(spark, tables or replay_feed(spark, base)), gap)
