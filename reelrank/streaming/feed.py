"""Continuous ingestion of rating files with Structured Streaming.

Rating files land whole in a folder, oldest first.  One streaming query reads
them with the file source (``maxFilesPerTrigger`` files per micro-batch) and
hands every micro-batch to ``FeedSink``, which writes, under one root folder:

``events/``      accepted events, each ``(member, film, rating, ts)`` once, with
                 its earliest arrival; partitioned by 30-day period, then ``batch_id``
``quarantine/``  rejected lines with the reason
``late/``        events that arrived more than ``late_after`` seconds after ts
``ratings/``     running count per rating value (one small snapshot per batch)
``films/``       running count and rating sum per film (one snapshot per batch)
``hourly/``      per-batch partial counts of one-hour event-time windows
``marks/``       the greatest event time seen so far (one number per batch)

Exactly once: the streaming checkpoint records which files form each batch;
every output of batch ``N`` is written to its own ``batch_id=N`` folders in
overwrite mode (dynamic partition overwrite for the event store), and
de-duplication only looks at batches before ``N``.  A batch that is
re-run after a failure therefore replaces its own output and nothing else.

De-duplication against earlier batches lists and reads only the folders of the
event periods present in the batch, so its cost follows the batch's periods,
not the whole table.
Hourly windows drop events that are too late: an event counts when its ts is
at least ``M - lateness_limit``, with ``M`` the greatest ts of all files that
arrived before the event's file.  The only state carried between batches for
this is ``M`` itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelrank.operators.ingest import parse_rating_lines, rating_events, rejected_rating_lines
from reelrank.sources.model_store import path_exists
from reelrank.sources.ratings_table import RatingsTable

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EVENT_KEY = ["member_id", "film_id", "rating", "ts"]
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("month", T.LongType()),
    ]
)
STORED_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
DAY_SECONDS = 86400
# Event times in the years 1 to 9999; broken clocks send others, which stay in the event store.
TIMESTAMP_RANGE = (-62135596800, 253402300799)
# Events are stored by 30-day period of their time, so a batch reads few folders.
PERIOD_SECONDS = 30 * DAY_SECONDS


@dataclass(frozen=True)
class FeedLayout:
    """Folders of the streaming outputs under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """The landed rating files as a stream, oldest files first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")  # by default, files a week older than the newest are skipped
        .parquet(landing)
    )


def _period() -> Column:
    """The 30-day period of ``ts``; times that no date can hold count to the first or last one."""
    return F.floor(F.greatest(F.lit(TIMESTAMP_RANGE[0]), F.least(F.lit(TIMESTAMP_RANGE[1]), F.col("ts"))) / PERIOD_SECONDS).cast("bigint")


def _previous(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The snapshot written by the previous batch (batch ids are consecutive); reading fails if it is gone."""
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{path}/batch_id={batch_id - 1}")


def _write(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


class FeedSink:
    """``foreachBatch`` handler that turns raw feed lines into the outputs above."""

    def __init__(self, layout: FeedLayout, late_after: int = DAY_SECONDS, lateness_limit: int = 36 * 3600, ratings: RatingsTable | None = None):
        self.layout = layout
        self.ratings = ratings  # a table that every batch is merged into
        self.late_after = late_after
        self.lateness_limit = lateness_limit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lay = self.layout
        # Lets Spark pack the new events into as few tasks, and so files, as their size needs.
        spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        parsed = parse_rating_lines(batch).persist()
        try:
            _write(rejected_rating_lines(parsed), lay.path("quarantine"), batch_id)
            newest = self._newest_by_period(parsed)
            new = self._new_events(spark, parsed, sorted(newest), batch_id).persist()
            try:
                if self.ratings:
                    self.ratings.merge(f"batch {batch_id:012d}", new)
                self._late(new, batch_id)
                self._running_counts(spark, new, batch_id)
                self._hourly(spark, parsed, new, max((ts for ts in newest.values() if ts is not None), default=None), batch_id)
                # Last, since Spark drops kept rows that were read from a folder once it is written to.
                self._store(new, batch_id)
            finally:
                new.unpersist()
        finally:
            parsed.unpersist()

    def _newest_by_period(self, parsed: DataFrame) -> dict[int, int | None]:
        """The greatest event time in each period of the batch, or None if all clocks were broken."""
        ts = F.when(F.col("ts").between(*TIMESTAMP_RANGE), F.col("ts"))
        return dict(parsed.where(F.col("reason").isNull()).groupBy(_period().alias("month")).agg(F.max(ts)).collect())

    def _new_events(self, spark: SparkSession, parsed: DataFrame, periods: list[int], batch_id: int) -> DataFrame:
        events = rating_events(parsed).withColumn("month", _period())
        root = self.layout.path("events")
        # Only the folders of the periods this batch touches are listed and read.
        seen_paths = [f"{root}/month={m}" for m in periods if path_exists(spark, f"{root}/month={m}")]
        if seen_paths:
            seen = (
                spark.read.schema(STORED_EVENT_SCHEMA)
                .option("basePath", root)
                .parquet(*seen_paths)
                .where(F.col("batch_id") < batch_id)
                .select(*EVENT_KEY)
            )
            events = events.join(seen, EVENT_KEY, "left_anti")
        return events.select(*EVENT_SCHEMA.fieldNames())

    def _store(self, new: DataFrame, batch_id: int) -> None:
        (
            new.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(self.layout.path("events"))
        )

    def _late(self, new: DataFrame, batch_id: int) -> None:
        delay = F.col("received_at").cast("long") - F.col("ts")
        late = new.where(delay > self.late_after).select(*EVENT_KEY, "received_at", delay.alias("delay_seconds"))
        _write(late, self.layout.path("late"), batch_id)

    def _running_counts(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        lay = self.layout
        by_rating = new.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
        prev = _previous(spark, lay.path("ratings"), batch_id)
        if prev is not None:
            by_rating = prev.unionByName(by_rating).groupBy("rating").agg(F.sum("n").alias("n"))
        _write(by_rating, lay.path("ratings"), batch_id)

        by_film = new.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
        prev = _previous(spark, lay.path("films"), batch_id)
        if prev is not None:
            by_film = prev.unionByName(by_film).groupBy("film_id").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
        _write(by_film, lay.path("films"), batch_id)

    def _hourly(self, spark: SparkSession, parsed: DataFrame, new: DataFrame, newest: int | None, batch_id: int) -> None:
        lay = self.layout
        prev = _previous(spark, lay.path("marks"), batch_id)
        prev_mark = prev.first()["mark"] if prev is not None else None
        # Greatest event time per file of this batch; a file's mark is the
        # greatest of all files that arrived before it (one row per file).
        per_file = parsed.where(F.col("reason").isNull() & F.col("ts").between(*TIMESTAMP_RANGE)).groupBy("received_at").agg(F.max("ts").alias("_m"))
        earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        start = F.lit(prev_mark).cast("bigint")
        marks = per_file.select(
            "received_at",
            F.greatest(start, F.max("_m").over(earlier)).alias("_mark"),
        )
        counted = new.join(F.broadcast(marks), "received_at", "left").where(
            F.col("_mark").isNull() | (F.col("ts") >= F.col("_mark") - self.lateness_limit)
        )
        partial = counted.groupBy(F.floor(F.col("ts") / 3600).alias("hour")).agg(
            F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")
        )
        _write(partial, lay.path("hourly"), batch_id)
        mark = max((ts for ts in (prev_mark, newest) if ts is not None), default=None)
        spark.createDataFrame([(mark,)], "mark bigint").write.mode("overwrite").parquet(f"{lay.path('marks')}/batch_id={batch_id}")


def run_feed(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_trigger: int = 8,
    sink: FeedSink | None = None,
) -> None:
    """Process every file landed so far, then stop; a later call resumes after them."""
    handler = sink or FeedSink(FeedLayout(root))
    query = (
        feed_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ----------------------------------------------------------------------------
# Readers of the streaming outputs
# ----------------------------------------------------------------------------


def events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, de-duplicated events written so far."""
    return spark.read.parquet(FeedLayout(root).path("events")).select(*EVENT_KEY, "received_at")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed lines written so far."""
    return spark.read.parquet(FeedLayout(root).path("quarantine")).drop("batch_id")


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose first arrival came more than a day after their time."""
    return spark.read.parquet(FeedLayout(root).path("late")).drop("batch_id")


def _latest(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == last).drop("batch_id")


def rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of events per rating value."""
    return _latest(spark, FeedLayout(root).path("ratings")).select(F.col("rating").cast("int"), F.col("n").cast("bigint"))


def top_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k films with the most events so far (ties by film id), with their mean rating."""
    counts = _latest(spark, FeedLayout(root).path("films"))
    top = counts.orderBy(F.col("n").desc(), F.col("film_id").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("film_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "film_id",
        F.col("n").cast("bigint").alias("ratings"),
        (F.col("rating_sum") / F.col("n")).alias("mean_rating"),
    )


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per one-hour window of event time, without too-late events and hours that no timestamp can hold."""
    partial = spark.read.parquet(FeedLayout(root).path("hourly")).where((F.col("hour") * 3600).between(*TIMESTAMP_RANGE))
    return (
        partial.groupBy(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"))
        .agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"))
        .select("window_start", F.col("ratings").cast("bigint"), (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))
    )
