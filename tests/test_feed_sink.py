"""The streaming sink is exactly once: a replayed micro-batch changes nothing."""

from pyspark.sql import functions as F

from reelrank.operators import ingest
from reelrank.sources.tables import read_table
from reelrank.streaming import feed
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batch_is_idempotent(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "rating_feed")
    arrivals = sorted(r[0] for r in rows.select("received_at").distinct().collect())
    cut = arrivals[len(arrivals) // 2]
    first, second = rows.where(F.col("received_at") <= cut), rows.where(F.col("received_at") > cut)
    sink = feed.FeedSink(feed.FeedLayout(str(tmp_path / "out")))
    sink(first, 0)
    sink(second, 1)
    root = str(tmp_path / "out")
    once = (_rows(feed.events(spark, root)), _rows(feed.rating_counts(spark, root)), _rows(feed.hourly_counts(spark, root)))
    sink(second, 1)  # the same batch again, as after a failure before its commit
    twice = (_rows(feed.events(spark, root)), _rows(feed.rating_counts(spark, root)), _rows(feed.hourly_counts(spark, root)))
    assert once == twice
    batch = ingest.rating_events(ingest.parse_rating_lines(rows))
    assert once[0] == _rows(batch.select("member_id", "film_id", "rating", "ts", "received_at"))


class _PartitionSizes:
    """Stands in for the ratings table and notes how many events each task gets."""

    def merge(self, label, events):
        self.sizes = [r[0] for r in events.groupBy(F.spark_partition_id()).count().select("count").collect()]


def test_stray_event_times_do_not_put_a_batch_into_one_task(spark, tmp_path):
    # Made-up lines: most events fall into one period, some clocks are off by years.
    day = F.when(F.col("id") % 50 == 0, F.col("id") * 10).otherwise(F.lit(20000))
    line = F.concat_ws("\t", F.col("id"), F.lit(1), F.lit(3), day * 86400 + 1)
    rows = spark.range(3000).select(F.lit("made-up.tsv").alias("source_file"), F.col("id").alias("line_no"), line.alias("line"), F.timestamp_seconds(F.lit(1.8e9)).alias("received_at"))
    ratings = _PartitionSizes()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        feed.FeedSink(feed.FeedLayout(str(tmp_path / "out")), ratings=ratings)(rows, 0)
    finally:
        spark.conf.unset(setting)
    assert sum(ratings.sizes) == 3000 and max(ratings.sizes) < 1000


def test_a_batch_is_stored_once_and_the_newest_time_carries_over(spark, tmp_path):
    # Made-up lines: the second batch has only a broken clock, the third nothing to accept.
    times = [[5_000_000, 9_000_000], [9223372036854775807], []]
    sink = feed.FeedSink(feed.FeedLayout(str(tmp_path / "out")))
    for i, batch in enumerate(times):
        lines = [("made-up.tsv", n, f"1\t{n}\t3\t{ts}") for n, ts in enumerate(batch)] + [("made-up.tsv", 99, "")]
        rows = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
        sink(rows.withColumn("received_at", F.timestamp_seconds(F.lit(10_000_000 + i))), i)
        assert spark.read.parquet(f"{tmp_path}/out/marks/batch_id={i}").first().mark == 9_000_000
    assert feed.events(spark, str(tmp_path / "out")).count() == 3
    stored = [d.name for d in (tmp_path / "out").iterdir() if "received_at" in spark.read.parquet(str(d)).columns]
    assert sorted(stored) == ["events", "late", "quarantine"]
