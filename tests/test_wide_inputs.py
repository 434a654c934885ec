"""Numbering, holdouts and lookups on inputs other than a plain table scan."""

import os

import pytest
from pyspark.sql import functions as F
from reelrank.sources.tables import read_table
from reelrank.streaming import feed
from tests.conftest import data_dir


def _ratings(spark):
    return read_table(spark, data_dir("sf0.01"), "film_ratings")


def test_old_files_and_broken_clocks_do_not_stop_the_stream(spark, tmp_path):
    """Invented feed lines: one lands with an old file time, one has microseconds for seconds."""
    landing = str(tmp_path / "landing")

    def land(name, ts, age_days):
        before = set(os.listdir(landing)) if os.path.isdir(landing) else set()
        rows = [(name, 1, f"1\t{len(before) + 1}\t4\t{ts}", None)]
        spark.createDataFrame(rows, feed.FEED_SCHEMA).withColumn("received_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(landing)
        for file in set(os.listdir(landing)) - before:
            stamp = os.stat(f"{landing}/{file}").st_mtime - age_days * 86400
            os.utime(f"{landing}/{file}", (stamp, stamp))

    run = lambda: feed.run_feed(spark, landing, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    land("a", 1700000000, 0)
    run()
    land("b", 1700000100, 10)
    land("c", 1700000000000000, 0)
    run()
    assert {r.ts for r in feed.events(spark, str(tmp_path / "out")).collect()} == {1700000000, 1700000100, 1700000000000000}
    assert sum(r.ratings for r in feed.hourly_counts(spark, str(tmp_path / "out")).collect()) == 2
