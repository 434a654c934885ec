"""The streaming jobs end with the same results as the batch jobs over the whole feed."""

import math

import pytest
from pyspark.sql import functions as F

from reelrank.operators import ingest as ops
from reelrank.plans import ingest
from reelrank.plans import streaming as S
from reelrank.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    """The recorded feed, streamed once for all tests that read its outputs."""
    return S.replay_feed(spark, sf001)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_ingest(spark, sf001, tables):
    streamed = S.stream_rating_feed(spark, sf001, tables)
    batch = ingest.ingest_rating_files(spark, sf001).select(*streamed.columns)
    assert _rows(streamed) == _rows(batch)


def test_stream_quarantine_equals_batch(spark, sf001, tables):
    streamed = S.stream_rating_quarantine(spark, sf001, tables)
    batch = ingest.rejected_rating_lines(spark, sf001)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_running_distribution(spark, sf001, tables):
    events = ingest.ingest_rating_files(spark, sf001)
    expected = events.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    assert _rows(S.streaming_rating_distribution(spark, sf001, tables)) == _rows(expected)


def test_top_films(spark, sf001, tables):
    events = ingest.ingest_rating_files(spark, sf001)
    expected = (
        events.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
        .orderBy(F.col("n").desc(), "film_id").limit(10).collect()
    )
    got = S.streaming_top_films(spark, sf001, tables).orderBy("rank").collect()
    assert [(r.film_id, r.ratings) for r in got] == [(r.film_id, r.n) for r in expected]
    assert all(abs(a.mean_rating - b.m) < 1e-9 for a, b in zip(got, expected))


def test_late_events(spark, sf001, tables):
    events = ingest.ingest_rating_files(spark, sf001)
    delay = F.col("received_at").cast("long") - F.col("ts")
    expected = events.where(delay > 86400).select("member_id", "film_id", "rating", "ts", "received_at", delay.alias("delay_seconds"))
    assert _rows(S.late_feed_events(spark, sf001, tables)) == _rows(expected)


def test_upsert_equals_batch(spark, sf001):
    assert _rows(S.stream_upsert_ratings(spark, sf001)) == _rows(ingest.upsert_ratings_from_feed(spark, sf001))


def test_hourly_counts_within_lateness_bounds(spark, sf001, tables):
    """Each window's count lies between its on-time count and on-time plus in-between count."""
    feed = read_table(spark, sf001, "rating_feed")
    parsed = ops.parse_rating_lines(feed)
    events = ops.rating_events(parsed)
    per_file = parsed.where("reason IS NULL").groupBy("received_at").agg(F.max("ts").alias("m")).collect()
    per_file.sort(key=lambda r: r.received_at)
    marks, best = {}, None
    for r in per_file:
        marks[r.received_at] = best
        best = r.m if best is None else max(best, r.m)
    ev = events.collect()
    lo, hi = {}, {}
    for e in ev:
        m = marks[e.received_at]
        w = e.ts - e.ts % 3600
        if m is None or e.ts >= m - 24 * 3600:
            lo[w] = lo.get(w, 0) + 1
            hi[w] = hi.get(w, 0) + 1
        elif e.ts >= m - 48 * 3600:
            hi[w] = hi.get(w, 0) + 1
    got = {int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()): r.ratings
           for r in S.hourly_feed_counts(spark, sf001, tables).collect()}
    for w, n in got.items():
        assert lo.get(w, 0) <= n <= hi.get(w, 0), (w, n)
    for w, n in lo.items():
        assert w in got


def test_folder_named_by_a_uri(spark, tmp_path):
    base = data_dir("sf0.001")
    streamed = S.stream_rating_feed(spark, base, S.replay_feed(spark, base, f"file://{tmp_path}/feed"))
    assert _rows(streamed) == _rows(ingest.ingest_rating_files(spark, base).select(*streamed.columns))


def test_live_error_equals_batch(spark, sf001, tables):
    events = {}
    mf = {r.member_id: r.features for r in read_table(spark, sf001, "member_factors").collect()}
    ff = {r.film_id: r.features for r in read_table(spark, sf001, "film_factors").collect()}
    for e in ingest.ingest_rating_files(spark, sf001).select("*", F.to_date("received_at").alias("day")).collect():
        known = e.member_id in mf and e.film_id in ff
        events.setdefault(e.day, []).append(sum(a * b for a, b in zip(mf[e.member_id], ff[e.film_id])) - e.rating if known else None)
    got = {r.day: r for r in S.live_model_error(spark, sf001, tables).collect()}
    assert set(got) == set(events)
    for day, errors in events.items():
        scored = [x for x in errors if x is not None]
        assert (got[day].events, got[day].scored_events) == (len(errors), len(scored))
        assert got[day].rmse == pytest.approx(math.sqrt(sum(x * x for x in scored) / len(scored)))
        assert got[day].bias == pytest.approx(sum(scored) / len(scored))
