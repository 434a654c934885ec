"""Versions of the ratings table: whole or absent, readable for good, and the same wherever a run stops."""

import random
import re

import pytest
from pyspark.sql import functions as F

from reelrank.operators import history
from reelrank.plans import ingest
from reelrank.sources import ratings_table
from reelrank.sources.ratings_table import RatingsTable
from reelrank.sources.tables import read_table, table_path
from tests.conftest import data_dir

COLUMNS = "member_id bigint, film_id bigint, rating int, ts bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.select("member_id", "film_id", "rating", "ts", "source").collect())


def _table(spark, tmp_path, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "base"))
    table = RatingsTable(spark, str(tmp_path / "table"))
    table.create(str(tmp_path / "base"))
    return table


def test_batches_merge_once_and_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings_table, "MOST_CHANGES", 3)
    table = _table(spark, tmp_path, [(1, 1, 5, 10), (1, 2, 3, 7), (1, 2, 9, 99)])
    batches = [[(1, 1, 2, 10)], [(1, 2, 4, 6), (2, 1, 1, 1)], [(1, 1, 1, 10)], [(2, 1, 5, 2)]]
    for i, batch in enumerate(batches):
        events = spark.createDataFrame(batch, COLUMNS)
        table.merge(f"{i}", events)
        table.merge(f"{i}", events)  # again, as after a failure
    assert _rows(table.read()) == [(1, 1, 2, 10, "feed"), (1, 2, 3, 7, "table"), (2, 1, 5, 2, "feed")]
    assert len(table.latest().changes) < 3
    before = table.latest().number
    table.compact()
    once = _rows(table.read())
    table.compact()
    assert _rows(table.read()) == once and table.latest().number == before + 1 and not table.latest().changes
    assert _rows(table.read("0")) == [(1, 1, 2, 10, "feed"), (1, 2, 3, 7, "table")]  # an earlier version


def test_unpublished_data_is_invisible(spark, tmp_path):
    table = _table(spark, tmp_path, [(1, 1, 5, 10)])
    before = _rows(table.read())
    table.write_changes(spark.createDataFrame([(1, 1, 1, 20)], COLUMNS))  # the run stops before it publishes
    assert _rows(table.read()) == before
    with pytest.raises(FileNotFoundError):
        RatingsTable(spark, str(tmp_path / "none")).read()


def test_versions_of_days_add_up_and_go_on_after_a_stop(spark, tmp_path):
    base = data_dir("sf0.001")
    feed = read_table(spark, base, "rating_feed")
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    (tmp_path / "first").mkdir()
    read_table(spark, base, "film_ratings").write.parquet(table_path(str(tmp_path / "first"), "film_ratings"))
    feed.where(F.to_date("received_at") < days[len(days) // 2]).write.parquet(table_path(str(tmp_path / "first"), "rating_feed"))
    path = str(tmp_path / "versions")
    ingest.version_ratings_table(spark, str(tmp_path / "first"), path)
    in_two_runs = sorted(map(tuple, ingest.version_ratings_table(spark, base, path).collect()), key=repr)
    assert in_two_runs == sorted(map(tuple, ingest.version_ratings_table(spark, base).collect()), key=repr)
    table = RatingsTable(spark, path)
    assert _rows(table.read()) and [r[:4] for r in _rows(table.read())] == [r[:4] for r in _rows(ingest.upsert_ratings_from_feed(spark, base))]
    middle = feed.where(F.to_date("received_at") <= days[3])
    expected = ingest.ingest.upsert_ratings(read_table(spark, base, "film_ratings"), ingest.ingest.rating_events(ingest.ingest.parse_rating_lines(middle)))
    assert [r[:4] for r in _rows(table.read(str(days[3])))] == [r[:4] for r in _rows(expected)]


def test_sittings_across_hours_and_members(spark):
    events = [(0, f, 3, 1000 * f) for f in range(50)] + [(1, 1, 5, 0), (1, 1, 4, 1800), (1, 2, 3, 3601), (2, 1, 1, 9223372036854775807), (2, 1, 2, 5)]
    got = sorted(map(tuple, history.sessions(spark.createDataFrame(events, COLUMNS)).collect()))
    assert got == [
        (0, 0, 49000, 50, 50, 3.0), (1, 0, 1800, 2, 1, 4.5), (1, 3601, 3601, 1, 1, 3.0),
        (2, 5, 5, 1, 1, 2.0), (2, 9223372036854775807, 9223372036854775807, 1, 1, 1.0),
    ]


@pytest.mark.parametrize("gap", [0, 7, 1800])
def test_sittings_equal_a_walk_through_the_events(spark, gap):
    pick = random.Random(gap)
    events = [(pick.randrange(4), pick.randrange(5), pick.randint(1, 5), pick.randrange(-50, 50) * max(gap, 1) // 3) for _ in range(150)]
    sittings = []
    for member, film, rating, ts in sorted(events, key=lambda e: (e[0], e[3])):
        if not sittings or sittings[-1][0] != member or ts - sittings[-1][1][-1][2] > gap:
            sittings.append((member, []))
        sittings[-1][1].append((film, rating, ts))
    rows = [(m, s[0][2], s[-1][2], len(s), len({e[0] for e in s}), sum(e[1] for e in s) / len(s)) for m, s in sittings]
    odd = [(None, 1, 5, 10), (1, 1, 5, None), (9, None, 4, 10), (9, None, None, 10), (9, 1, None, 10)]
    got = history.sessions(spark.createDataFrame(events + odd, COLUMNS), gap).collect()
    assert sorted(map(tuple, got)) == sorted([*rows, (9, 10, 10, 3, 2, 4 / 3)])


def test_single_events_are_not_put_in_order_for_sittings(spark):
    plan = history.sessions(spark.range(9).selectExpr("id member_id", "id film_id", "3 rating", "id ts"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all(re.search(r"\], \[member_id#\d+L\], \[slot#\d+L ASC", line) for line in windows)


def test_film_entries_take_effect_on_their_date(spark):
    films = spark.createDataFrame([(1, "Old", [0])], "film_id bigint, title string, genre_flags array<int>")
    records = [("a/2024-13-01/2024-02-01.txt", 1, 1, "Second"), ("a/2024-13-01/2024-02-01.txt", 2, 1, "Third"), ("b/2024-01-01.txt", 1, 1, "Late delivery, early date"), ("c/none.txt", 1, 1, "No date"), ("d/2024-03-01", 1, 2, "New film")]
    records = spark.createDataFrame([(*r, [1]) for r in records], "file string, line_no bigint, film_id bigint, title string, genre_flags array<int>")
    day = lambda month: 1704067200 + 86400 * (0, 31, 60)[month - 1]
    ratings = [(1, 1, 5, day(1) - 1), (1, 1, 5, day(1)), (1, 1, 5, day(2)), (1, 1, None, None), (1, 2, 1, day(3) - 1), (1, 2, 1, day(3)), (1, 3, 1, 5)]
    got = history.with_film_history(spark.createDataFrame(ratings, COLUMNS), history.film_history(films, records)).collect()
    titles = sorted(((r.film_id, r.ts or 0), r.title) for r in got)
    assert [t for _, t in titles] == [None, "Old", "Late delivery, early date", "Late delivery, early date", None, "New film", None]
