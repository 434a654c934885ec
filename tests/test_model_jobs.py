"""Jobs on small data sets: fitting new members, tuning, cross-validation, training, previews and reports."""

import math

import numpy as np
import pytest

from reelrank.operators import ingest
from reelrank.plans import model, report
from reelrank.plans import training as jobs
from reelrank.sources.model_store import load_model
from reelrank.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_onboarding_saves_old_and_new_members(spark, base, tmp_path):
    recs = jobs.onboard_new_members(spark, base, path=str(tmp_path / "m"))
    new = {r.member_id for r in recs.select("member_id").distinct().collect()}
    old = {r.member_id for r in read_table(spark, base, "member_factors").collect()}
    saved = [r.member_id for r in load_model(spark, str(tmp_path / "m"))[0].collect()]
    assert new and not new & old and set(saved) == new | old and len(saved) == len(new) + len(old)


def test_tuning_marks_and_saves_one_best(spark, base, tmp_path):
    rows = jobs.tune_model(spark, base, ranks=(2, 3), regularisations=(0.1,), path=str(tmp_path / "m")).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 2 and len(best) == 1 and best[0].map_at_k == max(r.map_at_k for r in rows)
    assert all(math.isfinite(r.rmse) and 0 <= r.map_at_k <= 1 for r in rows)
    assert len(load_model(spark, str(tmp_path / "m"))[0].first().features) == best[0].rank


def test_training_job_saves_a_model_that_jobs_can_use(spark, base, tmp_path):
    path = str(tmp_path / "m")
    row = jobs.training_job(spark, base, path=path).first()
    mf, ff = load_model(spark, path)
    assert (row.saved_members, row.saved_films) == (mf.count(), ff.count())
    assert row.train_rows + row.test_rows == read_table(spark, base, "film_ratings").where("rating IS NOT NULL").count()
    recs = model.recommend_top_k(spark, base, k=3, model_path=path)
    assert recs.count() == 3 * mf.count()
    member = mf.agg({"member_id": "min"}).first()[0]
    one = model.recommend_for_member(spark, base, member, k=3, model_path=path).collect()
    assert [r.film_id for r in sorted(one)] == [r.film_id for r in recs.where(f"member_id = {member}").orderBy("rank").collect()]


def test_recommendations_after_training_are_ranked(spark, base):
    recs = jobs.recommend_from_trained_model(spark, base, k=4).orderBy("member_id", "rank").collect()
    for a, b in zip(recs, recs[1:]):
        assert (b.rank == a.rank + 1 and b.score <= a.score) if a.member_id == b.member_id else (a.rank, b.rank) == (4, 1)


def test_every_rating_is_tested_in_one_fold(spark, base):
    rows = jobs.cross_validate_folds(spark, base, k=3).orderBy("fold").collect()
    n = read_table(spark, base, "film_ratings").where("rating IS NOT NULL").count()
    assert [r.fold for r in rows] == [1, 2, 3] and sum(r.test_rows for r in rows) == n
    assert all(r.train_rows + r.test_rows == n and r.test_rows - n // 3 in (0, 1) for r in rows)


def test_preview_and_report_sections(spark, base):
    preview = {r.table: r.row_no for r in report.preview_tables(spark, base, n_tokens=2).orderBy("row_no").collect()}
    assert preview == {"film_ratings": 1, "members": 1, "films": 1, "title_tokens": 2}
    rows = report.recommendation_report(spark, base, k=3).collect()
    sections = {r.section: sum(x.section == r.section for x in rows) for r in rows}
    assert sections == {"recommendations": 3, "similar_films": 3, "similar_members": 3, "cosine_checks": 2, "regression": 5, "ranking": 5}
    metrics = {r.item: r.value for r in rows if r.section == "ranking"}
    assert metrics["map_at_k"] == pytest.approx(model.map_at_k(spark, base, k=3).first().map_at_k)


def test_compacting_in_two_steps_gives_the_same_table(spark):
    schema = "member_id bigint, film_id bigint, rating int, ts bigint"
    ratings = spark.createDataFrame([(1, 1, 5, 10), (1, 2, 3, -7)], schema)
    events = [(1, 1, 2, 10), (1, 2, 4, -8), (2, 1, 1, 9223372036854775807), (1, 1, 1, 10)]
    once = ingest.upsert_ratings(ratings, spark.createDataFrame(events, schema)).collect()
    first = ingest.upsert_ratings(ratings, spark.createDataFrame(events[:2], schema))
    twice = ingest.upsert_ratings(first, spark.createDataFrame(events[2:], schema)).collect()
    expected = [(1, 1, 2, 10, "feed"), (1, 2, 3, -7, "table"), (2, 1, 1, 9223372036854775807, "feed")]
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice)) == expected
