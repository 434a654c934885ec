"""Comparing models by drawing members, and replacing a saved model in one step."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import comparison
from reelrank.plans import training
from reelrank.sources.model_store import load_model, replace_model, save_model
from reelrank.sources.tables import read_table
from tests.conftest import data_dir

ERRORS = "member_id bigint, events bigint, saved double, new double"


@pytest.mark.parametrize("members_per_part", [50_000, 40])
def test_interval_of_the_gain(spark, monkeypatch, members_per_part):
    monkeypatch.setattr(comparison, "MEMBERS_PER_PART", members_per_part)
    rng = np.random.default_rng(4)
    events = rng.integers(1, 20, 300)
    saved, new = events * rng.uniform(0.5, 2.0, 300), events * rng.uniform(0.4, 1.9, 300)
    table = spark.createDataFrame(list(zip(range(300), events.tolist(), saved.tolist(), new.tolist())), ERRORS)
    result = comparison.compare_models(table)
    drawn = rng.integers(0, 300, (20_000, 300))
    gains = np.sqrt(saved[drawn].sum(1) / events[drawn].sum(1)) - np.sqrt(new[drawn].sum(1) / events[drawn].sum(1))
    low, high = np.percentile(gains, [2.5, 97.5])
    assert (result.events, result.members) == (events.sum(), 300)
    assert result.gain == pytest.approx((saved.sum() / events.sum()) ** 0.5 - (new.sum() / events.sum()) ** 0.5)
    assert abs(result.gain_low - low) < 0.1 * (high - low) and abs(result.gain_high - high) < 0.1 * (high - low)
    assert result.promoted == (result.gain_low > 0)


def test_without_events_nothing_is_promoted(spark):
    result = comparison.compare_models(spark.createDataFrame([], ERRORS))
    assert tuple(result) == (0, 0, None, None, None, None, None, False)


def test_a_bad_model_is_replaced_and_a_good_one_stays(spark, tmp_path):
    base, path = data_dir("sf0.001"), str(tmp_path / "model")
    members, films = read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors")
    useless = members.withColumn("features", F.transform("features", lambda x: x * 0))
    save_model(useless, films, path)
    first = training.promote_model(spark, base, path).first()
    assert first.promoted and first.gain_low > 0 and first.new_rmse < first.saved_rmse
    kept = {r.member_id: r.features for r in load_model(spark, path)[0].collect()}
    assert any(map(any, kept.values()))
    second = training.promote_model(spark, base, path).first()
    assert not second.promoted and second.new_rmse == pytest.approx(second.saved_rmse, abs=1e-3)
    assert {r.member_id: r.features for r in load_model(spark, path)[0].collect()} == kept


def test_later_models_win(spark, tmp_path):
    path = str(tmp_path / "model")
    model = lambda x: (spark.createDataFrame([(1, [x])], "member_id bigint, features array<float>"), spark.createDataFrame([(2, [x])], "film_id bigint, features array<float>"))
    save_model(*model(1.0), path)
    for value in (2.0, 3.0):
        replace_model(*model(value), path)
        assert [t.first().features for t in load_model(spark, path)] == [[value], [value]]
    save_model(*model(4.0), path, overwrite=True)
    assert load_model(spark, path)[0].first().features == [4.0]
