"""Properties of trained models and of the model store, on made-up low-rank ratings."""

import math
import random

import pytest
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators import cleaning
from reelrank.sources.model_store import load_model, save_model

RATINGS = "member_id bigint, film_id bigint, rating int, ts bigint"


@pytest.fixture(scope="module")
def low_rank(spark):
    rnd = random.Random(7)
    mv = {m: [rnd.gauss(0, 1), rnd.gauss(0, 1)] for m in range(40)}
    fv = {f: [rnd.gauss(0, 1), rnd.gauss(0, 1)] for f in range(100, 130)}
    rows = []
    for m, a in mv.items():
        for f, b in fv.items():
            if rnd.random() < 0.6:
                x = a[0] * b[0] + a[1] * b[1]
                rows.append((m, f, int(min(5, max(1, round(3 + x)))), 0))
    rows.append((3, 101, None, 0))  # a row without a rating is left out of training
    return spark.createDataFrame(rows, RATINGS)


def _rmse_vs_mean(ratings, mf, ff):
    rated = ratings.where("rating IS NOT NULL")
    mean = rated.agg(F.avg("rating")).first()[0]
    scored = rated.join(mf.withColumnRenamed("features", "a"), "member_id").join(ff.withColumnRenamed("features", "b"), "film_id")
    r = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - dot(F.col("a"), F.col("b")), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("mean"),
    ).first()
    return r.model, r.mean


def test_ids_must_fit_32_bits(spark):
    bad = spark.createDataFrame([(1, 2**31, 3, 0)], RATINGS)
    with pytest.raises(Exception, match="film_id outside"):
        cleaning.to_interactions(bad).collect()


def test_model_round_trip_and_existing_path(spark, tmp_path):
    mf = spark.createDataFrame([(1, [0.5, -1.0]), (2, [0.0, 0.0])], "member_id bigint, features array<float>")
    ff = spark.createDataFrame([(7, [1.25, 2.0])], "film_id bigint, features array<float>")
    path = str(tmp_path / "model")
    save_model(mf, ff, path)
    lm, lf = load_model(spark, path)
    assert sorted(map(tuple, lm.collect())) == sorted(map(tuple, mf.collect()))
    assert sorted(map(tuple, lf.collect())) == sorted(map(tuple, ff.collect()))
    with pytest.raises(FileExistsError):
        save_model(mf, ff, path)
    save_model(mf.limit(1), ff, path, overwrite=True)
    assert load_model(spark, path)[0].count() == 1


def test_training_job_refuses_existing_path_before_training(spark, tmp_path):
    from reelrank.plans import training as jobs
    from tests.conftest import data_dir

    path = tmp_path / "taken"
    path.mkdir()
    with pytest.raises(FileExistsError):
        jobs.training_job(spark, data_dir("sf0.001"), path=str(path))
