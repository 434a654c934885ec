"""The nightly refresh, and film neighbours from ratings alone."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import blocks
from reelrank.plans import ingest, training
from reelrank.sources.model_store import load_model
from tests.conftest import data_dir


def test_refresh_recommends_the_best_unrated_films(spark, tmp_path):
    base, path = data_dir("sf0.001"), str(tmp_path / "night")
    got = {}
    for r in training.refresh_recommendations(spark, base, path).collect():
        got.setdefault(r.member_id, {})[r["rank"]] = (r.film_id, r.title, r.score)
    rated = {}
    ratings = ingest.upsert_ratings_from_feed(spark, base).collect()
    for r in ratings:
        rated.setdefault(r.member_id, set()).add(r.film_id)
    titles = {r.film_id: r.title for r in ingest.upsert_films_from_catalog(spark, base).collect()}
    members, films = ({r[0]: np.array(r[1], dtype="f8") for r in t.collect()} for t in load_model(spark, f"{path}/model"))
    assert set(films) == {r.film_id for r in ratings}
    for member, seen in rated.items():
        scores = {f: float(members[member] @ v) for f, v in films.items() if f not in seen}
        mine = got.get(member, {})
        assert sorted(mine) == list(range(1, min(10, len(scores)) + 1))
        best = sorted(scores.values(), reverse=True)
        for rank, (film, title, score) in mine.items():
            assert film in scores and title == titles.get(film)
            assert score == pytest.approx(scores[film]) and score == pytest.approx(best[rank - 1])


def test_members_who_rated_nearly_all(spark):
    rng = np.random.default_rng(1)
    vectors = lambda n: spark.createDataFrame([(i, rng.standard_normal(4).astype("f4").tolist()) for i in range(n)], "id bigint, features array<float>")
    queries, films = vectors(30), vectors(50)
    seen = spark.range(30 * 50).select(F.floor(F.col("id") / 50).alias("q_id"), (F.col("id") % 50).alias("c_id")).where("c_id >= q_id")
    seen = seen.unionByName(spark.createDataFrame([(3, 1000), (1000, 3)], "q_id bigint, c_id bigint"))
    found = blocks.top_k_unseen(queries, films, seen, 5, excluded=100).collect()
    assert {q: sum(r.q_id == q for r in found) for q in range(30)} == {q: min(q, 5) for q in range(30)}
    assert all(r.c_id < r.q_id for r in found)
