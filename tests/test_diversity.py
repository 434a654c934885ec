"""Recommendations that differ in genre, against a plain greedy choice over the whole catalogue."""

import numpy as np
import pytest

from reelrank.operators.diversity import recommend_diverse
from reelrank.operators.ranking import explain_recommendations, recommend_top_k
from reelrank.plans import model
from reelrank.sources.tables import read_table
from tests.conftest import data_dir


def greedy(scores, genres, k, weight):
    """``(film, overlap)`` of each pick; ``scores`` and ``genres`` are by film id."""
    picked = []
    overlap = lambda a, b: len(genres.get(a, set()) & genres.get(b, set())) / max(1, len(genres.get(a, set()) | genres.get(b, set())))
    for _ in range(min(k, len(scores))):
        taken = {f for f, _ in picked}
        worst = {f: max([overlap(f, p) for p in taken], default=0.0) for f in scores if f not in taken}
        best = min(worst, key=lambda f: (-(scores[f] - weight * worst[f]), f))
        picked.append((best, worst[best]))
    return picked


@pytest.mark.parametrize("block, weight, flags", [(16384, 0.5, 19), (20, 0.5, 30), (16384, 5.0, 3), (20, 5.0, 3)])
def test_picks_equal_a_plain_greedy_choice(spark, block, weight, flags):
    rng = np.random.default_rng(3)
    # Small whole numbers, so that many scores are equal.
    vectors = lambda n: [(i, rng.integers(0, 3, 4).astype("f4").tolist()) for i in range(n)]
    members, films = vectors(12), vectors(90)
    catalogue = [(i, (rng.random(flags) < 0.2).astype(int).tolist() if i % 9 else None) for i in range(80)] + [(500, [1] * flags)]
    genres = {i: {p for p, flag in enumerate(row or []) if flag} for i, row in catalogue}
    found = recommend_diverse(
        spark.createDataFrame(members, "member_id bigint, features array<float>"),
        spark.createDataFrame(films, "film_id bigint, features array<float>"),
        spark.createDataFrame([*catalogue, catalogue[1]], "film_id bigint, genre_flags array<int>"),
        weight=weight,
        candidate_block=block,
    ).collect()
    for member, vector in members:
        mine = sorted((r["rank"], r.film_id, r.overlap) for r in found if r.member_id == member)
        scores = {f: float(np.dot(vector, v)) for f, v in films}
        expected = greedy(scores, genres, 10, weight)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert [r[1] for r in mine] == [f for f, _ in expected]
        assert [r[2] for r in mine] == pytest.approx([o for _, o in expected])


def test_without_a_penalty_the_best_films_come_back(spark):
    base = data_dir("sf0.001")
    members, factors = read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors")
    key = lambda r: (r.member_id, r["rank"], r.film_id, r.score)
    plain, diverse = recommend_top_k(members, factors).collect(), model.diverse_recommendations(spark, base, weight=0.0).collect()
    assert sorted(map(key, plain)) == sorted(map(key, diverse))


def test_small_and_empty_catalogues(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, features array<float>")
    members, factors = one.withColumnRenamed("id", "member_id"), one.withColumnRenamed("id", "film_id")
    films = spark.createDataFrame([], "film_id bigint, genre_flags array<int>")
    assert [tuple(r) for r in recommend_diverse(members, factors, films).collect()] == [(1, 1, 1, 5.0, 0.0)]
    assert recommend_diverse(members, factors.limit(0), films).count() == 0
    assert recommend_diverse(members.limit(0), factors, films).count() == 0


def test_explanations_of_odd_cases(spark):
    factors = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.9, 0.1]), (4, [0.0, 0.0])]
    films = spark.createDataFrame([(1, "one"), (2, "two")], "film_id bigint, title string")
    ratings = spark.createDataFrame([(7, 1, 5), (7, 3, 4), (7, 2, 4), (7, 4, 5), (8, 1, 3)], "member_id bigint, film_id bigint, rating int")
    members = spark.createDataFrame([(7, [1.0, 0.0]), (8, [1.0, 0.0])], "member_id bigint, features array<float>")
    rows = explain_recommendations(members, spark.createDataFrame(factors, "film_id bigint, features array<float>"), films, ratings).collect()
    found = {(r.member_id, r.film_id): (r.because_film_id, r.because_title) for r in rows}
    assert {f: found[7, f] for f in range(1, 5)} == {1: (2, "two"), 2: (3, None), 3: (2, "two"), 4: (None, None)}
    assert len(found) == len(rows) == 8 and all(found[8, f] == (None, None) for f in range(1, 5))
