"""What tasks gather must not grow with the number of ratings."""

import pytest

from reelrank.operators import cleaning, ingest, profile, ranking

RATINGS = "member_id bigint, film_id bigint, rating int, ts bigint"
FILMS = "film_id bigint, title string, genre_flags array<int>"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_explanations_keep_only_the_best_film_so_far(spark):
    members = spark.createDataFrame([(1, [1.0, 0.0])], "member_id bigint, features array<float>")
    # Films 3 and 4 point the same way as each other, film 5 away from film 2.
    vectors = [(2, [4.0, 0.0]), (3, [1.0, 1.0]), (4, [2.0, 2.0]), (5, [-1.0, 0.5]), (6, [0.0, 0.0])]
    factors = spark.createDataFrame(vectors, "film_id bigint, features array<float>")
    films = spark.createDataFrame([(i, f"Film {i}", []) for i, _ in vectors], FILMS)
    liked = lambda *ids: spark.createDataFrame([(1, i, 5, 10) for i in ids], RATINGS)
    explained = lambda ratings: ranking.explain_recommendations(members, factors, films, ratings, 1)
    found = explained(liked(4, 3, 2, 6))
    assert "SortAggregate" not in _plan(found)
    assert [(r.film_id, r.because_film_id, r.because_title, round(r.similarity, 12)) for r in found.collect()] == [(2, 3, "Film 3", round(0.5**0.5, 12))]
    assert [(r.because_film_id, round(r.similarity, 12)) for r in explained(liked(5)).collect()] == [(5, round(-(0.8**0.5), 12))]
    assert [(r.because_film_id, r.similarity) for r in explained(liked(2, 6)).collect()] == [(None, None)]


def test_genre_summary_keeps_sums_per_member_not_per_film(spark):
    films = spark.createDataFrame([(1, "A", [1, 1]), (2, "B", [1, 0])], FILMS)
    genres = spark.createDataFrame([(0, "Drama"), (1, "Noir")], "genre_id int, genre string")
    ratings = spark.createDataFrame([(7, 1, 5, 1), (7, 2, 3, 1), (8, 2, 4, 1), (None, 2, 4, 1), (8, 2, 9, 1)], RATINGS)
    found = profile.genre_rating_summary(films, genres, ratings)
    assert "keys=[film_id" not in _plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [(0, "Drama", 2, 4, 2, 4.0), (1, "Noir", 1, 1, 1, 5.0)]


def _many_ratings(spark):
    pairs = spark.range(3000).selectExpr("id % 60 AS member_id", "id % 7 AS film_id", "cast(id % 5 + 1 AS int) AS rating", "id * 9000 + 1 AS ts")
    return pairs.unionByName(pairs.where("ts % 3 = 1"))


def test_latest_ratings_hold_any_time(spark):
    times = [-(2**63), -(2**54) - 1, -(2**54), -1, 0, 1_700_000_000, 2**54 - 1, 2**54, 2**63 - 1]
    # Film i has the times up to the i-th, the last one with two ratings.
    rows = [(1, i, 4, t) for i in range(len(times)) for t in times[: i + 1]] + [(1, i, 5, t) for i, t in enumerate(times)]
    ratings = spark.createDataFrame(rows, RATINGS)
    current = cleaning.latest_rating_per_pair(ratings).orderBy("film_id").collect()
    assert [(r.rating, r.ts, r.times) for r in current] == [(5, t, i + 2) for i, t in enumerate(times)]
    merged = ingest.upsert_ratings(ratings, ratings.where("rating = 4")).orderBy("film_id").collect()
    assert [(r.rating, r.ts, r.source) for r in merged] == [(4, t, "feed") for t in times]


def test_latest_ratings_compare_usual_times_without_decimals(spark):
    found = cleaning.latest("ts", "rating")
    usual = spark.createDataFrame([(1, 1, 5, 1_700_000_000)], RATINGS).agg(found.alias("w")).select("w.*")
    assert usual.schema["short"].dataType.typeName() == "long" and usual.first()["long"] is None
