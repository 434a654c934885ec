"""Hand-checkable cases with known answers, on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from reelrank.functions.text import clean_title, release_year, title_tokens
from reelrank.operators import metrics, profile, ranking

RATINGS = "member_id bigint, film_id bigint, rating int, ts bigint"
FACTORS_M = "member_id bigint, features array<float>"
FACTORS_F = "film_id bigint, features array<float>"

# (seq, member, film, rating); seq doubles as the time so input order is explicit.
SMALL = [
    (1, 1, 10, 5), (2, 2, 20, 3), (3, 1, 30, 4), (4, 3, 10, 1), (5, 2, 40, 2),
    (6, 1, 20, 1), (7, 3, 30, 5), (8, 2, 30, 4), (9, 4, 10, 3), (10, 3, 50, 2),
]


@pytest.fixture(scope="module")
def small(spark):
    ratings = spark.createDataFrame([(m, f, r, s) for s, m, f, r in SMALL], RATINGS)
    mf = spark.createDataFrame([(1, [2.0, 0.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0])], FACTORS_M)
    ff = spark.createDataFrame([(10, [2.0, 0.0]), (20, [0.0, 1.0]), (30, [1.5, 1.5]), (40, [1.0, 2.0])], FACTORS_F)
    return ratings, mf, ff


def test_regression_metrics(small):
    r = metrics.regression_metrics(*small).first()
    assert r.n == 8
    assert r.mse == pytest.approx(1.75)
    assert r.rmse == pytest.approx(1.322876, abs=1e-6)
    assert r.mae == pytest.approx(1.25)
    assert r.r2 == pytest.approx(0.258278, abs=1e-6)
    assert r.explained_variance == pytest.approx(1.734375)


def test_ranking_metrics_at_2(small):
    r = metrics.ranking_metrics(*small, k=2).first()
    assert r.members == 3  # member 4 has no factors
    assert r.map_at_k == pytest.approx(0.833333, abs=1e-6)
    assert r.precision_at_k == pytest.approx(0.833333, abs=1e-6)
    assert r.mean_average_precision == pytest.approx(0.824074, abs=1e-6)
    assert r.ndcg_at_k == pytest.approx(0.871049, abs=1e-6)


def test_rank_all_films_ties_by_id(small):
    _, mf, ff = small
    got = ranking.rank_all_films(mf, ff).orderBy("member_id", "rank").collect()
    per = {}
    for r in got:
        per.setdefault(r.member_id, []).append(r.film_id)
    assert per == {1: [10, 30, 40, 20], 2: [40, 30, 20, 10], 3: [30, 40, 10, 20]}


def test_similar_films_and_members(small):
    _, mf, ff = small
    films = [(r.film_id, round(r.similarity, 6)) for r in ranking.similar_films(ff, 10, 4).orderBy("rank").collect()]
    assert films == [(10, 1.0), (30, 0.707107), (40, 0.447214), (20, 0.0)]
    members = [(r.member_id, round(r.similarity, 6)) for r in ranking.similar_members(mf, 3, 3).orderBy("rank").collect()]
    assert members == [(3, 1.0), (1, 0.707107), (2, 0.707107)]


def test_similar_films_missing_film_fails(small):
    _, _, ff = small
    with pytest.raises(Exception, match="no factors for film 99"):
        ranking.similar_films(ff, 99).collect()


def _seqs(df, col, value):
    return sorted(r.ts for r in df.where(F.col(col) == value).collect())


@pytest.mark.parametrize(
    "relevant, ranked, k, expected",
    [
        ([1, 3, 5], [1, 2, 3, 4, 5], 3, 0.555556),
        ([4], [5, 4, 3, 2, 1], 3, 0.5),
        ([1, 2, 3, 4], [1], 3, 0.333333),
        ([1, 1], [1, 2, 3], 3, 1.0),
    ],
)
def test_average_precision_at_k(spark, relevant, ranked, k, expected):
    mf = spark.createDataFrame([(1, [1.0])], FACTORS_M)
    ff = spark.createDataFrame([(f, [float(len(ranked) - i)]) for i, f in enumerate(ranked)], FACTORS_F)
    ratings = spark.createDataFrame([(1, f, 3, 0) for f in relevant], RATINGS)
    got = metrics.average_precision_at_k(ratings, mf, ff, k).first().ap
    assert got == pytest.approx(expected, abs=1e-6)


def test_apk_for_member_without_ratings(spark):
    mf = spark.createDataFrame([(1, [1.0])], FACTORS_M)
    ff = spark.createDataFrame([(1, [1.0])], FACTORS_F)
    ratings = spark.createDataFrame([(2, 1, 3, 0)], RATINGS)
    assert metrics.apk_for_member(ratings, mf, ff, 1, 3).first().ap == 1.0


@pytest.mark.parametrize(
    "date, year",
    [("01-Jan-1995", 1995), ("7-Mar-1962", 1962), (None, 1900), ("", 1900), ("01-Jan-95", 1900),
     ("1995-01-01", 1900), ("95", 95), ("1995 ", 1900), ("unknown", 1900)],
)
def test_release_year(spark, date, year):
    df = spark.createDataFrame([(date,)], "d string")
    assert df.select(release_year(F.col("d"))).first()[0] == year


@pytest.mark.parametrize(
    "title, cleaned, tokens",
    [
        ("Red Harbor (1995)", "Red Harbor ", ["Red", "Harbor"]),
        ("red red Harbor", "red red Harbor", ["red", "red", "Harbor"]),
        ("Red  Moon (1990)", "Red  Moon ", ["Red", "", "Moon"]),
        ("Moon, The (Lune, La) (1971)", "Moon, The ", ["Moon,", "The"]),
        ("(Untitled) (2001)", "", [""]),
        (" (1999)", " ", []),
        (None, None, None),
    ],
)
def test_titles(spark, title, cleaned, tokens):
    df = spark.createDataFrame([(title,)], "t string")
    row = df.select(clean_title(F.col("t")).alias("c"), title_tokens(F.col("t")).alias("k")).first()
    assert row.c == cleaned
    assert row.k == tokens


def test_vocabulary_and_vectors(spark):
    from reelrank.operators import text

    films = spark.createDataFrame([(1, "Red Harbor (1995)"), (2, "red red Harbor")], "film_id bigint, title string")
    vocab = {r.term: r.term_id for r in text.title_vocabulary(films).collect()}
    assert vocab == {"Harbor": 0, "Red": 1, "red": 2}
    vecs = {r.film_id: (r.term_ids, r.size) for r in text.title_term_vectors(films).collect()}
    assert vecs == {1: ([0, 1], 3), 2: ([0, 2], 3)}


def test_age_histogram(spark):
    ages = [-1, 0, 4, 5, 24, 79, 80, 84, 85, None]
    members = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "member_id bigint, age int")
    got = profile.age_histogram(members).collect()
    assert [r.bucket for r in got] == list(range(0, 85, 5))
    assert {r.bucket: r.n for r in got if r.n} == {0: 2, 5: 1, 20: 1, 75: 1, 80: 2}
    with pytest.raises(ValueError):
        profile.age_histogram(members, 10, 20)


def test_rating_lines_reasons(spark):
    from reelrank.operators import ingest

    # Made-up raw feed lines, one per rejection rule plus accepted ones.
    lines = [
        "1\t2\t3\t100\r", " 007 \t2\t5\t100", "", "   ", "user id\tfilm id\trating\ttime", "1\t2\t3",
        "1\t2\t4.0\t100", "1\t2\tfive\t100", "1\t2\t6\t100", "1\t2\t0\t100", "99999999999999999999\t2\t3\t1",
        "1,2,3,100", "1\t2\t3\t100\textra",
    ]
    feed = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string"
    ).withColumn("received_at", F.lit("2024-12-01 00:00:00").cast("timestamp"))
    got = {r.line_no: (r.reason, r.member_id) for r in ingest.parse_rating_lines(feed).collect()}
    reasons = [got[i + 1][0] for i in range(len(lines))]
    assert reasons == [None, None, "blank", "blank", "header", "field_count", "not_integer", "not_integer",
                       "rating_range", "rating_range", "not_integer", "field_count", None]
    assert got[2][1] == 7
    # Lines 1 and 13 are the same event; line 2 is another.
    assert ingest.rating_events(ingest.parse_rating_lines(feed)).count() == 2


def test_catalog_lines_reasons(spark):
    from reelrank.operators import ingest

    flags = "|".join(["0"] * 18 + ["1"])
    # Made-up catalogue lines.
    lines = [
        f"5|Red Harbor (1995)|01-Jan-1995||http://example.org/5|{flags}\r",
        "",
        "film id|title|release date|video release date|url|" + "|".join(["g"] * 19),
        "x12|Bad|01-Jan-1995||u|" + flags,
        "6|Short|01-Jan-1995",
        "7|Flag|01-Jan-1995||u|" + "|".join(["0"] * 18 + ["2"]),
        f'8|"Open (1990)|01-Jan-1990|||{flags}|extra|more',
    ]
    drops = spark.createDataFrame([("a", i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
    got = {r.line_no: r for r in ingest.parse_catalog_lines(drops).collect()}
    assert [got[i + 1].reason for i in range(len(lines))] == [None, "blank", "header", "bad_id", "field_count", "bad_flag", None]
    assert got[1].video_release_date is None and got[1].genre_flags == [0] * 18 + [1]
    assert got[7].title == '"Open (1990)' and got[7].url is None
