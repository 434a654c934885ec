"""Our metrics and rankings agree with Spark ML's evaluators and ALS model."""

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from reelrank.operators import metrics, ranking
from reelrank.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir("sf0.01")
    return tuple(read_table(spark, base, t) for t in ("film_ratings", "member_factors", "film_factors"))


def test_ranking_matches_ranking_evaluator(spark, tables):
    ratings, mf, ff = tables
    ours = metrics.ranking_metrics(ratings, mf, ff, 10).first()
    ranked = ranking.rank_all_films(mf, ff)
    lists = ranked.groupBy("member_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "film_id"))), lambda x: x["film_id"].cast("double")).alias("prediction")
    )
    rel = ratings.groupBy("member_id").agg(F.array_distinct(F.collect_list(F.col("film_id").cast("double"))).alias("label"))
    data = lists.join(rel, "member_id")
    top = data.withColumn("prediction", F.slice("prediction", 1, 10))

    def ev(name, df, **kw):
        return RankingEvaluator(metricName=name, labelCol="label", predictionCol="prediction", **kw).evaluate(df)

    assert ev("meanAveragePrecisionAtK", top, k=10) == pytest.approx(ours.map_at_k, rel=1e-9)
    assert ev("precisionAtK", top, k=10) == pytest.approx(ours.precision_at_k, rel=1e-9)
    assert ev("ndcgAtK", top, k=10) == pytest.approx(ours.ndcg_at_k, rel=1e-9)
    assert ev("meanAveragePrecision", data) == pytest.approx(ours.mean_average_precision, rel=1e-9)


def test_top_k_matches_recommend_for_all_users(spark, tables):
    ratings = tables[0].where("rating IS NOT NULL").select(
        F.col("member_id").cast("int"), F.col("film_id").cast("int"), F.col("rating").cast("float")
    )
    model = ALS(rank=10, maxIter=5, regParam=0.01, seed=0, userCol="member_id", itemCol="film_id", ratingCol="rating").fit(ratings)
    mf = model.userFactors.select(F.col("id").cast("bigint").alias("member_id"), "features")
    ff = model.itemFactors.select(F.col("id").cast("bigint").alias("film_id"), "features")
    ours = {(r.member_id, r.rank): (r.film_id, r.score) for r in ranking.recommend_top_k(mf, ff, 5).collect()}
    theirs = model.recommendForAllUsers(5).select("member_id", F.posexplode("recommendations").alias("pos", "rec")).collect()
    assert len(ours) == len(theirs)
    for r in theirs:
        film, score = ours[(r.member_id, r.pos + 1)]
        # Spark ML scores in float32, so allow for rounding in the order of near ties.
        assert score == pytest.approx(r.rec.rating, rel=1e-4, abs=1e-4)
