"""Jobs that score, rank and evaluate with a saved factor model.

The model is the one saved at ``model_path``, by default the factor tables beside the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import cleaning, diversity, metrics, ranking, scoring, splits
from reelrank.sources.model_store import load_model
from reelrank.sources.tables import read_table


def _model(spark, base, model_path=None):
    if model_path:
        return load_model(spark, model_path)
    return read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors")


def _with_ratings(spark, base, model_path=None):
    mf, ff = _model(spark, base, model_path)
    return read_table(spark, base, "film_ratings"), mf, ff


def predict_pairs(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return scoring.predict_pairs(*_with_ratings(spark, base, model_path))


def actual_vs_predicted(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return scoring.actual_vs_predicted(*_with_ratings(spark, base, model_path))


def score_with_cold_start(spark: SparkSession, base: str, strategy: str = "drop", model_path: str | None = None) -> DataFrame:
    return scoring.score_with_cold_start(*_with_ratings(spark, base, model_path), strategy=strategy)


def score_all_pairs(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return ranking.score_all_pairs(*_model(spark, base, model_path))


def rank_all_films(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return ranking.rank_all_films(*_model(spark, base, model_path))


def recommend_top_k(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return ranking.recommend_top_k(*_model(spark, base, model_path), k=k)


def recommendations_with_titles(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    mf, ff = _model(spark, base, model_path)
    return ranking.recommendations_with_titles(mf, ff, read_table(spark, base, "films"), k=k)


def explain_recommendations(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    """Why each film is recommended: the film that the member liked and that resembles it most."""
    ratings, mf, ff = _with_ratings(spark, base, model_path)
    return ranking.explain_recommendations(mf, ff, read_table(spark, base, "films"), cleaning.latest_rating_per_pair(ratings), k)


def diverse_recommendations(spark: SparkSession, base: str, k: int = 10, weight: float = 0.5, model_path: str | None = None) -> DataFrame:
    """k films for every member that score high yet differ in genre."""
    mf, ff = _model(spark, base, model_path)
    return diversity.recommend_diverse(mf, ff, read_table(spark, base, "films"), k, weight)


def _first_member(mf: DataFrame) -> int:
    return mf.agg({"member_id": "min"}).collect()[0][0]


def recommend_for_member(spark: SparkSession, base: str, member: int | None = None, k: int = 10, model_path: str | None = None) -> DataFrame:
    """Top k titled films for ``member`` (by default the lowest member id with factors)."""
    mf, ff = _model(spark, base, model_path)
    member = _first_member(mf) if member is None else member
    return ranking.recommend_for_member(mf, ff, read_table(spark, base, "films"), member, k=k)


def similar_films(spark: SparkSession, base: str, film: int | None = None, k: int = 10, model_path: str | None = None) -> DataFrame:
    _, ff = _model(spark, base, model_path)
    film = ff.agg({"film_id": "min"}).collect()[0][0] if film is None else film
    return ranking.similar_films(ff, film, k=k)


def similar_members(spark: SparkSession, base: str, member: int | None = None, k: int = 10, model_path: str | None = None) -> DataFrame:
    mf, _ = _model(spark, base, model_path)
    member = _first_member(mf) if member is None else member
    return ranking.similar_members(mf, member, k=k)


def similar_films_all(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return ranking.similar_films_all(_model(spark, base, model_path)[1], k=k)


def top_pair_cosine(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return ranking.top_pair_cosine(*_model(spark, base, model_path))


def lookup_film_titles(spark: SparkSession, base: str, ids=None) -> DataFrame:
    """Titles of ``ids`` (by default every id of the catalogue)."""
    films = read_table(spark, base, "films")
    if ids is None:
        ids = films.select("film_id")
    return scoring.lookup_film_titles(films, ids)


def lookup_factors(spark: SparkSession, base: str, kind: str = "film", ids=None, model_path: str | None = None) -> DataFrame:
    mf, ff = _model(spark, base, model_path)
    if ids is None:
        ids = mf.select("member_id") if kind == "member" else ff.select("film_id")
    return scoring.lookup_factors(mf, ff, kind, ids)


def mse(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return metrics.mse(*_with_ratings(spark, base, model_path))


def rmse(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return metrics.rmse(*_with_ratings(spark, base, model_path))


def regression_metrics(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return metrics.regression_metrics(*_with_ratings(spark, base, model_path))


def relevant_films(spark: SparkSession, base: str) -> DataFrame:
    return metrics.relevant_films(read_table(spark, base, "film_ratings"))


def ranked_vs_relevant(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    return metrics.ranked_vs_relevant(*_with_ratings(spark, base, model_path))


def average_precision_at_k(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return metrics.average_precision_at_k(*_with_ratings(spark, base, model_path), k=k)


def map_at_k(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return metrics.map_at_k(*_with_ratings(spark, base, model_path), k=k)


def precision_at_k(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return metrics.precision_at_k(*_with_ratings(spark, base, model_path), k=k)


def mean_average_precision(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return metrics.mean_average_precision(*_with_ratings(spark, base, model_path), k=k)


def ndcg_at_k(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return metrics.ndcg_at_k(*_with_ratings(spark, base, model_path), k=k)


def ranking_metrics(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return metrics.ranking_metrics(*_with_ratings(spark, base, model_path), k=k)


def apk_for_member(spark: SparkSession, base: str, member: int | None = None, k: int = 10, model_path: str | None = None) -> DataFrame:
    ratings, mf, ff = _with_ratings(spark, base, model_path)
    member = _first_member(mf) if member is None else member
    return metrics.apk_for_member(ratings, mf, ff, member, k=k)


def approx_similar_films_all(spark: SparkSession, base: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    return ranking.approx_similar_films_all(_model(spark, base, model_path)[1], k=k)


def holdout_ranking_evaluation(spark: SparkSession, base: str, k: int = 10, w: float = 0.8, seed: int = 0, model_path: str | None = None) -> DataFrame:
    """Ranking metrics with the relevant films taken from a held-out hash split of the ratings."""
    ratings, mf, ff = _with_ratings(spark, base, model_path)
    test = splits.hash_fraction_split(ratings, w, seed).where("split = 'test'")
    return metrics.ranking_summary(metrics.per_member_ranking(test, mf, ff, k), k)


def popularity_baseline_metrics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ranking metrics of recommending the most-rated films to everyone, a floor for the model."""
    return metrics.popularity_baseline(read_table(spark, base, "film_ratings"), k)


def member_cold_start_report(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Members and films with ratings but no factors in the saved model, with their rating rows."""
    return scoring.cold_start_report(*_with_ratings(spark, base, model_path))
