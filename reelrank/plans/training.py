"""Jobs that train, evaluate, save and use factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import comparison, ranking, splits, training
from reelrank.operators.training import FactorParams
from reelrank.plans import ingest
from reelrank.plans.output import new_output_path, write_and_read
from reelrank.sources.model_store import load_model, path_exists, replace_model, save_model
from reelrank.sources.tables import read_table


def _ratings(spark, base):
    return read_table(spark, base, "film_ratings")


def _train_and_save(spark: SparkSession, base: str, params: FactorParams, path: str | None) -> DataFrame:
    mf, ff = training.fit_factors(training.training_input(_ratings(spark, base)), params)
    target = path or new_output_path(spark, "model")
    save_model(mf, ff, target)
    return training.factors_as_rows(*load_model(spark, target))


def train_explicit(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rank-10 explicit model on all ratings, saved as a model; returns its factors."""
    return _train_and_save(spark, base, FactorParams(), path)


def train_implicit(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Implicit-preference model (confidence 1 + alpha * rating), saved; returns its factors."""
    return _train_and_save(spark, base, FactorParams(implicit_prefs=True), path)


def train_nonnegative(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Explicit model with non-negative factors, saved; returns its factors."""
    return _train_and_save(spark, base, FactorParams(nonnegative=True), path)


def train_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Holdout RMSE: 80/20 hash split, 5-iteration fit, score the test rows that can be scored."""
    return training.holdout_error(_ratings(spark, base))


def training_job(spark: SparkSession, base: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Validate ratings, report holdout RMSE, train on all ratings and save the model.

    One row: the holdout figures and the number of members and films saved.
    """
    target = path or new_output_path(spark, "model")
    if path_exists(spark, target) and not overwrite:
        raise FileExistsError(f"model path already exists: {target}")
    ratings = _ratings(spark, base)
    holdout = training.holdout_error(ratings).first()
    mf, ff = training.fit_factors(training.training_input(ratings), FactorParams())
    save_model(mf, ff, target, overwrite=overwrite)
    saved_mf, saved_ff = load_model(spark, target)
    counts = saved_mf.agg(F.count(F.lit(1)).alias("saved_members")).first()[0], saved_ff.agg(F.count(F.lit(1))).first()[0]
    row = (holdout["train_rows"], holdout["test_rows"], holdout["scored_rows"], holdout["rmse"], counts[0], counts[1])
    return spark.createDataFrame(
        [row], "train_rows bigint, test_rows bigint, scored_rows bigint, rmse double, saved_members bigint, saved_films bigint"
    )


def cross_validate_folds(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """K-fold cross-validation: per fold, fit on the other folds and measure RMSE on this one."""
    rated = _ratings(spark, base).where(F.col("rating").isNotNull())
    # The fold assignment is written once, cutting lineage for the k fits that reuse it.
    folded = write_and_read(splits.k_fold(rated, k), "folds")
    rows = []
    for i in range(1, k + 1):
        train_part = folded.where(F.col("fold") != i)
        test_part = training.training_input(folded.where(F.col("fold") == i))
        mf, ff = training.fit_factors(training.training_input(train_part), FactorParams())
        res = training.scored_error(test_part, mf, ff).first()
        n_train = train_part.count()
        rows.append((i, n_train, res["test_rows"], res["scored_rows"], res["rmse"]))
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, scored_rows bigint, rmse double")


def recommend_from_trained_model(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Train the explicit model on all ratings and recommend the top k films to every member."""
    mf, ff = training.fit_factors(training.training_input(_ratings(spark, base)), FactorParams())
    return ranking.recommend_top_k(mf, ff, k)


def model_round_trip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Save the given factor tables as a model at a new path and load them back."""
    target = path or new_output_path(spark, "model")
    save_model(read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors"), target)
    return training.factors_as_rows(*load_model(spark, target))


def onboard_new_members(spark: SparkSession, base: str, model_path: str | None = None, path: str | None = None, k: int = 10) -> DataFrame:
    """Top k films for members that the saved model doesn't know, fitted to its film vectors.

    The model with the new members added is saved at ``path``; the given one stays.
    """
    mf, ff = load_model(spark, model_path) if model_path else (read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors"))
    unknown = _ratings(spark, base).join(mf.select("member_id"), "member_id", "left_anti")
    fitted = write_and_read(training.fit_new_members(unknown, ff), "new-members")
    save_model(mf.unionByName(fitted.withColumn("features", F.col("features").cast("array<float>"))), ff, path or new_output_path(spark, "model"))
    return ranking.recommend_top_k(fitted, ff, k)


def tune_model(spark: SparkSession, base: str, ranks=(5, 10, 20), regularisations=(0.01, 0.1), path: str | None = None, k: int = 10) -> DataFrame:
    """Compare settings on held-out ratings, then train and save the best on all of them.

    Best is the greatest MAP@k, then the lowest error, the lowest rank and the greatest regularisation.
    """
    settings = [FactorParams(rank=r, reg_param=g) for r in ranks for g in regularisations]
    results = training.compare_settings(_ratings(spark, base), settings, k)
    order = [(-(m["map_at_k"] or 0.0), m["rmse"], p.rank, -p.reg_param) for p, m in zip(settings, results)]
    best = order.index(min(order))
    _train_and_save(spark, base, settings[best], path)
    columns = ["train_rows", "test_rows", "scored_rows", "rmse", "map_at_k"]
    rows = [(p.rank, p.reg_param, *[m[c] for c in columns], i == best) for i, (p, m) in enumerate(zip(settings, results))]
    return spark.createDataFrame(
        rows, "rank int, regularisation double, train_rows bigint, test_rows bigint, scored_rows bigint, rmse double, map_at_k double, best boolean"
    )


def refresh_recommendations(spark: SparkSession, base: str, path: str | None = None, k: int = 10) -> DataFrame:
    """Nightly job: merge what has arrived, retrain, and recommend films that members haven't rated.

    Everything is written under ``path``: the merged ``ratings`` and ``films``, the
    ``model``, and the titled ``recommendations``, which are returned.  Lines of the feed and
    the catalogue that can't be read go to quarantine tables.
    """
    target = path or new_output_path(spark, "refresh")
    ingest.rejected_rating_lines(spark, base)
    ratings = ingest.upsert_ratings_from_feed(spark, base, f"{target}/ratings")
    films = ingest.upsert_films_from_catalog(spark, base, f"{target}/films")
    save_model(*training.fit_factors(training.training_input(ratings)), f"{target}/model")
    best = ranking.recommend_unrated(*load_model(spark, f"{target}/model"), ratings, k)
    titled = ranking.attach_titles(best, films).select("member_id", "rank", "film_id", "title", "score")
    return write_and_read(titled, "recommendations", f"{target}/recommendations")


def promote_model(spark: SparkSession, base: str, path: str | None = None, params: FactorParams = FactorParams()) -> DataFrame:
    """Train anew and replace the model at ``path`` if the new one is surely better on newly arrived ratings.

    One row with both errors, the gain and its 95 % interval.  A path without a model first
    gets the given factor tables.  A model that isn't beaten stays untouched.
    """
    target = path or new_output_path(spark, "model")
    if not path_exists(spark, target):
        save_model(read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors"), target)
    trained = new_output_path(spark, "trained")
    save_model(*training.fit_factors(training.training_input(_ratings(spark, base)), params), trained)
    new = load_model(spark, trained)
    errors = comparison.member_errors(ingest.ingest_rating_files(spark, base), load_model(spark, target), new)
    result = comparison.compare_models(write_and_read(errors, "member-errors"))
    if result.promoted:
        replace_model(*new, target)
    return spark.createDataFrame(
        [result], "events bigint, members bigint, saved_rmse double, new_rmse double, gain double, gain_low double, gain_high double, promoted boolean"
    )
