"""Report jobs: a preview of the inputs and the full recommendation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.functions.text import title_tokens
from reelrank.operators import metrics, ranking
from reelrank.sources.model_store import load_model
from reelrank.session import checkpoint_dir
from reelrank.sources.tables import read_table


def preview_tables(spark: SparkSession, base: str, n_tokens: int = 5) -> DataFrame:
    """First row (by key) of ratings, members and films, and the first title token lists.

    Rows are ``(table, row_no, content)`` with the row as JSON text.
    """

    def first(name, order, n=1, cols=None):
        df = read_table(spark, base, name)
        picked = df.orderBy(*order).limit(n)
        content = F.to_json(F.struct(*(cols or [F.col(c) for c in df.columns])))
        return picked.select(F.lit(name).alias("table"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), content.alias("content"))

    films = read_table(spark, base, "films")
    tokens = (
        films.orderBy("film_id")
        .limit(n_tokens)
        .select(
            F.lit("title_tokens").alias("table"),
            F.row_number().over(Window.orderBy("film_id")).cast("int").alias("row_no"),
            F.to_json(F.struct("film_id", title_tokens(F.col("title")).alias("tokens"))).alias("content"),
        )
    )
    return (
        first("film_ratings", ["member_id", "film_id", "ts", "rating"])
        .unionByName(first("members", ["member_id"]))
        .unionByName(first("films", ["film_id"]))
        .unionByName(tokens)
    )


def recommendation_report(spark: SparkSession, base: str, model_path: str | None = None, member: int | None = None, k: int = 10) -> DataFrame:
    """Titled top-k films for a member, neighbour lists, cosine checks and every metric.

    The model is loaded from ``model_path`` when given, else taken from the
    data set's factor tables.  Rows are ``(section, position, item, value)``.
    """
    if model_path:
        mf, ff = load_model(spark, model_path)
    else:
        mf, ff = read_table(spark, base, "member_factors"), read_table(spark, base, "film_factors")
    ratings, films = read_table(spark, base, "film_ratings"), read_table(spark, base, "films")
    if member is None:
        member = mf.agg(F.min("member_id")).first()[0]
    # The member's list feeds both its top film and the report rows: checkpoint it once.
    checkpoint_dir(spark)
    recs = ranking.recommend_for_member(mf, ff, films, member, k).checkpoint(eager=True)
    top_film = recs.where(F.col("rank") == 1).first()["film_id"]
    sections = [
        recs.select(F.lit("recommendations").alias("section"), F.col("rank").alias("position"),
                    F.concat_ws(" ", F.col("film_id").cast("string"), F.coalesce("title", F.lit(""))).alias("item"), F.col("score").alias("value")),
        ranking.similar_films(ff, top_film, k).select(F.lit("similar_films").alias("section"), F.col("rank").alias("position"),
                                                     F.col("film_id").cast("string").alias("item"), F.col("similarity").alias("value")),
        ranking.similar_members(mf, member, k).select(F.lit("similar_members").alias("section"), F.col("rank").alias("position"),
                                                     F.col("member_id").cast("string").alias("item"), F.col("similarity").alias("value")),
        ranking.top_pair_cosine(mf.where(F.col("member_id") == member), ff).selectExpr(
            "'cosine_checks' AS section",
            "stack(2, 1, 'self', self_cosine, 2, 'first_second', pair_cosine) AS (position, item, value)",
        ),
    ]
    reg = metrics.regression_metrics(ratings, mf, ff)
    sections.append(reg.selectExpr(
        "'regression' AS section",
        "stack(5, 1, 'mse', mse, 2, 'rmse', rmse, 3, 'mae', mae, 4, 'r2', r2, 5, 'explained_variance', explained_variance) AS (position, item, value)",
    ))
    rk = metrics.ranking_metrics(ratings, mf, ff, k)
    sections.append(rk.selectExpr(
        "'ranking' AS section",
        "stack(5, 1, 'map_at_k', map_at_k, 2, 'precision_at_k', precision_at_k, 3, 'mean_average_precision', mean_average_precision, "
        "4, 'ndcg_at_k', ndcg_at_k, 5, 'members', CAST(members AS DOUBLE)) AS (position, item, value)",
    ))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s.select("section", F.col("position").cast("int"), "item", F.col("value").cast("double")))
    return out.select("section", F.col("position").cast("int").alias("position"), "item", F.col("value").cast("double").alias("value"))
