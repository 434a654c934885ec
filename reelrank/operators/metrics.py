"""Regression and ranking quality of a factor model.

Regression metrics compare each observed rating with its score.  Ranking
metrics compare each member's ranking of the whole catalogue (score
descending, film id ascending) with the member's relevant films: by default
every film the member rated, whatever the rating.  Only the rank of each
relevant film is needed, and ``operators.blocks.target_ranks`` finds it as one
plus the number of films that beat it, so no member's full ranking is ever
sorted or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.functions.vectors import factor_rank
from reelrank.operators import blocks
from reelrank.operators.ranking import nearest_to, recommend_top_k, vector_of
from reelrank.operators.scoring import actual_vs_predicted


def regression_summary(pairs: DataFrame, label_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, R² and explained variance of ``pairs``, with the pair count.

    R² is ``1 - mse / var_pop(label)`` (null when the labels do not vary);
    explained variance is ``mean((prediction - mean(label))^2)``, Spark's
    definition, not a ratio.  Swapping the two columns changes only those two.
    """
    a, p = F.col(label_col), F.col(prediction_col)
    err = a - p
    mse = F.avg(err * err)
    var_a = F.var_pop(a)
    return pairs.agg(
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(var_a != 0, 1 - mse / var_a).alias("r2"),
        (F.var_pop(p) + F.pow(F.avg(p) - F.avg(a), 2)).alias("explained_variance"),
        F.count(F.lit(1)).alias("n"),
    )


def regression_metrics(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE, R² and explained variance (not a ratio) over scored ratings, with n."""
    return regression_summary(actual_vs_predicted(ratings, member_factors, film_factors))


def mse(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Mean squared error of the scores against the ratings, with the pair count."""
    return regression_metrics(ratings, member_factors, film_factors).select("mse", "n")


def rmse(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Root mean squared error of the scores against the ratings, with the pair count."""
    return regression_metrics(ratings, member_factors, film_factors).select("rmse", "n")


def relevant_films(ratings: DataFrame) -> DataFrame:
    """Per member, the ascending distinct film ids it rated (any rating)."""
    return ratings.select("member_id", "film_id").distinct().groupBy("member_id").agg(
        F.array_sort(F.collect_list("film_id")).alias("films")
    )


def relevant_ranks(relevant: DataFrame, member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Rank of each relevant (member, film) pair in the member's full ranking.

    ``relevant`` holds ``member_id`` and ``film_id`` rows.  Members without
    factors are left out; a relevant film without factors gets a null rank.
    Output ``(member_id, film_id, rank)``, one row per distinct pair.
    """
    # Every relevant pair is a target; a film without factors gets no rank.
    targets = relevant.select(F.col("member_id").alias("q_id"), F.col("film_id").alias("c_id"))
    queries = member_factors.select(F.col("member_id").alias("id"), "features")
    cands = film_factors.select(F.col("film_id").alias("id"), "features")
    return blocks.target_ranks(queries, cands, targets, rank=factor_rank(film_factors)).select(
        F.col("q_id").alias("member_id"), F.col("c_id").alias("film_id"), "rank"
    )


def ranked_vs_relevant(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Rank of each rated film in its member's ranking; null when the film has no factors."""
    return relevant_ranks(ratings, member_factors, film_factors)


def _idcg(n_col, k: int):
    upto = F.least(n_col, F.lit(k))
    return F.aggregate(
        F.sequence(F.lit(1), upto),
        F.lit(0.0).cast("double"),
        lambda acc, i: acc + 1.0 / F.log2(i.cast("double") + 1.0),
    )


def per_member_ranking(relevant: DataFrame, member_factors: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """Per counted member: n, and the sums behind AP@k, precision@k, AP and NDCG@k.

    A member counts when it has factors and at least one relevant film.  Hits
    are relevant films at rank r; h(r) is the number of hits at ranks up to r.
    """
    return member_sums(relevant_ranks(relevant, member_factors, film_factors), k)


def member_sums(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Per member, from ``(member_id, film_id, rank)`` of its relevant films (rank null
    when the film is not ranked): n and the sums behind AP@k, precision@k, AP, NDCG@k."""
    # Unranked films sort last and are never hits; h numbers the hits by rank.
    h = F.row_number().over(Window.partitionBy("member_id").orderBy(F.col("rank").asc_nulls_last()))
    r = F.col("rank").cast("double")
    hit = F.col("rank").isNotNull()
    in_k = hit & (F.col("rank") <= k)
    return (
        ranks.withColumn("h", h)
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(in_k, F.col("h") / r).otherwise(0.0)).alias("ap_k_sum"),
            F.sum(F.when(in_k, 1).otherwise(0)).alias("hits_k"),
            F.sum(F.when(hit, F.col("h") / r).otherwise(0.0)).alias("ap_sum"),
            F.sum(F.when(in_k, 1.0 / F.log2(r + 1.0)).otherwise(0.0)).alias("dcg_k"),
        )
    )


def _ap_at_k(k: int):
    return F.when(F.col("n") == 0, F.lit(1.0)).otherwise(F.col("ap_k_sum") / F.least(F.col("n"), F.lit(k)))


def average_precision_at_k(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """AP@k per member with factors and ratings, dividing by min(n, k)."""
    per = per_member_ranking(ratings, member_factors, film_factors, k)
    return per.select("member_id", _ap_at_k(k).alias("ap"))


def top_k_sums(relevant: DataFrame, member_factors: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """Per counted member: n, and the sums behind AP@k, precision@k and NDCG@k.

    Only the k best films of a member matter to these, so the relevant films are
    joined with them and no other film is ranked.
    """
    members = member_factors.select("member_id").distinct()
    pairs = relevant.select("member_id", "film_id").distinct().join(members, "member_id", "left_semi")
    top = recommend_top_k(member_factors, film_factors, k).select("member_id", "film_id", "rank")
    hits = pairs.join(top, ["member_id", "film_id"], "left").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("rank")).alias("_ranks")
    )

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    return hits.select(
        "member_id",
        "n",
        total(F.transform("_ranks", lambda r, i: (i + 1) / r)).alias("ap_k_sum"),
        F.size("_ranks").alias("hits_k"),
        total(F.transform("_ranks", lambda r: 1.0 / F.log2(r + 1.0))).alias("dcg_k"),
    )


def average_precision_at_k(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """AP@k per member with factors and ratings, dividing by min(n, k)."""
    return top_k_sums(ratings, member_factors, film_factors, k).select("member_id", _ap_at_k(k).alias("ap"))


def _measures(k: int) -> dict:
    """Each ranking measure as a mean over the rows of members."""
    return {
        "map_at_k": F.avg(_ap_at_k(k)),
        "precision_at_k": F.avg(F.col("hits_k") / F.lit(float(k))),
        "mean_average_precision": F.avg(F.col("ap_sum") / F.col("n")),
        "ndcg_at_k": F.avg(F.col("dcg_k") / _idcg(F.col("n"), k)),
    }


def ranking_summary(per: DataFrame, k: int = 10, names=("map_at_k", "precision_at_k", "mean_average_precision", "ndcg_at_k")) -> DataFrame:
    """The named measures averaged over members, with the member count."""
    return per.agg(*[_measures(k)[name].alias(name) for name in names], F.count(F.lit(1)).alias("members"))


def ranking_metrics(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """All four ranking measures in one row, every rated film relevant."""
    return ranking_summary(per_member_ranking(ratings, member_factors, film_factors, k), k)


def map_at_k(ratings, member_factors, film_factors, k: int = 10) -> DataFrame:
    return ranking_summary(top_k_sums(ratings, member_factors, film_factors, k), k, ["map_at_k"])


def precision_at_k(ratings, member_factors, film_factors, k: int = 10) -> DataFrame:
    return ranking_summary(top_k_sums(ratings, member_factors, film_factors, k), k, ["precision_at_k"])


def mean_average_precision(ratings, member_factors, film_factors, k: int = 10) -> DataFrame:
    return ranking_metrics(ratings, member_factors, film_factors, k).select("mean_average_precision", "members")


def ndcg_at_k(ratings, member_factors, film_factors, k: int = 10) -> DataFrame:
    return ranking_summary(top_k_sums(ratings, member_factors, film_factors, k), k, ["ndcg_at_k"])


def apk_for_member(ratings: DataFrame, member_factors: DataFrame, film_factors: DataFrame, member: int, k: int = 10) -> DataFrame:
    """AP@k of one member's top k against the films it rated; 1.0 when it rated none.

    Fails when the member has no factors.
    """
    top = nearest_to(vector_of(member_factors, "member_id", member, "member"), film_factors, "film_id", k)
    rated = ratings.where(F.col("member_id") == F.lit(member)).select("film_id").distinct()
    n = rated.agg(F.count(F.lit(1)).alias("n"))
    hits = top.join(rated, "film_id").withColumn("h", F.row_number().over(Window.orderBy("rank")))
    s = hits.agg(F.sum(F.col("h") / F.col("rank")).alias("s"))
    # n and s are single aggregated rows; joining them on a constant keeps one row.
    one = n.withColumn("_k", F.lit(1)).join(s.withColumn("_k", F.lit(1)), "_k")
    return one.select(
        F.lit(member).cast("bigint").alias("member_id"),
        F.when(F.col("n") == 0, F.lit(1.0)).otherwise(F.coalesce(F.col("s"), F.lit(0.0)) / F.least(F.col("n"), F.lit(k))).alias("ap"),
    )


def popularity_baseline(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Ranking metrics of recommending the same popularity order to every member.

    Films are ranked once for everybody by their number of rating rows
    (descending, film id ascending); every member with ratings is evaluated
    against the films it rated, as ``ranking_metrics`` does for the model.
    The ranking is numbered with range partitions, not a single-task window.
    """
    from reelrank.operators.ordering import global_positions

    popularity = ratings.groupBy("film_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_positions(popularity, [F.col("_n").desc(), F.col("film_id").asc()]).select(
        "film_id", F.col("_seq").cast("int").alias("rank")
    )
    relevant = ratings.select("member_id", "film_id").distinct()
    return ranking_summary(member_sums(relevant.join(ranked, "film_id", "left"), k), k)
