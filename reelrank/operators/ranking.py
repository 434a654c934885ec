"""Ranking films for members, and film/member neighbour lists, from factor tables.

All of these need a score for every (query, candidate) pair; they go through
``operators.blocks`` so that only the requested rows ever leave a task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from reelrank.functions.vectors import cosine, dot, factor_rank, norm
from reelrank.operators import blocks
from reelrank.session import checkpoint_dir


#: More than twice the greatest film id.
_ID_ROOM = Decimal(10**20)


def _as_vectors(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(F.col(key).alias("id"), "features")


def score_all_pairs(member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Score of every member with every film: ``members x films`` rows."""
    out = blocks.all_pairs(_as_vectors(member_factors, "member_id"), _as_vectors(film_factors, "film_id"))
    return out.select(F.col("q_id").alias("member_id"), F.col("c_id").alias("film_id"), "score")


def rank_all_films(member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Every film ranked for every member: score descending, then film id ascending."""
    out = blocks.all_pairs(
        _as_vectors(member_factors, "member_id"), _as_vectors(film_factors, "film_id"), with_rank=True
    )
    return out.select(F.col("q_id").alias("member_id"), F.col("pos").alias("rank"), F.col("c_id").alias("film_id"), "score")


def recommend_top_k(member_factors: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """The k best films of every member with factors, already-rated films included."""
    out = blocks.top_k(_as_vectors(member_factors, "member_id"), _as_vectors(film_factors, "film_id"), k)
    return out.select(F.col("q_id").alias("member_id"), F.col("pos").alias("rank"), F.col("c_id").alias("film_id"), "score")


def recommend_unrated(member_factors: DataFrame, film_factors: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k best films of every member with factors among those that ``ratings`` has no row of theirs for."""
    seen = ratings.select(F.col("member_id").alias("q_id"), F.col("film_id").alias("c_id")).distinct()
    out = blocks.top_k_unseen(_as_vectors(member_factors, "member_id"), _as_vectors(film_factors, "film_id"), seen, k)
    return out.select(F.col("q_id").alias("member_id"), F.col("pos").alias("rank"), F.col("c_id").alias("film_id"), "score")


def attach_titles(recs: DataFrame, films: DataFrame) -> DataFrame:
    """Add each film's title (null when the film has no row) with one left join."""
    return recs.join(films.select("film_id", "title"), "film_id", "left")


def recommendations_with_titles(member_factors: DataFrame, film_factors: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """Top k films with titles and scores for every member with factors."""
    recs = recommend_top_k(member_factors, film_factors, k)
    return attach_titles(recs, films).select("member_id", "rank", "film_id", "title", "score")


def _likeness_key(likeness: Column, film: Column) -> Column:
    """A likeness from -1 to 1 and a film id as one decimal: the greater likeness is greater, then the smaller id.

    Spark keeps the maximum of a decimal in a hash table; that of a struct needs a sort of all
    rows.  Likenesses are told apart down to 2^-53, the precision of a double near 1.
    """
    steps = (likeness * F.lit(2.0**53)).cast("bigint").cast("decimal(16,0)")
    return steps * F.lit(_ID_ROOM) - film.cast("decimal(19,0)")


def _likeness_and_id(key: Column) -> tuple[Column, Column]:
    """The two values of a ``_likeness_key``."""
    steps = F.round(key / F.lit(_ID_ROOM)).cast("decimal(16,0)")
    return steps.cast("double") / F.lit(2.0**53), (steps * F.lit(_ID_ROOM) - key).cast("bigint")


def explain_recommendations(member_factors: DataFrame, film_factors: DataFrame, films: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k best films of every member, each with the film they liked that resembles it most.

    ``ratings`` holds one row for each rated pair; a film is liked from a rating of 4 on.  The
    likeness is the cosine of the films' vectors, ties go to the smaller film id, and a film
    never explains itself.  Without a liked film to compare, the explanation is null.  A task
    keeps only the best film so far of each recommendation, however many a member rated.
    """
    length = factor_rank(film_factors)
    vectors = film_factors.withColumn("_n", norm(F.col("features"), length)).where((F.col("_n") > 0) & (F.col("_n") < float("inf")))
    liked = ratings.where("rating >= 4").select("member_id", F.col("film_id").alias("because_film_id"))
    liked = liked.join(vectors.select(F.col("film_id").alias("because_film_id"), F.col("features").alias("_b"), F.col("_n").alias("_nb")), "because_film_id")
    best = recommend_top_k(member_factors, film_factors, k).join(vectors.select("film_id", F.col("features").alias("_a"), F.col("_n").alias("_na")), "film_id", "left")
    # Pairs that don't count are null and never win.
    counts = F.col("_a").isNotNull() & (F.col("because_film_id") != F.col("film_id"))
    likeness = _likeness_key(cosine(F.col("_a"), F.col("_b"), F.col("_na"), F.col("_nb"), length), F.col("because_film_id"))
    found = best.join(liked, "member_id", "left").groupBy("member_id", "rank", "film_id").agg(F.max(F.when(counts, likeness)).alias("top"))
    similarity, because = _likeness_and_id(F.col("top"))
    titled = attach_titles(found.select("member_id", "rank", "film_id", similarity.alias("similarity"), because.alias("because_film_id")), films)
    names = films.select(F.col("film_id").alias("because_film_id"), F.col("title").alias("because_title"))
    return titled.join(names, "because_film_id", "left").select("member_id", "rank", "film_id", "title", "because_film_id", "because_title", "similarity")


def vector_of(factors: DataFrame, key: str, value, what: str) -> list[float]:
    """The one vector of ``value``; fails when it is missing or not unique."""
    rows = factors.where(F.col(key) == F.lit(value)).select("features").take(2)
    if len(rows) != 1 or not rows[0]["features"]:
        raise ValueError(f"no factors for {what} {value}")
    return rows[0]["features"]


def nearest_to(vector: list[float], factors: DataFrame, key: str, k: int, measure=dot) -> DataFrame:
    """``(rank, key, score)`` of the k best rows for one vector; null scores last, ties by key.

    The vector is part of the plan, so every task of the scan keeps its own k best
    rows and nothing else is moved.
    """
    value = measure(F.array(*map(F.lit, vector)), F.col("features"), rank=len(vector))
    scored = factors.select(key, value.alias("score")).select(key, F.when(~F.isnan("score"), F.col("score")).alias("score"))
    order = [F.col("score").desc_nulls_last(), F.col(key).asc()]
    best = scored.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "score")


def recommend_for_member(
    member_factors: DataFrame, film_factors: DataFrame, films: DataFrame, member: int, k: int = 10
) -> DataFrame:
    """Top k films with titles for one member; fails when the member has no factors."""
    recs = nearest_to(vector_of(member_factors, "member_id", member, "member"), film_factors, "film_id", k)
    return attach_titles(recs, films).select("rank", "film_id", "title", "score")


def _similar_to(factors: DataFrame, key: str, value, k: int, what: str) -> DataFrame:
    """Cosine of every vector with one query vector; the k best, nulls last, ties by id."""
    return nearest_to(vector_of(factors, key, value, what), factors, key, k, cosine).withColumnRenamed("score", "similarity")


def similar_films(film_factors: DataFrame, film: int, k: int = 10) -> DataFrame:
    """The k films closest in cosine to ``film`` (itself included)."""
    return _similar_to(film_factors, "film_id", film, k, "film")


def similar_members(member_factors: DataFrame, member: int, k: int = 10) -> DataFrame:
    """The k members closest in cosine to ``member`` (itself included)."""
    return _similar_to(member_factors, "member_id", member, k, "member")


def similar_films_all(film_factors: DataFrame, k: int = 10) -> DataFrame:
    """For every film, the k most similar films by cosine (itself included), nulls last."""
    vecs = _as_vectors(film_factors, "film_id")
    out = blocks.top_k(vecs, vecs, k, metric="cosine")
    return out.select(
        F.col("q_id").alias("film_id"), F.col("pos").alias("rank"), F.col("c_id").alias("similar_film_id"), F.col("score").alias("similarity")
    )


def approx_similar_films_all(
    film_factors: DataFrame,
    k: int = 10,
    clusters: int | None = None,
    probes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``similar_films_all``: exact cosines, searched in a few clusters only.

    Unit-length film vectors are clustered with k-means (``clusters``, by
    default about the square root of the catalogue).  Each film is a candidate
    in its nearest cluster and, as a query, looks in its ``probes`` nearest
    clusters; the blocked scorer computes exact cosines inside each probed
    cluster.  Work per query falls from the whole catalogue to ``probes``
    clusters.  Zero vectors take no part.
    """
    vecs = film_factors.where(norm(F.col("features")) > 0).select(F.col("film_id").alias("id"), "features")
    n = vecs.count()
    c = clusters or max(1, int(round(n ** 0.5 / 2)))
    p = min(c, probes or max(1, int(round(c ** 0.5 * 1.5))))
    unit = vecs.select(
        "id", "features", array_to_vector(F.transform("features", lambda x: x / norm(F.col("features")))).alias("_u")
    )
    model = KMeans(k=c, seed=seed, featuresCol="_u", maxIter=10).fit(unit)
    centres = unit.sparkSession.createDataFrame(
        [(i, [float(x) for x in v]) for i, v in enumerate(model.clusterCenters())], "id bigint, features array<float>"
    )
    # Each film's nearest clusters feed both sides below: checkpoint them once.
    checkpoint_dir(vecs.sparkSession)
    nearest = blocks.top_k(vecs, centres, p, metric="cosine").checkpoint(eager=True)
    home = nearest.where(F.col("pos") == 1).select(F.col("q_id").alias("id"), F.col("c_id").alias("grp"))
    probe = nearest.select(F.col("q_id").alias("id"), F.col("c_id").alias("grp"))
    queries = probe.join(vecs, "id")
    cands = home.join(vecs, "id")
    out = blocks.grouped_top_k(queries, cands, k, metric="cosine")
    return out.select(
        F.col("q_id").alias("film_id"), F.col("pos").alias("rank"), F.col("c_id").alias("similar_film_id"), F.col("score").alias("similarity")
    )


def top_pair_cosine(member_factors: DataFrame, film_factors: DataFrame) -> DataFrame:
    """Per member: cosine of the top film with itself and with the second film."""
    top2 = recommend_top_k(member_factors, film_factors, 2)
    pair = (
        top2.groupBy("member_id")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("film_id"))).alias("first_film_id"),
            F.max(F.when(F.col("rank") == 2, F.col("film_id"))).alias("second_film_id"),
        )
        .where(F.col("second_film_id").isNotNull())
    )
    rank = factor_rank(film_factors)
    f1 = film_factors.select(F.col("film_id").alias("first_film_id"), F.col("features").alias("_a"))
    f2 = film_factors.select(F.col("film_id").alias("second_film_id"), F.col("features").alias("_b"))
    return (
        pair.join(f1, "first_film_id")
        .join(f2, "second_film_id")
        .select(
            "member_id",
            "first_film_id",
            "second_film_id",
            cosine(F.col("_a"), F.col("_a"), rank=rank).alias("self_cosine"),
            cosine(F.col("_a"), F.col("_b"), rank=rank).alias("pair_cosine"),
        )
    )
