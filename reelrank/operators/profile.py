"""Profiles of the rating data: distributions, skew, histograms and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cleaning import clean_members, latest_rating_per_pair
from reelrank.operators.spreading import lookup, spread

from reelrank.functions.text import release_year


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, null ratings as one group, ordered null first."""
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("rating").asc_nulls_first())
    )


def ratings_per_member(ratings: DataFrame) -> DataFrame:
    """Rows per member, every row counted; ordered by count, then member."""
    return (
        ratings.groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("n", "member_id")
    )


def ratings_per_film(ratings: DataFrame) -> DataFrame:
    """Rows per film, every row counted; ordered by count, then film."""
    return (
        ratings.groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("n", "film_id")
    )


def films_per_year(films: DataFrame) -> DataFrame:
    """Films per release year (1900 for unreadable dates), ordered by year."""
    return (
        films.select(release_year(F.col("release_date")).alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def age_histogram(members: DataFrame, max_age: int = 80, bins: int = 16) -> DataFrame:
    """Equal-width age histogram with empty buckets included.

    The width is ``max_age // bins``.  Buckets start at 0, width, 2 width, ...
    for every start below ``max_age + width``; each holds ages from its start
    to start + width - 1.  Null, negative and larger ages are not counted.
    """
    step = max_age // bins
    if step < 1:
        raise ValueError(f"bucket width max_age // bins must be at least 1, got {max_age} // {bins}")
    n_buckets = -(-(max_age + step) // step)
    upper = n_buckets * step
    age = F.col("age")
    counts = (
        members.where(age.isNotNull() & (age >= 0) & (age < upper))
        .groupBy((F.floor(age / step) * step).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = members.sparkSession
    buckets = spark.range(0, upper, step).select(F.col("id").cast("int").alias("bucket"))
    return (
        buckets.join(F.broadcast(counts), "bucket", "left")
        .select("bucket", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bucket")
    )


def dataset_profile(ratings: DataFrame, films: DataFrame, members: DataFrame) -> DataFrame:
    """The four distributions above stacked as ``(series, bucket, n)``."""
    parts = [
        rating_distribution(ratings).select(F.lit("rating").alias("series"), F.col("rating").cast("bigint").alias("bucket"), "n"),
        ratings_per_member(ratings).select(F.lit("member").alias("series"), F.col("member_id").cast("bigint").alias("bucket"), "n"),
        films_per_year(films).select(F.lit("year").alias("series"), F.col("year").cast("bigint").alias("bucket"), "n"),
        age_histogram(members).select(F.lit("age").alias("series"), F.col("bucket").cast("bigint").alias("bucket"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _valid(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").between(1, 5))


def film_rating_summary(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue film: title, valid ratings (1-5), distinct raters, mean rating."""
    per_film = _valid(ratings).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("member_id").alias("raters"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )
    return films.select("film_id", "title").join(per_film, "film_id", "left").select(
        "film_id",
        "title",
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"),
        "mean_rating",
    )


def validate_ratings(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Counts of eight kinds of defect in the ratings table, one row each."""
    r, ts = F.col("rating"), F.col("ts")

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    known_m = members.select("member_id", F.lit(True).alias("_km"))
    known_f = films.select("film_id", F.lit(True).alias("_kf"))
    tagged = ratings.join(known_m, "member_id", "left").join(known_f, "film_id", "left")
    simple = tagged.agg(
        flag(r.isNull()).alias("rating_null"),
        flag(r.isNotNull() & ~r.between(1, 5)).alias("rating_out_of_range"),
        flag(ts.isNull()).alias("ts_null"),
        flag(ts <= 0).alias("ts_not_positive"),
        flag(F.col("_km").isNull()).alias("unknown_member"),
        flag(F.col("_kf").isNull()).alias("unknown_film"),
    )
    names = ["rating_null", "rating_out_of_range", "ts_null", "ts_not_positive", "unknown_member", "unknown_film"]
    stack_args = ", ".join(f"'{n}', {n}" for n in names)
    per_kind = simple.selectExpr(f"stack({len(names)}, {stack_args}) AS (problem, rows)")

    # One grouping by the whole row serves both repeat counts (nulls group together).
    per_row = ratings.groupBy("member_id", "film_id", "rating", "ts").agg(F.count(F.lit(1)).alias("_c"))
    exact = per_row.agg((F.sum("_c") - F.count(F.lit(1))).alias("rows")).select(F.lit("exact_repeat").alias("problem"), "rows")
    pairs = (
        per_row.groupBy("member_id", "film_id")
        .agg(F.sum("_c").alias("_c"))
        .agg((F.sum("_c") - F.count(F.lit(1))).alias("rows"))
        .select(F.lit("repeated_pair").alias("problem"), "rows")
    )
    return (
        per_kind.unionByName(exact)
        .unionByName(pairs)
        .select("problem", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )


def orphan_ratings(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings whose member or film is missing from its dimension table."""
    known_m = members.select("member_id", F.lit(True).alias("_km"))
    known_f = films.select("film_id", F.lit(True).alias("_kf"))
    tagged = ratings.join(known_m, "member_id", "left").join(known_f, "film_id", "left")
    missing = (
        F.when(F.col("_km").isNull() & F.col("_kf").isNull(), "both")
        .when(F.col("_km").isNull(), "member")
        .when(F.col("_kf").isNull(), "film")
    )
    return (
        tagged.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("member_id", "film_id", "rating", "ts", "missing")
    )


def film_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per film and genre flag set to 1, with the genre's name.

    ``genres`` is a fixed list of 19 names, so it is broadcast.
    """
    flags = films.select("film_id", F.posexplode("genre_flags").alias("genre_id", "flag")).where(F.col("flag") == 1)
    return flags.join(F.broadcast(genres), "genre_id").select(
        "film_id", F.col("genre_id").cast("int").alias("genre_id"), "genre"
    )


def genre_rating_summary(films: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: films flagged with it, their valid ratings (1-5), distinct raters and mean rating.

    A film counts under each of its genres.  Ratings are first summed per member
    and genre, so that tasks hold a few sums for each member, not one for each
    rated film, and raters need no distinct count.
    """
    fg = film_genres(films, genres)
    films_per_genre = fg.groupBy("genre_id", "genre").agg(F.count(F.lit(1)).alias("films"))
    per_member = _valid(ratings).join(fg.select("film_id", "genre_id"), "film_id").groupBy("member_id", "genre_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    rated = per_member.groupBy("genre_id").agg(
        F.sum("_n").alias("ratings"), F.count("member_id").alias("raters"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")
    )
    return films_per_genre.join(rated, "genre_id", "left").select(
        F.col("genre_id").cast("int").alias("genre_id"),
        "genre",
        F.col("films").cast("bigint").alias("films"),
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"),
        "mean_rating",
    )


def member_activity(ratings: DataFrame) -> DataFrame:
    """Per member with valid ratings (1-5, known time): first and last time, ratings, films, mean."""
    valid = ratings.where(F.col("rating").between(1, 5) & F.col("ts").isNotNull())
    return valid.groupBy("member_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("film_id").alias("films"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def ratings_per_day(ratings: DataFrame) -> DataFrame:
    """Valid ratings (1-5, positive time) per UTC calendar day of their time, by day."""
    valid = ratings.where(F.col("rating").between(1, 5) & (F.col("ts") > 0))
    day = F.to_date(F.from_unixtime(F.col("ts"), "yyyy-MM-dd"))
    return (
        valid.groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
        .orderBy("day")
    )


def genre_affinity(ratings: DataFrame, films: DataFrame, genres: DataFrame) -> DataFrame:
    """Per member and genre: the member's valid ratings (1-5) of films with that genre,
    their share of the member's valid ratings, and their mean.

    Ratings are reduced per (member, film) before the genre join and the
    member totals come from a separate aggregate, so a member with a huge
    history costs one row per genre, not one per rating, after the first step.
    """
    valid = _valid(ratings)
    per_pair = valid.groupBy("member_id", "film_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    totals = valid.groupBy("member_id").agg(F.count(F.lit(1)).alias("_total"))
    by_genre = (
        per_pair.join(film_genres(films, genres), "film_id")
        .groupBy("member_id", "genre_id", "genre")
        .agg(F.sum("_n").alias("ratings"), F.sum("_s").alias("_s"))
    )
    return by_genre.join(totals, "member_id").select(
        "member_id",
        "genre_id",
        "genre",
        F.col("ratings").cast("bigint").alias("ratings"),
        (F.col("ratings") / F.col("_total")).alias("share"),
        (F.col("_s") / F.col("ratings")).alias("mean_rating"),
    )


def audience_genres(ratings: DataFrame, films: DataFrame, genres: DataFrame, members: DataFrame, occupations: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating per genre for all members and by gender, occupation and age.

    Only current ratings count, once under every genre of the film.  ``audience`` is
    null for dimension ``all`` and for members whose value is unknown.  Ratings are
    first summed per member and genre, so the four breakdowns multiply these sums only
    and raters need no distinct count.  Tasks hold a bounded number of pairs.
    """
    rated = latest_rating_per_pair(spread(ratings, "member_id", "film_id")).select("member_id", "film_id", "rating")
    per_member = rated.join(lookup(film_genres(films, genres), 64), "film_id").groupBy("member_id", "genre_id", "genre").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    bucket = (F.floor(F.col("age") / 5) * 5).cast("int").cast("string")
    values = {"all": F.lit(None).cast("string"), "gender": F.col("gender"), "occupation": F.col("occupation"), "age": bucket}
    audiences = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("audience")) for name, value in values.items()])
    return (
        per_member.join(clean_members(members, occupations), "member_id", "left")
        .select("member_id", "genre_id", "genre", "_n", "_s", F.inline(audiences))
        .groupBy("dimension", "audience", "genre_id", "genre")
        .agg(F.sum("_n").alias("ratings"), F.count(F.lit(1)).alias("raters"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))
    )
