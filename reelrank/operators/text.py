"""Film titles and release dates: cleaning, tokens, vocabulary and term vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import clean_title, register_sql, release_year, title_tokens
from reelrank.operators.ordering import global_positions


def release_years(films: DataFrame) -> DataFrame:
    """Each film's release date and the year read from it (1900 when unreadable)."""
    return films.select("film_id", "release_date", release_year(F.col("release_date")).alias("year"))


def clean_titles(films: DataFrame) -> DataFrame:
    """Each film's title up to its first '('."""
    return films.select("film_id", clean_title(F.col("title")).alias("title_clean"))


def tokenize_titles(films: DataFrame) -> DataFrame:
    """Each film's cleaned title split on single spaces (trailing empties dropped)."""
    return films.select("film_id", title_tokens(F.col("title")).alias("tokens"))


def title_vocabulary(films: DataFrame) -> DataFrame:
    """Distinct title tokens numbered from 0 in binary (UTF-8 byte) order."""
    terms = films.select(F.explode(title_tokens(F.col("title"))).alias("term")).distinct()
    numbered = global_positions(terms, [F.col("term").asc()])
    return numbered.select("term", (F.col("_seq") - 1).cast("int").alias("term_id"))


def title_term_vectors(films: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Binary bag of words per film: ascending distinct term ids, and the vocabulary size.

    ``[]`` for a film without tokens and null for a null title.
    """
    vocab = title_vocabulary(films) if vocabulary is None else vocabulary
    size = vocab.count()
    tokens = films.select("film_id", F.explode_outer(title_tokens(F.col("title"))).alias("term"), F.col("title").isNull().alias("_null"))
    per_film = (
        tokens.join(vocab, "term", "left")
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"), F.max("_null").alias("_null"))
    )
    return per_film.select(
        "film_id",
        F.when(F.col("_null"), F.lit(None).cast("array<int>")).otherwise(F.col("term_ids")).alias("term_ids"),
        F.lit(size).cast("int").alias("size"),
    )


FILM_PROJECTION_SQL = "SELECT film_id, release_year(release_date) AS year, clean_title(title) AS title_clean FROM films"


def sql_film_projection(spark: SparkSession, films: DataFrame) -> DataFrame:
    """Register the year and title rules as SQL functions and ``films`` as a view, then project it."""
    register_sql(spark)
    films.createOrReplaceTempView("films")
    return spark.sql(FILM_PROJECTION_SQL)
