"""Jobs that profile and clean the rating, member and film tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import cleaning, history, profile, together
from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profile.rating_distribution(read_table(spark, base, "film_ratings"))


def ratings_per_member(spark: SparkSession, base: str) -> DataFrame:
    return profile.ratings_per_member(read_table(spark, base, "film_ratings"))


def ratings_per_film(spark: SparkSession, base: str) -> DataFrame:
    return profile.ratings_per_film(read_table(spark, base, "film_ratings"))


def films_per_year(spark: SparkSession, base: str) -> DataFrame:
    return profile.films_per_year(read_table(spark, base, "films"))


def age_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profile.age_histogram(read_table(spark, base, "members"))


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.dataset_profile(
        read_table(spark, base, "film_ratings"), read_table(spark, base, "films"), read_table(spark, base, "members")
    )


def film_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return profile.film_rating_summary(read_table(spark, base, "films"), read_table(spark, base, "film_ratings"))


def validate_ratings(spark: SparkSession, base: str) -> DataFrame:
    return profile.validate_ratings(
        read_table(spark, base, "film_ratings"), read_table(spark, base, "members"), read_table(spark, base, "films")
    )


def orphan_ratings(spark: SparkSession, base: str) -> DataFrame:
    return profile.orphan_ratings(
        read_table(spark, base, "film_ratings"), read_table(spark, base, "members"), read_table(spark, base, "films")
    )


def film_genres(spark: SparkSession, base: str) -> DataFrame:
    return profile.film_genres(read_table(spark, base, "films"), read_table(spark, base, "genres"))


def clean_members(spark: SparkSession, base: str) -> DataFrame:
    """Clean the member table and write it; returns the written table."""
    out = cleaning.clean_members(read_table(spark, base, "members"), read_table(spark, base, "occupations"))
    return write_and_read(out, "clean_members")


def latest_rating_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """Reduce the ratings to each pair's current rating and write that table."""
    out = cleaning.latest_rating_per_pair(read_table(spark, base, "film_ratings"))
    return write_and_read(out, "latest_ratings")


def to_interactions(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.to_interactions(read_table(spark, base, "film_ratings"))


def genre_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return profile.genre_rating_summary(
        read_table(spark, base, "films"), read_table(spark, base, "genres"), read_table(spark, base, "film_ratings")
    )


def member_activity(spark: SparkSession, base: str) -> DataFrame:
    return profile.member_activity(read_table(spark, base, "film_ratings"))


def ratings_per_day(spark: SparkSession, base: str) -> DataFrame:
    return profile.ratings_per_day(read_table(spark, base, "film_ratings"))


def genre_affinity_per_member(spark: SparkSession, base: str) -> DataFrame:
    return profile.genre_affinity(
        read_table(spark, base, "film_ratings"), read_table(spark, base, "films"), read_table(spark, base, "genres")
    )


def audience_genre_report(spark: SparkSession, base: str) -> DataFrame:
    """How each audience group, by gender, occupation and age, rates each genre."""
    return profile.audience_genres(*[read_table(spark, base, t) for t in ("film_ratings", "films", "genres", "members", "occupations")])


def films_rated_together(spark: SparkSession, base: str, k: int = 10, min_common: int = 5) -> DataFrame:
    """For every film, the films that the same members rate most alike; films without factors get neighbours too."""
    return together.films_rated_together(cleaning.latest_rating_per_pair(read_table(spark, base, "film_ratings")), k, min_common)


def rolling_film_audience(spark: SparkSession, base: str, days: int = 28) -> DataFrame:
    """For each film and day with ratings, the ratings and different raters of the last ``days`` days."""
    return history.rolling_audience(read_table(spark, base, "film_ratings"), days)
