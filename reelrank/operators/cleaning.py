"""Cleaning and reshaping of the rating and member tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest id the factor model accepts: ids are stored as 32-bit integers.
MAX_MODEL_ID = 2147483647


def clean_members(members: DataFrame, occupations: DataFrame) -> DataFrame:
    """Members with standardised demographics.

    Ages outside 1-100 become null; gender is trimmed and upper-cased and kept
    only when ``M`` or ``F``; occupation is trimmed and lower-cased and becomes
    ``other`` when not in ``occupations``; zip codes stay text, trimmed, with
    empty turned to null.  ``complete`` says all four are present.
    ``occupations`` is a fixed list of 21 names, so it is broadcast.
    """
    known = occupations.select(F.col("occupation").alias("_occ"), F.lit(True).alias("_known"))
    age = F.col("age")
    gender = F.upper(F.trim(F.col("gender")))
    occ = F.lower(F.trim(F.col("occupation")))
    zip_code = F.trim(F.col("zip_code"))
    cleaned = (
        members.select(
            "member_id",
            F.when(age.between(1, 100), age).cast("int").alias("age"),
            F.when(gender.isin("M", "F"), gender).alias("gender"),
            occ.alias("_occ"),
            F.when(zip_code != "", zip_code).alias("zip_code"),
        )
        .join(F.broadcast(known), "_occ", "left")
        .select(
            "member_id",
            "age",
            "gender",
            F.when(F.col("_occ").isNull(), F.lit(None).cast("string"))
            .when(F.col("_known"), F.col("_occ"))
            .otherwise(F.lit("other"))
            .alias("occupation"),
            "zip_code",
        )
    )
    complete = F.col("age").isNotNull() & F.col("gender").isNotNull() & F.col("occupation").isNotNull() & F.col("zip_code").isNotNull()
    return cleaned.withColumn("complete", complete)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a rating from 1 to 5 and a known time."""
    return ratings.where(F.col("rating").between(1, 5) & F.col("ts").isNotNull())


def packed(first: str, *digits: str) -> Column:
    """A bigint and one-digit numbers as one decimal that sorts by them in turn.

    Spark keeps the maximum of a decimal in a hash table; that of a struct needs a sort.
    """
    value = F.col(first).cast("decimal(19,0)")
    for name in digits:
        value = (value * 10 + F.col(name)).cast("decimal(25,0)")
    return value


def leading(column: str, digits: int) -> Column:
    """The first number of a ``packed`` column with so many digits."""
    return F.floor(F.col(column) / F.lit(10**digits)).cast("bigint")


def digit(column: str, place: int) -> Column:
    """The one-digit number of a ``packed`` column at ``place``, counted from the end."""
    return F.pmod(F.floor(F.col(column) / F.lit(10**place)), F.lit(10)).cast("int")


# Numbers below this, and above its negative, leave room for two digits of four bits in a bigint.
_SHORT = 2**54


def latest(first: str, *digits: str) -> Column:
    """The greatest value of a bigint column with its one-digit numbers, which decide among equals; an aggregate.

    Values of usual size are compared as a bigint, which is many times faster than the
    decimals that the others need.  ``unpacked`` gives the numbers back.
    """
    short = F.col(first).between(-_SHORT, _SHORT - 1)
    value = F.col(first)
    for name in digits:
        value = F.shiftleft(value, 4) + F.col(name)
    return F.struct(F.max(F.when(short, value)).alias("short"), F.max(F.when(~short, packed(first, *digits))).alias("long"))


def unpacked(column: str, digits: int) -> list[Column]:
    """The bigint of a ``latest`` column and its one-digit numbers."""
    short, long = f"{column}.short", f"{column}.long"
    is_long = F.col(short).isNull() | F.coalesce(F.col(long) > 0, F.lit(False))
    numbers = [F.when(is_long, leading(long, digits)).otherwise(F.shiftright(short, 4 * digits))]
    for place in reversed(range(digits)):
        numbers.append(F.when(is_long, digit(long, place)).otherwise(F.shiftright(short, 4 * place).bitwiseAND(F.lit(15)).cast("int")))
    return numbers


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Each member's current rating of each film.

    Among valid rows of a pair the latest ``ts`` wins, then the higher rating;
    ``times`` counts the pair's valid rows.  Grouping by the pair aggregates
    partially on the map side, so a pair rated many times costs one row per
    map task in the shuffle.
    """
    ts, rating = unpacked("_l", 1)
    return (
        valid_ratings(ratings)
        .groupBy("member_id", "film_id")
        .agg(latest("ts", "rating").alias("_l"), F.count(F.lit(1)).alias("times"))
        .select("member_id", "film_id", rating.alias("rating"), ts.alias("ts"), "times")
    )


def checked_ids(df: DataFrame, columns=("member_id", "film_id")) -> DataFrame:
    """Fail the job, naming the column, when an id does not fit the model's 32-bit range."""
    out = df
    for c in columns:
        bad = F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > MAX_MODEL_ID)
        shown = F.coalesce(F.col(c).cast("string"), F.lit("null"))
        failure = F.raise_error(F.concat(F.lit(f"{c} outside 0..{MAX_MODEL_ID}: "), shown)).cast("boolean")
        out = out.where(F.when(bad, failure).otherwise(F.lit(True)))
    return out


def to_interactions(ratings: DataFrame) -> DataFrame:
    """(member, film, rating as double) for rows with a rating; ids must fit 32 bits."""
    kept = ratings.where(F.col("rating").isNotNull())
    return checked_ids(kept).select(
        F.col("member_id").cast("bigint").alias("member_id"),
        F.col("film_id").cast("bigint").alias("film_id"),
        F.col("rating").cast("double").alias("rating"),
    )
