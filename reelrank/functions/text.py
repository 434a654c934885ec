"""Column expressions for film titles and release dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be registered as SQL functions (see ``register_sql``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Year used when a release date has no readable year.
UNKNOWN_YEAR = 1900

# An optional sign followed only by ASCII digits, anchored at both ends of the input.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def release_year(date: Column) -> Column:
    """Year from the last four characters of a free-text date.

    The whole value is used when it is shorter than four characters.  When
    those characters are not an optional sign followed by digits (null and the
    empty string included) the year is 1900.  No range check is applied, so
    ``'95'`` gives 95, and ``'1995 '`` gives 1900 because a space is not a digit.
    """
    tail = F.right(date, F.lit(4))
    return F.when(tail.rlike(_SIGNED_DIGITS), tail.cast("int")).otherwise(F.lit(UNKNOWN_YEAR))


def clean_title(title: Column) -> Column:
    """Text before the first ``(`` (all of it when there is none); null stays null.

    Trailing spaces before the parenthesis are kept, as is case and Unicode.
    """
    return F.substring_index(title, "(", 1)


def split_words(text: Column) -> Column:
    """Split on single spaces, dropping trailing empty strings only.

    Leading and inner empty strings stay (``'Red  Moon'`` gives
    ``['Red', '', 'Moon']``); ``''`` gives ``['']`` and an all-space string
    gives ``[]``; null stays null.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when((trimmed == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def title_tokens(title: Column) -> Column:
    """Word tokens of a title: ``split_words(clean_title(title))``."""
    return split_words(clean_title(title))


# SQL bodies of the two rules, for ``CREATE TEMPORARY FUNCTION``.
RELEASE_YEAR_SQL = (
    "CASE WHEN right(d, 4) RLIKE '\\\\A[+-]?[0-9]+\\\\z' "
    "THEN CAST(right(d, 4) AS INT) ELSE 1900 END"
)
CLEAN_TITLE_SQL = "substring_index(t, '(', 1)"


def register_sql(spark: SparkSession) -> None:
    """Make ``release_year(date)`` and ``clean_title(title)`` callable from SQL."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION release_year(d STRING) RETURNS INT "
        f"RETURN {RELEASE_YEAR_SQL}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION clean_title(t STRING) RETURNS STRING "
        f"RETURN {CLEAN_TITLE_SQL}"
    )
