"""Parsing raw rating and catalogue lines, with quarantine reasons, and upserts.

Every raw line gets exactly one outcome: parsed fields or a rejection reason
(the first failed rule).  Both parsers are column expressions, so a batch job
and a streaming job share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cleaning import latest, unpacked

_UNSIGNED = r"\A[0-9]+\z"
CATALOG_FIELDS = 24
GENRE_COUNT = 19
# Exactly GENRE_COUNT flags, each 0 or 1, joined by the field separator.
_FLAGS = r"\A[01](\|[01]){" + str(GENRE_COUNT - 1) + r"}\z"


def _strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(_l, 1, length(_l) - 1)")).otherwise(line)


def _without_cr(df: DataFrame, col: str = "line") -> DataFrame:
    return df.withColumn("_l", F.col(col)).withColumn("_l", _strip_cr(F.col("_l")))


def _is_bigint(field: Column) -> Column:
    """An unsigned decimal integer (leading zeros allowed) that fits in BIGINT."""
    return field.rlike(_UNSIGNED) & field.try_cast("bigint").isNotNull()


# ----------------------------------------------------------------------------
# rating lines: member id <tab> film id <tab> rating <tab> epoch seconds
# ----------------------------------------------------------------------------


def parse_rating_lines(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the parsed ``member_id, film_id, rating, ts``."""
    df = _without_cr(feed).withColumn("_p", F.split(F.col("_l"), "\t", -1))
    # The four fields, trimmed of spaces; a missing field is null (get is bounds-safe).
    for i in range(4):
        df = df.withColumn(f"_f{i}", F.trim(F.get(F.col("_p"), i)))
    f = [F.col(f"_f{i}") for i in range(4)]
    n = F.size("_p")
    all_int = _is_bigint(f[0]) & _is_bigint(f[1]) & _is_bigint(f[2]) & _is_bigint(f[3])
    reason = (
        F.when(F.trim(F.col("_l")) == "", "blank")
        .when(F.lower(f[0]) == "user id", "header")
        .when(n < 4, "field_count")
        .when(~all_int, "not_integer")
        .when(~f[2].try_cast("bigint").between(1, 5), "rating_range")
    )
    # Refer to the computed column so the rule chain is evaluated once per line.
    ok = F.col("reason").isNull()
    return df.withColumn("reason", reason).select(
        *feed.columns,
        "reason",
        F.when(ok, f[0].try_cast("bigint")).alias("member_id"),
        F.when(ok, f[1].try_cast("bigint")).alias("film_id"),
        F.when(ok, f[2].try_cast("int")).alias("rating"),
        F.when(ok, f[3].try_cast("bigint")).alias("ts"),
    )


def rating_events(parsed: DataFrame) -> DataFrame:
    """Distinct accepted events with their earliest arrival.

    Grouping aggregates partially on the map side, so a line resent many times
    costs one row per map task in the shuffle.
    """
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy("member_id", "film_id", "rating", "ts")
        .agg(F.min("received_at").alias("received_at"))
    )


def rejected_rating_lines(parsed: DataFrame) -> DataFrame:
    """Rejected feed lines with their reason, raw text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "received_at", "reason")


def upsert_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Each (member, film) pair's latest rating over the table and the feed.

    Existing rows count only with a rating from 1 to 5 and a time.  The
    greatest ``ts`` wins; on equal ``ts`` a feed event beats a table row, then
    the higher rating wins.  ``source`` tells where the winner came from.
    Applying the same events again leaves the result unchanged.  A table that an
    earlier merge wrote has a ``source`` too; its feed rows keep their precedence.
    """
    folded = F.col("source") == "feed" if "source" in ratings.columns else F.lit(False)
    table = ratings.where(F.col("rating").between(1, 5) & F.col("ts").isNotNull()).select(
        "member_id", "film_id", "rating", "ts", folded.cast("int").alias("_feed")
    )
    feed = events.select("member_id", "film_id", "rating", "ts", F.lit(1).alias("_feed"))
    ts, from_feed, rating = unpacked("_w", 2)
    return (
        table.unionByName(feed)
        .groupBy("member_id", "film_id")
        .agg(latest("ts", "_feed", "rating").alias("_w"))
        .select(
            "member_id",
            "film_id",
            rating.alias("rating"),
            ts.alias("ts"),
            F.when(from_feed == 1, "feed").otherwise("table").alias("source"),
        )
    )


# ----------------------------------------------------------------------------
# catalogue lines: id | title | release | video release | url | 19 genre flags
# ----------------------------------------------------------------------------


def parse_catalog_lines(drops: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the parsed film record columns."""
    df = _without_cr(drops).withColumn("_f", F.split(F.col("_l"), r"\|", -1))
    f = F.col("_f")
    flags = F.slice(f, 6, GENRE_COUNT)
    # Fields never contain the separator, so joining them back checks each is exactly 0 or 1.
    bad_flag = ~F.array_join(flags, "|").rlike(_FLAGS)
    reason = (
        F.when(F.col("_l") == "", "blank")
        .when(F.lower(f[0]) == "film id", "header")
        .when(F.size(f) < CATALOG_FIELDS, "field_count")
        .when(~_is_bigint(f[0]), "bad_id")
        .when(bad_flag, "bad_flag")
    )
    # Refer to the computed column so the rule chain is evaluated once per line.
    ok = F.col("reason").isNull()

    def text(i):
        return F.when(ok & (f[i] != ""), f[i])

    return df.withColumn("reason", reason).select(
        *drops.columns,
        "reason",
        F.when(ok, f[0].try_cast("bigint")).alias("film_id"),
        text(1).alias("title"),
        text(2).alias("release_date"),
        text(3).alias("video_release_date"),
        text(4).alias("url"),
        F.when(ok, flags.cast("array<int>")).alias("genre_flags"),
    )


FILM_COLUMNS = ["film_id", "title", "release_date", "video_release_date", "url", "genre_flags"]


def catalog_records(parsed: DataFrame) -> DataFrame:
    """Accepted catalogue lines as film records, repeats kept."""
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", *FILM_COLUMNS)


def rejected_catalog_lines(parsed: DataFrame) -> DataFrame:
    """Rejected catalogue lines with their reason, raw text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def upsert_films(films: DataFrame, records: DataFrame) -> DataFrame:
    """Apply catalogue records in delivery order (file, then line) to the film table.

    The last record naming a film replaces all of its columns; new ids are
    added.  Applying the same records twice gives the same table.
    """
    latest = (
        records.groupBy("film_id")
        .agg(F.max(F.struct("file", "line_no", *[c for c in FILM_COLUMNS if c != "film_id"])).alias("_r"))
        .select("film_id", *[F.col(f"_r.{c}").alias(c) for c in FILM_COLUMNS if c != "film_id"])
    )
    kept = films.select(*FILM_COLUMNS).join(latest.select("film_id"), "film_id", "left_anti")
    return kept.unionByName(latest)


def feed_latency(feed: DataFrame) -> DataFrame:
    """Per feed file: arrival, lines, accepted and rejected lines, and the mean and
    greatest delay (arrival minus event time, in seconds) of its accepted lines."""
    parsed = parse_rating_lines(feed)
    ok = F.col("reason").isNull()
    delay = F.when(ok, F.col("received_at").cast("long") - F.col("ts"))
    return parsed.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("rejected"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
