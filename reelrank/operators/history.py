"""What changed when: film entries in force at a time, ratings by day of arrival, and audiences over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.operators.cleaning import digit, leading, packed
from reelrank.operators.spreading import spread

DAY_SECONDS = 86400
#: The first second of the year 10000.
END_OF_DATES = 253402300800


def film_history(films: DataFrame, records: DataFrame) -> DataFrame:
    """``(film_id, from_ts, until_ts, title, genre_flags, catalog_file)``: each film's entries with their time in force.

    Entries of ``films`` hold from the beginning (null).  A record of the catalogue holds from
    the first date in its file's path; files without one are left out.  Of all entries that
    have taken effect, the last in delivery order (file, then line) is in force.
    """
    # A lookahead also finds a date that begins within another run of digits and dashes.
    dates = F.expr(r"filter(transform(regexp_extract_all(file, '(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))', 1), d -> try_cast(d AS date)), d -> d IS NOT NULL)")
    dated = records.withColumn("from_ts", F.unix_date(F.get(dates, F.lit(0))).cast("bigint") * DAY_SECONDS).where("from_ts IS NOT NULL")
    base = films.select("film_id", F.lit(None).cast("bigint").alias("from_ts"), F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"), "title", "genre_flags")
    entries = base.unionByName(dated.select(*base.columns))
    by_time = Window.partitionBy("film_id").orderBy(F.asc_nulls_first("from_ts"))
    # Nulls are least, so an entry of the table comes before all records.
    last = F.max(F.struct("file", "line_no", "title", "genre_flags")).over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    steps = entries.select("film_id", "from_ts", last.alias("entry")).distinct()
    return steps.select("film_id", "from_ts", F.lead("from_ts").over(by_time).alias("until_ts"), "entry.title", "entry.genre_flags", F.col("entry.file").alias("catalog_file"))


def with_film_history(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Every rating with the title, genre flags and file of the entry that was in force at its time, or nulls."""
    then = (F.col("from_ts").isNull() | (F.col("ts") >= F.col("from_ts"))) & (F.col("until_ts").isNull() | (F.col("ts") < F.col("until_ts")))
    joined = ratings.alias("r").join(history.alias("h"), (F.col("r.film_id") == F.col("h.film_id")) & F.col("ts").isNotNull() & then, "left")
    return joined.select("r.member_id", "r.film_id", "r.rating", "r.ts", "h.title", "h.genre_flags", "h.catalog_file")


def rolling_audience(ratings: DataFrame, days: int = 28) -> DataFrame:
    """``(film_id, day, ratings, raters)``: ratings and different raters of the ``days`` days up to each day with a rating.

    Exact without sets: a member counts from the day of a rating until ``days`` later, so
    each stretch of days on which a member counts adds one at its start and takes one away
    after its end.  Running totals per film give the audience.  Ratings are dealt out by film
    and member once, for both the daily counts and the stretches.
    """
    valid = ratings.where(F.col("rating").between(1, 5) & (F.col("ts") > 0) & (F.col("ts") < END_OF_DATES))
    dealt = spread(valid.select("film_id", "member_id", "ts"), "film_id", "member_id")
    daily = dealt.groupBy("film_id", "member_id", F.floor(F.col("ts") / DAY_SECONDS).cast("int").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("day").over(Window.partitionBy("film_id", "member_id").orderBy("day"))
    starts = daily.withColumn("start", F.greatest("day", before + days))
    change = lambda day, n, raters: F.struct(day.alias("day"), n.alias("n"), F.lit(raters).alias("raters"))
    changes = F.array(change(F.col("day"), F.col("n"), 0), change(F.col("start"), F.lit(0).cast("bigint"), 1), change(F.col("day") + days, F.lit(0).cast("bigint"), -1))
    by_day = starts.select("film_id", F.explode(changes).alias("c")).groupBy("film_id", "c.day").agg(F.sum("c.n").alias("n"), F.sum("c.raters").alias("change"))
    # One row per film and day: a window over them is small however popular the film.
    to_date = Window.partitionBy("film_id").orderBy("day")
    rolled = by_day.select(
        "film_id", F.date_from_unix_date("day").alias("day"), "n", F.sum("n").over(to_date.rangeBetween(1 - days, 0)).alias("ratings"), F.sum("change").over(to_date).alias("raters")
    )
    return rolled.where("n > 0").drop("n")


def sessions(events: DataFrame, gap: int = 1800) -> DataFrame:
    """Each member's events cut into sittings: an event follows at most ``gap`` seconds after the one before.

    Time is cut into slots so short that all of a member's events in one belong together. Only
    slots are put in order, so a member who never pauses is spread over many tasks.  Events
    without a member or a time are left out.
    """
    slot = F.col("ts") - F.pmod(F.col("ts"), F.lit(gap + 1))
    timed = events.where("member_id IS NOT NULL AND ts IS NOT NULL").select("member_id", "film_id", "rating", "ts", slot.alias("slot"))
    slots = timed.groupBy("member_id", "slot").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    by_slot = Window.partitionBy("member_id").orderBy("slot")
    first = slots.withColumn("first", F.when(F.coalesce(F.col("start") - F.lag("end").over(by_slot) > gap, F.lit(True)), F.col("slot")))
    sittings = first.select("member_id", "slot", F.last("first", ignorenulls=True).over(by_slot).alias("sitting"))
    # A sitting is named by its first slot, so only events in later slots have to look it up.
    placed = timed.join(sittings.where("sitting < slot"), ["member_id", "slot"], "left").withColumn("sitting", F.coalesce("sitting", "slot"))
    # Counting per film first keeps the distinct count from gathering a long sitting.
    by_film = placed.groupBy("member_id", "sitting", "film_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    totals = by_film.groupBy("member_id", "sitting").agg(
        F.min("first").alias("first_ts"), F.max("last").alias("last_ts"), F.sum("n").alias("ratings"), F.count(F.lit(1)).alias("films"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
    return totals.drop("sitting")


def daily_changes(current: DataFrame, events: DataFrame) -> DataFrame:
    """What each day of arrivals changes in ``current``, a table with each pair's latest rating.

    One row per UTC day and pair whose rating or time is another than the day before:
    ``(day, member_id, film_id, change, rating, ts, old_rating, old_ts)``.
    """
    events, current = events.withColumn("feed", F.lit(1)), current.withColumn("feed", (F.col("source") == "feed").cast("int"))
    arrivals = events.groupBy("member_id", "film_id", F.to_date("received_at").alias("day")).agg(F.max(packed("ts", "feed", "rating")).alias("w"))
    state = current.select("member_id", "film_id", F.lit(None).cast("date").alias("day"), packed("ts", "feed", "rating").alias("w"))
    by_day = Window.partitionBy("member_id", "film_id").orderBy(F.asc_nulls_first("day"))
    running = state.unionByName(arrivals).withColumn("now", F.max("w").over(by_day)).withColumn("old", F.lag("now").over(by_day))
    rating, ts = lambda c: digit(c, 0), lambda c: leading(c, 2)
    rows = running.where("day IS NOT NULL").select(
        "day", "member_id", "film_id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        rating("now").alias("rating"), ts("now").alias("ts"), rating("old").alias("old_rating"), ts("old").alias("old_ts"),
    )
    return rows.where("old_ts IS NULL OR rating <> old_rating OR ts <> old_ts")
