"""Comparing two factor models on the same rating events, with an interval for the difference.

A member's events stand or fall together, so whole members are drawn with replacement.
Each member's errors are added up first; the draws then work on a few numbers a member,
in parts of bounded size, and only sums leave a task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, factor_rank

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Members that a task draws from at once, on average.
MEMBERS_PER_PART = 50_000

_SUMS = "draw int, events double, saved double, new double"


def member_errors(events: DataFrame, saved: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``(member_id, events, saved, new)``: events that both models can score, and the sums of squared errors."""
    scored = events.where(F.col("rating").isNotNull()).select("member_id", "film_id", F.col("rating").cast("double").alias("rating"))
    for name, (members, films) in (("saved", saved), ("new", new)):
        scored = scored.join(members.select("member_id", F.col("features").alias("_m")), "member_id").join(films.select("film_id", F.col("features").alias("_f")), "film_id")
        error = F.col("rating") - dot(F.col("_m"), F.col("_f"), factor_rank(films))
        scored = scored.withColumn(name, error * error).drop("_m", "_f")
    return scored.groupBy("member_id").agg(F.count(F.lit(1)).alias("events"), F.sum("saved").alias("saved"), F.sum("new").alias("new"))


def _drawn_sums(frames, sizes: dict[int, int], draws: int, seed: int):
    """Each part's share of every draw; all parts work out the same shares from the same seed."""
    members = sum(sizes.values())
    shares = np.random.default_rng(seed).multinomial(members, np.array(list(sizes.values())) / members, size=draws)
    share_of = dict(zip(sizes, shares.T))
    for frame in frames:
        for part, *columns in frame.itertuples(index=False):
            values, own = np.stack(columns, axis=1).astype("f8"), np.random.default_rng([seed, part])
            sums = np.array([values[own.integers(0, len(values), n)].sum(axis=0) for n in share_of[part]])
            yield pd.DataFrame({"draw": np.arange(draws, dtype="i4"), "events": sums[:, 0], "saved": sums[:, 1], "new": sums[:, 2]})


def gain_interval(errors: DataFrame, draws: int = 2000, seed: int = 0) -> tuple[float | None, float | None]:
    """The 2.5th and 97.5th percentiles of the fall in root mean squared error when members are drawn anew.

    ``errors`` is a written table of ``member_errors``; without rows both are None.
    """
    members = errors.count()
    if not members:
        return None, None
    part = F.pmod(F.xxhash64("member_id"), F.lit(-(-members // MEMBERS_PER_PART))).alias("part")
    sizes = {r.part: r["count"] for r in errors.groupBy(part).count().orderBy("part").collect()}
    packed = errors.groupBy(part).agg(F.array_sort(F.collect_list(F.struct("member_id", "events", "saved", "new"))).alias("m"))
    sums = packed.select("part", "m.events", "m.saved", "m.new").mapInPandas(lambda frames: _drawn_sums(frames, sizes, draws, seed), _SUMS)
    total = sums.groupBy("draw").agg(*[F.sum(c).alias(c) for c in ("events", "saved", "new")])
    gain = F.sqrt(F.col("saved") / F.col("events")) - F.sqrt(F.col("new") / F.col("events"))
    return tuple(total.agg(F.percentile(gain, F.array(F.lit(0.025), F.lit(0.975)))).first()[0])


def compare_models(errors: DataFrame, draws: int = 2000, seed: int = 0) -> Row:
    """The comparison of two models by their ``member_errors``; ``promoted`` if the new one is surely better.

    Without events that both can score, the measures are None and the new model isn't promoted.
    """
    total = errors.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.count(F.lit(1)).alias("members"), F.sum("saved").alias("saved"), F.sum("new").alias("new")).first()
    rmse = {c: (total[c] / total.events) ** 0.5 if total.events else None for c in ("saved", "new")}
    low, high = gain_interval(errors, draws, seed)
    gain = rmse["saved"] - rmse["new"] if total.events else None
    return Row(
        events=total.events, members=total.members, saved_rmse=rmse["saved"], new_rmse=rmse["new"], gain=gain, gain_low=low, gain_high=high, promoted=low is not None and low > 0
    )
