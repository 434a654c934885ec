"""Rows that belong together: groups that arrive in pieces, and keys that hold many rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a join sends to all tasks, and the rows from which on a key may be among them.
BUSY_KEYS, BUSY_ROWS = 10_000, 100
#: Rows of a table that may be sent to all tasks.
MOST_BROADCAST = 1_000_000


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows again, cut only where ``key`` changes.

    Rows with equal keys must follow one another.  Memory holds one frame and the
    group that goes on from the last one.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        last = int(np.flatnonzero(keys != keys[-1]).max(initial=-1)) + 1  # where the last group starts
        goes_on = held and held[-1][key].iloc[-1] == frame[key].iloc[0]
        if last or (held and not goes_on):
            whole = [*held, frame.iloc[:last]]
            held = []
            if any(len(part) for part in whole):
                yield pd.concat(whole, ignore_index=True)
        held.append(frame.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of the one row of ``per_key`` that has their key; others go.

    Column ``n`` of ``per_key`` says how many rows have the key, and isn't returned.  The
    ``BUSY_KEYS`` keys with the most rows are sent to all tasks, so their rows stay where
    they are.  None of the other keys holds more than a ten-thousandth of all rows.
    """
    values = [c for c in per_key.columns if c not in (key, "n")]
    busy = per_key.where(F.col("n") > BUSY_ROWS).orderBy(F.desc("n"), key).limit(BUSY_KEYS)
    known = rows.join(F.broadcast(busy.select(key, F.struct(F.lit(True), *values).alias("_busy"))), key, "left")
    quiet = known.where("_busy IS NULL").drop("_busy").join(per_key.drop("n"), key)
    return known.where("_busy IS NOT NULL").select(*rows.columns, *[f"_busy.{c}" for c in values]).unionByName(quiet.select(*rows.columns, *values))


def small_to_all(table: DataFrame) -> DataFrame:
    """A written table, marked to be sent to all tasks if it has no more than ``MOST_BROADCAST`` rows."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table
