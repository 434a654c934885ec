"""A ratings table that is updated without rewriting it, with every version readable.

A version is one small record: the folder of a base table, and the folders of the changes
since then.  Data is written first and the record last, in one file, so a version is there
whole or not at all, and readers switch base and changes together.  Nothing is ever
overwritten.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ingest import upsert_ratings
from reelrank.sources.model_store import path_exists

VERSION = "number bigint, label string, base string, changes array<string>"

#: Merged batches that a reader may have to fold.
MOST_CHANGES = 20


class RatingsTable:
    """The versions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> DataFrame:
        """``(number, label, base, changes)`` of every published version."""
        path = f"{self.root}/versions"
        return self.spark.read.schema(VERSION).json(f"{path}/*") if path_exists(self.spark, path) else self.spark.createDataFrame([], VERSION)

    def latest(self, label: str | None = None) -> Row | None:
        """The newest version, or the newest whose label is ``label`` or sorts before it."""
        some = self.versions()
        return (some if label is None else some.where(F.col("label") <= label)).orderBy(F.desc("number")).first()

    def _publish(self, versions: list[tuple[str, str, list[str]]]) -> None:
        last = self.latest()
        first = last.number + 1 if last else 1
        records = [(first + i, *version) for i, version in enumerate(versions)]
        self.spark.createDataFrame(records, VERSION).coalesce(1).write.json(f"{self.root}/versions/{uuid.uuid4().hex}")

    def create(self, base: str, label: str = "") -> None:
        """Start from the table in folder ``base``, which is read where it is; a table that exists already stays."""
        if self.latest() is None:
            self._publish([(label, base, [])])

    def write_changes(self, events: DataFrame, *partition_by: str) -> str:
        """Write rows of rated pairs for later versions; returns their folder."""
        path = f"{self.root}/changes/{uuid.uuid4().hex}"
        events.write.partitionBy(*partition_by).parquet(path)
        return path

    def add(self, changes: dict[str, str | None]) -> None:
        """Publish a version for each label, with one more folder of changes if it has any.

        Labels must sort in order of arrival.  Those published already are left alone, so a
        repeated batch counts once.
        """
        last = self.latest()
        new, folders = [], list(last.changes)
        for label, path in sorted(changes.items()):
            if label > last.label:
                folders = [*folders, path] if path else folders
                new.append((label, last.base, folders))
        if new:
            self._publish(new)

    def merge(self, label: str, events: DataFrame) -> None:
        """Merge a batch of events into the table, once; many batches are folded into a new base."""
        if label > self.latest().label:
            self.add({label: self.write_changes(events)})
            if len(self.latest().changes) >= MOST_CHANGES:
                self.compact()

    def read(self, label: str | None = None) -> DataFrame:
        """Each pair's latest rating as of the newest version, or of ``label``."""
        version = self.latest(label)
        if version is None:
            raise FileNotFoundError(f"no version of the ratings table {self.root}" + (f" up to {label}" if label else ""))
        columns = ["member_id", "film_id", "rating", "ts"]
        events = self.spark.createDataFrame([], "member_id bigint, film_id bigint, rating int, ts bigint")
        for path in version.changes:
            events = events.unionByName(self.spark.read.parquet(path).select(*columns))
        return upsert_ratings(self.spark.read.parquet(version.base), events)

    def compact(self) -> None:
        """Fold all changes into a new base; readers of the old version go on undisturbed."""
        last = self.latest()
        if last.changes:
            path = f"{self.root}/base/{uuid.uuid4().hex}"
            self.read().write.parquet(path)
            self._publish([(last.label, path, [])])
