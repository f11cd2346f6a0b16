"""A table with one current row for each key, compacted while batches stream in.

Every micro-batch is appended as a folder of its own.  A compaction merges the
compacted table with the batches after it into a new table and then appends one
record to ``versions``, which names that table and the last batch in it.  That
record is the switch: readers take the newest one, so they see the former or the
new table and never a part of one, and a compaction that stops half way changes
nothing.

Readers touch only the compacted table and later batches.  What a compaction
has merged stays until the next one, for readers that opened it before the
switch, and is then removed, as far as this process has written it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.plans.persistence import new_run_id
from clickforge.streaming.runner import keyed_latest, read_or_empty
from clickforge.workspace import join_path, own_folder, remove_own_folder

_VERSIONS = "version string, path string, last_batch long"


class KeyedTable:
    """The row of each ``key`` whose ``rank`` columns are largest, in order."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, rank: list[str]):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.rank = key, rank
        self._batches: list[tuple[int, str]] = []  # written by this process, not removed yet
        self._tables: list[str] = []

    def add(self, rows: DataFrame, batch: int) -> None:
        """Append a micro-batch; one that is tried again may be added again."""
        folder = own_folder(join_path(self.path, "batches", f"batch={batch}", f"try={uuid.uuid4().hex}"))
        rows.write.parquet(folder)
        self._batches.append((batch, folder))

    def compacted(self) -> DataFrame:
        """The compacted table alone."""
        path, _ = self._current()
        return self.spark.read.schema(self.schema).parquet(path) if path else self._none()

    def latest(self) -> DataFrame:
        """The current row of every key: the compacted table and the batches after it."""
        path, last = self._current()
        later = self._later(last)
        if path is None:
            return self._reduced(later)
        if later.isEmpty():
            return self.compacted()
        return self._reduced(self.compacted().unionByName(later))

    def compact(self) -> None:
        """Merge all batches written so far; without later batches nothing changes."""
        _, merged = self._current()
        newest = self._all_batches().agg(F.max("batch")).first()[0]
        if newest is None or newest <= merged:
            return
        version = new_run_id()
        target = own_folder(join_path(self.path, "compacted", version))
        self._reduced(self.compacted().unionByName(self._later(merged, newest))).write.parquet(target)
        self._switch(version, target, newest)
        for batch, folder in [x for x in self._batches if x[0] <= merged]:
            remove_own_folder(self.spark, folder)
            self._batches.remove((batch, folder))
        self._tables.append(target)
        while len(self._tables) > 2:
            remove_own_folder(self.spark, self._tables.pop(0))

    def _switch(self, version: str, path: str, last_batch: int) -> None:
        record = self.spark.createDataFrame([(version, path, last_batch)], _VERSIONS)
        record.coalesce(1).write.mode("append").json(join_path(self.path, "versions"))

    def _current(self) -> tuple[str | None, int]:
        versions = read_or_empty(self.spark, join_path(self.path, "versions"), _VERSIONS, "json")
        newest = versions.agg(F.max(F.struct("version", "path", "last_batch")).alias("v")).first().v
        return (newest.path, newest.last_batch) if newest else (None, -1)

    def _none(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _all_batches(self) -> DataFrame:
        # The batch is a folder level, so a filter on it leaves merged batches unread.
        return read_or_empty(self.spark, join_path(self.path, "batches"),
                             f"{self.schema}, batch long, try string")

    def _later(self, after: int, until: int | None = None) -> DataFrame:
        rows = self._all_batches().where(F.col("batch") > after)
        if until is not None:
            rows = rows.where(F.col("batch") <= until)
        return rows.drop("batch", "try")

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return keyed_latest(rows, self.key, [F.col(c) for c in self.rank])
