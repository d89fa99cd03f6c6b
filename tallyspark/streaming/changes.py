"""Golden tables that streams keep: a snapshot and the changes since, merged when read.

A micro-batch appends its own rows only, one for each key, with the arrival number beside each value. Reading takes each
column's last non-null value by arrival, so micro-batches may come in any order, or again. Every so many batches the
merged rows are written as a new snapshot, and later changes go to a new folder, so that a reader lists few of them.
Nothing that is stored is changed or removed; folders of changes before the newest snapshot may be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.streaming import snapshots

COMPACT_EVERY = 100  # micro-batches from one snapshot to the next
ROWS_A_TASK = 200_000  # rows that one task sorts by key, about 2 KB each for orders
FEW_ROWS = 10_000  # rows that are not worth another task


class ChangeLog:
    """The table under ``root`` with one row for each combination of ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def _snapshot(self) -> int:
        """Number of the last micro-batch that the newest snapshot holds, -1 without one."""
        return max(snapshots.committed_versions(self.spark, f"{self.root}/snapshots"), default=-1)

    def _changes(self, snapshot: int) -> str:
        return f"{self.root}/changes/after={snapshot}"

    def _dealt(self, rows: DataFrame, count: int) -> DataFrame:
        """The ``count`` rows dealt by key over enough tasks that the rows which each must sort don't grow with the table."""
        cores = self.spark.sparkContext.defaultParallelism
        return rows.repartition(max(1, -(-count // ROWS_A_TASK), min(cores, count // FEW_ROWS)), *self.keys)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """One row per key from packed values: the greatest pair of arrival number and value."""
        return rows.groupBy(*self.keys).agg(*[F.max(c).alias(c) for c in rows.columns if c not in self.keys])

    def _merged(self) -> DataFrame | None:
        snapshot = self._snapshot()
        stored = None
        if snapshot >= 0:
            stored = self.spark.read.parquet(snapshots.version_path(f"{self.root}/snapshots", snapshot))
        if not snapshots.exists(self.spark, self._changes(snapshot)):
            return stored
        changes = self.spark.read.parquet(self._changes(snapshot))
        count, first, last = changes.agg(F.count("*"), F.min("batch"), F.max("batch")).first()
        changes = changes.drop("batch")
        if stored is None and first == last:  # a micro-batch has one row for each key
            return changes
        if stored is not None:
            count, changes = count + stored.count(), stored.unionByName(changes)
        return self._newest(self._dealt(changes, count))

    def append(self, rows: DataFrame, seq: str, number: int) -> None:
        """Add micro-batch ``number``, whose ``rows`` have arrival numbers ``seq``; a replay writes the same again."""
        snapshot = self._snapshot()
        if number <= snapshot:
            return
        packed = self._dealt(rows, rows.count()).select(*self.keys, *[
            F.struct(F.when(F.col(c).isNotNull(), F.col(seq)).alias("o"), F.col(c).alias("v")).alias(c)
            for c in rows.columns if c not in (*self.keys, seq)])
        self._newest(packed).write.mode("overwrite").parquet(f"{self._changes(snapshot)}/batch={number}")
        if number - snapshot >= self.compact_every:
            snapshots.write_version(self._merged(), f"{self.root}/snapshots", number)

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first micro-batch."""
        merged = self._merged()
        return merged and merged.select(*[c if c in self.keys else F.col(f"{c}.v").alias(c) for c in merged.columns])
