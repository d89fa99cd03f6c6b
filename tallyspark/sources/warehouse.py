"""Warehouse tables as versioned parquet folders, and saved job cursors.

A table is a folder of versions ``<root>/<name>/batch=<n>``; a write adds version ``n + 1`` and a reader
takes the newest version whose write completed. Readers never see a half-written table, a job never
overwrites what it is reading, and an empty batch leaves the table untouched. Atomic commits across
tables belong to the user's catalog; this layout only needs a shared file system.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.streaming import snapshots


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The newest committed version of a table, or None when it has none."""
        return snapshots.latest(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``name``; returns the version number."""
        versions = snapshots.committed_versions(self.spark, self.path(name))
        version = (versions[-1] + 1) if versions else 0
        df.write.mode("overwrite").parquet(snapshots.version_path(self.path(name), version))
        return version

    def overwrite(self, name: str, df: DataFrame) -> int | None:
        """Replace a table with ``df``; an empty ``df`` leaves the table as it is."""
        if df.isEmpty():
            return None
        return self.write(name, df)

    # cursors
    def load_cursor(self, job: str) -> dt.datetime | None:
        saved = self.read(f"_cursors/{job}")
        if saved is None:
            return None
        row = saved.select(F.max("cursor")).first()
        return row[0] if row else None

    def save_cursor(self, job: str, value: dt.datetime) -> None:
        df = self.spark.createDataFrame([(value,)], "cursor timestamp_ntz")
        self.write(f"_cursors/{job}", df)
