"""Stored fact tables of which a load rewrites only the partitions it touches.

A fact table holds one row per key, in a parquet folder partitioned by date. Beside every value it keeps the arrival number
of the landed row that the value came from, so rows may be loaded in any order, again, or in pieces: each column ends with
its last non-null value by arrival.

A load reads and rewrites only the partitions that hold one of its keys or get a new one. The rewritten partitions are first
written in full as a *load*, then Spark's dynamic partition overwrite puts them in place. If a run dies in between, the next
one puts them in place first, so no partition is lost. There must be one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import scratch_tables

ARRIVED = "arrived"        # arrival number of each value
LOADED_AT = "loaded_at"    # when a load last changed the row
MOVED = "moved"            # marks what is left of a row in a partition that it has moved out of


class Loaded(NamedTuple):
    """What a load did to a fact table."""
    inserted: int
    changed: int


class FactTable:
    """The table under ``path``, with ``keys`` and the partition column ``date_column``.

    ``date`` gives a row's partition from its values; without it, ``date_column`` is one of the columns itself.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], date_column: str, date: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.date_column = date_column
        self.date = date if date is not None else F.col(date_column)

    def _fs(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        path, fs = self._fs(path)
        return fs.exists(path)

    def _state(self) -> DataFrame | None:
        if not self._exists(f"{self.path}/data"):
            return None
        # Partitions written before a column was added lack it and read as NULL.
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.path}/data")

    def read(self, bookkeeping: bool = False) -> DataFrame | None:
        """The stored rows, or None for a table never written; with ``bookkeeping`` also when each row was loaded."""
        state = self._state()
        if state is None:
            return None
        return state.where(~F.col(MOVED)).drop(MOVED, ARRIVED, *([] if bookkeeping else [LOADED_AT]))

    def _put_in_place(self, load: str) -> None:
        self.spark.read.parquet(load).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            self.date_column).parquet(f"{self.path}/data")
        done, fs = self._fs(f"{load}/_IN_PLACE")
        fs.create(done).close()

    def recover(self) -> None:
        """Put the partitions of an interrupted load in place; a load that wasn't written in full is void."""
        folder, fs = self._fs(f"{self.path}/loads")
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            load = status.getPath().toString()
            if self._exists(f"{load}/_SUCCESS") and not self._exists(f"{load}/_IN_PLACE"):
                self._put_in_place(load)

    def upsert(self, rows: DataFrame, seq: str) -> Loaded:
        """Apply landed ``rows``, several to a key if need be, by their arrival numbers ``seq``.

        NULL never overwrites, and neither does a value that arrived before the stored one. Without rows nothing is written.
        """
        self.recover()
        values = [c for c in rows.columns if c not in (*self.keys, seq)]
        with scratch_tables(self.spark) as keep:
            rows = keep(rows)
            if rows.isEmpty():
                return Loaded(0, 0)
            merged, counts = self._merged(rows, values, seq)
            load = f"{self.path}/loads/{uuid.uuid4().hex}"
            merged.hint("rebalance", self.date_column).write.parquet(load)
            self._put_in_place(load)
            path, fs = self._fs(load)
            fs.delete(path, True)
            return Loaded(**counts.get)

    def _merged(self, rows: DataFrame, values: list[str], seq: str) -> tuple[DataFrame, Observation]:
        """All rows of the touched partitions after the load, and an observation of what changed."""
        state = self._state()
        none = F.lit(None)
        held = F.struct(*[F.col(c) for c in values])
        fresh = rows.select(*self.keys, *[
            F.struct(F.when(F.col(c).isNotNull(), F.col(seq)).alias("o"), F.col(c).alias("v")).alias(c) for c in values],
            none.cast(rows.select(held.alias("held")).schema["held"].dataType).alias("before"),
            none.cast("timestamp_ntz").alias(LOADED_AT), none.cast("date").alias("was_in"), F.lit(False).alias("stored"))
        left = None
        if state is not None:
            missing = {c: none.cast(rows.schema[c].dataType) for c in values if c not in state.columns}
            state = state.withColumns(missing)
            known = [field.name for field in state.schema[ARRIVED].dataType]
            same = reduce(Column.__and__, [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in self.keys])
            named = rows.groupBy(*self.keys).agg(F.max(self.date).alias("_date"))
            holding = state.select(*self.keys, self.date_column).alias("s").join(named.alias("r"), same, "left_semi")
            undated = named.where("_date IS NULL").alias("r").join(holding.alias("s"), same, "left_anti").select("_date")
            gaining = rows.select(self.date.alias("_date")).where("_date IS NOT NULL").union(undated)
            dates = [row[0] for row in gaining.union(holding.select(self.date_column)).distinct().collect()]  # a few partitions
            touched = F.col(self.date_column).isin([d for d in dates if d is not None])
            state = state.where(touched | F.col(self.date_column).isNull() if None in dates else touched)
            left = state.where(MOVED)
            order = {c: F.col(f"{ARRIVED}.{c}") if c in known else none.cast(rows.schema[seq].dataType) for c in values}
            fresh = fresh.unionByName(state.where(~F.col(MOVED)).select(
                *self.keys, *[F.struct(order[c].alias("o"), F.col(c).alias("v")).alias(c) for c in values],
                held.alias("before"), LOADED_AT, F.col(self.date_column).alias("was_in"), F.lit(True).alias("stored")))
        last = fresh.groupBy(*self.keys).agg(
            *[F.max(c).alias(c) for c in values], F.max("before").alias("before"), F.max(LOADED_AT).alias(LOADED_AT),
            F.max("was_in").alias("was_in"), F.max("stored").alias("stored"))
        out = last.select(*self.keys, *[F.col(f"{c}.v").alias(c) for c in values],
                          F.struct(*[F.col(f"{c}.o").alias(c) for c in values]).alias(ARRIVED),
                          F.lit(False).alias(MOVED), LOADED_AT, "before", "was_in", "stored")
        changed = ~held.eqNullSafe(F.col("before"))
        counts = Observation()
        out = out.withColumns({self.date_column: self.date, LOADED_AT: F.when(
            F.col("stored") & ~changed, F.col(LOADED_AT)).otherwise(F.localtimestamp())}).observe(
            counts, F.count_if(~F.col("stored")).alias("inserted"), F.count_if(F.col("stored") & changed).alias("changed"))
        if left is None:
            return out.drop("before", "was_in", "stored"), counts
        # A row that moves to another date leaves a mark, as Spark overwrites only partitions that get rows.
        gone = F.col("stored") & ~F.col("was_in").eqNullSafe(F.col(self.date_column))
        both = F.when(gone, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        out = out.withColumn(MOVED, F.explode(both)).withColumn(
            self.date_column, F.when(F.col(MOVED), F.col("was_in")).otherwise(F.col(self.date_column)))
        return out.drop("before", "was_in", "stored").unionByName(left, allowMissingColumns=True), counts
