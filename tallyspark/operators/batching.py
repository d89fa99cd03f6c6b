"""Number keyed rows within groups and cut them into request batches, without a per-group task.

A window ``partitionBy(group).orderBy(...)`` would sort each group in one task, and one team or one
sheet operation may hold a third of all rows. Instead the rows are range-sorted by (group, order), which
spreads a large group over many partitions, and each row's number is its position inside its partition
plus the row count of the same group in all earlier partitions. The sorted rows are written once and read by both
sides: a sort computed twice may cut its partitions elsewhere the second time. The offsets table has at most one row
per (partition, group), so it stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above the low 33 bits


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Add ``name``: 1-based row number of each row within its group, in ``order`` (NULL groups are one
    group each, matched null-safely). ``order`` must make rows of a group unique."""
    group_cols = [F.col(g).asc_nulls_first() for g in group]
    ordered = df.orderBy(*group_cols, *order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = ordered.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = offsets.select(F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in group],
                             "_offset", "_first")
    cond = [ordered["_part"] == offsets["_o_part"]] + [ordered[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group]
    joined = ordered.join(offsets, cond, "inner")
    number = F.col("_offset") + (F.col("_local") - F.col("_first")) + 1
    return joined.select(*[ordered[c] for c in df.columns], number.alias(name))


def batch_number(row_no: Column, size: int) -> Column:
    """Batch index of a 1-based row number: (n - 1) div size."""
    return F.floor((row_no - 1) / F.lit(size)).cast("int")


def ordered_batch_items(item: Column, row_no: Column) -> Column:
    """Aggregate: the batch's items sorted by row number (a batch holds at most ``size`` rows)."""
    return F.transform(F.array_sort(F.collect_list(F.struct(row_no.alias("n"), item.alias("v")))), lambda x: x["v"])
