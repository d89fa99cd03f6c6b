"""Null-preserving upserts expressed as one keyed aggregation.

Landed rows arrive as versions of keyed entities. Applying them in arrival order, where NULL never
overwrites, leaves each column with its last non-null value. That is an aggregation per key:
``max(struct(when(c IS NOT NULL, seq), c))``. It combines map-side, so a key with many versions never
gathers in one task, and it does not depend on partitioning. An upsert onto a stored table is the same
aggregation over ``stored ∪ batch`` with stored rows ordered before every batch row; applying a batch
twice therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_apply_order"


def last_non_null(column: str, order: Column) -> Column:
    """The value of ``column`` at the greatest ``order`` among rows where it is non-null.

    ``max(struct(order_or_null, value))``: rows with a NULL value carry a NULL order and sort lowest, so
    they win only when every row is NULL. Equal orders (exact replays) compare the values, which keeps
    the result deterministic.
    """
    packed = F.struct(F.when(F.col(column).isNotNull(), order).alias("o"), F.col(column).alias("v"))
    return F.max(packed)["v"].alias(column)


def collapse_versions(df: DataFrame, keys: Sequence[str], seq: str | Column,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key; each column keeps its last non-null value in ``seq`` order.

    NULL key parts form groups of their own, so keys match null-safely.
    """
    order = F.col(seq) if isinstance(seq, str) else seq
    seq_name = seq if isinstance(seq, str) else None
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != seq_name and c != ORDER]
    out = df.groupBy(*keys).agg(*[last_non_null(c, order) for c in columns])
    return out.select(*keys, *columns)


def upsert_coalesce(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str], seq: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Apply ``batch`` versions in ``seq`` order onto ``stored``: new keys are inserted; on a match each
    column takes the batch's last non-null value, else keeps the stored one. An empty batch changes
    nothing; columns missing from the batch are kept.
    """
    if columns is None:
        base = stored.columns if stored is not None else batch.columns
        columns = [c for c in base if c not in keys and c != seq]
    batch_rows = batch.select(*keys, *[F.col(c) if c in batch.columns else F.lit(None).alias(c) for c in columns],
                              F.struct(F.lit(1).alias("tier"), F.col(seq).alias("seq")).alias(ORDER))
    if stored is None:
        union = batch_rows
    else:
        stored_rows = stored.select(*keys, *columns, F.struct(
            F.lit(0).alias("tier"), F.lit(None).cast(batch.schema[seq].dataType).alias("seq")).alias(ORDER))
        union = stored_rows.unionByName(batch_rows.select(*stored_rows.columns))
    return collapse_versions(union, keys, ORDER, columns)


def merge_keyed(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                absent: Mapping[str, object] | None = None) -> DataFrame:
    """Merge ``batch`` into ``stored``, where each has one row per key, and keep the stored row for comparison.

    A column takes the batch's value, or the stored one where that is NULL; NULL key parts match. Stored rows without a
    batch row stay, with the values that ``absent`` names. The extra column ``before`` holds the stored row; it is NULL
    for new keys.
    """
    if stored is None:
        return batch.withColumn("before", F.lit(None).cast(batch.schema))
    old = stored.select(F.struct(*batch.columns).alias("before"))
    new = batch.select(F.struct(*batch.columns).alias("fresh"))
    same = reduce(Column.__and__, [F.col(f"before.{k}").eqNullSafe(F.col(f"fresh.{k}")) for k in keys])

    def merged(field):
        value = F.coalesce(F.col(f"fresh.{field.name}"), F.col(f"before.{field.name}"))
        if absent and field.name in absent:
            left_out = F.lit(absent[field.name]).cast(field.dataType)
            value = F.when(F.col("fresh").isNull(), left_out).otherwise(value)
        return value.alias(field.name)

    return old.join(new, same, "full_outer").select(*[merged(f) for f in batch.schema], "before")


def first_per_key(df: DataFrame, keys: Sequence[str], seq: str | Column,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The first row per key in ``seq`` order (whole row, not per column)."""
    order = F.col(seq) if isinstance(seq, str) else seq
    seq_name = seq if isinstance(seq, str) else None
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != seq_name]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*columns), order).alias("_first"))
    return first.select(*keys, *[F.col("_first")[c].alias(c) for c in columns])


def last_per_key(df: DataFrame, keys: Sequence[str], seq: str | Column,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The last row per key in ``seq`` order (whole row, not per column)."""
    order = F.col(seq) if isinstance(seq, str) else seq
    seq_name = seq if isinstance(seq, str) else None
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != seq_name]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), order).alias("_last"))
    return last.select(*keys, *[F.col("_last")[c].alias(c) for c in columns])



def upsert_soft_delete(stored: DataFrame | None, snapshot: DataFrame, keys: Sequence[str], seq: str,
                       flag: str = "updated_flag", columns: Sequence[str] | None = None) -> DataFrame:
    """Upsert a full snapshot and flag presence: 0 for keys in the snapshot (returning keys revive),
    -1 for every other stored key. An empty snapshot flags nothing and changes nothing.

    Values and flag come from one keyed aggregation over ``stored ∪ snapshot``.
    """
    if snapshot.isEmpty():
        return stored if stored is not None else snapshot
    if columns is None:
        columns = [c for c in snapshot.columns if c not in keys and c != seq]
    batch = snapshot.select(*keys, *columns, F.struct(F.lit(1).alias("tier"), F.col(seq).alias("seq")).alias(ORDER),
                            F.lit(1).alias("_seen"))
    union = batch
    if stored is not None:
        old = stored.select(*keys, *columns, F.struct(F.lit(0).alias("tier"),
                                                      F.lit(None).cast(snapshot.schema[seq].dataType).alias("seq")).alias(ORDER),
                            F.lit(0).alias("_seen"))
        union = old.unionByName(batch)
    out = union.groupBy(*keys).agg(*[last_non_null(c, F.col(ORDER)) for c in columns], F.max("_seen").alias("_seen"))
    return out.select(*keys, *columns, F.when(F.col("_seen") == 1, F.lit(0)).otherwise(F.lit(-1)).alias(flag))
