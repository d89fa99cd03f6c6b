"""Writers' shapes: raw landing rows and spreadsheet change sets.

Raw tables keep the landed values as text (nested values as JSON, NULL kept NULL), upserted per raw key.
Spreadsheet changes become request batches in the order they must be sent; a publisher process sends them, this library
only computes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tallyspark.operators.batching import batch_number, number_within, ordered_batch_items
from tallyspark.operators.upsert import upsert_coalesce
from tallyspark.session import materialize
from tallyspark.sources.landed import sheet_records


def as_text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Every column as text: nested values as JSON, scalars cast, NULL kept NULL."""
    nested = (StructType, ArrayType, MapType, VariantType)
    return [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested)
            else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields if f.name not in exclude]


def land_raw(stored: DataFrame | None, landed: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Upsert landed rows, as text, onto the raw table keyed by ``keys`` (last non-null per column)."""
    rows = landed.select(*as_text_columns(landed, exclude=(seq,)), F.col(seq))
    return upsert_coalesce(stored, rows, list(keys), seq)


def record_items(fields: dict[str, Column]) -> Column:
    """A new sheet record as JSON text, ``{"fields": {header: value}}``; NULL values are left out."""
    return F.to_json(F.struct(F.struct(*[value.alias(header) for header, value in fields.items()]).alias("fields")))


def current_records(pages: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """``sheet`` and ``record_id`` of the records that published sheets hold now, which are those of the latest fetch."""
    pages = pages.filter(F.col("sheet").isin(*sheets))
    latest = pages.groupBy(F.col("sheet").alias("of")).agg(F.max("fetched_at").alias("latest"))
    now = pages.join(latest, (F.col("sheet") == F.col("of")) & (F.col("fetched_at") == F.col("latest")), "left_semi")
    return sheet_records(now).select("sheet", "record_id").filter(F.col("record_id").isNotNull()).distinct()


def replace_batches(current: DataFrame, creates: DataFrame, order: Sequence[Column], size: int = 500) -> DataFrame:
    """Request batches that replace sheets: ``sheet``, ``step`` (from 1), ``op``, ``n`` records and the JSON ``payload``.

    ``current`` has the ``sheet`` and ``record_id`` of what goes, ``creates`` the ``sheet``, the ``item`` (see
    :func:`record_items`) of what comes and the columns that ``order`` sorts by. All deletes of a sheet come before its
    creates. Rows are numbered by a range sort, so a large sheet is never gathered in one task.
    """
    record_id = F.regexp_replace(F.to_json(F.array("record_id")), r"^\[|\]$", "")
    deletes = current.select("sheet", F.lit("delete").alias("op"), record_id.alias("item"), "record_id")
    # Sorting reads its input twice, so the reports behind the changes are written once before.
    changes = materialize(deletes.unionByName(creates.withColumn("op", F.lit("create")), allowMissingColumns=True))
    numbered = number_within(changes, ["sheet", "op"], [F.col("record_id").asc_nulls_first(), *order, F.col("item")])
    items = F.array_join(ordered_batch_items(F.col("item"), F.col("row_no")), ",")
    batches = numbered.groupBy("sheet", "op", batch_number(F.col("row_no"), size).alias("batch")).agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.concat(F.lit("["), items, F.lit("]")).alias("payload"))
    before = numbered.filter(F.col("op") == "delete").groupBy(F.col("sheet").alias("of")).agg(
        (batch_number(F.max("row_no"), size) + 1).alias("deletes"))
    earlier = F.when(F.col("op") == "create", F.coalesce("deletes", F.lit(0))).otherwise(0)
    return batches.join(before, F.col("sheet") == F.col("of"), "left").select(
        "sheet", (F.col("batch") + 1 + earlier).cast("int").alias("step"), "op", "n", "payload")
