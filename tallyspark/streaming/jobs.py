"""Streaming loads that keep golden tables and boards current as landed rows arrive.

Each job reads a landed table as a file stream, and in ``foreachBatch`` appends the micro-batch to the changes of its golden
table (see :mod:`tallyspark.streaming.changes`), so a micro-batch writes in proportion to its own rows. Boards are counted from
the golden rows when they are read. No watermark is used: a row landing days late still applies by its arrival number, as a
restatement of its key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.facebook import GOLDEN_FB_INSIGHTS_SQL, INSIGHT_COLUMNS, INSIGHT_KEYS, flatten_insights
from tallyspark.plans.orders import GOLDEN_ORDERS_SQL, ORDER_COLUMNS, ORDER_KEYS, flatten_orders
from tallyspark.streaming import snapshots
from tallyspark.streaming.changes import COMPACT_EVERY, ChangeLog


def run_upsert_stream(spark: SparkSession, source_path: str, root: str, flatten: Callable[[DataFrame], DataFrame],
                      keys: Sequence[str], max_files_per_trigger: int | None = None, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY):
    """Start a stream that appends every micro-batch to the golden table under the durable folder ``root``.

    Returns the started ``StreamingQuery``; with ``available_now`` it stops once all landed files are
    processed, and a later start resumes from the checkpoint.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        ChangeLog(batch.sparkSession, f"{root}/golden", keys, compact_every).append(flatten(batch), "ingest_seq", batch_id)

    reader = spark.readStream.schema(spark.read.parquet(source_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(snapshots.stream_path(spark, source_path))
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_order_stream(spark: SparkSession, feed_path: str, root: str, **options):
    """Stream the order feed into golden orders; ``options`` as for :func:`run_upsert_stream`."""
    return run_upsert_stream(spark, feed_path, root, flatten_orders, ORDER_KEYS, **options)


def run_insight_stream(spark: SparkSession, feed_path: str, root: str, **options):
    """Stream Facebook insight rows into golden insights."""
    return run_upsert_stream(spark, feed_path, root, flatten_insights, INSIGHT_KEYS, **options)


def current_orders(spark: SparkSession, root: str) -> DataFrame | None:
    """Golden orders as of the last micro-batch, or None before the first."""
    golden = ChangeLog(spark, f"{root}/golden", ORDER_KEYS).read()
    return golden and golden.select(*ORDER_COLUMNS)


def current_insights(spark: SparkSession, root: str) -> DataFrame | None:
    """Golden insights as of the last micro-batch, or None before the first."""
    golden = ChangeLog(spark, f"{root}/golden", INSIGHT_KEYS).read()
    return golden and golden.select(*INSIGHT_COLUMNS)


def order_status_board(golden: DataFrame) -> DataFrame:
    """Orders and their cash on delivery by shop and status."""
    return golden.groupBy("shop_id", "status").agg(F.count(F.lit(1)).alias("orders"), F.sum("cod").alias("cod_total"))


def spend_board(golden: DataFrame) -> DataFrame:
    """Ad spend and active ads by team and date."""
    return golden.groupBy("team", "date").agg(
        F.sum("spend").alias("spend"), F.count("ad_id").alias("ads"), F.count_if(F.col("spend") > 0).alias("ads_with_spend"))


# Independent statements of the final boards for DuckDB over the landed views.
ORDER_STATUS_BOARD_SQL = f"""
WITH golden_orders AS ({GOLDEN_ORDERS_SQL})
SELECT shop_id, status, count(*) AS orders, sum(cod) AS cod_total FROM golden_orders GROUP BY 1, 2
"""
SPEND_BOARD_SQL = f"""
WITH golden AS ({GOLDEN_FB_INSIGHTS_SQL})
SELECT team, date, sum(spend) AS spend, count(ad_id) AS ads, count(*) FILTER (WHERE spend > 0) AS ads_with_spend
FROM golden GROUP BY 1, 2
"""
