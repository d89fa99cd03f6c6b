"""Access to the landed parquet tables of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("order_feed", "insight_feed", "graph_pages", "google_rows", "google_customers",
                 "pos_pages", "sheet_pages")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and column pruning reach the parquet scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, base_dir: str, name: str, condition=None) -> DataFrame:
    """A warehouse table, optionally filtered; errors raise rather than returning an empty result."""
    df = read_table(spark, base_dir, name)
    return df if condition is None else df.filter(condition)
