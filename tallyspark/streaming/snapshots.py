"""Versioned table snapshots, and what a path holds.

Version ``n`` of a table is a folder of its own, so a reader never sees a half-written table and writing a version again changes
nothing. Parquet has no atomic merge; versioned folders give atomic visibility without a table format.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot versions under ``root`` whose write completed (``_SUCCESS`` present)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root}/batch={version:012d}"


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(version_path(root, versions[-1])) if versions else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of change of a single file as text; empty for a folder."""
    if not is_file(spark, path):
        return ""
    p, fs = _fs(spark, path)
    status = fs.getFileStatus(p)
    return f"?{status.getLen()}-{status.getModificationTime()}"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-name glob."""
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path
