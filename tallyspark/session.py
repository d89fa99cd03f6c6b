"""Session settings the jobs rely on, and the shared work folder for durable state."""

from __future__ import annotations

import hashlib
import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: stored times are UTC, adaptive execution re-plans joins and
# skewed partitions at run time, and nothing starts a web server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
}


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tallyspark", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written state, from ``spark.checkpoint.dir``.

    On a cluster the setting is required: durable state must live where every executor and a restarted
    driver can reach it, never in a machine-local temporary folder. Only a local-mode session, where
    the machine is the whole cluster, gets a fresh temporary folder when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job under the shared work folder."""
    return f"{shared_work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the shared work folder in which ``job`` over ``source`` keeps its state from run to run."""
    return f"{shared_work_dir(spark)}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared work folder."""
    path = shared_work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the ``with`` block, a query's shuffle files are freed as soon as it ends."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def materialize(df, path: str | None = None):
    """Write ``df`` once as a parquet table under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan that Spark cannot share (their
    column pruning differs). The written table cuts the lineage, so a lost executor recomputes nothing
    upstream of it, and the result is computed exactly once. As nothing reads them again, the write's own
    shuffle files are freed when it ends.
    """
    spark = df.sparkSession
    path = path or f"{shared_work_dir(spark)}/materialized/{uuid.uuid4().hex}"
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``materialize`` for tables that only the steps inside the ``with`` block read.

    They share one new folder, which is removed when the block ends. What leaves the block must be written before.
    """
    folder = f"{shared_work_dir(spark)}/scratch/{uuid.uuid4().hex}"
    numbers = itertools.count()
    try:
        yield lambda df: materialize(df, f"{folder}/{next(numbers)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
