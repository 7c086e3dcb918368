"""Session settings and the shared work folder.

All time logic in the package is defined in UTC, so every job switches the
session time zone to UTC before it builds a plan.  Jobs that materialize
intermediate results (surrogate keys, staged tables, stream checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``; a job never
picks a machine-local folder on its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# How large Parquet tables are stored: numbers that follow each other as differences,
# texts with a codec that makes them smaller than the default one.
COMPACT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Evaluate hour/day/month extraction and timestamp text in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialized intermediates.

    Reads ``spark.checkpoint.dir`` from the session.  Only when the setting is
    absent (a local run or a test) is a fresh local folder created and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work root for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_partitions(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Inside, a task that writes a partitioned table keeps a file open for each of up to
    ``most`` partitions instead of sorting all of its rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for clustered tables: one bucket per shuffle partition, so a
    bucketed table lines up with the session's joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def table_name(prefix: str) -> str:
    """A fresh name for a table registered in the session catalog."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
