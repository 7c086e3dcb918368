"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import default_buckets, fresh_path, table_name

BATCH_BYTES = 16 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, name: str, last_use: bool = False) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it
    nor depend on the executors that made it.  With ``last_use`` the shuffle files
    behind ``df`` are dropped as soon as it is written."""
    path = fresh_path(spark, name)
    with dropped_shuffles(spark, last_use):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def dropped_shuffles(spark: SparkSession, drop: bool = True) -> Iterator[None]:
    """With ``drop``, jobs inside remove their shuffle files once they are done."""
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, str(drop or before == "true").lower())
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stored_by(spark: SparkSession, df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``: later steps that group or join by it
    read the table in place instead of shuffling it each time."""
    buckets, table = default_buckets(spark), table_name(name)
    with dropped_shuffles(spark):
        (df.repartition(buckets, key).write.bucketBy(buckets, key)
         .option("path", fresh_path(spark, name)).saveAsTable(table))
    return spark.table(table)


def in_written_order(df: DataFrame) -> DataFrame:
    """The rows of a stored table in the order in which they were written, which a plain
    read gives up.  Rows that do not come straight from files are left as they are."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    try:
        placed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), part.alias("part"),
                           F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        return df
    return placed.orderBy("part", "at").select("row.*")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most ``BATCH_BYTES`` (a longer text is one
    of its own), so that a task's memory does not follow the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
