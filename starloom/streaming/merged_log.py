"""A table that every batch of a stream adds to, merged when it is read.

A batch writes only its own summary per key, so its work follows its size.  Summaries are
merged with aggregates for which neither order nor repetition matters (``max``, ``min``),
so the table does not depend on how the stream was cut into batches.  From time to time
the summaries so far are merged into one stored base, and readers skip them from then on:
a read takes in the base and at most ``compact_every`` batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.load import VERSION, VersionedTable


class MergedLog:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, merge: dict[str, Callable[[str], Column]],
                 compact_every: int = 20):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.merge, self.compact_every = key, merge, compact_every
        self.base = VersionedTable(spark, f"{path}/base")

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[how(name).alias(name) for name, how in self.merge.items()])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store a batch's summary; a batch that is run again replaces what it wrote."""
        self._merged(rows).write.mode("overwrite").parquet(f"{self.path}/log/batch={batch}")
        if batch - (self.base.latest() if self.base.latest() is not None else -1) >= self.compact_every:
            # The folder of a version appears once it is whole.
            (self.current().withColumn(VERSION, F.lit(batch)).write.mode("append")
             .partitionBy(VERSION).parquet(self.base.path))

    def current(self) -> DataFrame:
        """One row per key, merged over everything added so far."""
        merged = self.base.latest()
        log = self.spark.read.schema(f"{self.schema}, batch int").parquet(f"{self.path}/log")
        if merged is None:
            return self._merged(log)
        base = self.spark.read.schema(f"{self.schema}, {VERSION} int").parquet(self.base.path)
        return self._merged(base.where(F.col(VERSION) == merged).drop(VERSION)
                            .unionByName(log.where(F.col("batch") > merged).drop("batch")))
