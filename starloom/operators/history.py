"""A dimension that keeps the history of its rows (start and end dates per version)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.load import VersionedTable, load_replace, path_exists


class HistoryTable:
    """Current rows, rewritten by each load, and ended ones, one folder per end date.

    A load reads the current rows alone, so its work does not grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ended = f"{path}/ended"
        self.open = VersionedTable(spark, f"{path}/current")

    def load(self, export: DataFrame, key: str, day: dt.date) -> None:
        """Bring the table to the state of a full export taken on ``day``.

        A row whose values changed, or that the export lacks, ends on that day; changed
        and new rows start on it.  Loading an export again changes nothing.  Repeated
        rows count once.  Exports come in turn, at most one a day.
        """
        columns = export.columns
        new = export.distinct().withColumn("start_date", F.lit(day))
        known = self.open.current()
        if known is not None:
            row = F.struct(*columns)
            old = known.select(F.col(key).alias("__key"), F.struct(*columns).alias("__old"), F.col("start_date").alias("__start"))
            both = new.withColumn("__new", row).join(old, F.col(key) == F.col("__key"), "full")
            same = F.col("__new").eqNullSafe(F.col("__old"))
            ended = (both.where(~same & F.col("__old").isNotNull())
                     .select("__old.*", F.col("__start").alias("start_date"), F.lit(day).alias("end_date")))
            load_replace(ended, self.ended, partition_by=["end_date"], only_touched_partitions=True)
            new = (both.where(F.col("__new").isNotNull())
                   .withColumn("start_date", F.when(same, F.col("__start")).otherwise(F.col("start_date")))
                   .select(*columns, "start_date"))
        self.open.commit(new)

    def rows(self) -> DataFrame:
        """All versions; ``end_date`` is NULL while a row is current."""
        current = self.open.current().withColumn("end_date", F.lit(None).cast("date"))
        if not path_exists(self.spark, self.ended):
            return current
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in current.schema)
        return current.unionByName(self.spark.read.schema(kinds).parquet(self.ended))
