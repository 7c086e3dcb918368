"""A stored cube of distinct members that answers every grouping and grows by period.

Distinct counts do not add up: a member of two groups counts once in their union.  The
cube therefore keeps, for each finest group, which members it has, as bitmaps over
member numbers.  Bitmaps of any groups can be united, and their bits counted, exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.load import apply_insert_new_rows, load_replace


class DistinctCube:
    """Cells under ``path``, one folder per value of the first dimension (the period)."""

    def __init__(self, spark: SparkSession, path: str, dimensions: dict[str, str], member: str):
        self.spark = spark
        self.path = path
        self.dimensions = list(dimensions)
        self.schema = ", ".join(f"{name} {kind}" for name, kind in dimensions.items()) + ", bucket bigint, members binary"
        self.member = member

    def add(self, rows: DataFrame) -> None:
        """Add whole periods, from their rows and the stored numbers of earlier members.
        A period that is there already is replaced."""
        seen = rows.select(*self.dimensions, self.member).distinct()
        numbers = apply_insert_new_rows(self.spark, f"{self.path}/numbers", seen, [self.member], "number")
        cells = (seen.join(numbers, self.member)
                 .groupBy(*self.dimensions, F.bitmap_bucket_number("number").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")))
        load_replace(cells, f"{self.path}/cells", partition_by=self.dimensions[:1], only_touched_partitions=True)

    def counts(self, name: str) -> DataFrame:
        """``(grouping, *dimensions, name)`` for all groupings, from the stored cells alone."""
        cells = self.spark.read.schema(self.schema).parquet(f"{self.path}/cells")
        groupings = [[*kept, "bucket"] for n in range(len(self.dimensions) + 1) for kept in combinations(self.dimensions, n)]
        label = F.concat_ws("_", *[F.when(F.grouping(d) == 0, d) for d in self.dimensions])
        united = (cells.groupingSets([[F.col(c) for c in g] for g in groupings], *self.dimensions, "bucket")
                  .agg(label.alias("label"), F.bitmap_count(F.bitmap_or_agg("members")).alias("own")))
        return (united.groupBy("label", *self.dimensions).agg(F.sum("own").alias(name))
                .select(F.when(F.col("label") == "", "total").otherwise(F.col("label")).alias("grouping"),
                        *self.dimensions, name))
