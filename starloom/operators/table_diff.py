"""Find the rows in which two copies of a table differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key ranges per step: first wide ones, then the parts of those that differ.
RANGES = (1 << 20, 1 << 10)


def range_sums(df: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """``(range, rows, sum_a, sum_b)``: sums over the rows of each key range that do not
    depend on their order."""
    row = F.xxhash64(key, *columns, *[F.col(c).isNull() for c in columns])
    return (df.groupBy(F.floor(F.col(key) / width).alias("range"))
            .agg(F.count("*").alias("rows"), F.bit_xor(row).alias("sum_a"),
                 F.sum(F.pmod(F.xxhash64(row, F.lit(1)), F.lit((1 << 31) - 1))).alias("sum_b")))


def narrowed(source: DataFrame, copy: DataFrame, key: str, columns: list[str], width: int) -> tuple[DataFrame, DataFrame]:
    """Both tables without the key ranges whose sums agree."""
    same = range_sums(source, key, columns, width).intersect(range_sums(copy, key, columns, width)).select("range")
    at = F.floor(F.col(key) / width)
    return source.join(same, at == same["range"], "left_anti"), copy.join(same, at == same["range"], "left_anti")


def table_diff(source: DataFrame, copy: DataFrame, key: str, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """``(key, difference)`` for every key whose rows are not equal: ``missing`` if only the
    source has it, ``extra`` if only the copy has it, else ``changed``.

    The tables are first compared by checksums of key ranges, and only rows of ranges
    that differ are compared one by one.  ``key`` is a whole number; rows without one are
    left out.  A key that occurs several times has equal rows if both tables hold the
    same ones equally often.
    """
    columns = [c for c in source.columns if c != key]
    source, copy = (t.where(F.col(key).isNotNull()).select(key, *columns) for t in (source, copy))
    source, copy = reduce(lambda pair, width: narrowed(*pair, key, columns, width), ranges, (source, copy))

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))

    both = rows(source, "here").join(rows(copy, "there"), key, "full")
    difference = F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "extra").otherwise("changed")
    return both.where(~F.col("here").eqNullSafe(F.col("there"))).select(key, difference.alias("difference"))
