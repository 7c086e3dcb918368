"""Grouped aggregates shared by the models: counts, measures, summaries, lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], col: str | None = None, name: str = "n") -> DataFrame:
    """COUNT(*) per group, or the non-NULL count of ``col``."""
    counted = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(name))


def measure_by(df: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Grouped SUM / AVG style measures; partial aggregation happens map-side."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def fact_summary(df: DataFrame, fact: str, by: str) -> DataFrame:
    """max_<fact>, min_<fact> and average_<fact> per ``by``."""
    return df.groupBy(by).agg(F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
                              F.avg(F.col(fact).cast("double")).alias(f"average_{fact}"))


def count_distinct_by(df: DataFrame, cols: list[str], by: list[str], name: str = "n") -> DataFrame:
    """Distinct tuples of ``cols`` per group; a tuple with a NULL part still counts."""
    return df.groupBy(*by).agg(F.count_distinct(F.struct(*cols)).alias(name))


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, typed, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean"),
                 F.stddev_samp(c).alias(f"{c}_stddev"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def group_concat(df: DataFrame, keys: list[str], col: str, sep: str = ", ",
                 distinct: bool = False, name: str | None = None) -> DataFrame:
    """Values of ``col`` per group in ascending order joined by ``sep``; NULLs are
    skipped and an all-NULL group gives NULL.  With ``distinct`` the pairs are
    deduplicated before grouping so a group's list is bounded by its distinct values."""
    rows = df.select(*keys, col).where(F.col(col).isNotNull())
    if distinct:
        rows = rows.distinct()
    out = name or col
    listed = rows.groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list(col)), sep).alias(out))
    groups = df.select(*keys).distinct()
    return groups.join(listed, keys, "left")


def top_k_groups(df: DataFrame, keys: list[str], measure: Column, k: int,
                 name: str = "measure") -> DataFrame:
    """The ``k`` groups with the largest measure, ties by the keys ascending."""
    return (df.groupBy(*keys).agg(measure.alias(name))
            .orderBy(F.col(name).desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k))
