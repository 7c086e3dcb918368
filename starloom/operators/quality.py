"""Data-quality checks that report every result before failing.

Each check is one aggregation pass over its table and returns small report
rows; ``enforce`` collects the (bounded) report and raises once, listing all
failed checks, so one bad table never hides another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised after a report lists at least one failed check."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def has_rows(tables: dict[str, DataFrame], at_least: int = 1) -> DataFrame:
    """Row count per table; passed when the table has at least ``at_least`` rows."""
    frames = [df.agg(F.count(F.lit(1)).alias("observed"))
              .select(F.lit(name).alias("table_name"), "observed",
                      (F.col("observed") >= at_least).alias("passed"))
              for name, df in tables.items()]
    return _union(frames)


def rows_and_keys(tables: dict[str, tuple[DataFrame, list[str]]], at_least: int = 1) -> DataFrame:
    """Per table, in one pass: the row count (passed when at least ``at_least``)
    and the NULL count of each key column (passed when 0)."""
    frames = []
    for name, (df, keys) in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(F.col(k).isNull()).alias(f"__null_{k}") for k in keys])
        checks = [F.struct(F.lit("has_rows").alias("check"), F.col("__rows").alias("observed"),
                           (F.col("__rows") >= at_least).alias("passed"))]
        checks += [F.struct(F.lit(f"not_null:{k}").alias("check"),
                            F.col(f"__null_{k}").alias("observed"),
                            (F.col(f"__null_{k}") == 0).alias("passed")) for k in keys]
        frames.append(counts.select(F.explode(F.array(*checks)).alias("c"))
                      .select(F.lit(name).alias("table_name"), "c.check", "c.observed", "c.passed"))
    return _union(frames)


def not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """NULL count of each required column, all columns in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"`{c}`").alias("nulls")) for c in cols]))
    return (counts.select(stack.alias("r"))
            .select("r.column_name", "r.nulls", (F.col("r.nulls") == 0).alias("passed")))


def unique(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Keys occurring more than once; rows with a NULL key part are ignored."""
    frames = []
    for name, df, key in checks:
        keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        dups = (keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).alias("duplicate_keys")))
        frames.append(dups.select(F.lit(name).alias("table_name"),
                                  F.lit(",".join(key)).alias("key_columns"), "duplicate_keys",
                                  (F.col("duplicate_keys") == 0).alias("passed")))
    return _union(frames)


def foreign_key(checks: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    Each check is (child name, child frame, child column, parent name, parent
    frame, parent column).  Repeated child rows count each time.
    """
    frames = []
    for child_name, child, ccol, parent_name, parent, pcol in checks:
        keys = parent.select(F.col(pcol).alias("__parent")).distinct()
        refs = child.select(F.col(ccol).alias("__ref")).where(F.col("__ref").isNotNull())
        orphans = (refs.join(keys, refs["__ref"] == keys["__parent"], "left_anti")
                   .agg(F.count(F.lit(1)).alias("orphans")))
        frames.append(orphans.select(F.lit(f"{child_name}.{ccol}").alias("child"),
                                     F.lit(f"{parent_name}.{pcol}").alias("parent"), "orphans",
                                     (F.col("orphans") == 0).alias("passed")))
    return _union(frames)


def domain(rules: list[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Rows breaking each rule; a rule that evaluates to NULL counts as broken."""
    frames = [df.agg(F.count_if(~F.coalesce(rule, F.lit(False))).alias("violations"))
              .select(F.lit(name).alias("rule"), "violations",
                      (F.col("violations") == 0).alias("passed"))
              for name, df, rule in rules]
    return _union(frames)


def expected(query: DataFrame, rows: DataFrame) -> bool:
    """A query's rows must equal the given rows as multisets (order ignored)."""
    tagged = (query.select(F.struct(*query.columns).alias("r"), F.lit(1).alias("side"))
              .unionByName(rows.select(F.struct(*[F.col(c).alias(q) for c, q in
                                                    zip(rows.columns, query.columns)]).alias("r"),
                                       F.lit(-1).alias("side"))))
    unbalanced = (tagged.groupBy("r").agg(F.sum("side").alias("d"))
                  .where(F.col("d") != 0).limit(1).count())
    return unbalanced == 0


def no_match(checks: list[tuple[str, DataFrame, str]], patterns: dict[str, str]) -> DataFrame:
    """Rows whose text contains a forbidden pattern, per (column, pattern)."""
    frames = []
    for name, df, col in checks:
        counts = df.agg(*[F.count_if(F.col(col).rlike(p)).alias(pn) for pn, p in patterns.items()])
        stack = F.explode(F.array(*[F.struct(F.lit(pn).alias("pattern"), F.col(pn).alias("matches"))
                                    for pn in patterns]))
        frames.append(counts.select(stack.alias("r")).select(
            F.lit(name).alias("column_name"), "r.pattern", "r.matches",
            (F.col("r.matches") == 0).alias("passed")))
    return _union(frames)


def enforce(report: DataFrame, label: str = "check") -> DataFrame:
    """Raise after listing every failed row of a (small) report; else return it."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError(f"{len(failed)} {label}(s) failed: {failed}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def observe_count(df: DataFrame, name: str, condition: Column) -> tuple[DataFrame, Observation]:
    """Count rows meeting ``condition`` while another action runs over ``df``."""
    obs = Observation(name)
    return df.observe(obs, F.count_if(condition).alias("matched"),
                      F.count(F.lit(1)).alias("total")), obs
