"""Join helpers: enrich, first-match lookup, foreign-key chains and star joins.

None of them forces a physical strategy except where a side has a proven
small size (``broadcast_small``); otherwise Spark picks broadcast or
sort-merge by its size estimates and adaptive execution revisits the choice
with real sizes at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_enrich(left: DataFrame, right: DataFrame, on: list[str],
                right_cols: list[str] | None = None) -> DataFrame:
    """Left join that keeps unmatched left rows and does not repeat the right keys."""
    cols = right_cols or [c for c in right.columns if c not in on]
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in on], *cols)
    cond = reduce(lambda a, b: a & b, [left[k] == r[f"__r_{k}"] for k in on])
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in on])


def lookup_first(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str],
                 order: list[str | Column], take: list[str]) -> DataFrame:
    """At most one match per left row: the right row first in ``order`` among
    those with equal keys, else NULLs.  The right side is reduced to one row
    per key before the join, so the join cannot fan out."""
    rank = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = (right.groupBy(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(right_on)])
            .agg(F.min_by(F.struct(*take), rank).alias("__m")))
    cond = reduce(lambda a, b: a & b,
                  [left[c] == best[f"__k{i}"] for i, c in enumerate(left_on)])
    return (left.join(best, cond, "left")
            .select(*left.columns, *[F.col(f"__m.{t}").alias(t) for t in take]))


def denormalize(base: DataFrame, links: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Follow a chain of foreign keys: each link is (table, base column, table
    column, how).  A table may appear twice in the chain under different roles
    when its columns are renamed by the caller first."""
    out = base
    for table, fk, pk, how in links:
        t = table.withColumnRenamed(pk, f"__pk_{pk}")
        out = out.join(t, out[fk] == t[f"__pk_{pk}"], how).drop(f"__pk_{pk}")
    return out


def broadcast_small(df: DataFrame, proven_small: bool) -> DataFrame:
    """Hint a broadcast only for a table whose size bound is known (a fixed
    lookup table, a calendar, a table of buckets)."""
    return F.broadcast(df) if proven_small else df


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str, bool]],
              where: Column | None = None) -> DataFrame:
    """Replace fact keys by dimension attributes: each dim is (table, fact key,
    dim key, proven small).  Filters on dimensions should be applied to the
    dimension frames first, so they shrink before the join."""
    out = fact
    for table, fk, dk, small in dims:
        out = out.join(broadcast_small(table, small), out[fk] == table[dk])
    return out.where(where) if where is not None else out
