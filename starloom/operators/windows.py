"""Running marker counts over a user's timeline, newest first.

The clickstream questions cut each user's history into phases at marker rows
(a downgrade, a visit to the home page).  The textbook form is a running sum
over ``Window.partitionBy(user).orderBy(desc(ts))``, which puts every row of
a user into one task; with one user holding a large share of all rows that
task dominates the job.  Here the timeline is split into time buckets:

* inside a (user, bucket) a window counts markers at or after each row;
* a small per-(user, bucket) marker total, summed over later buckets, is added.

A bucket that holds very many rows is cut again, at quantiles of its times, into
ranges of about equal row counts.  So a window partition holds at most about
``RANGE_ROWS`` rows, but for rows of one and the same instant, and the bucket
table has one row per user and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
RANGE_ROWS = 1_000_000
CUTS = 255


def time_ranges(df: DataFrame, key: str, ts: str, width: int, out: str, most_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``out``: numbers that grow with time, so that few rows of a key share one.

    Time is cut every ``width``.  Where a key has more than ``most_rows`` rows between
    two cuts, up to ``CUTS`` more are made there, at quantiles of the times.  The rows are counted at once,
    so that the usual case, no busy hour, needs no further join.
    """
    bucket = F.floor(F.col(ts) / width)
    places = df.select(F.col(key).alias("__k"), bucket.alias("__b"), F.col(ts).alias("__t"))
    busy = places.groupBy("__k", "__b").agg(F.count("*").alias("__n")).where(F.col("__n") > most_rows)
    if busy.isEmpty():
        return df.withColumn(out, bucket * (CUTS + 1))
    same = places["__k"].eqNullSafe(busy["__k"]) & (places["__b"] == busy["__b"])
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    cuts = (places.join(busy, same, "left_semi").groupBy("__k", "__b")
            .agg(F.array_distinct(F.percentile_approx("__t", shares, 10_000)).alias("__cuts")))
    later = F.size(F.filter("__cuts", lambda cut: cut < F.col(ts)))
    return (df.join(cuts, df[key].eqNullSafe(cuts["__k"]) & (bucket == cuts["__b"]), "left")
            .withColumn(out, bucket * (CUTS + 1) + F.when(F.col("__cuts").isNotNull(), later).otherwise(0))
            .drop("__k", "__b", "__cuts"))


def markers_at_or_after(df: DataFrame, key: str, ts: str, is_marker: Column, out: str,
                        tie_order: list[str] | None = None,
                        bucket_width: int = HOUR_MS, most_rows: int = RANGE_ROWS,
                        dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``out``: the number of the key's marker rows at or after each row.

    ``ts`` is a numeric time (epoch milliseconds).  Without ``tie_order`` rows
    with equal ``ts`` share a value (a RANGE frame).  With it, rows are
    ordered newest first by ``ts`` and then by ``tie_order`` descending, and
    the count runs over rows up to and including the current one (a ROWS
    frame), so tied timestamps can differ.

    With ``dedupe_on``, rows equal in (key, ts, *dedupe_on) are copies and
    kept once; the de-duplication shares the one shuffle on (key, bucket)
    that the windows need.
    """
    bucket = "__bucket"
    flag = "__marker"
    rows = time_ranges(df, key, ts, bucket_width, bucket, most_rows)
    if dedupe_on is not None:
        rows = rows.repartition(key, bucket).dropDuplicates([key, bucket, ts, *dedupe_on])
    rows = rows.withColumn(flag, F.when(is_marker, 1).otherwise(0))

    per_bucket = rows.groupBy(key, bucket).agg(F.sum(flag).alias("__in_bucket"))
    later = (Window.partitionBy(key).orderBy(F.col(bucket).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(
        F.col(key).alias("__k"), F.col(bucket).alias("__b"),
        F.coalesce(F.sum("__in_bucket").over(later), F.lit(0)).alias("__later"))

    if tie_order:
        order = [F.col(ts).desc()] + [F.col(c).desc() for c in tie_order]
        local = (Window.partitionBy(key, bucket).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        local = (Window.partitionBy(key, bucket).orderBy(F.col(ts).desc())
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    # NULL keys form their own timeline, as they would in a window partition.
    joined = rows.join(carried, rows[key].eqNullSafe(carried["__k"])
                       & (rows[bucket] == carried["__b"]))
    return (joined
            .withColumn(out, (F.sum(flag).over(local) + F.col("__later")).cast("bigint"))
            .drop(bucket, flag, "__later", "__k", "__b"))
