"""Grouped aggregate helpers on small hand-built rows with NULLs and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators import aggregate


def test_aggregate_helpers(spark):
    df = spark.createDataFrame(
        [("a", "x", 1.0), ("a", None, 3.0), ("b", "y", None), ("b", "y", 2.0), (None, None, None)],
        "k string, v string, n double")
    counts = {r["k"]: r["c"] for r in aggregate.count_by(df, ["k"], "v", "c").collect()}
    assert counts == {"a": 1, "b": 2, None: 0}
    sums = {r["k"]: r["s"] for r in aggregate.measure_by(df, ["k"], {"s": F.sum("n")}).collect()}
    assert sums == {"a": 4.0, "b": 2.0, None: None}
    tuples = {r["k"]: r["t"] for r in aggregate.count_distinct_by(df, ["v", "n"], ["k"], "t").collect()}
    assert tuples == {"a": 2, "b": 2, None: 1}         # a tuple with a NULL part still counts
    d = aggregate.describe_columns(df, ["n"]).first()
    assert (d["n_count"], d["n_mean"], d["n_min"], d["n_max"]) == (3, 2.0, 1.0, 3.0)
    lists = {r["k"]: r["v"] for r in aggregate.group_concat(df, ["k"], "v", distinct=True).collect()}
    assert lists == {"a": "x", "b": "y", None: None}    # all-NULL group gives NULL
    top = aggregate.top_k_groups(df, ["k"], F.count(F.lit(1)), 2, "rows").collect()
    assert [(r["k"], r["rows"]) for r in top] == [("a", 2), ("b", 2)]
    facts = aggregate.fact_summary(df, "n", "k").where(F.col("k") == "a").first()
    assert (facts["max_n"], facts["min_n"], facts["average_n"]) == (3.0, 1.0, 2.0)
