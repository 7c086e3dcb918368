"""Python table functions called from SQL, and shared reading of large delimited files."""

import numpy as np

from starloom.functions.listening import BREAK_MS, ListeningRuns
from starloom.jobs import sql
from tests.conftest import assert_same, duck


def test_listening_runs_equal_window_sql(spark, sf001):
    assert_same(sql.listening_runs(spark, sf001), duck(sf001), sql.LISTENING_RUNS_SQL)


def test_runs_do_not_depend_on_batches(spark):
    """One user's day of 3,000 plays with random gaps, handed over in batches of 7 rows."""
    rng = np.random.default_rng(4)
    ts = np.cumsum(rng.choice([0, 1, BREAK_MS, BREAK_MS + 1], 3000)).tolist()
    spark.createDataFrame([("u", t) for t in ts], "userId string, ts long").selectExpr(
        "userId", "DATE'2021-03-01' AS day", "ts").createOrReplaceTempView("one_day")
    spark.udtf.register("listening_runs", ListeningRuns)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.sql("SELECT * FROM listening_runs(TABLE(one_day) PARTITION BY (userId, day) ORDER BY ts)").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    cuts = [0, *(i for i in range(1, 3000) if ts[i] - ts[i - 1] > BREAK_MS), 3000]
    assert sorted((r.started, r.ended, r.plays) for r in rows) == [(ts[a], ts[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
