"""Repeatability laws of the loads, on the smallest tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starloom.functions.dates import file_day
from starloom.jobs import incident, music
from starloom.operators import load
from starloom.sources.tables import Lake
from tests.conftest import spark_rows


def test_users_day_by_day_equals_backfill(spark, sf0001):
    log = Lake(spark, sf0001).listen_log
    batches = music._user_batches(log, plays_only=True)
    days = sorted(r["__day"] for r in batches.select("__day").distinct().collect())
    path = tempfile.mkdtemp(prefix="users-") + "/users"
    cols = ["user_id", "first_name", "last_name", "gender", "level"]
    for d in days[:6]:
        load.apply_upsert(spark, path, batches.where(F.col("__day") == d), ["user_id"], ["level"],
                          music.USER_ORDER, cols)
    rest = batches.where(F.col("__day") > days[5])
    stepwise = load.apply_upsert(spark, path, rest, ["user_id"], ["level"], music.USER_ORDER, cols)
    again = load.apply_upsert(spark, path, rest, ["user_id"], ["level"], music.USER_ORDER, cols)
    backfill = music.users_upsert(spark, sf0001)
    assert spark_rows(stepwise) == spark_rows(backfill) == spark_rows(again)


def test_period_reload_replaces_only_its_days(spark, sf0001):
    out = tempfile.mkdtemp(prefix="period-") + "/log"
    music.log_load_period(spark, sf0001, ["2021-03-10"], out)
    music.log_load_period(spark, sf0001, ["2021-03-11", "2021-03-12"], out)
    music.log_load_period(spark, sf0001, ["2021-03-11"], out)
    stored = spark.read.parquet(out)
    log = Lake(spark, sf0001).listen_log.withColumn("d", file_day("file_name"))
    for day in ("2021-03-10", "2021-03-11", "2021-03-12"):
        want = log.where(F.col("d") == F.lit(day).cast("date")).count()
        assert stored.where(F.col("load_day") == F.lit(day).cast("date")).count() == want


def test_warehouse_rerun_adds_no_fact_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="wh-") + "/wh"
    first = {r["table_name"]: r["rows"] for r in incident.incident_warehouse_load(spark, sf0001, out).collect()}
    second = {r["table_name"]: r["rows"] for r in incident.incident_warehouse_load(spark, sf0001, out).collect()}
    assert first == second
    assert all(v > 0 for v in first.values())
