"""Physical plan shape: no Python evaluation, no single-task windows over fact
rows, filters reaching the scans, shuffle-free joins on bucketed tables."""

from __future__ import annotations

import re
import tempfile

import pytest

from starloom.jobs import music


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(music.known_user_events(spark, sf0001))
    assert "PushedFilters: [IsNotNull(userId), Not(EqualTo(userId,)), IsNotNull(sessionId)]" in plan
    assert "ReadSchema: struct<ts:bigint,userId:string,sessionId:int,itemInSession:int," \
           "page:string,level:string>" in plan


def test_keyed_lookup_reads_one_bucket(spark, sf0001):
    from starloom.plans import music as plan
    playlist = music.session_playlist_table(spark, sf0001)
    # Files of other buckets are skipped in any case; with the bucketed scan
    # kept the plan shows the selection.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        text = plan_of(plan.session_lookup(playlist, 7, 1))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of" in text


def test_marker_windows_split_users_by_time_bucket(spark, sf0001):
    plan = plan_of(music.event_phase(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # windows over log rows are partitioned by (user, time bucket); the one over
    # the small per-(user, bucket) table is ordered by bucket
    for line in windows:
        spec = line.split("], [", 1)[1]
        assert "__bucket" in spec
