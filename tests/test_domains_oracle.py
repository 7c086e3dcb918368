"""Trips, access-log, text, incident and quality jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.jobs import incident, text
from starloom.plans import incident_sql
from tests.conftest import assert_same, duck, spark_rows


def test_fact_outcomes_tuples(spark, sf001):
    got = incident.fact_outcomes(spark, sf001)
    assert got.select("outcome_id").distinct().count() == got.count()
    assert_same(got.drop("outcome_id"), duck(sf001), incident_sql.FACT_OUTCOMES_TUPLES_SQL)


def test_incremental_fact_settles_placeholders(spark, sf001):
    got = incident.stream_incremental_load(spark, sf001)
    assert got.select("outcome_id").distinct().count() == got.count()
    assert_same(got.drop("outcome_id"), duck(sf001), incident_sql.STREAM_INCREMENTAL_LOAD_TUPLES_SQL)


def test_crimes_insert_new_rows(spark, sf001):
    got = incident.crimes_insert_new_rows(spark, sf001)
    assert got.select("crime_key").distinct().count() == got.count()
    assert_same(got.drop("crime_key"), duck(sf001), incident_sql.DIM_CRIMES_SQL)


def test_senior_officers_keep_rows(spark, sf001):
    got = incident.senior_officers(spark, sf001)
    n = duck(sf001).execute(incident_sql.SENIOR_OFFICERS_COUNT_SQL).fetchone()[0]
    assert got.count() == n == got.select("officer_id").distinct().count()


def test_envelope_round_trips_to_crimes(spark, sf001):
    env = incident.stream_envelope(spark, sf001)
    crimes = incident.stream_crimes(spark, sf001)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in crimes.schema.fields
                       if f.name != "sequence_number")
    back = env.select("sequence_number", F.from_json("message", schema).alias("m")) \
              .select("sequence_number", "m.*")
    assert spark_rows(back) == spark_rows(crimes)


def test_quarantine_counts(spark, sf001):
    got = incident.feed_quarantine(spark, sf001)
    n = duck(sf001).execute(incident_sql.FEED_QUARANTINE_COUNT_SQL).fetchone()[0]
    assert got.count() == n
    assert got.where(F.col("reason").isNull()).count() == 0


def test_sql_jobs(spark, sf001):
    from starloom.jobs import sql as sql_jobs
    assert_same(sql_jobs.sql_over_views(spark, sf001), duck(sf001), sql_jobs.SQL_OVER_VIEWS_SQL)
    assert_same(sql_jobs.sql_with_functions(spark, sf001), duck(sf001),
                sql_jobs.SQL_WITH_FUNCTIONS_SQL)
