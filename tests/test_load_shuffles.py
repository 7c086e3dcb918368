"""Loads of large logs shuffle and sort no more than they need."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.jobs import music, sql
from starloom.operators import load
from starloom.plans import music as plans
from starloom.plans import rental
from starloom.session import open_partitions


@pytest.mark.parametrize("job", ["music_lake_etl", "music_star_hashed_load"])
def test_matched_plays_are_not_shuffled_again_to_be_stored(spark, sf0001, monkeypatch, job):
    plans, replace = {}, load.load_replace

    def recorded(df, path, **more):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        replace(df, path, **more)

    monkeypatch.setattr(load, "load_replace", recorded)
    assert getattr(music, job)(spark, sf0001).count()
    assert "Join" in plans["songplays"] and "RebalancePartitions" not in plans["songplays"]


def test_plays_are_numbered_without_derived_columns(spark, sf0001, monkeypatch):
    columns, number = [], plans.surrogate_key

    def recorded(df, *args, **more):
        columns.extend(df.columns)
        return number(df, *args, **more)

    monkeypatch.setattr(plans, "surrogate_key", recorded)
    assert music.music_star_lookup_load(spark, sf0001).count()
    assert "ts" in columns and not {"start_time", "session_id"} & set(columns)


def test_open_partitions_holds_for_the_write_only(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with open_partitions(spark, 3):
        assert spark.conf.get(name) == "3"
    assert spark.conf.get(name) == before


def test_views_carry_only_the_columns_that_are_asked_for(spark, sf0001):
    plan = sql.sql_over_views(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "userAgent" not in plan.split("Relation")[0]


@pytest.fixture
def store(spark):
    """A small rental store whose tables count as too large to be broadcast."""
    day = dt.datetime(2021, 5, 3)
    tables = {
        "payment": ([(1, 1, 1, 2.5, day), (2, 2, 2, 4.0, day), (3, 1, 3, 0.1, day), (4, 1, 1, 0.2, day)],
                    "payment_id int, customer_id int, rental_id int, amount double, payment_date timestamp"),
        "rental": ([(1, 1, 10), (2, 2, 10), (3, 1, 11)], "rental_id int, customer_id int, inventory_id int"),
        "inventory": ([(10, 100, 1), (11, 101, 1)], "inventory_id int, film_id int, store_id int"),
        "film": ([(100, "Ebb"), (101, "Flow")], "film_id int, title string"),
        "customer": ([(1, 7), (2, 8)], "customer_id int, address_id int"),
        "address": ([(7, "Oslo"), (8, "Bern")], "address_id int, city string")}
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield {t: spark.createDataFrame(rows, schema) for t, (rows, schema) in tables.items()}
    spark.conf.set(name, before)


def shuffles_above(df, column):
    """How many shuffles the rows of the table that holds ``column`` go through."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    start = next(i for i, line in enumerate(lines) if "Scan" in line and column in line)
    depth, found = len(lines[start]), 0
    for line in reversed(lines[:start + 1]):
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            depth = at
            found += line.lstrip(" :+-").startswith("Exchange")
    return found


def test_sales_are_shuffled_once_for_rental_and_item(spark, store):
    fact = rental.fact_sales(store)
    assert shuffles_above(fact, "amount") == 1
    assert sorted(map(tuple, fact.collect())) == [
        (20210503, 1, 100, 1, 0.2), (20210503, 1, 100, 1, 2.5), (20210503, 1, 101, 1, 0.1), (20210503, 2, 100, 1, 4.0)]


def test_revenue_report_shuffles_payments_by_rental_and_customer(spark, store):
    report = rental.revenue_title_city_month(store)
    assert shuffles_above(report, "amount") == 3  # the third one brings the groups together
    assert sorted(map(tuple, report.collect())) == [
        ("Ebb", "Bern", 5, 4.0), ("Ebb", "Oslo", 5, 2.7), ("Flow", "Oslo", 5, 0.1)]


def test_log_is_staged_by_day_without_a_shuffle(spark, sf0001, monkeypatch):
    staged, replace = {}, load.load_replace

    def recorded(df, path, **more):
        staged[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        replace(df, path, **more)

    monkeypatch.setattr(load, "load_replace", recorded)
    assert music.music_star_hashed_load(spark, sf0001).count()
    assert "Repartition" not in staged["staging_events"] and "Rebalance" not in staged["staging_events"]


def test_plays_meet_songs_without_titles(spark):
    """Equal in two of three columns, or missing one, is no match."""
    log = spark.createDataFrame(
        [(1000 * i, "7", 1, i, "NextSong", artist, song, length, "free", "Oslo", "Opera")
         for i, (artist, song, length) in enumerate([("A", "S", 1.5), ("A", "S", 2.5), (None, "S", 1.5), ("S", "A", 1.5)])],
        "ts long, userId string, sessionId int, itemInSession int, page string, artist string, song string, "
        "length double, level string, location string, userAgent string")
    catalog = spark.createDataFrame([("s2", "S", "A", "a", 1.5), ("s1", "S", "A", "a", 1.5)],
                                    "song_id string, title string, artist_name string, artist_id string, duration double")
    fact = plans.plays_lookup(log, catalog)
    assert [r[0] for r in fact.orderBy("songplay_id").select("song_id").collect()] == ["s1", None, None, None]
    assert plans.plays_hashed(log, catalog).where("song_id IS NOT NULL").count() == 2
    joins = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert any("song_key" in line for line in joins) and not any("title" in line for line in joins)
