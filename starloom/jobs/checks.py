"""Runnable data-quality checks over the loaded tables.

Each job computes its whole report in one or a few aggregation passes.  Jobs
that gate a load (``star_has_rows``) fail after the report lists every failed
check; the others return the report for a scheduler to act on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import epoch_ms_to_ts
from starloom.operators import quality
from starloom.plans import music
from starloom.session import fresh_path, use_utc
from starloom.sources.tables import Lake
from starloom.streaming import feed

# Patterns of personal data that must not appear in free text.
SENSITIVE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"0[0-9]{4} [0-9]{6}",
}

HASHED_FACT_REQUIRED = ["songplay_id", "start_time", "user_id", "session_id", "song_id",
                        "artist_id"]


def _lake(spark: SparkSession, root: str) -> Lake:
    use_utc(spark)
    return Lake(spark, root)


def _hashed_fact(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return music.plays_hashed(lake.listen_log, lake.song_catalog)


def star_has_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every table of the scheduled music star must have at least one row."""
    lake = _lake(spark, root)
    log, catalog = lake.listen_log, lake.song_catalog
    report = quality.has_rows({
        "songplays": music.plays_hashed(log, catalog),
        "users": music.dim_users(log),
        "songs": music.dim_songs(catalog),
        "artists": music.dim_artists(catalog),
        "time": music.dim_time(log),
    })
    return quality.enforce(report, "has-rows check")


def check_expected(spark: SparkSession, root: str) -> DataFrame:
    """No user row may lack its id: the count of NULL ids must equal the given row (0)."""
    users = music.dim_users(_lake(spark, root).listen_log)
    query = users.agg(F.count_if(F.col("user_id").isNull()).alias("observed"))
    given = spark.createDataFrame([(0,)], "observed bigint")
    passed = quality.expected(query, given)
    return query.select(F.lit("users_without_id").alias("check"), "observed",
                        F.lit(0).cast("bigint").alias("expected"), F.lit(passed).alias("passed"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null(_hashed_fact(spark, root), HASHED_FACT_REQUIRED)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.unique([
        ("songplays", _hashed_fact(spark, root), ["songplay_id"]),
        ("neighborhoods", lake.neighborhoods, ["id"]),
        ("neighborhoods", lake.neighborhoods, ["force_id", "id"]),
        ("bike_stations", lake.bike_stations, ["id"]),
    ])


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    trips, stations = lake.bike_trips, lake.bike_stations
    forces = lake.police_forces
    return quality.foreign_key([
        ("bike_trips", trips, "from_station_id", "bike_stations", stations, "id"),
        ("bike_trips", trips, "to_station_id", "bike_stations", stations, "id"),
        ("force_officers", lake.force_officers, "force_id", "police_forces", forces, "id"),
        ("neighborhoods", lake.neighborhoods, "force_id", "police_forces", forces, "id"),
    ])


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    year, birth = F.col("year"), F.col("birthyear")
    return quality.domain([
        ("song_year", lake.song_catalog, (year == 0) | year.between(1900, 2030)),
        ("log_level", lake.listen_log, F.col("level").isin("free", "paid")),
        ("log_status", lake.listen_log, F.col("status").isin(200, 307, 404)),
        ("trip_duration", lake.bike_trips, F.col("tripduration") >= 0),
        ("trip_birthyear", lake.bike_trips, birth.isNull() | birth.between(1900, 2010)),
    ])


def check_reconcile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct plays per UTC day in the raw log against loaded play-fact rows per day."""
    from starloom.jobs.music import music_star_lookup_load

    lake = _lake(spark, root)
    source = (music.plays(lake.listen_log).groupBy(F.to_date(epoch_ms_to_ts("ts")).alias("day"))
              .agg(F.count(F.lit(1)).alias("source_rows")))
    fact = music_star_lookup_load(spark, root, out or fresh_path(spark, "reconcile_star"))
    target = (fact.groupBy(F.to_date("start_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("target_rows")))
    both = source.join(target, "day", "full")
    return both.select("day", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                       F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
                       (F.coalesce("source_rows", F.lit(0)) == F.coalesce("target_rows", F.lit(0)))
                       .alias("passed"))


def _freshness(name: str, latest: DataFrame, as_of: dt.datetime, max_lag_s: int) -> DataFrame:
    as_of_col = F.lit(as_of).cast("timestamp")
    lag = F.floor(F.unix_micros(as_of_col) / 1_000_000 - F.unix_micros("latest") / 1_000_000)
    return latest.select(F.lit(name).alias("table_name"), "latest",
                         lag.cast("bigint").alias("lag_seconds")) \
        .withColumn("passed", F.col("lag_seconds") <= max_lag_s)


def check_freshness(spark: SparkSession, root: str, max_lag_s: int = 86400) -> DataFrame:
    """The newest row of each table arrived within ``max_lag_s`` of the run's as-of time."""
    lake = _lake(spark, root)
    utc = dt.timezone.utc
    checks = [
        _freshness("listen_log", lake.listen_log.agg(epoch_ms_to_ts(F.max("ts")).alias("latest")),
                   dt.datetime(2021, 5, 1, tzinfo=utc), max_lag_s),
        _freshness("crime_feed", lake.crime_feed.agg(F.max("arrival_time").alias("latest")),
                   dt.datetime(2022, 3, 15, tzinfo=utc), max_lag_s),
        _freshness("bike_trips", lake.bike_trips.agg(
            F.max("start_time").cast("timestamp").alias("latest")),
            dt.datetime(2019, 7, 1, tzinfo=utc), max_lag_s),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def check_no_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Free-text columns must hold no e-mail address or phone number."""
    lake = _lake(spark, root)
    crimes = feed.stream_crimes(lake.crime_feed)
    return quality.no_match([("force_officers.bio", lake.force_officers, "bio"),
                             ("stream_crimes.context", crimes, "context")], SENSITIVE_PATTERNS)
