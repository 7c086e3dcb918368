"""Runnable incident jobs: nested-document flattening, the record feed (batch and
streaming), the warehouse load and incremental fact maintenance."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_text_to_date
from starloom.operators import load, quality
from starloom.operators.ids import surrogate_key
from starloom.plans import incident
from starloom.session import fresh_path, use_utc
from starloom.sources.files import write_json
from starloom.sources.json_paths import path_columns
from starloom.sources.tables import Lake
from starloom.streaming import dedup, feed, incremental, router, status

# A stream takes a single file only through a pattern; it matches a folder as well.
FEED = "crime_feed.parque[t]"


def _lake(spark: SparkSession, root: str) -> Lake:
    use_utc(spark)
    return Lake(spark, root)


# ------------------------------------------------------------ documents

def dim_forces(spark: SparkSession, root: str) -> DataFrame:
    return incident.dim_forces(_lake(spark, root).police_forces)


def force_contact_channels(spark: SparkSession, root: str) -> DataFrame:
    return incident.force_contact_channels(_lake(spark, root).police_forces)


def senior_officers(spark: SparkSession, root: str) -> DataFrame:
    return incident.senior_officers(_lake(spark, root).force_officers)


def dim_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return incident.dim_neighborhoods(_lake(spark, root).neighborhoods)


def neighborhood_locations(spark: SparkSession, root: str) -> DataFrame:
    return incident.neighborhood_locations(_lake(spark, root).neighborhoods)


def neighborhood_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return incident.neighborhood_boundaries(_lake(spark, root).neighborhoods)


def neighborhood_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return incident.profile_fields(_lake(spark, root).neighborhoods)


def batch_datasets(lake: Lake) -> dict[str, DataFrame]:
    return {
        "forces": incident.dim_forces(lake.police_forces),
        "senior_officers": incident.senior_officers(lake.force_officers),
        "neighborhoods": incident.dim_neighborhoods(lake.neighborhoods),
        "neighborhood_locations": incident.neighborhood_locations(lake.neighborhoods),
        "neighborhood_boundaries": incident.neighborhood_boundaries(lake.neighborhoods),
    }


def incident_batch_flatten(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten the documents (read with declared schemas) into five JSON-lines
    datasets, replacing earlier output, and report the rows written."""
    out = out or fresh_path(spark, "incident_batch")
    counts = []
    for name, df in batch_datasets(_lake(spark, root)).items():
        write_json(df, f"{out}/{name}")
        counts.append(spark.read.schema(df.schema).json(f"{out}/{name}")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("dataset"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)


# ------------------------------------------------------------ feed (batch)

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return _lake(spark, root).crime_feed


def stream_route(spark: SparkSession, root: str) -> DataFrame:
    return feed.route(_feed(spark, root))


def stream_crimes(spark: SparkSession, root: str) -> DataFrame:
    return feed.stream_crimes(_feed(spark, root))


def stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return feed.stream_outcomes(_feed(spark, root))


def stream_envelope(spark: SparkSession, root: str) -> DataFrame:
    return feed.envelope(feed.stream_crimes(_feed(spark, root)))


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    return feed.dedup_recent(feed.route(_feed(spark, root)), horizon_days=7)


def split_feed(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Store decoded records and those that cannot be decoded apart, in one pass that
    also counts the latter.  Returns (decoded, quarantined, count of quarantined)."""
    out = out or fresh_path(spark, "feed_split")
    bad = F.col("route") == "bad"
    records, seen = quality.observe_count(feed.decode(feed.distinct_records(_feed(spark, root))), "feed_split", bad)
    outcome = F.when(bad, "quarantined").otherwise("decoded").alias("outcome")
    records.select("*", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(records.schema.add("outcome", "string")).parquet(out)
    return (stored.where("outcome = 'decoded'").drop("outcome", "reason"),
            stored.where("outcome = 'quarantined'").select(*feed.QUARANTINED), int(seen.get["matched"]))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return split_feed(spark, root)[1]


def outcome_delay(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    f = lake.crime_feed
    return incident.outcome_delay(feed.stream_crimes(f), feed.stream_outcomes(f), lake.neighborhoods)


def crime_locate_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return incident.locate_crimes(feed.stream_crimes(lake.crime_feed), lake.neighborhoods)


def dim_crimes(spark: SparkSession, root: str) -> DataFrame:
    return incident.dim_crimes(feed.stream_crimes(_feed(spark, root)))


def dim_month(spark: SparkSession, root: str) -> DataFrame:
    f = _feed(spark, root)
    return incident.dim_month(feed.stream_crimes(f), feed.stream_outcomes(f))


def fact_outcomes(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    f = lake.crime_feed
    return incident.fact_outcomes(feed.stream_crimes(f), feed.stream_outcomes(f),
                                  lake.neighborhoods).select("outcome_id", *incident.FACT_TUPLE)


def crimes_insert_new_rows(spark: SparkSession, root: str, out: str | None = None,
                           days: list[str] | None = None) -> DataFrame:
    """Apply each arrival day's staged crimes to the crime table, appending only
    unseen tuples with continuing keys.  ``days`` names the arrival days to apply,
    by default all.  They are applied at once: a tuple
    gets its key in order of the first day it arrived, so keys of an earlier day
    stay below those of a later one, exactly as day-by-day application gives."""
    out = out or fresh_path(spark, "crimes_table")
    decoded = feed.decode(feed.distinct_records(_feed(spark, root)))
    staged = feed.crimes(decoded)
    if days is not None:
        staged = staged.where(F.to_date("arrival_time").isin([dt.date.fromisoformat(d) for d in days]))
    tuples = staged.select(F.to_date("arrival_time").alias("__day"), "id", "persistent_id",
                           "category", "context", "location_type",
                           month_text_to_date("month").alias("date"), "latitude", "longitude",
                           "street_name")
    firsts = tuples.groupBy(*incident.CRIME_TUPLE).agg(F.min("__day").alias("__first_day"))
    stored = load.read_if_exists(spark, out)
    if stored is not None:
        firsts = firsts.join(stored.select(*incident.CRIME_TUPLE), _null_safe(incident.CRIME_TUPLE,
                                                                              firsts, stored),
                             "left_anti")
    start = 1 if stored is None else (stored.agg(F.max("crime_key")).first()[0] or 0) + 1
    keyed = surrogate_key(firsts, "crime_key",
                          order=[F.col("__first_day")] + [F.col(c).asc_nulls_first()
                                                      for c in incident.CRIME_TUPLE],
                          start=start).drop("__first_day")
    keyed.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("crime_key", *incident.CRIME_TUPLE)


def _null_safe(cols: list[str], left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


# ------------------------------------------------------------ feed (stream)

def _router(spark: SparkSession, root: str, out: str | None, part: str) -> router.RouterPaths:
    use_utc(spark)
    return router.run(spark, f"{root}/{FEED}", out or fresh_path(spark, "incident_router"), parts=(part,))


def incident_stream_router(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drain the feed through the streaming router and report rows per type."""
    return router.type_counts(spark, _router(spark, root, out, "typed"))


def stream_hourly_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return router.hourly_counts(spark, _router(spark, root, out, "typed"))


def stream_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    paths = _router(spark, root, out, "archive")
    return spark.read.parquet(paths.archive).select("sequence_number", "arrival_time", "data")


def stream_archive_flush(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the feed as files of 5 MB or a minute, and report each file's records."""
    out = out or fresh_path(spark, "incident_archive")
    paths = _router(spark, root, out, "archive")
    return router.flush_archive(spark.read.parquet(paths.archive), f"{out}/flushed")


def stream_dedup_streaming(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The recent-repeat filter run on the feed read as a stream, with checkpointed state
    per payload; returns the records that are kept once the feed is drained."""
    return drain_repeats(spark, f"{root}/{FEED}", out or fresh_path(spark, "stream_dedup"))


def drain_repeats(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take what has landed in ``folder`` into the kept records stored under ``out``."""
    use_utc(spark)
    stream = router.read_feed(spark, folder, max_files_per_trigger, router.BATCH_BYTES)

    def store(changes: DataFrame, _: int) -> None:
        changes.where("first IS NOT NULL").write.mode("append").parquet(f"{out}/changes")

    query = (dedup.repeat_changes(stream).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", f"{out}/_checkpoints/changes")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = load.read_if_exists(spark, f"{out}/changes", dedup.CHANGES)
    return dedup.kept_records(spark.createDataFrame([], dedup.CHANGES) if stored is None else stored)


def stream_incremental_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the outcome fact from the feed read as a stream."""
    lake = _lake(spark, root)
    maintainer = incremental.run(spark, f"{root}/{FEED}", lake.neighborhoods,
                                 out or fresh_path(spark, "incident_fact"))
    return maintainer.fact().select("outcome_id", *incident.FACT_TUPLE)


# ------------------------------------------------------------ warehouse

def incident_warehouse_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the five flattened datasets and the streamed crimes and outcomes
    (replacing earlier staging), replace the dimension tables, add the new
    fact rows with continuing keys, drop those that no longer hold (the empty row of
    a crime whose outcome has arrived), then check every loaded table has rows and fail after reporting."""
    out = out or fresh_path(spark, "incident_warehouse")
    lake = _lake(spark, root)
    staged = dict(batch_datasets(lake))
    staged["stream_crimes"] = feed.stream_crimes(lake.crime_feed)
    staged["stream_outcomes"] = feed.stream_outcomes(lake.crime_feed)
    for name, df in staged.items():
        load.load_replace(df, f"{out}/staging/{name}")
    s = {name: spark.read.schema(df.schema).parquet(f"{out}/staging/{name}")
         for name, df in staged.items()}
    dims = {
        "dim_forces": s["forces"],
        "senior_officers": s["senior_officers"],
        "dim_neighborhoods": s["neighborhoods"],
        "neighborhood_locations": s["neighborhood_locations"],
        "neighborhood_boundaries": s["neighborhood_boundaries"],
        "dim_crimes": incident.dim_crimes(s["stream_crimes"]),
        "dim_month": incident.dim_month(s["stream_crimes"], s["stream_outcomes"]),
    }
    for name, df in dims.items():
        load.load_replace(df, f"{out}/{name}")
    hoods = lake.neighborhoods
    facts = incident.fact_rows(s["stream_crimes"], s["stream_outcomes"], hoods) \
        .select(*incident.FACT_TUPLE).distinct()
    table = load.VersionedTable(spark, f"{out}/fact_outcomes")
    stored = table.current()
    rows = load.insert_new_rows(stored, facts, incident.FACT_TUPLE, "outcome_id")
    if stored is not None:
        valid = stored.join(facts, _null_safe(incident.FACT_TUPLE, stored, facts), "left_semi")
        rows = rows.unionByName(valid)
    table.commit(rows)
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in dims} | {"fact_outcomes": table.current()}
    report = quality.has_rows(tables).select("table_name", F.col("observed").alias("rows"),
                                             "passed")
    return quality.enforce(report)


# ------------------------------------------------------------- path staging

FEED_COLUMNS = ("data_type string, month string, crime_id bigint, persistent_id string, outcome_persistent_id string, "
                "street_name string, latitude double, longitude double, first_outcome_date string, first_outcome string")
FEED_PATHS = ["$.streamed_data_type", "$.month", "$.id", "$.persistent_id", "$.crime.persistent_id", "$.location.street.name",
              "$.location.latitude", "$.location.longitude", "$.outcomes[0].date", "$.outcomes[0].category.name"]


def feed_path_staging(spark: SparkSession, root: str, out: str | None = None, columns: str = FEED_COLUMNS,
                      paths: list[str] = FEED_PATHS) -> DataFrame:
    """Stage the feed's documents as a table whose ``columns`` are filled from ``paths`` by
    position.  Records that do not fit go unchanged to ``rejected``; both replace what an
    earlier run staged, and come from one pass over the feed."""
    out = out or fresh_path(spark, "feed_staging")
    records = feed.distinct_records(_lake(spark, root).crime_feed)
    text = F.try_validate_utf8(F.try_to_binary("data", F.lit("base64")).cast("string"))
    rows = path_columns(records.withColumn("document", text), "document", columns, paths)
    raw = [F.when(~F.col("fits"), F.col(c)).alias(c) for c in records.columns if c != "sequence_number"]
    load.load_replace(rows.select("sequence_number", F.when(F.col("fits"), F.col("fields")).alias("fields"), *raw,
                                  F.when(F.col("fits"), "staged").otherwise("rejected").alias("outcome")),
                      out, partition_by=["outcome"])
    return spark.read.parquet(out).where("outcome = 'staged'").select("sequence_number", "fields.*")


# ------------------------------------------------------------- crime status

def maintain_status(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take what has landed in ``folder`` into the stored status of every crime."""
    use_utc(spark)
    table = status.status_log(spark, f"{out}/status")
    query = (router.read_feed(spark, folder, max_files_per_trigger, router.BATCH_BYTES).writeStream
             .foreachBatch(lambda batch, number: table.add(status.status_changes(batch), number))
             .option("checkpointLocation", f"{out}/_checkpoints/status").trigger(availableNow=True).start())
    query.awaitTermination()
    return status.crime_status(table)


def crime_status_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest outcome of every crime, kept current from the feed read as a stream."""
    return maintain_status(spark, f"{root}/{FEED}", out or fresh_path(spark, "crime_status"))
