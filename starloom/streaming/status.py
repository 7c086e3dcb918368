"""The latest outcome of every crime, whichever of the two arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.streaming import feed
from starloom.streaming.merged_log import MergedLog

# Fields in order of precedence: the greatest struct is the latest outcome.
LATEST = "struct<date: string, sequence_number: bigint, position: int, category_code: string, category_name: string>"
SCHEMA = f"persistent_id string, reported boolean, latest {LATEST}"


def status_log(spark: SparkSession, path: str) -> MergedLog:
    return MergedLog(spark, path, SCHEMA, "persistent_id", {"reported": F.max, "latest": F.max})


def status_changes(records: DataFrame) -> DataFrame:
    """What a batch of raw records says about crimes: that they were reported, and their outcomes."""
    decoded = feed.decode(feed.distinct_records(records))
    crimes = feed.crimes(decoded).select("persistent_id", F.lit(True).alias("reported"), F.lit(None).cast(LATEST).alias("latest"))
    latest = F.struct("date", "sequence_number", "position", "category_code", "category_name")
    outcomes = feed.outcomes(decoded).select("persistent_id", F.lit(False).alias("reported"), latest.alias("latest"))
    return crimes.unionByName(outcomes).where("persistent_id <> ''")


def crime_status(table: MergedLog) -> DataFrame:
    """Reported crimes with their latest outcome; outcomes of other crimes wait for theirs."""
    return table.current().where("reported").select(
        "persistent_id", F.col("latest.category_code").alias("status_code"),
        F.col("latest.category_name").alias("status_name"), F.col("latest.date").alias("status_date"))
