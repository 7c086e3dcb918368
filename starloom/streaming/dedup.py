"""Streaming form of the recent-repeat filter, exact in whatever order records land.

A record is dropped when an earlier record with the same payload arrived at most
``horizon`` before it.  Time is cut into stretches as long as the horizon.  Inside a
stretch every copy of a payload but the first has an earlier one near enough, so only
the first can be kept, and only the latest copy of the stretch before decides on it.
The state of a payload and stretch is therefore its first copy and one time, however many
copies there are.

Both are a minimum and a maximum, so the stream is an aggregation that Spark keeps in its
state store.  A record that comes late can only make the first copy earlier or the time
later: the stream gives a payload and stretch again when records come to it, and all that
it gave taken together is the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.streaming import feed

CHANGES = ("digest binary, stretch bigint, "
           "first struct<arrival_time:timestamp, sequence_number:bigint, payload:string>, latest_before timestamp")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def repeat_changes(records: DataFrame, horizon_days: int = 7) -> DataFrame:
    """A stream of raw feed records as the first copy of each payload in each stretch, with
    the latest arrival in the stretch before; for the update output mode.

    No record is dropped for being late, and one that is delivered again changes
    nothing.  That is why no state expires: it grows by one copy of every payload
    and stretch, on disk.
    """
    records.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    horizon_us = horizon_days * 86_400 * 1_000_000
    copy = F.struct("arrival_time", "sequence_number", "payload")
    rows = (feed.decode(records).where((F.col("route") != "bad") & F.col("arrival_time").isNotNull())
            .select(F.unhex(F.sha2("payload", 256)).alias("digest"), "arrival_time", copy.alias("copy"),
                    F.floor(F.unix_micros("arrival_time") / horizon_us).alias("stretch"))
            .withColumn("after", F.explode(F.array(F.lit(0), F.lit(1)))))
    return (rows.groupBy("digest", (F.col("stretch") + F.col("after")).alias("stretch"))
            .agg(F.min(F.when(F.col("after") == 0, F.col("copy"))).alias("first"),
                 F.max(F.when(F.col("after") == 1, F.col("arrival_time"))).alias("latest_before")))


def kept_records(changes: DataFrame, horizon_days: int = 7) -> DataFrame:
    """The records that the stored changes leave kept."""
    latest = (changes.where("first IS NOT NULL").groupBy("digest", "stretch")
              .agg(F.min("first").alias("first"), F.max("latest_before").alias("latest_before")))
    near = F.col("first.arrival_time") - F.col("latest_before") <= F.make_dt_interval(F.lit(horizon_days))
    return (latest.where(F.col("latest_before").isNull() | ~near)
            .select("first.sequence_number", "first.arrival_time", "first.payload"))
