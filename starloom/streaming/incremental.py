"""Keep the outcome fact current from the record feed.

Each micro-batch (``foreachBatch``) does three idempotent steps:

1. stage the batch's crimes, a persistent-id index of them, and its outcomes,
   partitioned by a hash bucket and by the batch id, with dynamic partition
   overwrite - a rerun of a batch replaces exactly what its first attempt wrote;
2. find the crimes the batch touches: its own crimes, and stored crimes whose
   persistent id one of its outcomes names (looked up in the index, reading
   only the id buckets those outcomes fall in);
3. recompute every fact row of the touched crimes from staging (reading only
   the crime and outcome buckets involved) and append them under the batch id.

The fact is a log: a crime's current rows are those of the latest batch that
touched it (merge on read).  Work per batch follows the batch size, not the
history, and a crime with an outcome loses its no-outcome placeholder
whichever arrived first.  Progress lives in the stream checkpoint, so a stop
and restart resumes at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.ids import unique_id
from starloom.operators.load import read_if_exists
from starloom.plans import incident
from starloom.streaming import feed
from starloom.streaming.router import BATCH_BYTES, read_feed


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.coalesce(F.col(col).cast("string"), F.lit("\u0000"))), F.lit(buckets))


class FactMaintainer:
    """The ``foreachBatch`` function plus the layout of staging and fact tables."""

    def __init__(self, spark: SparkSession, hoods: DataFrame, out: str, buckets: int = 64):
        self.spark = spark
        self.hoods = hoods
        self.out = out
        self.buckets = buckets

    @property
    def fact_path(self) -> str:
        return f"{self.out}/fact_log"

    def _write(self, df: DataFrame, path: str, by: list[str]) -> None:
        # rows grouped by folder, so each batch adds few files per folder
        (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(path))

    def _read(self, name: str) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.out}/staging/{name}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        n = self.buckets
        decoded = feed.decode(feed.distinct_records(batch)).persist()
        crimes = (feed.crimes(decoded).select("persistent_id", "id", "neighborhood_id")
                  .withColumn("cb", _bucket("id", n)).withColumn("pb", _bucket("persistent_id", n))
                  .withColumn("batch", F.lit(batch_id)))
        outcomes = (feed.outcomes(decoded).select("persistent_id", "category_name", "date")
                    .withColumn("pb", _bucket("persistent_id", n))
                    .withColumn("batch", F.lit(batch_id)))
        staging = f"{self.out}/staging"
        self._write(crimes.drop("pb"), f"{staging}/crimes", ["cb", "batch"])
        self._write(crimes.select("persistent_id", "id", "cb", "pb", "batch"),
                    f"{staging}/crime_pids", ["pb", "batch"])
        self._write(outcomes, f"{staging}/outcomes", ["pb", "batch"])

        touched = crimes.select("id", "cb")
        new_pb = [r["pb"] for r in outcomes.select("pb").distinct().collect()]
        index = self._read("crime_pids") if new_pb else None
        if index is not None:
            named = (index.where(F.col("pb").isin(new_pb))
                     .join(outcomes.select("persistent_id").distinct(), "persistent_id", "left_semi")
                     .select("id", "cb"))
            touched = touched.unionByName(named)
        touched = touched.distinct().persist()
        touched_cb = [r["cb"] for r in touched.select("cb").distinct().collect()]
        decoded.unpersist()
        if not touched_cb:
            touched.unpersist()
            return

        stored_crimes = self._read("crimes")
        if stored_crimes is None:
            touched.unpersist()
            return
        crimes_in = (stored_crimes.where(F.col("cb").isin(touched_cb))
                     .join(touched.select("id"), "id", "left_semi"))
        pids = crimes_in.select("persistent_id").distinct()
        pid_buckets = [r["pb"] for r in pids.select(_bucket("persistent_id", n).alias("pb"))
                       .distinct().collect()]
        stored_outcomes = self._read("outcomes")
        if stored_outcomes is None:
            outcomes_in = self.spark.createDataFrame(
                [], "persistent_id string, category_name string, date string")
        else:
            outcomes_in = (stored_outcomes.where(F.col("pb").isin(pid_buckets))
                           .join(pids, "persistent_id", "left_semi"))
        rows = incident.fact_rows(crimes_in, outcomes_in, self.hoods)
        settled = incident.settle_placeholders(rows).withColumn("batch", F.lit(batch_id))
        self._write(settled, self.fact_path, ["batch"])
        touched.unpersist()

    def fact(self) -> DataFrame:
        """Current fact rows: per crime, the rows of the latest batch that touched it."""
        log = read_if_exists(self.spark, self.fact_path)
        if log is None:
            empty = self.spark.createDataFrame(
                [], "outcome string, date date, crime_id bigint, neighborhood_id string, "
                    "force_id string")
            return unique_id(empty, "outcome_id")
        latest = log.groupBy("crime_id").agg(F.max("batch").alias("__latest"))
        current = log.join(latest, (log["crime_id"] == latest["crime_id"])
                           & (log["batch"] == latest["__latest"]), "left_semi")
        return unique_id(current.select(*incident.FACT_TUPLE), "outcome_id")


def start(spark: SparkSession, folder: str, hoods: DataFrame, out: str,
          max_files_per_trigger: int | None = None,
          buckets: int = 64, interval: str | None = None) -> tuple[FactMaintainer, StreamingQuery]:
    """Start maintaining the fact: every ``interval`` (for example '1 minute'),
    or, with no interval, until the landing folder is drained."""
    maintainer = FactMaintainer(spark, hoods, out, buckets)
    source = read_feed(spark, folder, max_files_per_trigger, BATCH_BYTES)
    writer = (source.writeStream.foreachBatch(maintainer)
              .option("checkpointLocation", f"{out}/_checkpoints/fact"))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return maintainer, writer.start()


def run(spark: SparkSession, folder: str, hoods: DataFrame, out: str,
        max_files_per_trigger: int | None = None, buckets: int = 64) -> FactMaintainer:
    """Drain the landing folder into the fact and wait (a scheduled or catch-up run)."""
    maintainer, query = start(spark, folder, hoods, out, max_files_per_trigger, buckets)
    query.awaitTermination()
    return maintainer
