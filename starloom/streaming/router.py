"""Streaming router: split the feed into hourly crime and outcome files, archive
every raw record and quarantine what cannot be decoded.

Each micro-batch files its records in folders of its own, so a batch that is run
again replaces what it wrote.  A redelivered record has the arrival time of the
first delivery: a batch drops the records that earlier batches filed in the
arrival hours it touches.  However late a record comes, it is filed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.load import read_if_exists
from starloom.session import default_buckets
from starloom.sources.tables import SCHEMAS
from starloom.streaming import feed

HOUR_COLUMNS = ["year", "month", "day", "hour"]


@dataclass
class RouterPaths:
    out: str

    @property
    def typed(self) -> str:
        return f"{self.out}/typed"

    @property
    def archive(self) -> str:
        return f"{self.out}/archive"

    @property
    def quarantine(self) -> str:
        return f"{self.out}/quarantine"

    @property
    def seen(self) -> str:
        return f"{self.out}/seen"

    def checkpoint(self, name: str) -> str:
        return f"{self.out}/_checkpoints/{name}"


# Raw records gathered into one archive flush: 5 MB, or whatever arrived in 60 s.
ARCHIVE_FLUSH_BYTES = 5 * 1024 * 1024
ARCHIVE_FLUSH_INTERVAL = "60 seconds"

# Input taken per micro-batch when no other limit is given, so a catch-up run
# over a large backlog proceeds in bounded batches.
BATCH_BYTES = 1 << 30


def read_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
              max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The record feed as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["crime_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


SEEN_SCHEMA = "sequence_number bigint, arrival_hour string, batch bigint"


def first_deliveries(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's records that no other batch has filed, with their arrival hour."""
    records = (batch.dropDuplicates(["sequence_number"])
               .withColumn("arrival_hour", F.date_format("arrival_time", "yyyy-MM-dd-HH")))
    filed = read_if_exists(batch.sparkSession, seen, SEEN_SCHEMA)
    if filed is None:
        return records
    hours = [r[0] for r in records.select("arrival_hour").distinct().collect()]
    filed = filed.where((F.col("batch") != batch_id) & F.col("arrival_hour").isin(hours))
    return records.join(filed.select("sequence_number", "arrival_hour"),
                        ["sequence_number", "arrival_hour"], "left_anti")


def file_batch(paths: RouterPaths, batch: DataFrame, batch_id: int) -> None:
    """Write one batch's typed rows and rejects, then the numbers it filed."""
    records = first_deliveries(batch, batch_id, paths.seen).persist()
    # Rows are clustered by their hour folder first: one file per folder, written by all
    # cores (a stated number of tasks is not merged into few when the batch is small).
    tasks = default_buckets(batch.sparkSession)
    (typed_rows(records).repartition(tasks, "type", *HOUR_COLUMNS).write.mode("overwrite")
     .partitionBy("type", *HOUR_COLUMNS).json(f"{paths.typed}/batch={batch_id}"))
    rejected_rows(records).write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
    # Sorted by hour, so that a later batch skips the hours that it does not touch.
    (records.select("sequence_number", "arrival_hour").repartitionByRange("arrival_hour")
     .sortWithinPartitions("arrival_hour").write.mode("overwrite").parquet(f"{paths.seen}/batch={batch_id}"))
    records.unpersist()


def hourly(df: DataFrame) -> DataFrame:
    t = F.col("arrival_time")
    return df.withColumn("year", F.year(t)).withColumn("month", F.month(t)) \
             .withColumn("day", F.dayofmonth(t)).withColumn("hour", F.hour(t))


def typed_rows(records: DataFrame) -> DataFrame:
    """Crime and outcome rows of decoded records, tagged by type and arrival hour."""
    decoded = feed.decode(records)
    c = feed.crimes(decoded).withColumn("type", F.lit("crimes"))
    o = feed.outcomes(decoded).withColumn("type", F.lit("outcomes"))
    return hourly(c.unionByName(o, allowMissingColumns=True))


def rejected_rows(records: DataFrame) -> DataFrame:
    """Undecodable records and crime records without an integer id."""
    decoded = feed.decode(records)
    crime_id = F.from_json(F.col("payload"), "id bigint").getField("id")
    no_id = (F.col("route") == "crimes") & crime_id.isNull()
    return (decoded.where((F.col("route") == "bad") | no_id)
            .select("sequence_number", "shard_id", "arrival_time", "data",
                    F.coalesce(F.col("reason"), F.lit("crime without an integer id")).alias("reason")))


def start(spark: SparkSession, folder: str, out: str, available_now: bool = True,
          max_files_per_trigger: int | None = None, archive_interval: str = ARCHIVE_FLUSH_INTERVAL,
          parts: tuple[str, ...] = ("typed", "archive")) -> list[StreamingQuery]:
    """Start the wanted router queries; with ``available_now`` they stop when the
    landing folder is drained (a scheduled or catch-up run), in large batches.
    Running continuously, the archive is flushed every 5 MB or 60 seconds."""
    paths = RouterPaths(out)
    queries = []
    if "typed" in parts:
        writer = (read_feed(spark, folder, max_files_per_trigger, BATCH_BYTES).writeStream
                  .foreachBatch(lambda batch, batch_id: file_batch(paths, batch, batch_id))
                  .option("checkpointLocation", paths.checkpoint("typed")))
        queries.append(writer.trigger(availableNow=True) if available_now
                       else writer.trigger(processingTime="10 seconds"))
    if "archive" in parts:
        size = BATCH_BYTES if available_now else ARCHIVE_FLUSH_BYTES
        writer = (read_feed(spark, folder, max_bytes_per_trigger=size)
                  .select("sequence_number", "arrival_time", "data")
                  .writeStream.format("parquet").option("path", paths.archive)
                  .option("checkpointLocation", paths.checkpoint("archive")))
        queries.append(writer.trigger(availableNow=True) if available_now
                       else writer.trigger(processingTime=archive_interval))
    return [q.start() for q in queries]


def run(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None,
        parts: tuple[str, ...] = ("typed", "archive")) -> RouterPaths:
    """Drain the landing folder through the wanted queries and wait for them."""
    for q in start(spark, folder, out, True, max_files_per_trigger, parts=parts):
        q.awaitTermination()
    return RouterPaths(out)


def flush_archive(records: DataFrame, out: str, size: int = ARCHIVE_FLUSH_BYTES) -> DataFrame:
    """Write the records as one file per ``(minute, file_no)`` and return what each holds.

    In order of arrival a file is closed by the record that completes ``size``
    bytes, and at the end of the minute.  Redelivered records count each.  The
    bytes before a record are those of the minute's earlier seconds plus a running
    sum inside its second, so no task sorts a whole minute.
    """
    second = F.date_trunc("second", "arrival_time")
    rows = records.select("*", F.date_trunc("minute", "arrival_time").alias("minute"), second.alias("second"),
                          F.coalesce(F.octet_length("data"), F.lit(0)).cast("long").alias("bytes"))
    seconds = rows.groupBy("minute", "second").agg(F.sum("bytes").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("minute").orderBy("second")) - F.col("total")
    seconds = seconds.select(F.col("second").alias("of"), earlier.alias("earlier"))
    inside = F.sum("bytes").over(Window.partitionBy("second").orderBy("arrival_time", "sequence_number")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("bytes")
    file_no = F.floor((F.col("earlier") + F.col("inside")) / size)
    (rows.withColumn("inside", inside).join(seconds, F.col("second").eqNullSafe(F.col("of")))
     .select(*records.columns, "minute", file_no.alias("file_no"))
     .repartition("minute", "file_no").write.mode("overwrite").partitionBy("minute", "file_no").parquet(out))
    return (records.sparkSession.read.schema("data string, minute timestamp, file_no bigint").parquet(out)
            .groupBy("minute", "file_no")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("data")), F.lit(0)).cast("long").alias("bytes")))


def filed_rows(spark: SparkSession, paths: RouterPaths) -> DataFrame:
    """Type and arrival hour of every filed row, from the folder names."""
    return spark.read.schema("type string, year int, month int, day int, hour int").json(paths.typed)


def hourly_counts(spark: SparkSession, paths: RouterPaths) -> DataFrame:
    """Rows filed per (type, year, month, day, hour) folder."""
    return (filed_rows(spark, paths).groupBy("type", *HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
            .select("type", *HOUR_COLUMNS, "rows"))


def type_counts(spark: SparkSession, paths: RouterPaths) -> DataFrame:
    """Rows written per type, plus distinct rejected records; a type without rows has 0."""
    typed = filed_rows(spark, paths).groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    rejected = (spark.read.schema("sequence_number bigint").parquet(paths.quarantine)
                .agg(F.count_distinct("sequence_number").alias("rows"))
                .select(F.lit("rejected").alias("type"), "rows"))
    types = spark.createDataFrame([("crimes",), ("outcomes",), ("rejected",)], "type string")
    return (types.join(typed.unionByName(rejected), "type", "left")
            .select("type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
