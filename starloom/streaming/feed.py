"""The record feed: decode, route, type and re-envelope stream records.

Every function here is a plain DataFrame transformation, so the same code
runs on a batch read of the feed and on a streaming read (``readStream``).
Decoding uses built-in expressions only: ``try_to_binary`` for base64,
``try_validate_utf8`` for the text, ``try_parse_json`` (VARIANT) to tell a
JSON object and a string tag apart, and ``from_json`` with declared payload
schemas for the typed fields.  A record that cannot be decoded is routed
``bad`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CRIME_PAYLOAD = (
    "streamed_data_type string, id bigint, persistent_id string, category string, "
    "month string, context string, location_type string, location_subtype string, "
    "neighborhood_id string, "
    "location struct<latitude:string, longitude:string, street:struct<id:bigint, name:string>>")
OUTCOME_PAYLOAD = (
    "streamed_data_type string, crime struct<persistent_id:string>, "
    "outcomes array<struct<date:string, person_id:string, category:struct<code:string, name:string>>>")

CRIME_COLUMNS = ["id", "persistent_id", "category", "context", "location_type",
                 "location_subtype", "month", "neighborhood_id", "latitude", "longitude",
                 "street_name"]


def _decoded() -> list[Column]:
    raw = F.try_to_binary(F.col("data"), F.lit("base64"))
    payload = F.try_validate_utf8(raw.cast("string"))
    return [raw.alias("__raw"), payload.alias("payload")]


def decode(records: DataFrame) -> DataFrame:
    """Add ``payload``, ``route`` ('outcomes', 'crimes' or 'bad') and ``reason``."""
    step = records.select("*", *_decoded())
    v = F.try_parse_json(F.col("payload"))
    step = step.withColumn("__v", v)
    is_object = F.schema_of_variant(F.col("__v")).startswith("OBJECT")
    tag_v = F.variant_get(F.col("__v"), "$.streamed_data_type", "variant")
    tag_is_text = F.coalesce(F.schema_of_variant(tag_v) == "STRING", F.lit(False))
    tag = F.variant_get(F.col("__v"), "$.streamed_data_type", "string")
    reason = (F.when(F.col("__raw").isNull(), "not base64")
              .when(F.col("payload").isNull(), "not UTF-8 text")
              .when(F.col("__v").isNull(), "not JSON")
              .when(~is_object, "not a JSON object")
              .when(~tag_is_text, "no text streamed_data_type"))
    route = F.when(reason.isNotNull(), "bad").when(tag == "outcomes", "outcomes").otherwise("crimes")
    return (step.withColumn("reason", reason).withColumn("route", route)
            .withColumn("payload", F.when(F.col("__raw").isNotNull(), F.col("payload")))
            .drop("__raw", "__v"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per sequence number (a redelivered record is a whole-row copy)."""
    return records.dropDuplicates(["sequence_number"])


def route(records: DataFrame) -> DataFrame:
    """Tag each distinct record as an outcome, crime or bad record."""
    return decode(distinct_records(records)).select("sequence_number", "arrival_time", "route",
                                                    "payload")


QUARANTINED = ["sequence_number", "shard_id", "arrival_time", "data", "reason"]


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct records that cannot be decoded into a typed payload, with the reason."""
    return (decode(distinct_records(records)).where(F.col("route") == "bad")
            .select(*QUARANTINED))


def crimes_all(decoded: DataFrame) -> DataFrame:
    """Crime-routed rows with typed fields (including those lacking an integer id)."""
    c = F.from_json(F.col("payload"), CRIME_PAYLOAD)
    return (decoded.where(F.col("route") == "crimes").select("sequence_number", "arrival_time",
                                                             c.alias("c"))
            .select("sequence_number", "arrival_time", "c.id", "c.persistent_id", "c.category",
                    "c.context", "c.location_type", "c.location_subtype", "c.month",
                    "c.neighborhood_id",
                    F.col("c.location.latitude").try_cast("double").alias("latitude"),
                    F.col("c.location.longitude").try_cast("double").alias("longitude"),
                    F.col("c.location.street.name").alias("street_name")))


def crimes(decoded: DataFrame) -> DataFrame:
    """Crime rows whose payload carries an integer id."""
    return crimes_all(decoded).where(F.col("id").isNotNull())


def outcomes(decoded: DataFrame) -> DataFrame:
    """One row per element of each outcome record's outcomes array."""
    o = F.from_json(F.col("payload"), OUTCOME_PAYLOAD)
    return (decoded.where(F.col("route") == "outcomes")
            .select("sequence_number", "arrival_time", o.alias("o"))
            .select("sequence_number", "arrival_time",
                    F.col("o.crime.persistent_id").alias("persistent_id"),
                    F.posexplode("o.outcomes").alias("position", "e"))
            .select("sequence_number", "arrival_time", F.col("position").cast("int"),
                    "persistent_id", F.col("e.date").alias("date"),
                    F.col("e.person_id").alias("person_id"),
                    F.col("e.category.code").alias("category_code"),
                    F.col("e.category.name").alias("category_name")))


def stream_crimes(records: DataFrame) -> DataFrame:
    return crimes(decode(distinct_records(records))).select("sequence_number", *CRIME_COLUMNS)


def stream_outcomes(records: DataFrame) -> DataFrame:
    return outcomes(decode(distinct_records(records))).select(
        "sequence_number", "position", "persistent_id", "date", "person_id", "category_code",
        "category_name")


def envelope(crime_rows: DataFrame, tag: str = "crimes") -> DataFrame:
    """Crime rows back into tagged JSON messages keyed by month (NULL kept as null)."""
    fields = [F.lit(tag).alias("streamed_data_type")] + [F.col(c) for c in CRIME_COLUMNS]
    return crime_rows.select(
        "sequence_number", F.col("month").alias("partition_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("message"))


def dedup_recent(routed: DataFrame, horizon_days: int = 7, bucket_days: int = 7) -> DataFrame:
    """Drop a record when an earlier one (by arrival time, then sequence number)
    has the same payload and arrived at most ``horizon_days`` before it.

    The nearest earlier copy decides.  Copies are compared inside weekly
    (payload, bucket) groups, so one very frequent payload is split across
    buckets; the latest copy of each earlier bucket is carried forward through
    a per-(payload, bucket) table.
    """
    bucket_s = bucket_days * 86400
    rows = (routed.where(F.col("route") != "bad")
            .select("sequence_number", "arrival_time", "payload",
                    F.floor(F.unix_seconds("arrival_time") / bucket_s).alias("__b")))
    order = Window.partitionBy("payload", "__b").orderBy("arrival_time", "sequence_number")
    local = rows.withColumn("__prev", F.lag("arrival_time").over(order))
    last_per_bucket = rows.groupBy("payload", "__b").agg(F.max("arrival_time").alias("__last"))
    carried = last_per_bucket.withColumn(
        "__carried", F.lag("__last").over(Window.partitionBy("payload").orderBy("__b"))) \
        .select(F.col("payload").alias("__p"), F.col("__b").alias("__cb"), "__carried")
    joined = local.join(carried, (local["payload"] == carried["__p"]) & (local["__b"] == carried["__cb"]))
    prev = F.coalesce(F.col("__prev"), F.col("__carried"))
    horizon = F.make_dt_interval(F.lit(horizon_days))
    keep = prev.isNull() | (F.col("arrival_time") - prev > horizon)
    return joined.where(keep).select("sequence_number", "arrival_time", "payload")
