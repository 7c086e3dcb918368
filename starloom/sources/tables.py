"""Declared schemas of the raw tables and a reader for a folder of tables.

Reading with a declared schema avoids an inference pass over the data and
fixes column types across loads; Parquet column pruning and filter pushdown
still apply because the schema only names columns that exist in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw inputs, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "song_catalog": (
        "song_id string, num_songs int, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, "
        "title string, duration double, year int"),
    "listen_log": (
        "ts bigint, userId string, sessionId int, itemInSession int, page string, "
        "artist string, song string, length double, auth string, firstName string, "
        "lastName string, gender string, level string, location string, "
        "registration double, userAgent string, method string, status int, "
        "file_name string"),
    "crime_feed": (
        "sequence_number bigint, shard_id string, partition_key string, "
        "arrival_time timestamp, data string"),
    "police_forces": (
        "id string, name string, telephone string, url string, "
        "engagement_methods array<struct<url:string, description:string, title:string>>"),
    "force_officers": (
        "force_id string, name string, rank string, bio string, "
        "contact_details struct<email:string, telephone:string, twitter:string, website:string>"),
    "neighborhoods": (
        "force_id string, id string, name string, population string, "
        "centre struct<latitude:string, longitude:string>, "
        "contact_details struct<address:string, `e-messaging`:string, email:string, "
        "facebook:string, fax:string, rss:string, telephone:string, twitter:string, "
        "website:string, youtube:string>, "
        "locations array<struct<name:string, address:string, description:string, "
        "latitude:string, longitude:string, postcode:string, type:string>>, "
        "boundary array<struct<latitude:string, longitude:string>>"),
    "access_lines": "file_name string, line_number int, value string",
    "bike_stations": (
        "id int, name string, city string, latitude decimal(9,6), longitude decimal(9,6), "
        "dpcapacity int, online_date timestamp_ntz"),
    "bike_trips": (
        "trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid int, "
        "tripduration decimal(16,2), from_station_id int, from_station_name string, "
        "to_station_id int, to_station_name string, usertype string, gender string, "
        "birthyear int"),
    "film": (
        "film_id bigint, title string, description string, release_year int, language string, "
        "original_language string, rental_duration int, rental_rate decimal(4,2), length int, "
        "replacement_cost decimal(5,2), rating string, special_features array<string>, "
        "last_update timestamp"),
    "store": ("store_id bigint, manager_staff_id bigint, manager_first_name string, "
              "manager_last_name string, address_id bigint, last_update timestamp"),
    "address": ("address_id bigint, address string, address2 string, district string, city string, "
                "country string, postal_code string, phone string, last_update timestamp"),
    "rental_customer": (
        "customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
        "address_id bigint, activebool boolean, create_date date, last_update timestamp, active int"),
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp",
    "rental": ("rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
               "return_date timestamp, staff_id bigint, last_update timestamp"),
    "payment": ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                "amount decimal(5,2), payment_date timestamp"),
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                 "c_mktsegment string"),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": ("p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
             "p_retailprice double"),
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
               "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"),
    "lineitem": ("l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                 "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                 "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table of a folder of tables, with its declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Lake:
    """A folder of Parquet tables, one file or folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
