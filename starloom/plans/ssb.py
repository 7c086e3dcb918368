"""Star Schema Benchmark: staging from delimited parts, a clustered layout, four queries.

Layout: ``lineorder`` and ``part`` are bucketed on the part key with the same
bucket count, so their join needs no shuffle; ``lineorder`` is sorted by order
date inside each bucket so date filters skip row groups.  ``dwdate`` has one
row per calendar day (a proven small bound) and is broadcast; the other
dimensions are left to the optimizer's size-checked broadcast decision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import table_name
from starloom.sources.files import export_csv, stage_csv, write_clustered

SCHEMAS = {
    "lineorder": ("lo_custkey bigint, lo_partkey bigint, lo_suppkey bigint, lo_orderdate int, "
                  "lo_quantity int, lo_extendedprice double, lo_discount int, lo_revenue double"),
    "dwdate": "d_datekey int, d_year int, d_yearmonth string",
    "part": "p_partkey bigint, p_category string, p_brand1 string",
    "supplier": "s_suppkey bigint, s_city string, s_region string",
    "customer": "c_custkey bigint, c_city string",
}


def stage_star(spark: SparkSession, tables: dict[str, DataFrame], out: str,
               buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the five tables as gzip CSV parts, load them back with declared
    schemas, and store them laid out for co-located joins and date scans."""
    staged = {}
    for name, df in tables.items():
        export_csv(df.select(*[c.split()[0] for c in SCHEMAS[name].split(", ")]),
                   f"{out}/parts/{name}", sep="|", compression="gzip")
        staged[name] = stage_csv(spark, f"{out}/parts/{name}", SCHEMAS[name], sep="|", line_breaks=False)
    stored = {
        "lineorder": write_clustered(staged["lineorder"], table_name("ssb_lineorder"),
                                     f"{out}/lineorder", "lo_partkey", "lo_orderdate", buckets),
        "part": write_clustered(staged["part"], table_name("ssb_part"), f"{out}/part",
                                "p_partkey", None, buckets),
    }
    for name in ("dwdate", "supplier", "customer"):
        staged[name].write.mode("overwrite").parquet(f"{out}/{name}")
        stored[name] = spark.read.parquet(f"{out}/{name}")
    return stored


def discount_revenue(lineorder: DataFrame, dwdate: DataFrame, year: int = 1997,
                     discounts: tuple[int, int] = (1, 3), max_quantity: int = 24) -> DataFrame:
    """Sum of price x discount for one year's small, low-discount order lines."""
    days = dwdate.where(F.col("d_year") == year).select("d_datekey")
    lines = lineorder.where(F.col("lo_discount").between(*discounts)
                            & (F.col("lo_quantity") < max_quantity)
                            # says what the join with the days says, where the scan can use it
                            & F.col("lo_orderdate").between(year * 10_000 + 101, year * 10_000 + 1231))
    return (lines.join(F.broadcast(days), F.col("lo_orderdate") == F.col("d_datekey"))
            .agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).alias("revenue")))


def brand_revenue(lineorder: DataFrame, dwdate: DataFrame, part: DataFrame, supplier: DataFrame,
                  category: str = "ECONOMY", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region."""
    p = part.where(F.col("p_category") == category).select("p_partkey", "p_brand1")
    s = supplier.where(F.col("s_region") == region).select("s_suppkey")
    return (lineorder.join(p, F.col("lo_partkey") == F.col("p_partkey"))
            .join(s, F.col("lo_suppkey") == F.col("s_suppkey"))
            .join(F.broadcast(dwdate.select("d_datekey", "d_year")),
                  F.col("lo_orderdate") == F.col("d_datekey"))
            .groupBy("d_year", "p_brand1").agg(F.sum("lo_revenue").alias("revenue")))


def city_revenue(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame, dwdate: DataFrame,
                 cities: tuple[str, ...] = ("NATION_1", "NATION_5"),
                 yearmonth: str = "Dec1997") -> DataFrame:
    """Revenue between customer and supplier cities in one month, by year."""
    c = customer.where(F.col("c_city").isin(*cities)).select("c_custkey", "c_city")
    s = supplier.where(F.col("s_city").isin(*cities)).select("s_suppkey", "s_city")
    d = dwdate.where(F.col("d_yearmonth") == yearmonth).select("d_datekey", "d_year")
    month = int(dt.datetime.strptime(yearmonth, "%b%Y").strftime("%Y%m00"))
    lines = lineorder.where(F.col("lo_orderdate").between(month + 1, month + 31))
    return (lines.join(F.broadcast(d), F.col("lo_orderdate") == F.col("d_datekey"))
            .join(c, F.col("lo_custkey") == F.col("c_custkey"))
            .join(s, F.col("lo_suppkey") == F.col("s_suppkey"))
            .groupBy("c_city", "s_city", "d_year").agg(F.sum("lo_revenue").alias("revenue"))
            .orderBy(F.col("d_year").asc(), F.col("revenue").desc()))


def daily_revenue(lineorder: DataFrame, part: DataFrame) -> DataFrame:
    """Discount revenue per order date for lines whose part exists; on tables
    bucketed by part key this join runs without a shuffle."""
    return (lineorder.join(part.select("p_partkey"), F.col("lo_partkey") == F.col("p_partkey"))
            .groupBy("lo_orderdate")
            .agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).alias("revenue"))
            .orderBy("lo_orderdate"))
