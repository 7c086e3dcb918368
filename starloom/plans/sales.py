"""OLAP over the sales star: cuboids, slices, dice, roll-up, drill-down, cubes.

The star is the line-item fact joined to orders, customer, nation, region and
part.  Only the columns a question needs are carried through the joins, so
the Parquet scans read just those columns.  Nation and region are fixed-size
lookup tables and are joined to each other first and broadcast; the larger
dimensions are left to the optimizer, whose broadcast decision is bounded by
``spark.sql.autoBroadcastJoinThreshold`` and revisited at run time by adaptive
execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def line_revenue() -> Column:
    """Revenue of a line item: extended price less its discount."""
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


GROUPING_LABELS = {(): "total", ("r_name",): "region", ("month",): "month",
                   ("r_name", "month"): "region_month"}


def sales_star(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame,
               region: DataFrame, part: DataFrame,
               columns: list[str] | None = None) -> DataFrame:
    """Line items with order, customer, geography and part attributes, plus revenue.

    ``columns`` limits the dimension attributes carried along (default: the
    ones every revenue question uses).
    """
    wanted = set(columns or ["o_orderdate", "c_custkey", "c_mktsegment", "n_name", "r_name",
                             "p_brand"])
    geo = (nation.select("n_nationkey", "n_name", "n_regionkey")
           .join(region.select("r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey")))
    li = lineitem.select("l_orderkey", "l_partkey", line_revenue().alias("revenue"))
    star = (li.join(orders.select("o_orderkey", "o_custkey", "o_orderdate"),
                    F.col("l_orderkey") == F.col("o_orderkey"))
            .join(customer.select("c_custkey", "c_nationkey", "c_mktsegment"),
                  F.col("o_custkey") == F.col("c_custkey"))
            .join(geo, F.col("c_nationkey") == F.col("n_nationkey"))
            .join(part.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey")))
    keep = [c for c in ["o_orderdate", "c_custkey", "c_mktsegment", "n_name", "r_name", "p_brand"]
            if c in wanted]
    return star.select(*keep, "revenue")


def _day() -> Column:
    return F.to_date("o_orderdate")


def _top(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    return df.orderBy(F.col("revenue").desc(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def cuboid(star: DataFrame, k: int = 20) -> DataFrame:
    """Revenue by order day, brand and customer nation; the top ``k`` cells."""
    cells = (star.groupBy(_day().alias("day"), "p_brand", "n_name")
             .agg(F.sum("revenue").alias("revenue")))
    return _top(cells, ["day", "p_brand", "n_name"], k)


def slice_(star: DataFrame, dim: str, value: object, k: int = 20) -> DataFrame:
    """The cuboid with one dimension fixed to one value."""
    return cuboid(star.where(F.col(dim) == value), k)


def dice(star: DataFrame, segments: list[str], nations: list[str], days_of_month: list[int]) -> DataFrame:
    """Revenue by day, segment and nation with several dimensions restricted to value lists."""
    kept = star.where(F.col("c_mktsegment").isin(segments) & F.col("n_name").isin(nations)
                      & F.dayofmonth("o_orderdate").isin(days_of_month))
    return (kept.groupBy(_day().alias("day"), "c_mktsegment", "n_name")
            .agg(F.sum("revenue").alias("revenue")))


def roll_up(star: DataFrame) -> DataFrame:
    """Regroup from nation up to region (no subtotal rows)."""
    return (star.groupBy(_day().alias("day"), "p_brand", "r_name")
            .agg(F.sum("revenue").alias("revenue")))


def drill_down(star: DataFrame) -> DataFrame:
    """Regroup from nation down to customer, by month and brand, from atomic rows."""
    return (star.groupBy(F.trunc(_day(), "month").alias("month"), "p_brand", "n_name", "c_custkey")
            .agg(F.sum("revenue").alias("revenue")))


def _month_text() -> Column:
    return F.date_format("o_orderdate", "yyyy-MM")


def _label(gid: Column) -> Column:
    # grouping_id bit 1 = r_name rolled up, bit 0 = month rolled up.
    return (F.when(gid == 3, "total").when(gid == 1, "region").when(gid == 2, "month")
            .otherwise("region_month"))


def grouping_sets(star: DataFrame) -> DataFrame:
    """Total, by region, by month and by both, in one pass with a grouping label."""
    base = star.select("r_name", _month_text().alias("month"), "revenue")
    sets = [[F.col(c) for c in keys] for keys in GROUPING_LABELS]
    return (base.groupingSets(sets, "r_name", "month")
            .agg(F.grouping_id("r_name", "month").alias("__gid"), F.sum("revenue").alias("revenue"))
            .select(_label(F.col("__gid")).alias("grouping"), "r_name", "month", "revenue"))


def cube(star: DataFrame) -> DataFrame:
    """All 2^2 groupings of revenue over (region, month)."""
    base = star.select("r_name", _month_text().alias("month"), "revenue")
    return (base.cube("r_name", "month")
            .agg(F.grouping_id("r_name", "month").alias("__gid"), F.sum("revenue").alias("revenue"))
            .select(_label(F.col("__gid")).alias("grouping"), "r_name", "month", "revenue"))


def union_all(star: DataFrame) -> DataFrame:
    """The four aggregates computed separately and stacked, padded with NULLs."""
    base = star.select("r_name", _month_text().alias("month"), "revenue")
    parts = []
    for keys, label in GROUPING_LABELS.items():
        agg = base.groupBy(*keys).agg(F.sum("revenue").alias("revenue"))
        parts.append(agg.withColumn("grouping", F.lit(label)))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select("grouping", F.col("r_name").cast("string"),
                          F.col("month").cast("string"), "revenue")


def cube_lookup(stored_cube: DataFrame, grouping: str = "region", keys: list[str] | None = None) -> DataFrame:
    """Answer an aggregate from a stored cube: read only the needed grouping."""
    keys = keys or ["r_name"]
    return stored_cube.where(F.col("grouping") == grouping).select(*keys, "revenue")


# ------------------------------------------------------------- warehouse

def table_overview(tables: dict[str, DataFrame], time_columns: dict[str, str]) -> DataFrame:
    """Row count per table, first and last time where a table has a time column,
    and a grand total row."""
    parts = []
    for name, df in tables.items():
        tc = time_columns.get(name)
        aggs = [F.count(F.lit(1)).alias("rows")]
        if tc:
            aggs += [F.min(tc).cast("timestamp_ntz").alias("first_time"),
                     F.max(tc).cast("timestamp_ntz").alias("last_time")]
        else:
            aggs += [F.lit(None).cast("timestamp_ntz").alias("first_time"),
                     F.lit(None).cast("timestamp_ntz").alias("last_time")]
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    per_table = reduce(lambda a, b: a.unionByName(b), parts)
    total = per_table.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("table_name"), "rows",
        F.lit(None).cast("timestamp_ntz").alias("first_time"),
        F.lit(None).cast("timestamp_ntz").alias("last_time"))
    return per_table.unionByName(total)


def order_brand_list(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Per order, its distinct part brands in ascending order joined with ', '.

    Pairs are deduplicated before grouping, so each order's list holds at most
    one entry per brand.
    """
    pairs = (lineitem.select("l_orderkey", "l_partkey")
             .join(part.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"))
             .select("l_orderkey", "p_brand").distinct())
    return (pairs.groupBy("l_orderkey")
            .agg(F.array_join(F.array_sort(F.collect_list("p_brand")), ", ").alias("__brands"),
                 F.count("p_brand").alias("__n"))
            .select("l_orderkey", F.when(F.col("__n") > 0, F.col("__brands")).alias("brands")))
