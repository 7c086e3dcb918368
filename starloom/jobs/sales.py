"""Runnable sales-star OLAP jobs over a folder of TPC-H style tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import sales
from starloom.session import fresh_path, use_utc
from starloom.sources.tables import Lake

WAREHOUSE_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]


def _star(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = Lake(spark, root)
    return sales.sales_star(t.lineitem, t.orders, t.customer, t.nation, t.region, t.part)


def revenue_cuboid(spark: SparkSession, root: str) -> DataFrame:
    return sales.cuboid(_star(spark, root), k=20)


def revenue_slice(spark: SparkSession, root: str) -> DataFrame:
    return sales.slice_(_star(spark, root), "c_mktsegment", "BUILDING", k=20)


def revenue_dice(spark: SparkSession, root: str) -> DataFrame:
    return sales.dice(_star(spark, root), ["BUILDING", "MACHINERY"], ["NATION_1", "NATION_2"],
                      [1, 15, 30])


def revenue_roll_up(spark: SparkSession, root: str) -> DataFrame:
    return sales.roll_up(_star(spark, root))


def revenue_drill_down(spark: SparkSession, root: str) -> DataFrame:
    return sales.drill_down(_star(spark, root))


def revenue_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    return sales.grouping_sets(_star(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    return sales.cube(_star(spark, root))


def revenue_union_all(spark: SparkSession, root: str) -> DataFrame:
    return sales.union_all(_star(spark, root))


def cube_lookup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the cube partitioned by grouping, then answer revenue per region from
    the stored 'region' partition alone."""
    out = out or fresh_path(spark, "revenue_cube")
    cube = sales.cube(_star(spark, root))
    cube.hint("rebalance", "grouping").write.mode("overwrite").partitionBy("grouping").parquet(out)
    return sales.cube_lookup(spark.read.parquet(out), "region", ["r_name"])


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    t = Lake(spark, root)
    return sales.table_overview({n: t.table(n) for n in WAREHOUSE_TABLES},
                                {"orders": "o_orderdate", "lineitem": "l_shipdate"})


def order_brand_list(spark: SparkSession, root: str) -> DataFrame:
    t = Lake(spark, root)
    return sales.order_brand_list(t.lineitem, t.part)

