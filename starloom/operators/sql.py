"""SQL over named frames: views upon views, bound parameters, SQL functions.

User functions are registered as SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN <expression>``), which Spark inlines into the plan, so a
function call costs the same as writing its expression out: no Python
worker, whole-stage code generation intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.udtf import UserDefinedTableFunction


def register_views(spark: SparkSession, tables: dict[str, DataFrame],
                   views: dict[str, str] | None = None) -> None:
    """Register frames as temporary views, then SQL views defined over them (in order)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, body in (views or {}).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str,
                   args: dict[str, object] | None = None,
                   views: dict[str, str] | None = None) -> DataFrame:
    """Run parameterized SQL (named ``:markers`` bound from ``args``) over named frames."""
    register_views(spark, tables, views)
    return spark.sql(query, args=args or {})


def register_functions(spark: SparkSession, definitions: list[str]) -> None:
    """Run ``CREATE TEMPORARY FUNCTION`` statements (scalar or table-valued SQL functions)."""
    for ddl in definitions:
        spark.sql(ddl)


def sql_with_table_functions(spark: SparkSession, tables: dict[str, DataFrame],
                             functions: dict[str, UserDefinedTableFunction], query: str,
                             args: dict[str, object] | None = None) -> DataFrame:
    """Register table functions written in Python, then call them from SQL.

    For logic that SQL expressions cannot state.  A call such as ``f(TABLE(t) PARTITION BY
    k ORDER BY x)`` hands the rows of each key to the function in order, as Arrow batches.
    """
    register_views(spark, tables)
    for name, function in functions.items():
        spark.udtf.register(name, function)
    return spark.sql(query, args=args or {})


def sql_with_functions(spark: SparkSession, tables: dict[str, DataFrame], definitions: list[str],
                       query: str, args: dict[str, object] | None = None) -> DataFrame:
    """Register user functions, then apply them to the tables from SQL."""
    register_views(spark, tables)
    register_functions(spark, definitions)
    return spark.sql(query, args=args or {})
