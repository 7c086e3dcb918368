"""Table loads on plain Parquet: append, replace, insert-ignore, upsert, insert-new-rows.

Each merge is a pure function from (stored rows, batch) to rows, so it can be
tested without storage; the ``apply_*`` helpers store the result.  Merges
that rewrite rows (upsert) write a new version of the table next to the old
one (a ``version`` partition), so the plan never overwrites a path it reads
and a failed run leaves the previous version intact.  One writer per table is
assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.operators.ids import surrogate_key
from starloom.session import COMPACT, open_partitions

VERSION = "version"


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was stored there yet."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without rows yet
            raise
        return None


# ------------------------------------------------------------ plain loads

def load_append(df: DataFrame, path: str, columns: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """INSERT ... SELECT: add rows, optionally only the listed columns."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_replace(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 only_touched_partitions: bool = False, open_files: int = 16) -> None:
    """Empty and reload a table.  With ``only_touched_partitions`` only the
    partitions present in ``df`` are replaced (a backfill of some periods).  A task
    whose rows belong to more than ``open_files`` partitions sorts them first."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_touched_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with open_partitions(df.sparkSession, open_files):
        writer.options(**COMPACT).parquet(path)


def materialize(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop and recreate a named table from a query, taking the query's schema."""
    spark = df.sparkSession
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


# ---------------------------------------------------------- versioned tables

class VersionedTable:
    """A Parquet table whose rewrites are stored as new ``version`` partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> int | None:
        """The newest committed version, from the folder listing alone.  A
        version folder appears only when its write job commits."""
        sc = self.spark.sparkContext
        jvm = sc._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{VERSION}=*")
        fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
        statuses = fs.globStatus(pattern) or []
        versions = [int(st.getPath().getName().split("=", 1)[1]) for st in statuses
                    if st.isDirectory()]
        return max(versions) if versions else None

    def current(self) -> DataFrame | None:
        v = self.latest()
        if v is None:
            return None
        return (self.spark.read.parquet(self.path)
                .where(F.col(VERSION) == v).drop(VERSION))

    def commit(self, df: DataFrame) -> int:
        v = (self.latest() or 0) + 1
        with open_partitions(self.spark):
            (df.withColumn(VERSION, F.lit(v)).write.mode("append")
             .partitionBy(VERSION).options(**COMPACT).parquet(self.path))
        return v


# ------------------------------------------------------------- merges

def _null_safe_anti(rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    s = stored.select(*[F.col(k).alias(f"__s_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        term = rows[k].eqNullSafe(s[f"__s_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(s, cond, "left_anti")


def insert_ignore(target: DataFrame | None, batch: DataFrame, key: list[str],
                  order: list[str | Column], columns: list[str] | None = None) -> DataFrame:
    """ON CONFLICT DO NOTHING: rows of ``batch`` whose key is new, the first row
    per key (by ``order``) winning inside the batch.  A NULL key is a key
    like any other, so a rerun never adds it twice."""
    attrs = [c for c in (columns or batch.columns) if c not in key]
    firsts = (batch.groupBy(*key)
              .agg(F.min_by(F.struct(*attrs), F.struct(*_cols(order))).alias("__r"))
              .select(*key, *[F.col(f"__r.{c}").alias(c) for c in attrs]))
    if target is None:
        return firsts
    return _null_safe_anti(firsts, target, key)


def upsert(target: DataFrame | None, batch: DataFrame, key: list[str], update_cols: list[str],
           order: list[str | Column], columns: list[str] | None = None) -> DataFrame:
    """ON CONFLICT DO UPDATE: ``update_cols`` take the last value, the rest keep the first.

    Stored rows precede every batch row; inside the batch ``order`` decides.
    """
    attrs = [c for c in (columns or batch.columns) if c not in key]
    keep_cols = [c for c in attrs if c not in update_cols]
    incoming = batch.select(*key, *attrs, F.lit(1).alias("__src"), *_order_values(order))
    if target is not None:
        stored = target.select(*key, *attrs, F.lit(0).alias("__src"),
                               *[F.lit(None).cast(incoming.schema[f"__o{i}"].dataType).alias(f"__o{i}")
                                 for i in range(len(order))])
        incoming = stored.unionByName(incoming)
    rank = F.struct(F.col("__src"), *[F.col(f"__o{i}") for i in range(len(order))])
    merged = incoming.groupBy(*key).agg(
        F.min_by(F.struct(*keep_cols), rank).alias("__first"),
        F.max_by(F.struct(*update_cols), rank).alias("__last"))
    picked = {c: F.col(f"__first.{c}") for c in keep_cols}
    picked.update({c: F.col(f"__last.{c}") for c in update_cols})
    return merged.select(*key, *[picked[c].alias(c) for c in attrs])


def _order_values(order: list[str | Column]) -> list[Column]:
    return [c.alias(f"__o{i}") for i, c in enumerate(_cols(order))]


def insert_new_rows(target: DataFrame | None, batch: DataFrame, cols: list[str], key: str,
                    order: list[str | Column] | None = None) -> DataFrame:
    """Batch tuples the target does not hold (NULL equals NULL), each once, with a
    surrogate key continuing after the target's largest key."""
    new = batch.select(*cols)
    start: int | Column = 1
    if target is not None:
        new = new.subtract(target.select(*cols))
        top = target.agg(F.max(key)).first()[0]
        start = (top or 0) + 1
    else:
        new = new.distinct()
    return surrogate_key(new, key, order=order or [F.col(c).asc_nulls_first() for c in cols],
                         start=start)


# -------------------------------------------------------- stored variants

def apply_insert_ignore(spark: SparkSession, path: str, batch: DataFrame, key: list[str],
                        order: list[str | Column], columns: list[str] | None = None) -> DataFrame:
    """Append the batch's new keys to the table at ``path``; a rerun appends nothing."""
    stored = read_if_exists(spark, path)
    new_rows = insert_ignore(stored, batch, key, order, columns)
    new_rows.write.mode("append").options(**COMPACT).parquet(path)
    return spark.read.parquet(path)


def apply_upsert(spark: SparkSession, path: str, batch: DataFrame, key: list[str],
                 update_cols: list[str], order: list[str | Column],
                 columns: list[str] | None = None) -> DataFrame:
    """Merge the batch into the table at ``path`` and store a new version."""
    table = VersionedTable(spark, path)
    merged = upsert(table.current(), batch, key, update_cols, order, columns)
    table.commit(merged)
    return table.current()


def apply_insert_new_rows(spark: SparkSession, path: str, batch: DataFrame, cols: list[str],
                          key: str, order: list[str | Column] | None = None) -> DataFrame:
    """Append the batch's unseen tuples with continuing keys; a rerun appends nothing."""
    stored = read_if_exists(spark, path)
    new_rows = insert_new_rows(stored, batch, cols, key, order)
    new_rows.write.mode("append").options(**COMPACT).parquet(path)
    return spark.read.parquet(path)
