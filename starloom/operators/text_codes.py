"""Numbers in place of long texts that repeat, for rows that travel through shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import fresh_path

LIMIT = 10_000


def code_texts(df: DataFrame, columns: dict[str, str],
               limit: int = LIMIT) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with numbers for the texts of some columns, and a function that puts the
    texts back into rows made from it.  ``columns`` maps each column to its name there.

    A column with more than ``limit`` different texts stays as it is, because the
    table of texts goes to every task.
    """
    tables = {}
    for column, name in columns.items():
        path = fresh_path(df.sparkSession, "texts")
        texts = df.select(F.col(column).alias("__text")).where("__text IS NOT NULL").distinct().limit(limit + 1)
        texts.select("__text", F.monotonically_increasing_id().alias("__code")).write.parquet(path)
        texts = df.sparkSession.read.schema("__text string, __code bigint").parquet(path)
        if texts.count() <= limit:
            tables[column, name] = F.broadcast(texts)

    def swap(rows: DataFrame, name: str, texts: DataFrame, key: str, value: str) -> DataFrame:
        return (rows.join(texts, F.col(name) == F.col(key), "left")
                .select(*[F.col(value).alias(c) if c == name else F.col(c) for c in rows.columns]))

    coded = df
    for (column, _), texts in tables.items():
        coded = swap(coded, column, texts, "__text", "__code")

    def with_texts(rows: DataFrame) -> DataFrame:
        for (_, name), texts in tables.items():
            rows = swap(rows, name, texts, "__code", "__text")
        return rows

    return coded, with_texts
