"""Typed staging: blank text to NULL, text cut to a declared length, failed casts
set aside.

A load that meets a value it cannot cast does not stop, and does not silently
turn the value into NULL: the whole row goes to a reject output instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null
from starloom.session import open_partitions


@dataclass(frozen=True)
class Field:
    """One staged column: its source, target type and text length (None = unlimited)."""

    source: str
    type: str = "string"
    max_length: int | None = None


def conform_text(col: Column, max_length: int | None) -> Column:
    c = blank_to_null(col)
    return F.substring(c, 1, max_length) if max_length else c


def _typed(df: DataFrame, spec: dict[str, Field | Column]) -> tuple[list[Column], Column]:
    """The staged columns of ``spec`` and a flag for rows with a failed cast."""
    exprs, failures = [], []
    for name, f in spec.items():
        if isinstance(f, Column):
            exprs.append(f.alias(name))
            continue
        src = F.col(f.source)
        is_text = df.schema[f.source].dataType.simpleString() == "string"
        cleaned = conform_text(src, f.max_length) if is_text else src
        if f.type == "string":
            exprs.append(cleaned.alias(name))
            continue
        typed = cleaned.try_cast(f.type)
        exprs.append(typed.alias(name))
        failures.append(cleaned.isNotNull() & typed.isNull())
    bad = reduce(lambda a, b: a | b, failures) if failures else F.lit(False)
    return exprs, bad


def conform(df: DataFrame, spec: dict[str, Field | Column]) -> tuple[DataFrame, DataFrame]:
    """Stage ``df`` by ``spec``; returns (typed rows, rejected input rows).

    A ``Field`` of a non-string type is cast after blank handling; a row where
    a non-NULL value fails its cast is rejected whole.  A ``Column`` in the
    spec is taken as it is (a derived column).
    """
    exprs, bad = _typed(df, spec)
    raw = [F.col(c).alias(f"raw_{c}") for c in df.columns]
    rows = df.select(bad.alias("__bad"), *exprs, *raw)
    good = rows.where(~F.col("__bad")).select(*spec)
    rejects = rows.where(F.col("__bad")).select(*[F.col(f"raw_{c}").alias(c) for c in df.columns])
    return good, rejects


def conform_to_tables(df: DataFrame, spec: dict[str, Field | Column],
                      out: str) -> tuple[DataFrame, DataFrame]:
    """Stage ``df`` and store typed rows and rejects in one pass over the input.

    Both go to ``out`` under an ``outcome`` partition ('staged' or
    'rejected'); the typed columns are NULL on rejects and the raw columns
    NULL on staged rows.  Returns (staged rows, rejected rows) read back.
    """
    exprs, bad = _typed(df, spec)
    raw = [F.col(c).alias(f"raw_{c}") for c in df.columns]
    rows = df.select(bad.alias("__bad"), *exprs, *raw)
    types = {f.name: f.dataType for f in rows.schema.fields}
    ok = ~F.col("__bad")
    tidy = rows.select(F.when(ok, "staged").otherwise("rejected").alias("outcome"),
                       *[F.when(ok, F.col(n)).alias(n) for n in spec],
                       *[F.when(~ok, F.col(f"raw_{c}")).alias(f"raw_{c}") for c in df.columns])
    with open_partitions(df.sparkSession):
        tidy.write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = df.sparkSession.read.parquet(out)
    staged = stored.where(F.col("outcome") == "staged").select(
        *[F.col(n).cast(types[n]) for n in spec])
    rejected = stored.where(F.col("outcome") == "rejected").select(
        *[F.col(f"raw_{c}").cast(types[f"raw_{c}"]).alias(c) for c in df.columns])
    return staged, rejected
