"""Reshaping: drop rows without keys or payload, lift nested fields, explode
child arrays, turn map keys into columns, and normalize repeated attributes
into a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ids import surrogate_key


def drop_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows whose key is NULL or the empty string (anonymous visitors)."""
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).isNotNull() & (F.col(k).cast("string") != "") for k in keys])
    return df.where(cond)


def drop_empty_rows(df: DataFrame, cols: list[str | Column]) -> DataFrame:
    """Keep a row when at least one of the payload columns is not NULL."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.where(reduce(lambda a, b: a | b, [e.isNotNull() for e in exprs]))


def flatten_struct(df: DataFrame, paths: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Lift nested fields to top-level columns: {output name: 'struct.field.sub'}.

    Path parts may hold hyphens (``contact_details.e-messaging``).
    """
    def field(path: str) -> Column:
        head, *rest = path.split(".")
        c = F.col(f"`{head}`")
        for part in rest:
            c = c.getField(part)
        return c
    return df.select(*(keep or []), *[field(p).alias(n) for n, p in paths.items()])


def explode_child(df: DataFrame, parent_keys: list[str], array: str, alias: str = "child",
                  position: str | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per array element, carrying the parent keys.

    NULL or empty arrays give no row, or one row with a NULL element when
    ``keep_empty``.  ``position`` adds the 0-based element index.
    """
    if position:
        fn = F.posexplode_outer if keep_empty else F.posexplode
        return df.select(*parent_keys, fn(array).alias(position, alias))
    fn = F.explode_outer if keep_empty else F.explode
    return df.select(*parent_keys, fn(array).alias(alias))


def map_to_columns(df: DataFrame, col: str, keys: list[str], keep: list[str] | None = None) -> DataFrame:
    """One column per map key; a missing key gives NULL."""
    return df.select(*(keep or []),
                     *[F.try_element_at(F.col(col), F.lit(k)).alias(k) for k in keys])


def normalize_entity(df: DataFrame, attributes: list[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Move repeated attribute combinations to a keyed table and leave a key.

    Returns (entity table with ``key``, rows with ``key`` in place of the
    attributes).  The join back is NULL-safe, so joining the entity table on
    ``key`` restores the original rows exactly.
    """
    entity = surrogate_key(df.select(*attributes).distinct(), key,
                           order=[F.col(a).asc_nulls_first() for a in attributes], start=1)
    ent = entity.select(key, *[F.col(a).alias(f"__e_{a}") for a in attributes])
    cond = reduce(lambda x, y: x & y, [df[a].eqNullSafe(ent[f"__e_{a}"]) for a in attributes])
    rest = [c for c in df.columns if c not in attributes]
    return entity, df.join(ent, cond, "left").select(*rest, key)
