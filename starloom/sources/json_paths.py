"""JSON documents as typed columns, each filled from a path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

LONGEST_TEXT = 256
DECIMAL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"


def path_columns(docs: DataFrame, json: str, schema: str, paths: list[str], longest: int = LONGEST_TEXT) -> DataFrame:
    """Add ``fields``, a struct of the columns of ``schema`` filled from ``paths`` by
    position, and ``fits``: whether the text is a JSON object with fitting values.

    A path that leads nowhere or to null gives NULL, as does blank text; text is cut to
    ``longest`` characters.  A bigint column takes JSON integers, a double column text
    that holds a decimal number, a string column text.
    """
    document = F.try_parse_json(F.col(json))
    rows = docs.withColumn("__doc", document)
    fits: Column = F.coalesce(F.schema_of_variant("__doc").startswith("OBJECT"), F.lit(False))
    fields = []
    for field, path in zip(StructType.fromDDL(schema).fields, paths, strict=True):
        value = F.variant_get("__doc", path, "variant")
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        if field.dataType == LongType():
            fits &= kind.isin("VOID", "BIGINT")
            fields.append(F.when(kind == "BIGINT", F.try_variant_get("__doc", path, "bigint")).alias(field.name))
            continue
        text = F.when(kind == "STRING", F.try_variant_get("__doc", path, "string"))
        text = F.when(~text.rlike(r"^\s*$"), text)
        fits &= kind.isin("VOID", "STRING")
        if field.dataType == DoubleType():
            fits &= text.isNull() | text.rlike(DECIMAL)
            fields.append(text.try_cast("double").alias(field.name))
        else:
            fields.append(F.left(text, F.lit(longest)).alias(field.name))
    return rows.withColumn("fits", fits).withColumn("fields", F.struct(*fields)).drop("__doc")
