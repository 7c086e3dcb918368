"""Long texts travel as numbers and come back unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.text_codes import code_texts

ROWS = [(1, "Mozilla"), (2, None), (3, "Opera"), (4, "Mozilla"), (5, "")]


def test_texts_are_numbers_on_the_way(spark):
    coded, with_texts = code_texts(spark.createDataFrame(ROWS, "n int, agent string"), {"agent": "browser"})
    assert coded.schema["agent"].dataType.typeName() == "long"
    found = with_texts(coded.select("n", F.col("agent").alias("browser")))
    assert sorted(map(tuple, found.collect())) == ROWS


def test_a_column_of_many_texts_stays(spark):
    rows = spark.createDataFrame(ROWS, "n int, agent string")
    coded, with_texts = code_texts(rows, {"agent": "agent"}, limit=2)
    assert coded is rows and with_texts(rows) is rows
