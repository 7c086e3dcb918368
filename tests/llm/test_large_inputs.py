"""What must still hold for long texts and for very many blocks."""

import random
from decimal import Decimal, getcontext

from pyspark.sql import functions as F

from starloom.llm.merkle import likeness, leaf_set, phrase_leaves
from starloom.llm.source_mix import golden_point


def test_fingerprints_stay_alike_after_an_insertion(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    text = " ".join(words)
    rows = [(text, " ".join(words[:at] + ["inserted"] + words[at:])) for at in (0, 1, 57, 200, 399, 400)]
    rows += [(text, " ".join(words[:90] + words[91:])), (text, text)]
    near = spark.createDataFrame(rows, "a string, b string").select(
        likeness(leaf_set(phrase_leaves(F.col("a"))), leaf_set(phrase_leaves(F.col("b")))).alias("near")).collect()
    assert all(r.near > 0.9 for r in near) and near[-1].near == 1


def test_phrases_cover_their_paragraphs(spark):
    """Odd texts: each has a leaf unless it is empty, and never more leaves than words."""
    texts = ["", " ", "one", "\n", "a\n\nb", "same " * 500, "x" * 5000, "\u0000", "\u0000 a \u0000", " lead and trail "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.size(F.flatten(phrase_leaves(F.col("t")))).alias("n")).collect()
    assert all((r.n > 0) == (r.t != "") and r.n <= len(r.t.split()) + r.t.count("\n") + 1 for r in rows)


def test_slots_stay_apart_in_very_long_schedules(spark):
    getcontext().prec = 60
    ratio = (Decimal(5).sqrt() - 1) / 2
    start = 5 * 10 ** 11
    rows = spark.range(start, start + 200).select("id", golden_point(F.col("id")).alias("x")).collect()
    assert all(abs(r.x - float(r.id * ratio % 1)) < 1e-11 for r in rows)
