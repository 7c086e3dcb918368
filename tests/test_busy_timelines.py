"""Marker counts where one user's hour holds a third of all rows."""

from __future__ import annotations

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from starloom.operators.windows import HOUR_MS, markers_at_or_after, time_ranges


@pytest.fixture(scope="module")
def actions(spark):
    """Made-up actions of fifty users, and of one whose rows crowd into a few minutes."""
    rng = random.Random(4)
    rows = [(rng.choice([None, *map(str, range(49))]), rng.randrange(60 * HOUR_MS), rng.random() < 0.2) for _ in range(20_000)]
    rows += [("busy", 7 * HOUR_MS + int(rng.triangular(0, 600_000, 1000)), rng.random() < 0.3) for _ in range(10_000)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    return rows, spark.createDataFrame(rows, "item int, user string, ts long, home boolean")


def test_busy_hours_are_cut_into_even_ranges(actions):
    rows, df = actions
    ranged = time_ranges(df, "user", "ts", HOUR_MS, "range", most_rows=500)
    sizes = Counter((r.user, r.range) for r in ranged.collect())
    busy = [n for (user, _), n in sizes.items() if user == "busy"]
    assert sum(sizes.values()) == len(rows) and len(busy) > 200
    assert max(busy) <= 2 * median(busy)


@pytest.mark.parametrize("ties", [None, ["item"]])
def test_counts_do_not_depend_on_the_ranges(actions, ties):
    rows, df = actions
    got = {r.item: r.markers for r in markers_at_or_after(
        df, "user", "ts", F.col("home"), "markers", tie_order=ties, most_rows=500).collect()}
    want, lines = {}, {}
    for item, user, ts, home in rows:
        lines.setdefault(user, []).append((-ts, -item, home))
    for line in lines.values():
        line.sort()
        total, at = 0, 0
        for i, (ts, item, home) in enumerate(line):
            total += home
            if ties or i + 1 == len(line) or line[i + 1][0] != ts:
                want |= {-other: total for _, other, _ in line[at: i + 1]}
                at = i + 1
    assert got == want
