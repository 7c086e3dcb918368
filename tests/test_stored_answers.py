"""Stored cubes, histories and merged logs, table comparison, phrase search, size quantiles,
path staging and layouts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.jobs import incident
from starloom.operators import table_diff as comparison
from starloom.operators.distinct_cube import DistinctCube
from starloom.operators.history import HistoryTable
from starloom.operators.table_diff import table_diff
from starloom.plans.text import phrase_hits
from starloom.sources.tables import SCHEMAS
from starloom.streaming import feed, status


def test_cube_grows_by_a_day_and_unites_members(spark, tmp_path):
    rng = random.Random(3)
    rows = [(dt.date(2021, 3, rng.randint(1, 4)), rng.choice(["free", "paid"]), rng.choice(["F", "M", None]), f"u{rng.randint(1, 40)}")
            for _ in range(300)]
    cube = DistinctCube(spark, str(tmp_path), {"day": "date", "level": "string", "gender": "string"}, "user")
    for day in (2, 1, 3, 4, 3):  # the third day is loaded twice
        own = [r for r in rows if r[0].day == day]
        cube.add(spark.createDataFrame(own, "day date, level string, gender string, user string"))
    want = defaultdict(set)
    for *key, user in rows:
        for mask in range(8):
            kept = [i for i in range(3) if mask >> i & 1]
            name = "_".join(("day", "level", "gender")[i] for i in kept) or "total"
            want[(name, *(key[i] if i in kept else None for i in range(3)))].add(user)
    assert {tuple(r)[:4]: r.users for r in cube.counts("users").collect()} == {k: len(v) for k, v in want.items()}


@pytest.mark.parametrize("ranges", [(), (64, 8), (1 << 20, 1 << 10)])
def test_table_diff_finds_every_changed_row(spark, ranges):
    rows = {i: (i, i % 7, None if i % 5 == 0 else f"t{i}") for i in range(-50, 500)}
    other = dict(rows)
    del other[13], other[499]
    other |= {14: (14, 0, None), 15: (15, 0, None), 700: (700, 1, "new")}
    schema = "id long, n int, note string"
    source = spark.createDataFrame([*rows.values(), (None, 1, "x"), rows[20], rows[21]], schema)
    copy = spark.createDataFrame([*other.values(), rows[20]], schema).orderBy(F.rand(1))
    want = {(13, "missing"), (499, "missing"), (700, "extra"), (14, "changed"), (15, "changed"), (21, "changed")}
    swap = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert set(map(tuple, table_diff(source, copy, "id", ranges).collect())) == want
    assert set(map(tuple, table_diff(copy, source, "id", ranges).collect())) == {(i, swap[d]) for i, d in want}
    assert not table_diff(source, source, "id", ranges).collect()


def test_only_ranges_that_differ_are_compared_by_row(spark):
    rows = spark.range(100_000).select("id", (F.col("id") % 9).alias("n"))
    copy = rows.withColumn("n", F.when(F.col("id").isin(5, 70_000, 70_001), 99).otherwise(F.col("n")))
    left, right = comparison.narrowed(rows, copy, "id", ["n"], 1000)
    assert left.count() == right.count() == 2000
    assert sorted(r.id for r in table_diff(rows, copy, "id").collect()) == [5, 70_000, 70_001]


def test_phrases_are_found_as_in_a_scan(spark):
    rng = random.Random(6)
    words = ["the", "The", "of", "night", "Día", "sun(live)", "a"]
    titles = [(i, rng.choice([" ", "  ", "\t"]).join(rng.choice(words) for _ in range(rng.randint(1, 6)))) for i in range(200)]
    titles += [(300, None), (301, "  "), titles[0]]
    asked = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(60)] + [None, " ", "absent", "the absent"]

    def line(text):
        return f" {' '.join((text or '').lower().split())} "

    want = {(p, i, t) for p in asked for i, t in titles if line(p).strip() and line(p) in line(t)}
    got = phrase_hits(spark.createDataFrame([(p,) for p in asked], "phrase string"), "phrase",
                      spark.createDataFrame(titles, "id int, title string"), "id", "title").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_documents_are_staged_by_path_or_rejected(spark, tmp_path):
    good = {1: ({"streamed_data_type": "crimes", "id": 7, "month": " ", "persistent_id": "x" * 300,
                 "location": {"latitude": "51.5", "longitude": " ", "street": {"name": "A"}}, "more": [1]},
                ("crimes", None, 7, "x" * 256, None, "A", 51.5, None, None, None)),
            2: ({"outcomes": [{"date": "2020-01", "category": {"name": None}}], "crime": {"persistent_id": "p"}},
                (None, None, None, None, "p", None, None, None, "2020-01", None)),
            3: ({}, (None,) * 10)}
    bad = {10: {"id": "7"}, 11: {"id": 1 << 70}, 12: {"id": 1.5}, 13: {"month": 202001}, 14: [1],
           15: {"location": {"latitude": "north"}}, 16: {"location": {"latitude": 51.5}}, 17: {"outcomes": [{"date": {}}]}}
    at = dt.datetime(2022, 3, 1)

    def coded(document):
        return base64.b64encode(json.dumps(document).encode()).decode()

    rows = [(i, "s", "m", at, coded(d)) for i, d in [*((i, d) for i, (d, _) in good.items()), *bad.items(), (3, {})]]
    rows += [(20, "s", "m", at, "%%%"), (21, "s", "m", at, None), (22, "s", "m", at, base64.b64encode(b'{"a": ').decode())]
    spark.createDataFrame(rows, SCHEMAS["crime_feed"]).write.parquet(f"{tmp_path}/crime_feed.parquet")
    out = f"{tmp_path}/staged"
    for _ in range(2):
        got = incident.feed_path_staging(spark, str(tmp_path), out)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: fields for i, (_, fields) in good.items()}
    rejected = spark.read.parquet(out).where("outcome = 'rejected'").select("sequence_number", "data").collect()
    assert {tuple(r) for r in rejected} == {(r[0], r[4]) for r in rows if r[0] >= 10}


def test_history_has_one_row_per_unbroken_run(spark, tmp_path):
    rng = random.Random(8)
    table = HistoryTable(spark, str(tmp_path))
    want, runs = [], {}
    for day in (dt.date(2017, 7, d) for d in range(1, 6)):
        export = {i: (i, rng.choice(["a", "b", None])) for i in range(40) if rng.random() < 0.8}
        for i, (row, start) in list(runs.items()):
            if export.get(i) != row:
                want.append((*row, start, day))
                del runs[i]
        runs |= {i: (row, day) for i, row in export.items() if i not in runs}
        for _ in range(2):  # a load that is run again changes nothing
            table.load(spark.createDataFrame([*export.values(), next(iter(export.values()))], "id int, name string"), "id", day)
    want += [(*row, start, None) for row, start in runs.values()]
    assert sorted(map(str, map(tuple, table.rows().collect()))) == sorted(map(str, want))


def test_crime_status_does_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(9)
    rows = []
    for i in range(150):
        person = rng.choice(["p1", "p2", "p3", "p4", "", None])
        event = {"streamed_data_type": "crimes", "id": i, "persistent_id": person} if rng.random() < 0.3 else {
            "streamed_data_type": "outcomes", "crime": {"persistent_id": person},
            "outcomes": [{"date": rng.choice(["2020-01", "2020-02", None]), "category": {"code": f"c{i}-{j}", "name": "n"}}
                         for j in range(rng.randint(0, 2))]}
        rows.append((i, "s", "m", dt.datetime(2022, 3, 1), base64.b64encode(json.dumps(event).encode()).decode()))
    whole = spark.createDataFrame(rows, SCHEMAS["crime_feed"])
    crimes = {r.persistent_id for r in feed.stream_crimes(whole).collect() if r.persistent_id}
    latest = {}
    for r in feed.stream_outcomes(whole).collect():
        place = (r.date or "", r.sequence_number, r.position)
        latest[r.persistent_id] = max(latest.get(r.persistent_id, ((), None)), (place, r.category_code))
    want = {p: latest.get(p, (None, None))[1] for p in crimes}
    rng.shuffle(rows)
    table = status.status_log(spark, str(tmp_path))
    table.compact_every = 3
    for number in range(8):
        for _ in range(1 + number % 2):  # some batches are run twice
            table.add(status.status_changes(spark.createDataFrame(rows[number * 20: number * 20 + 25], SCHEMAS["crime_feed"])), number)
    assert {r.persistent_id: r.status_code for r in status.crime_status(table).collect()} == want
    assert table.base.latest() == 5
