"""Operators on small hand-built frames, checked against brute-force Python."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from starloom.operators import load, quality
from starloom.operators.windows import markers_at_or_after

DAY = 86_400_000


def _brute_markers(rows, tie_rows: bool):
    """Count markers at or after each row per key, newest first."""
    out = {}
    for i, (key, ts, seq, is_marker) in enumerate(rows):
        same = [r for r in rows if r[0] == key]
        if tie_rows:
            later = [r for r in same if (r[1], r[2]) >= (ts, seq)]
        else:
            later = [r for r in same if r[1] >= ts]
        out[i] = sum(1 for r in later if r[3])
    return out


def test_markers_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        # one hot key spanning many day buckets, a few cold keys, a NULL key,
        # and repeated timestamps so that ties occur
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        ts = rnd.randrange(0, 12) * DAY // 3 + rnd.choice([0, 0, 5])
        rows.append((key, ts, i, rnd.random() < 0.2))
    df = spark.createDataFrame([(k, t, s, m, i) for i, (k, t, s, m) in enumerate(rows)],
                               "k string, ts bigint, seq int, m boolean, i int")
    for tie_rows in (False, True):
        got = markers_at_or_after(df, "k", "ts", F.col("m"), "n",
                                  tie_order=["seq"] if tie_rows else None)
        got = {r["i"]: r["n"] for r in got.collect()}
        assert got == _brute_markers(rows, tie_rows)


def test_insert_ignore_first_row_wins_and_rerun_adds_nothing(spark):
    path = tempfile.mkdtemp(prefix="ii-") + "/users"
    batch1 = spark.createDataFrame(
        [(1, "Ann", 2), (1, "Anna", 1), (2, "Bo", 1), (None, "Nil", 1)],
        "id int, name string, seq int")
    load.apply_insert_ignore(spark, path, batch1, ["id"], ["seq"], ["id", "name"])
    load.apply_insert_ignore(spark, path, batch1, ["id"], ["seq"], ["id", "name"])
    batch2 = spark.createDataFrame([(1, "Zed", 0), (3, "Cy", 0)], "id int, name string, seq int")
    stored = load.apply_insert_ignore(spark, path, batch2, ["id"], ["seq"], ["id", "name"])
    got = sorted(((r["id"] or -1), r["name"]) for r in stored.collect())
    assert got == [(-1, "Nil"), (1, "Anna"), (2, "Bo"), (3, "Cy")]


def test_upsert_last_level_first_name(spark):
    path = tempfile.mkdtemp(prefix="up-") + "/users"
    b1 = spark.createDataFrame([(1, "Ann", "free", 1), (1, "Ann2", "paid", 2)],
                               "id int, name string, level string, seq int")
    b2 = spark.createDataFrame([(1, "Later", None, 0), (2, "Bo", "free", 0)],
                               "id int, name string, level string, seq int")
    cols = ["id", "name", "level"]
    load.apply_upsert(spark, path, b1, ["id"], ["level"], ["seq"], cols)
    load.apply_upsert(spark, path, b2, ["id"], ["level"], ["seq"], cols)
    again = load.apply_upsert(spark, path, b2, ["id"], ["level"], ["seq"], cols)
    got = sorted((r["id"], r["name"], r["level"]) for r in again.collect())
    # an update to NULL is an update
    assert got == [(1, "Ann", None), (2, "Bo", "free")]


def test_insert_new_rows_null_equal_and_continuing_keys(spark):
    path = tempfile.mkdtemp(prefix="inr-") + "/t"
    b1 = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "x string, y int")
    load.apply_insert_new_rows(spark, path, b1, ["x", "y"], "k")
    b2 = spark.createDataFrame([("a", None), ("c", 2)], "x string, y int")
    load.apply_insert_new_rows(spark, path, b2, ["x", "y"], "k")
    stored = load.apply_insert_new_rows(spark, path, b2, ["x", "y"], "k")
    got = sorted((r["k"], r["x"], r["y"]) for r in stored.collect())
    assert [g[1:] for g in got] == [("a", None), ("b", 1), ("c", 2)]
    assert [g[0] for g in got] == [1, 2, 3]


def test_quality_reports_every_failure(spark):
    ok = spark.createDataFrame([(1,)], "a int")
    empty = spark.createDataFrame([], "a int")
    report = quality.has_rows({"ok": ok, "empty": empty, "also_empty": empty})
    try:
        quality.enforce(report)
    except quality.DataQualityError as err:
        assert "2 check(s) failed" in str(err)
    else:
        raise AssertionError("expected a failure")
    child = spark.createDataFrame([(1,), (None,), (9,), (9,)], "p int")
    parent = spark.createDataFrame([(1,)], "id int")
    fk = quality.foreign_key([("c", child, "p", "par", parent, "id")]).first()
    assert (fk["orphans"], fk["passed"]) == (2, False)
    dup = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (None, "y")], "a int, b string")
    u = quality.unique([("t", dup, ["a"]), ("t", dup, ["a", "b"])]).collect()
    assert [r["duplicate_keys"] for r in u] == [1, 1]


def test_reshape_and_join_helpers(spark):
    from starloom.operators import joins, reshape
    df = spark.createDataFrame(
        [(1, "", {"a": "x"}, [1, 2]), (2, "u", {"b": "y"}, []), (3, None, None, None)],
        "id int, user string, m map<string,string>, arr array<int>")
    assert [r["id"] for r in reshape.drop_missing_keys(df, ["user"]).collect()] == [2]
    assert reshape.drop_empty_rows(df, ["user", "m"]).count() == 2
    assert sorted(tuple(r) for r in reshape.explode_child(df, ["id"], "arr", "v").collect()) == \
        [(1, 1), (1, 2)]
    assert reshape.explode_child(df, ["id"], "arr", "v", keep_empty=True).count() == 4
    cols = reshape.map_to_columns(df, "m", ["a", "b"], keep=["id"]).orderBy("id").collect()
    assert [(r["a"], r["b"]) for r in cols] == [("x", None), (None, "y"), (None, None)]
    nested = spark.createDataFrame([((("deep", "e"),),)],
                                   "s struct<t:struct<v:string, `e-m`:string>>")
    flat = reshape.flatten_struct(nested, {"v": "s.t.v", "em": "s.t.e-m"}).first()
    assert (flat["v"], flat["em"]) == ("deep", "e")
    rows = spark.createDataFrame([(1, "A", None), (2, "A", None), (3, "B", "x")],
                                 "id int, name string, tag string")
    entity, keyed = reshape.normalize_entity(rows, ["name", "tag"], "k")
    assert entity.count() == 2
    back = keyed.join(entity, "k").select("id", "name", "tag")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    right = spark.createDataFrame([("A", 5, "second"), ("A", 2, "first"), ("C", 1, "c")],
                                  "name string, rank int, label string")
    got = joins.lookup_first(rows, right, ["name"], ["name"], ["rank"], ["label"]).collect()
    assert sorted((r["id"], r["label"]) for r in got) == [(1, "first"), (2, "first"), (3, None)]
    enriched = joins.left_enrich(rows, right.select("name", "label").limit(1), ["name"])
    assert enriched.count() == 3 and "label" in enriched.columns


def test_conform_blanks_lengths_and_rejects(spark):
    from starloom.operators import conform
    df = spark.createDataFrame([("  ", "7", "x" * 300), ("ok", "abc", "short"), ("a", None, "\t")],
                               "page string, userId string, song string")
    spec = {"page": conform.Field("page", "string", 10),
            "user_id": conform.Field("userId", "int", 10),
            "song": conform.Field("song", "string", 256)}
    good, rejects = conform.conform(df, spec)
    rows = sorted((tuple(r) for r in good.collect()), key=repr)
    assert rows == sorted([(None, 7, "x" * 256), ("a", None, None)], key=repr)
    assert [r["userId"] for r in rejects.collect()] == ["abc"]
    out = tempfile.mkdtemp(prefix="conform-") + "/staged"
    staged, rejected = conform.conform_to_tables(df, spec, out)
    assert sorted((tuple(r) for r in staged.collect()), key=repr) == rows
    assert [tuple(r) for r in rejected.collect()] == [("ok", "abc", "short")]


def test_rows_and_keys_in_one_report(spark):
    t = spark.createDataFrame([(1,), (None,)], "k int")
    empty = spark.createDataFrame([], "k int")
    got = {(r["table_name"], r["check"]): (r["observed"], r["passed"])
           for r in quality.rows_and_keys({"t": (t, ["k"]), "e": (empty, ["k"])}).collect()}
    assert got == {("t", "has_rows"): (2, True), ("t", "not_null:k"): (1, False),
                   ("e", "has_rows"): (0, False), ("e", "not_null:k"): (0, True)}


def test_denormalize_and_star_join(spark):
    from starloom.operators import joins
    fact = spark.createDataFrame([(1, 10, 5.0), (2, 20, 7.0), (3, None, 1.0)],
                                 "id int, cust int, amount double")
    cust = spark.createDataFrame([(10, 100), (20, 200)], "c_id int, city_id int")
    city = spark.createDataFrame([(100, "Port"), (200, "Hill")], "ci_id int, city string")
    chain = joins.denormalize(fact, [(cust, "cust", "c_id", "left"), (city, "city_id", "ci_id", "left")])
    assert sorted((r["id"], r["city"]) for r in chain.collect()) == \
        [(1, "Port"), (2, "Hill"), (3, None)]
    star = joins.star_join(fact, [(cust, "cust", "c_id", True)], F.col("amount") > 5)
    assert [r["id"] for r in star.collect()] == [2]
