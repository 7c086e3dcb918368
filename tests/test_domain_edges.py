"""Domain models on small hand-built rows, including odd ones."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import random
import tempfile

import pytest

from starloom.jobs import incident as incident_jobs
from starloom.plans import incident, music, rental
from starloom.sources.tables import SCHEMAS
from starloom.streaming import dedup, feed, incremental, router

UTC = dt.timezone.utc


def _record(seq, payload, arrival, raw=None):
    data = raw if raw is not None else base64.b64encode(payload.encode()).decode()
    return (seq, "shard-0", "2020-01", arrival, data)


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["crime_feed"])


def _crime(cid, pid, hood="N1", month="2020-01"):
    # made-up crime payload for the test
    return json.dumps({"streamed_data_type": "crimes", "id": cid, "persistent_id": pid,
                       "category": "burglary", "month": month, "context": "",
                       "location_type": "Force", "location_subtype": "",
                       "neighborhood_id": hood,
                       "location": {"latitude": "51.5", "longitude": "-0.1",
                                    "street": {"id": 1, "name": "On or near High Street"}}})


def _outcome(pid, outcomes):
    # made-up outcome payload for the test
    return json.dumps({"streamed_data_type": "outcomes", "crime": {"persistent_id": pid},
                       "outcomes": outcomes})


def test_route_tags_every_kind_of_record(spark):
    t = dt.datetime(2022, 3, 1, tzinfo=UTC)
    rows = [
        _record(1, _crime(10, "p1"), t),
        _record(1, _crime(10, "p1"), t),                      # redelivered
        _record(2, _outcome("p1", []), t),
        _record(3, "", t, raw="!!not base64!!"),
        _record(4, "", t, raw=base64.b64encode(b"\xff\xfe").decode()),  # not UTF-8
        _record(5, '["a list"]', t),
        _record(6, '{"streamed_data_type": 5}', t),
        _record(7, '{"streamed_data_type": "stop-and-search"}', t),
        _record(8, '{"streamed_data_type": "crimes", "id": 1', t),    # cut off
    ]
    routed = {r["sequence_number"]: (r["route"], r["payload"] is None)
              for r in feed.route(_feed(spark, rows)).collect()}
    assert routed == {1: ("crimes", False), 2: ("outcomes", False), 3: ("bad", True),
                      4: ("bad", True), 5: ("bad", False), 6: ("bad", False),
                      7: ("crimes", False), 8: ("bad", False)}
    crimes = feed.stream_crimes(_feed(spark, rows)).collect()
    assert [r["sequence_number"] for r in crimes] == [1]
    assert feed.stream_outcomes(_feed(spark, rows)).count() == 0


def test_outcomes_keep_null_person(spark):
    t = dt.datetime(2022, 3, 1, tzinfo=UTC)
    o = [{"date": "2020-02", "person_id": None, "category": {"code": "c", "name": "Charged"}},
         {"date": "2020-03", "person_id": "77", "category": {"code": "d", "name": "Done"}}]
    got = feed.stream_outcomes(_feed(spark, [_record(1, _outcome("p", o), t)])).collect()
    assert [(r["position"], r["person_id"]) for r in got] == [(0, None), (1, "77")]


def test_dedup_recent_matches_brute_force(spark):
    base = dt.datetime(2022, 3, 1, tzinfo=UTC)
    arrivals = [0, 1, 9, 9, 20, 26, 27.5, 40]            # days after base
    rows = [_record(i, _crime(1, "p"), base + dt.timedelta(days=d)) for i, d in enumerate(arrivals)]
    rows.append(_record(99, _crime(2, "q"), base))
    got = sorted(r["sequence_number"] for r in
                 feed.dedup_recent(feed.route(_feed(spark, rows)), 7).collect())
    kept, prev = [], None
    for i, d in enumerate(arrivals):
        if prev is None or d - prev > 7:
            kept.append(i)
        prev = d
    assert got == sorted(kept + [99])


def test_time_dimension_weekdays(spark):
    # 2021-03-07 is a Sunday; 2018-12-31 is in ISO week 1 of 2019
    ts = [int(dt.datetime(2021, 3, 7, 12, tzinfo=UTC).timestamp() * 1000),
          int(dt.datetime(2018, 12, 31, 1, tzinfo=UTC).timestamp() * 1000)]
    log = spark.createDataFrame([(t, "NextSong") for t in ts], "ts bigint, page string")
    got = {r["year"]: (r["weekday"], r["week"]) for r in music.dim_time(log).collect()}
    assert got == {2021: (0, 9), 2018: (1, 1)}


def test_field_profile_matches_brute_force(spark):
    rows = [("a", {"x": "1", "y": None}, [{"p": "1"}, {"p": None}, None], ["t", None]),
            ("", None, [], None), (None, {"x": None, "y": "2"}, None, ["u"])]
    df = spark.createDataFrame(rows, "name string, s struct<x:string,y:string>, "
                                     "arr array<struct<p:string>>, tags array<string>")
    got = {r["field"]: (r["total"], r["filled"]) for r in incident.profile_fields(df).collect()}
    assert got == {"name": (3, 2), "s.x": (3, 1), "s.y": (3, 1), "arr[].p": (3, 1),
                   "tags[]": (3, 2)}


def test_fact_outcomes_and_placeholders(spark):
    crimes = spark.createDataFrame(
        [(1, "p1", "N1"), (2, "", "N1"), (3, "", "N2"), (4, None, "N1"), (5, "p5", "N9")],
        "id bigint, persistent_id string, neighborhood_id string")
    outcomes = spark.createDataFrame(
        [("p1", "Charged", "2020-02"), ("", "Closed", "2020-03"), ("zz", "Lost", "2020-01")],
        "persistent_id string, category_name string, date string")
    hoods = spark.createDataFrame([("F1", "N1"), ("F2", "N1"), ("F3", "N2")], "force_id string, id string")
    fact = incident.fact_outcomes(crimes, outcomes, hoods)
    got = sorted((r["crime_id"], r["force_id"], r["outcome"]) for r in fact.collect())
    assert got == [(1, "F1", "Charged"), (1, "F2", "Charged"), (2, "F1", "Closed"),
                   (2, "F2", "Closed"), (3, "F3", "Closed"), (4, "F1", None), (4, "F2", None)]
    assert fact.select("outcome_id").distinct().count() == len(got)


def _land(spark, folder, name, rows):
    _feed(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_router_restart_equals_one_run(spark):
    t = dt.datetime(2022, 3, 1, 10, tzinfo=UTC)
    first = [_record(1, _crime(10, "p1"), t), _record(2, "", t, raw="%%%")]
    second = [_record(1, _crime(10, "p1"), t), _record(3, _outcome("p1", [
        {"date": "2020-02", "person_id": None, "category": {"code": "c", "name": "Charged"}}]),
        t + dt.timedelta(hours=2))]
    split = tempfile.mkdtemp(prefix="land-")
    _land(spark, split, "b1", first)
    out = tempfile.mkdtemp(prefix="router-")
    router.run(spark, split + "/*", out)
    _land(spark, split, "b2", second)
    paths = router.run(spark, split + "/*", out)
    whole = tempfile.mkdtemp(prefix="land-")
    _land(spark, whole, "all", first + second)
    once = router.run(spark, whole + "/*", tempfile.mkdtemp(prefix="router-"))

    def counts(p):
        return sorted(tuple(r) for r in router.hourly_counts(spark, p).collect())

    assert counts(paths) == counts(once) == [("crimes", 2022, 3, 1, 10, 1),
                                             ("outcomes", 2022, 3, 1, 12, 1)]
    assert spark.read.parquet(paths.archive).count() == 4


def test_incremental_fact_outcome_before_crime(spark):
    t = dt.datetime(2022, 3, 1, tzinfo=UTC)
    hoods = spark.createDataFrame([("F1", "N1")], "force_id string, id string")
    charged = [{"date": "2020-02", "person_id": None, "category": {"code": "c", "name": "Charged"}}]
    landing = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="fact-")
    # the very first batch holds an outcome and no crime at all
    _land(spark, landing, "b0", [_record(1, _outcome("p1", charged), t)])
    incremental.run(spark, landing + "/*", hoods, out, buckets=4)
    _land(spark, landing, "b1", [_record(2, _crime(20, "p2"), t)])
    incremental.run(spark, landing + "/*", hoods, out, buckets=4)
    _land(spark, landing, "b2", [_record(3, _crime(10, "p1"), t), _record(4, _crime(10, "p1x"), t)])
    m = incremental.run(spark, landing + "/*", hoods, out, buckets=4)
    got = sorted((r["crime_id"], r["outcome"]) for r in m.fact().collect())
    assert got == [(10, "Charged"), (20, None)]


def _rental_db(spark):
    # a tiny store database made up for the test
    d = dt.datetime
    tables = {
        "payment": ([(1, 1, 1, 1, 5.0, d(2021, 12, 3)), (2, 1, 1, 2, 7.0, d(2021, 12, 20)),
                     (3, 2, 1, 3, 3.0, d(2022, 1, 2))],
                    "payment_id int, customer_id int, staff_id int, rental_id int, amount double, "
                    "payment_date timestamp_ntz"),
        "rental": ([(1, d(2021, 12, 1), 1, 1, d(2021, 12, 10), 1),
                    (2, d(2021, 12, 15), 2, 1, None, 1),
                    (3, d(2022, 1, 1), 1, 2, d(2022, 1, 2), 1)],
                   "rental_id int, rental_date timestamp_ntz, inventory_id int, customer_id int, "
                   "return_date timestamp_ntz, staff_id int"),
        "inventory": ([(1, 100, 1), (2, 100, 1), (3, 101, 1)],
                      "inventory_id int, film_id int, store_id int"),
        "film": ([(100, "Alpha", 3, 2.0), (101, "Beta", 5, 1.0)],
                 "film_id int, title string, rental_duration int, rental_rate double"),
        "customer": ([(1, 1), (2, 1), (3, 1)], "customer_id int, store_id int"),
        "actor": ([(1, "ann", "lee"), (2, "bo", "ray")], "actor_id int, first_name string, last_name string"),
        "film_actor": ([(1, 100)], "actor_id int, film_id int"),
        "category": ([(1, "Drama"), (2, "Comedy")], "category_id int, name string"),
        "film_category": ([(100, 1), (100, 2)], "film_id int, category_id int"),
    }
    return {n: spark.createDataFrame(r, s) for n, (r, s) in tables.items()}


def test_rental_inventory_questions(spark):
    db = _rental_db(spark)
    stock = {r["inventory_id"]: r["in_stock"] for r in rental.inventory_in_stock(db).collect()}
    assert stock == {1: True, 2: False, 3: True}        # 3 was never rented
    holders = {r["inventory_id"]: r["customer_id"] for r in rental.inventory_holder(db).collect()}
    assert holders == {1: None, 2: 1, 3: None}
    out_copies = rental.film_stock(db, [100], [1], in_stock=False).collect()
    assert [r["inventory_id"] for r in out_copies] == [2]


def test_rental_balance_and_rewards(spark):
    db = _rental_db(spark)
    bal = {r["customer_id"]: r["balance"]
           for r in rental.customer_balance(db, dt.date(2022, 1, 31)).collect()}
    # customer 1: fees 2 + 2, late 9 days held - 3 allowed = 6, payments 12; unreturned adds none
    assert bal == {1: 2.0 + 2.0 + 6 - 12.0, 2: 2.0 - 3.0, 3: 0}
    winners = rental.rewards_report(db, 1, 10.0, dt.date(2022, 3, 15)).collect()
    assert [r["customer_id"] for r in winners] == [1]    # December: 2 payments, 12.0
    assert rental.rewards_report(db, 2, 10.0, dt.date(2022, 3, 15)).count() == 0
    try:
        rental.rewards_report(db, 0, 10.0, dt.date(2022, 3, 15))
    except ValueError:
        pass
    else:
        raise AssertionError("a zero threshold must be refused")


def test_actor_info_null_without_films(spark):
    info = {r["actor_id"]: r["film_info"] for r in rental.actor_info(_rental_db(spark)).collect()}
    assert info == {1: "Comedy: Alpha; Drama: Alpha", 2: None}


def _store_db(spark):
    # a tiny store database made up for the test
    d = dt.datetime
    tables = {
        "country": ([(1, "Landia")], "country_id int, country string"),
        "city": ([(10, "Port", 1), (11, "Nowhere", 2)], "city_id int, city string, country_id int"),
        "address": ([(100, "1 Quay", None, "Dock", 10, "00001", "555"),
                     (101, "2 Hill", None, "Top", 11, "00002", "556")],
                    "address_id int, address string, address2 string, district string, "
                    "city_id int, postal_code string, phone string"),
        "staff": ([(1, "mary", "SMITH", 100, 1)],
                  "staff_id int, first_name string, last_name string, address_id int, store_id int"),
        "store": ([(1, 1, 100)], "store_id int, manager_staff_id int, address_id int"),
        "customer": ([(5, 1, "Al", "Bee", "al@x", 101, True, dt.date(2020, 1, 1), 1),
                      (6, 1, "Cy", "Dee", "cy@x", 100, False, dt.date(2020, 1, 1), 0)],
                     "customer_id int, store_id int, first_name string, last_name string, "
                     "email string, address_id int, activebool boolean, create_date date, active int"),
        "language": ([(1, "English")], "language_id int, name string"),
        "film": ([(100, "Alpha", "d", 2006, 1, None, 3, 2.0, 90, 9.0, "PG", ["Trailers"]),
                  (101, "Beta", "d", 2006, 1, 1, 5, 1.0, 80, 9.0, "G", [])],
                 "film_id int, title string, description string, release_year int, "
                 "language_id int, original_language_id int, rental_duration int, "
                 "rental_rate double, length int, replacement_cost double, rating string, "
                 "special_features array<string>"),
        "inventory": ([(1, 100, 1), (2, 101, 1)], "inventory_id int, film_id int, store_id int"),
        "rental": ([(1, d(2021, 12, 4), 1, 5, d(2021, 12, 6), 1), (2, d(2021, 12, 5), 2, 6, None, 1)],
                   "rental_id int, rental_date timestamp_ntz, inventory_id int, customer_id int, "
                   "return_date timestamp_ntz, staff_id int"),
        "payment": ([(1, 5, 1, 1, 4.0, d(2021, 12, 4)), (2, 6, 1, 2, 6.0, d(2021, 12, 5))],
                    "payment_id int, customer_id int, staff_id int, rental_id int, amount double, "
                    "payment_date timestamp_ntz"),
        "actor": ([(1, "JOHN", "O'NEIL"), (2, "ann", "lee")],
                  "actor_id int, first_name string, last_name string"),
        "film_actor": ([(1, 100), (2, 100)], "actor_id int, film_id int"),
        "category": ([(1, "Drama")], "category_id int, name string"),
        "film_category": ([(100, 1), (101, 1)], "film_id int, category_id int"),
    }
    return {n: spark.createDataFrame(r, s) for n, (r, s) in tables.items()}


def test_store_reports(spark):
    db = _store_db(spark)
    store = rental.sales_by_store(db).collect()
    assert [(r["store"], r["manager"], r["total_sales"]) for r in store] == \
        [("Port,Landia", "mary SMITH", 10.0)]
    contacts = {(r["party"], r["id"]): (r["name"], r["notes"], r["country"])
                for r in rental.contact_list(db).collect()}
    assert contacts == {("customer", 5): ("Al Bee", "active", None),
                        ("customer", 6): ("Cy Dee", "", "Landia"),
                        ("staff", 1): ("mary SMITH", None, "Landia")}
    films = {r["title"]: r["actors"] for r in rental.film_list(db, proper_case=True).collect()}
    assert films == {"Alpha": "Ann Lee, John O'neil"}          # Beta has no actors
    star = rental.star(db, dt.date(2022, 1, 1))
    assert star["factsales"].count() == 2
    assert {r["original_language"] for r in star["dimmovie"].collect()} == {None, "English"}
    weekend = {r["date"]: r["is_weekend"] for r in star["dimdate"].collect()}
    assert weekend == {dt.date(2021, 12, 4): True, dt.date(2021, 12, 5): True}


def test_stamp_updates_and_cascade(spark):
    stamp0 = dt.datetime(2000, 1, 1)
    target = spark.createDataFrame([(1, "a", stamp0), (2, "b", stamp0)],
                                   "id int, v string, last_update timestamp")
    batch = spark.createDataFrame([(2, "B", None), (3, "c", None)],
                                  "id int, v string, last_update timestamp")
    as_of = dt.datetime(2022, 1, 1)
    got = {r["id"]: (r["v"], r["last_update"])
           for r in rental.stamp_updates(target, batch, ["id"], ["v"], as_of).collect()}
    assert got == {1: ("a", stamp0), 2: ("B", as_of), 3: ("c", as_of)}
    child = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "item int, store_id int")
    changes = spark.createDataFrame([(10, 11)], "old_key int, new_key int")
    deletes = spark.createDataFrame([(20,), (30,)], "key int")
    updated, blocked = rental.cascade_keys(child, "store_id", changes, deletes)
    assert sorted(tuple(r) for r in updated.collect()) == [(1, 11), (2, 11), (3, 20)]
    assert [tuple(r) for r in blocked.collect()] == [(20, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_streaming_repeats_equal_the_batch_rule_in_any_order(spark, seed):
    """Made-up records land shuffled over files, some of them twice; the
    last files land after a stop, with records weeks behind the newest."""
    rng = random.Random(seed)
    base = dt.datetime(2022, 3, 1, tzinfo=UTC)
    at = [base + dt.timedelta(days=rng.choice([0, 0.5, 3, 6.9, 7, 7.1]) + 7 * rng.randint(0, 8)) for _ in range(120)]
    records = [_record(i, _crime(1, rng.choice("pqr")), t) for i, t in enumerate(at)]
    files = [[r for r in records[9:] if rng.random() < 0.3] for _ in range(3)]
    files.append([r for r in records if not any(r in f for f in files)])
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="repeats-")
    for i, rows in enumerate(files):
        rng.shuffle(rows)
        _land(spark, landing, f"b{i}", rows)
        if i in (1, 3):
            kept = incident_jobs.drain_repeats(spark, landing + "/*", out, max_files_per_trigger=1)
    want = feed.dedup_recent(feed.route(_feed(spark, records)), 7)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, want.collect()))


def test_streaming_repeats_call_no_python_for_each_payload(spark):
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="repeats-")
    stream = router.read_feed(spark, landing + "/*")
    plan = dedup.repeat_changes(stream)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan
    assert incident_jobs.drain_repeats(spark, landing + "/*", out).count() == 0
