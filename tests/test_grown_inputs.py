"""Loads whose input grows, comes late, or is stored as a folder of part files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.jobs import incident, music
from starloom.session import work_root
from starloom.sources.tables import read_table


@pytest.fixture
def partly(spark, sf0001, tmp_path):
    """A folder of tables like the small one, with one table rewritten by the test."""
    def make(table, df, name="tables"):
        root = tmp_path / name
        root.mkdir()
        for entry in os.listdir(sf0001):
            if entry != f"{table}.parquet":
                (root / entry).symlink_to(os.path.join(sf0001, entry))
        df.write.parquet(str(root / f"{table}.parquet"))
        return str(root)
    return make


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_streaming_jobs_read_a_folder_and_keep_late_records(spark, sf0001, partly):
    """Newest records first, one file per batch: nothing is too late to be filed."""
    feed = read_table(spark, sf0001, "crime_feed")
    root = partly("crime_feed", feed.repartitionByRange(4, F.col("arrival_time").desc()))
    expected = rows(incident.incident_stream_router(spark, sf0001))
    assert rows(incident.incident_stream_router(spark, root)) == expected and len(expected) == 3
    assert incident.stream_incremental_load(spark, root).count() == incident.fact_outcomes(spark, sf0001).count()
    assert incident.stream_archive(spark, root).count() == feed.count()


def test_router_files_late_batches(spark, sf0001, tmp_path):
    from starloom.streaming import router
    feed = read_table(spark, sf0001, "crime_feed")
    landing = str(tmp_path / "landing")
    for day in range(4):
        part = feed.where(F.pmod(F.dayofyear("arrival_time"), F.lit(4)) == 3 - day)
        part.coalesce(1).write.parquet(f"{landing}/{day}")
    paths = router.run(spark, landing + "/*", str(tmp_path / "out"), max_files_per_trigger=1, parts=("typed",))
    assert rows(router.type_counts(spark, paths)) == rows(incident.incident_stream_router(spark, sf0001))


def test_hashed_star_day_by_day_equals_one_load(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "listen_log")
    days = [str(r[0]) for r in log.select(music.file_day("file_name").alias("d")).distinct().orderBy("d").limit(3).collect()]
    together = rows(music.music_star_hashed_load(spark, sf0001, str(tmp_path / "all"), days))
    for day in [*reversed(days), days[0]]:
        found = music.music_star_hashed_load(spark, sf0001, str(tmp_path / "each"), [day])
    assert rows(found) == together
    for table in ("users", "time"):
        assert rows(spark.read.parquet(str(tmp_path / "each" / table))) == rows(spark.read.parquet(str(tmp_path / "all" / table)))


def test_lookup_star_takes_late_plays(spark, sf0001, partly, tmp_path):
    log = read_table(spark, sf0001, "listen_log")
    out = str(tmp_path / "star")
    music.music_star_lookup_load(spark, partly("listen_log", log.where("ts % 2 = 0")), out)
    assert rows(music.music_star_lookup_load(spark, sf0001, out)) == rows(
        music.music_star_lookup_load(spark, sf0001, str(tmp_path / "once")))


def test_warehouse_drops_placeholders_once_outcomes_arrive(spark, sf0001, partly, tmp_path):
    feed = read_table(spark, sf0001, "crime_feed")
    first = feed.where(~F.unbase64("data").cast("string").contains('"outcomes"') | (F.col("sequence_number") % 7 == 0))
    out = str(tmp_path / "warehouse")
    incident.incident_warehouse_load(spark, partly("crime_feed", first), out)
    report = {r[0]: r[1] for r in incident.incident_warehouse_load(spark, sf0001, out).select("table_name", "rows").collect()}
    assert report["fact_outcomes"] == incident.fact_outcomes(spark, sf0001).count()


def test_days_applied_in_turn_equal_one_batch(spark, sf0001, tmp_path):
    log, feed = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "crime_feed")
    for job, day in ((music.users_upsert, log.select(music.file_day("file_name").alias("d"))),
                     (incident.crimes_insert_new_rows, feed.select(F.to_date("arrival_time").alias("d")))):
        days = [str(r[0]) for r in day.distinct().orderBy("d").limit(3).collect()]
        together = rows(job(spark, sf0001, str(tmp_path / f"{job.__name__}-all"), days))
        for one in days:
            found = job(spark, sf0001, str(tmp_path / f"{job.__name__}-each"), [one])
        assert rows(found) == together and together


def test_archive_files_close_at_size_and_minute(spark, tmp_path):
    """Made-up records: a busy second, a repeat delivery, a null and a record over the size."""
    from starloom.streaming import router
    start = dt.datetime(2021, 3, 1, 10, 4, 58)
    texts = [(0.0, 1, "a" * 30), (0.1, 2, "b" * 80), (0.1, 2, "b" * 80), (0.2, 3, None), (1.5, 4, "\u00e9" * 200),
             (1.6, 5, ""), (2.0, 6, "c" * 99), (2.1, 7, "d"), (2.2, 8, "e"), (70.0, 9, "f")]
    records = spark.createDataFrame([(n, start + dt.timedelta(seconds=s), t) for s, n, t in texts],
                                    "sequence_number long, arrival_time timestamp, data string")
    expected, before = {}, {}
    for s, _, t in texts:
        minute = (start + dt.timedelta(seconds=s)).replace(second=0, microsecond=0)
        size = len((t or "").encode())
        key = minute, before.get(minute, 0) // 100
        n, total = expected.get(key, (0, 0))
        expected[key] = n + 1, total + size
        before[minute] = before.get(minute, 0) + size
    found = router.flush_archive(records, str(tmp_path / "files"), 100).collect()
    assert {(r["minute"], r["file_no"]): (r["records"], r["bytes"]) for r in found} == expected
    assert len(list((tmp_path / "files").glob("*/*/*.parquet"))) == len(expected)
    assert rows(spark.read.parquet(str(tmp_path / "files")).select(*records.columns)) == rows(records)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Session())
