"""Runnable music jobs over a folder of tables (``song_catalog``, ``listen_log``).

Every function takes ``(spark, root)``, reads the tables it needs from
``root`` with their declared schemas and returns a DataFrame.  Jobs that
store tables write under a fresh folder of the shared work root unless an
output folder is given, and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import epoch_ms_to_ts, file_day
from starloom.functions.text import as_int
from starloom.operators import conform, load, quality
from starloom.operators.distinct_cube import DistinctCube
from starloom.operators.keyed import drop_token, write_keyed
from starloom.operators.text_codes import code_texts
from starloom.plans import music
from starloom.session import default_buckets, fresh_path, table_name, use_utc
from starloom.sources.files import quarantine_corrupt, read_quoted_csv, write_quoted_csv
from starloom.sources.tables import SCHEMAS, Lake


# The fields of a line of a log file.
LOG_LINE_SCHEMA = SCHEMAS["listen_log"].removesuffix(", file_name string")


def _lake(spark: SparkSession, root: str) -> Lake:
    use_utc(spark)
    return Lake(spark, root)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return _lake(spark, root).listen_log


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return _lake(spark, root).song_catalog


# ------------------------------------------------------------- clickstream

def event_phase(spark: SparkSession, root: str) -> DataFrame:
    return music.event_phase(_log(spark, root))


def events_between_markers(spark: SparkSession, root: str) -> DataFrame:
    return music.events_between_markers(_log(spark, root))


def avg_events_between_markers(spark: SparkSession, root: str) -> DataFrame:
    return music.avg_events_between_markers(_log(spark, root))


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return music.daily_usage(_log(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    return music.user_level_history(_log(spark, root))


def weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    return music.weekly_song_chart(_log(spark, root))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    return music.active_users(_log(spark, root))


def cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    return music.cohort_conversion(_log(spark, root))


def pages_never_visited(spark: SparkSession, root: str) -> DataFrame:
    return music.pages_never_visited(_log(spark, root))


def distinct_users_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return music.distinct_users_by_segment(_log(spark, root))


def play_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return music.play_length_stats(_log(spark, root))


def known_user_events(spark: SparkSession, root: str) -> DataFrame:
    return music.known_user_events(_log(spark, root))


def heavy_listeners(spark: SparkSession, root: str) -> DataFrame:
    return music.heavy_listeners(_log(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return music.plays_by_hour(_log(spark, root))


def play_title_terms(spark: SparkSession, root: str) -> DataFrame:
    return music.play_title_terms(_log(spark, root))


# ------------------------------------------------------------- dimensions

def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_songs(_catalog(spark, root))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_artists(_catalog(spark, root))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_users(_log(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return music.dim_time(_log(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = _log(spark, root), _catalog(spark, root)
    return music.top_artists(music.matched_fact_rows(log, catalog), music.dim_artists(catalog))


def top_songs_for_segment(spark: SparkSession, root: str) -> DataFrame:
    log, catalog = _log(spark, root), _catalog(spark, root)
    return music.top_songs_for_segment(music.matched_fact_rows(log, catalog),
                                       music.dim_songs(catalog),
                                       music.dim_users(log), gender="F", k=1)


# ------------------------------------------------------- keyed tables

def event_csv_consolidate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the daily activity rows into one fully quoted CSV dataset and read it back."""
    out = out or fresh_path(spark, "event_datafile")
    write_quoted_csv(music.consolidated_events(_log(spark, root)), out)
    return read_quoted_csv(spark, out, music.CONSOLIDATED_SCHEMA)


def _write_session_table(events: DataFrame, name: str, out: str, with_ts: bool) -> DataFrame:
    """Write and read back one of the three keyed tables."""
    order_item = F.struct("ts", "userId") if with_ts else None
    order_user = F.struct("ts", "sessionId", "itemInSession") if with_ts else None
    rows, partition, clustering = {
        "songs_session": (music.session_item(events, order_item), ["session_id"], ["item_in_session"]),
        "songs_user": (music.session_playlist(events, order_user), ["user_id", "session_id"], ["item_in_session"]),
        "songs_history": (music.song_listeners(events, order_user), ["song_title"], ["user_id"]),
    }[name]
    return write_keyed(rows, f"{out}/{name}", partition, clustering)


def session_tables_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Consolidate the log into a CSV dataset, then load the three keyed tables from it."""
    out = out or fresh_path(spark, "session_tables")
    events = event_csv_consolidate(spark, root, f"{out}/event_datafile")
    tables = {name: _write_session_table(events, name, out, with_ts=False)
              for name in ("songs_session", "songs_user", "songs_history")}
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n, t in tables.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _keyed_from_log(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    out = out or fresh_path(spark, "keyed")
    events = music.with_artist(_log(spark, root))
    return _write_session_table(events, name, out, with_ts=True)


def session_item(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return drop_token(_keyed_from_log(spark, root, "songs_session", out))


def session_playlist_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored playlist table, with its partition token, for key lookups."""
    return _keyed_from_log(spark, root, "songs_user", out)


def session_playlist(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return drop_token(session_playlist_table(spark, root, out))


def song_listeners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return drop_token(_keyed_from_log(spark, root, "songs_history", out))


def session_lookup(spark: SparkSession, root: str, user_id: int = 7,
                   out: str | None = None) -> DataFrame:
    """The playlist of the user's busiest session, read by partition key."""
    playlist = session_playlist_table(spark, root, out)
    busiest = music.busiest_session(playlist, user_id).first()
    if busiest is None:
        return music.session_lookup(playlist, user_id, -1).limit(0)
    return music.session_lookup(playlist, user_id, busiest["session_id"])


# ------------------------------------------------------------ loads

def log_load_period(spark: SparkSession, root: str, days: list[str] | None = None,
                    out: str | None = None) -> DataFrame:
    """Load the log files of the given days into a table partitioned by file day.

    Only the partitions of those days are replaced, so a rerun or a backfill
    of other days leaves the rest of the table alone.
    """
    days = days or ["2021-03-10", "2021-03-11", "2021-03-12"]
    out = out or fresh_path(spark, "log_by_day")
    wanted = [dt.date.fromisoformat(d) for d in days]
    log = _log(spark, root)
    names = [f"log_data/{d:%Y/%m}/{d}-events.json" for d in wanted]
    rows = log.where(F.col("file_name").isin(names)).withColumn("load_day", file_day("file_name"))
    load.load_replace(rows.hint("rebalance", "load_day"), out, partition_by=["load_day"],
                      only_touched_partitions=True)
    cols = ["load_day"] + [c for c in log.columns]
    return spark.read.parquet(out).where(F.col("load_day").isin(wanted)).select(*cols)


USER_ORDER = ["__day", "ts", "sessionId", "itemInSession"]


def _user_batches(log: DataFrame, plays_only: bool) -> DataFrame:
    rows = music.known(music.plays(log, distinct=False) if plays_only else log)
    return rows.select(as_int("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                       F.col("lastName").alias("last_name"), "gender", "level", "location",
                       file_day("file_name").alias("__day"), "ts", "sessionId", "itemInSession")


def _of_days(batch: DataFrame, days: list[str] | None) -> DataFrame:
    """The rows of the given file days; of all days by default."""
    return batch if days is None else batch.where(F.col("__day").isin([dt.date.fromisoformat(d) for d in days]))


def users_upsert(spark: SparkSession, root: str, out: str | None = None,
                 days: list[str] | None = None) -> DataFrame:
    """Apply the log day by day to a users table: level takes the last value seen,
    names and gender keep the first.  ``days`` names the file days to apply, by
    default all.  They are applied as one batch ordered by (file day, ts, session,
    item), which equals applying them in turn."""
    out = out or fresh_path(spark, "users_upsert")
    batch = _of_days(_user_batches(_log(spark, root), plays_only=True), days)
    return load.apply_upsert(spark, out, batch, ["user_id"], ["level"], USER_ORDER,
                             columns=["user_id", "first_name", "last_name", "gender", "level"])


def users_insert_ignore(spark: SparkSession, root: str, out: str | None = None,
                        days: list[str] | None = None) -> DataFrame:
    """Insert the users of the given file days, by default all, day by day; the first
    applied row per user wins for good."""
    out = out or fresh_path(spark, "users_insert_ignore")
    batch = _of_days(_user_batches(_log(spark, root), plays_only=False), days)
    return load.apply_insert_ignore(
        spark, out, batch, ["user_id"], USER_ORDER,
        columns=["user_id", "first_name", "last_name", "gender", "level", "location"])


# ---------------------------------------------------------- star loads

def music_lake_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read catalog and log with declared schemas and write the star as partitioned
    Parquet: songs by year and artist_id, time and plays by (year, month)."""
    out = out or fresh_path(spark, "music_lake")
    log, catalog = _log(spark, root), _catalog(spark, root)
    # Songs: a folder per year, and inside it hash buckets on artist_id (a
    # folder per artist would mean one tiny file per artist).
    songs = music.dim_songs(catalog)
    buckets = default_buckets(spark)
    (songs.repartition(buckets, "artist_id").write.mode("overwrite")
     .partitionBy("year").bucketBy(buckets, "artist_id").sortBy("artist_id", "song_id")
     .option("path", f"{out}/songs").saveAsTable(table_name("songs")))
    load.load_replace(music.dim_artists(catalog), f"{out}/artists")
    load.load_replace(music.dim_users(log), f"{out}/users")
    time = music.dim_time(log)
    load.load_replace(time.hint("rebalance", "year", "month"), f"{out}/time",
                      partition_by=["year", "month"])
    fact = music.plays_by_title(log, catalog)
    load.load_replace(fact, f"{out}/songplays", partition_by=["year", "month"])
    cols = ["songplay_id", *music.FACT_COLUMNS, "year", "month"]
    return spark.read.parquet(f"{out}/songplays").select(*cols)


def music_star_lookup_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row-per-play load: dimensions first row wins, users keep first names and the
    last level, a fact per play with ids from the first exact catalog match.
    The dimensions are loaded insert-ignore by key.  The fact is numbered in play order,
    which late plays change, so each load stores a new version of it."""
    out = out or fresh_path(spark, "music_lookup")
    log, catalog = _log(spark, root), _catalog(spark, root)
    load.apply_insert_ignore(spark, f"{out}/songs", catalog.select(
        "song_id", "title", "artist_id", "year", "duration"), ["song_id"], ["song_id"])
    load.apply_insert_ignore(spark, f"{out}/artists", catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        "song_id"), ["artist_id"], ["song_id"],
        columns=["artist_id", "name", "location", "latitude", "longitude"])
    load.apply_upsert(spark, f"{out}/users", music.dim_users(log), ["user_id"], ["level"],
                      [F.lit(0)])
    load.apply_insert_ignore(spark, f"{out}/time", music.dim_time(log), ["start_time"],
                             ["start_time"])
    table = load.VersionedTable(spark, f"{out}/songplays")
    coded, with_texts = code_texts(log, {"userAgent": "user_agent"})
    table.commit(with_texts(music.plays_lookup(coded, catalog)))
    return table.current().select("songplay_id", *music.FACT_COLUMNS)


def music_star_matched_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage log and catalog as typed tables (replacing earlier staging), load the
    dimensions from staging, then write the distinct title-and-artist matched fact."""
    out = out or fresh_path(spark, "music_matched")
    load.load_replace(_log(spark, root), f"{out}/staging_events")
    load.load_replace(_catalog(spark, root), f"{out}/staging_songs")
    log = spark.read.schema(SCHEMAS["listen_log"]).parquet(f"{out}/staging_events")
    catalog = spark.read.schema(SCHEMAS["song_catalog"]).parquet(f"{out}/staging_songs")
    load.load_replace(music.dim_users(log, mode="distinct"), f"{out}/users")
    load.load_replace(music.dim_songs(catalog), f"{out}/songs")
    load.load_replace(music.dim_artists(catalog, mode="distinct"), f"{out}/artists")
    fact = music.plays_matched(log, catalog)
    load.load_replace(fact, f"{out}/songplays")
    load.load_replace(music.dim_time_from_fact(fact), f"{out}/time")
    return spark.read.parquet(f"{out}/songplays").select("songplay_id", *music.FACT_COLUMNS)


def _hashed_star(spark: SparkSession, root: str, out: str,
                 days: list[str] | None) -> dict[str, DataFrame]:
    """Stage the period's files and load its fact, each in a partition per file day, which
    a play that is logged late does not leave; then rebuild the dimensions from all
    periods staged so far."""
    staged_log = _log(spark, root).withColumn("load_day", file_day("file_name"))
    if days:
        staged_log = staged_log.where(F.col("load_day").isin([dt.date.fromisoformat(d) for d in days]))
    # rows of a log file lie together, so they are stored by day as they come, without a shuffle
    load.load_replace(staged_log, f"{out}/staging_events", partition_by=["load_day"],
                      only_touched_partitions=True, open_files=128)
    load.load_replace(_catalog(spark, root), f"{out}/staging_songs")
    log = spark.read.schema(SCHEMAS["listen_log"]).parquet(f"{out}/staging_events")
    catalog = spark.read.schema(SCHEMAS["song_catalog"]).parquet(f"{out}/staging_songs")
    day = file_day("file_name")
    period = log.where(day.isin([dt.date.fromisoformat(d) for d in days])) if days else log
    coded, with_texts = code_texts(period, {"userAgent": "user_agent"})
    fact = with_texts(music.plays_hashed(coded, catalog, day.alias("load_day")))
    load.load_replace(fact, f"{out}/songplays", partition_by=["load_day"],
                      only_touched_partitions=True)
    load.load_replace(music.dim_users(log), f"{out}/users")
    load.load_replace(music.dim_songs(catalog), f"{out}/songs")
    load.load_replace(music.dim_artists(catalog), f"{out}/artists")
    load.load_replace(music.dim_time(log), f"{out}/time")
    return {name: spark.read.parquet(f"{out}/{name}")
            for name in ("songplays", "users", "songs", "artists", "time")}


def music_star_hashed_load(spark: SparkSession, root: str, out: str | None = None,
                           days: list[str] | None = None) -> DataFrame:
    """Scheduled load of one period (all files when ``days`` is None): stage, load the
    left-joined fact with MD5 ids by day partition, replace the dimensions, then
    check that every table has rows and its key is never NULL."""
    out = out or fresh_path(spark, "music_hashed")
    t = _hashed_star(spark, root, out, days)
    keys = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id",
            "artists": "artist_id", "time": "start_time"}
    report = quality.rows_and_keys({name: (t[name], [key]) for name, key in keys.items()})
    quality.enforce(report)
    return t["songplays"].select("songplay_id", *music.FACT_COLUMNS)


# Staged activity log: declared text length 256 for every text column.
STAGED_LOG_TEXT = 256


def staged_log_spec() -> dict:
    text = conform.Field
    n = STAGED_LOG_TEXT
    return {
        "start_time": epoch_ms_to_ts("ts"),
        "user_id": text("userId", "int", n),
        "session_id": text("sessionId", "int"),
        "item_in_session": text("itemInSession", "int"),
        "page": text("page", "string", n),
        "artist": text("artist", "string", n),
        "song": text("song", "string", n),
        "length": text("length", "double"),
        "first_name": text("firstName", "string", n),
        "last_name": text("lastName", "string", n),
        "level": text("level", "string", n),
        "location": text("location", "string", n),
        "user_agent": text("userAgent", "string", n),
    }


def log_stage_conform(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the log typed: blank text to NULL, text cut to 256 characters, rows whose
    user id is not an integer written to a reject output; staging is replaced."""
    out = out or fresh_path(spark, "log_staging")
    staged, _ = conform.conform_to_tables(_log(spark, root), staged_log_spec(), out)
    return staged


def stage_json_log(spark: SparkSession, path: str, out: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Stage JSON-lines files of the activity log, one ``file_name=...`` folder per log file.

    Returns the typed rows with ``ts`` as a timestamp, the broken lines, unchanged and
    with their file name, and the number of those.
    """
    use_utc(spark)
    good, broken = quarantine_corrupt(spark, path, LOG_LINE_SCHEMA, out)
    columns = [epoch_ms_to_ts("ts").alias("ts") if c == "ts" else F.col(c) for c in sorted(
        good.columns, key=lambda c: (c == "file_name", c.lower()))]
    return good.select(*columns), broken, broken.count()


def listener_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Different listeners of every grouping of day, level and gender, from a stored cube.
    The newest day is added to the cube of the days before it."""
    plays = _log(spark, root).where((F.col("page") == music.PLAY_PAGE) & (F.col("userId") != ""))
    plays = plays.withColumn("day", F.to_date(epoch_ms_to_ts("ts")))
    cube = DistinctCube(spark, out or fresh_path(spark, "listener_cube"),
                        {"day": "date", "level": "string", "gender": "string"}, "userId")
    newest = F.lit(plays.agg(F.max("day")).first()[0])
    for days in (F.col("day") < newest, F.col("day") == newest):
        cube.add(plays.where(days))
    return cube.counts("listeners")


def listener_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per user with a count of each kind of action, for predicting cancellations.
    The counts of all pages are stored as a map; the features are columns of it."""
    out = out or fresh_path(spark, "listener_actions")
    load.load_replace(music.page_counts(_log(spark, root)), out)
    return music.listener_features(spark.read.parquet(out))
