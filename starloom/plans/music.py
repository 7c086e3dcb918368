"""Music service: clickstream questions and the song-play star schema.

Inputs are the activity log (one row per user action, ``ts`` in epoch
milliseconds) and the song catalog (one row per song file).  A play is a log
row with ``page = 'NextSong'``.  All calendar parts are UTC.

The star has a play fact and four dimensions (songs, artists, users, time).
Four ways of attaching catalog ids to plays are kept, because the loads that
use them answer different questions:

* ``plays_lookup``  - one fact per play, ids from the first exact match or NULL;
* ``plays_matched`` - plays matching on (title, artist), distinct, numbered;
* ``plays_by_title`` - every (play, catalog row) pair with an equal title;
* ``plays_hashed``  - left join on (title, artist, duration), MD5 ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import epoch_ms_to_ts, epoch_ms_to_whole_second, weekday
from starloom.functions.text import as_int, full_name, tokens
from starloom.operators.ids import surrogate_key, unique_id
from starloom.operators.joins import lookup_first
from starloom.operators.keyed import keyed_lookup
from starloom.operators.reshape import drop_missing_keys, map_to_columns
from starloom.operators.windows import markers_at_or_after

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"
UPGRADE_PAGE = "Submit Upgrade"
CANCEL_PAGE = "Cancellation Confirmation"

# Order in which log rows of one user are applied.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]

# Log rows equal in these columns are whole-row copies (a delivered file read
# twice), so de-duplicating on them equals whole-row DISTINCT while shuffling
# only the columns a question reads.
LOG_KEY = ["userId", "sessionId", "itemInSession"]
SPREAD = 8


# ---------------------------------------------------------------- row sets

def plays(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Play rows; whole-row repeats collapse unless ``distinct`` is False."""
    p = log.where(F.col("page") == PLAY_PAGE)
    return single(p) if distinct else p


def single(rows: DataFrame, near: list[str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """One of the copies of each log row (and value of ``also``), found after a shuffle by ``near``: columns in which
    copies agree and by which a join or a write wants the rows anyway.  Looking for copies
    before the shuffle would sort whole input splits and drop next to nothing."""
    near = near or LOG_KEY
    return rows.repartition(*near).dropDuplicates(list(dict.fromkeys([*near, *LOG_KEY, *also])))


def known(log: DataFrame) -> DataFrame:
    """Rows of identified users (userId neither NULL nor empty)."""
    return drop_missing_keys(log, ["userId"])


def known_user_events(log: DataFrame) -> DataFrame:
    """Drop anonymous events: missing or empty user id, or missing session."""
    return (known(log).where(F.col("sessionId").isNotNull())
            .select("ts", "userId", "sessionId", "itemInSession", "page", "level"))


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


# ------------------------------------------------------------- clickstream

def event_phase(log: DataFrame) -> DataFrame:
    """Per known-user event, the number of downgrades at or after it."""
    rows = known(log).select("userId", "sessionId", "itemInSession", "ts", "page")
    return markers_at_or_after(rows, "userId", "ts", F.col("page") == DOWNGRADE_PAGE, "phase",
                               dedupe_on=["sessionId", "itemInSession"]) \
        .select("userId", "sessionId", "itemInSession", "ts", "page", "phase")


def events_between_markers(log: DataFrame) -> DataFrame:
    """Plays per (user, period); periods are cut by home page visits (RANGE frame)."""
    rows = (log.where(F.col("page").isin(PLAY_PAGE, HOME_PAGE))
            .select("userId", "ts", "sessionId", "itemInSession", "page"))
    phased = markers_at_or_after(rows, "userId", "ts", F.col("page") == HOME_PAGE, "period",
                                 dedupe_on=["sessionId", "itemInSession"])
    return (phased.where(F.col("page") == PLAY_PAGE)
            .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("plays")))


def avg_events_between_markers(log: DataFrame) -> DataFrame:
    """Mean plays per (user, period) with a ROWS frame and a total row order."""
    rows = (log.where(F.col("page").isin(PLAY_PAGE, HOME_PAGE))
            .select("userId", "ts", "sessionId", "itemInSession", "page"))
    phased = markers_at_or_after(rows, "userId", "ts", F.col("page") == HOME_PAGE, "period",
                                 tie_order=["sessionId", "itemInSession"],
                                 dedupe_on=["sessionId", "itemInSession"])
    counts = (phased.where(F.col("page") == PLAY_PAGE)
              .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("plays")))
    return counts.agg(F.avg("plays").cast("double").alias("avg_plays"))


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day, in hour order."""
    return (plays(log).groupBy(F.hour(epoch_ms_to_ts("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("hour"))


def daily_usage(log: DataFrame) -> DataFrame:
    """Per day: active listeners, mean plays and mean listening seconds per user-day."""
    user_days = (known(plays(log))
                 .groupBy("userId", F.to_date(epoch_ms_to_ts("ts")).alias("day"))
                 .agg(F.count(F.lit(1)).alias("plays"),
                      F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds")))
    return (user_days.groupBy("day")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("plays").cast("double").alias("avg_plays"),
                 F.avg("seconds").cast("double").alias("avg_seconds")))


def active_users(log: DataFrame, grains: tuple[str, ...] = ("day", "month")) -> DataFrame:
    """Active users per day and month, split by each user's last level in the period."""
    start = {"day": F.to_date(epoch_ms_to_ts("ts")),
             "month": F.trunc(F.to_date(epoch_ms_to_ts("ts")), "month")}
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), start[g].alias("period_start"))
                                  for g in grains]))
    rows = known(log).select("userId", "level", *EVENT_ORDER, periods.alias("p"))
    per_user = (rows.groupBy(F.col("p.grain").alias("grain"),
                             F.col("p.period_start").alias("period_start"), "userId")
                .agg(F.max_by("level", _order_struct()).alias("level")))
    return (per_user.groupBy("grain", "period_start", "level")
            .agg(F.count(F.lit(1)).alias("users")))


def cohort_conversion(log: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Per weekly first-seen cohort: upgrades and cancel share within the horizon."""
    per_user = (known(log).groupBy("userId")
                .agg(F.min("ts").alias("first_ms"),
                     F.min(F.when(F.col("page") == UPGRADE_PAGE, F.col("ts"))).alias("upgrade_ms"),
                     F.min(F.when(F.col("page") == CANCEL_PAGE, F.col("ts"))).alias("cancel_ms")))
    first = epoch_ms_to_ts("first_ms")
    horizon_end = first + F.make_interval(F.lit(0), F.lit(horizon_months))

    def within(c: str) -> Column:
        return F.coalesce(epoch_ms_to_ts(c) < horizon_end, F.lit(False))

    flagged = per_user.select(
        F.to_date(F.date_trunc("week", first)).alias("cohort"),
        within("upgrade_ms").alias("upgraded"),
        within("cancel_ms").alias("cancelled"))
    return (flagged.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if("upgraded").alias("upgraded_users"),
                 (F.count_if("cancelled") / F.count(F.lit(1))).cast("double").alias("cancel_share")))


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per user and unbroken run of events at one level, numbered from the
    oldest; a run ends where the next starts.

    A first window looks at one user's day and keeps the day's first event and the
    changes in it, so the window over a whole user holds few rows.
    """
    events = known(log).select("userId", *EVENT_ORDER, "level")
    day = Window.partitionBy("userId", F.floor(F.col("ts") / 86_400_000)).orderBy(*EVENT_ORDER)
    user = Window.partitionBy("userId").orderBy(*EVENT_ORDER)

    def changes(rows: DataFrame, window: Window) -> DataFrame:
        before = F.lag(F.struct("level")).over(window)
        return (rows.withColumn("before", before)
                .where(F.col("before").isNull() | ~F.col("before.level").eqNullSafe(F.col("level"))).drop("before"))

    start = epoch_ms_to_ts("ts")
    return changes(changes(events, day), user).select(
        F.col("userId").alias("user_id"), F.row_number().over(user).alias("version"), "level",
        start.alias("start_time"), F.lead(start).over(user).alias("end_time"))


def weekly_song_chart(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played songs of each week (from Monday) and their places the week before."""
    week = F.to_date(F.date_trunc("week", epoch_ms_to_ts("ts"))).alias("week")
    counted = (plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
               .groupBy(week, "artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    order = Window.partitionBy("week").orderBy(F.desc("plays"), "song", "artist")
    chart = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    earlier = Window.partitionBy("artist", "song").orderBy("week")
    last = F.lag(F.struct("week", "place")).over(earlier)
    return chart.withColumn("last", last).select(
        "week", "place", "artist", "song", "plays",
        F.when(F.col("last.week") == F.date_sub("week", 7), F.col("last.place")).alias("previous_place"))


def pages_never_visited(log: DataFrame) -> DataFrame:
    """Pages no anonymous visitor opened (set difference, NULL equal to NULL)."""
    every = log.select("page").distinct()
    anonymous = log.where(F.col("userId") == "").select("page").distinct()
    return every.subtract(anonymous)


def distinct_users_by_segment(log: DataFrame) -> DataFrame:
    """Distinct known users per (gender, level)."""
    return (known(log).groupBy("gender", "level")
            .agg(F.count_distinct("userId").alias("users")))


def play_length_stats(log: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, max of play length (typed, one pass)."""
    return plays(log).agg(
        F.count("length").alias("n"),
        F.avg("length").cast("double").alias("mean"),
        F.stddev_samp("length").cast("double").alias("stddev"),
        F.min("length").alias("min"),
        F.max("length").alias("max"))


def heavy_listeners(log: DataFrame, min_plays: int = 50) -> DataFrame:
    """Users with at least ``min_plays`` plays (a filter after aggregation)."""
    return (known(plays(log)).groupBy("userId").agg(F.count(F.lit(1)).alias("plays"))
            .where(F.col("plays") >= min_plays))


def play_title_terms(log: DataFrame) -> DataFrame:
    """Lower-cased word count over the titles of distinct plays."""
    return (plays(log).where(F.col("song").isNotNull())
            .select(F.explode(tokens("song", lowercase=True)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


# --------------------------------------------------------------- dimensions

def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song id (catalog copies are equal; the smallest row is kept)."""
    best = F.min(F.struct("title", "artist_id", "year", "duration")).alias("s")
    return (catalog.groupBy("song_id").agg(best)
            .select("song_id", "s.title", "s.artist_id", "s.year", "s.duration"))


def dim_artists(catalog: DataFrame, mode: str = "first") -> DataFrame:
    """One row per artist id from the artist's row with the smallest song id.

    ``mode='distinct'`` keeps every distinct attribute combination instead.
    """
    attrs = [F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
             F.col("artist_latitude").alias("latitude"),
             F.col("artist_longitude").alias("longitude")]
    if mode == "distinct":
        return catalog.select("artist_id", *attrs).distinct()
    first = F.min_by(F.struct(*attrs), F.struct("song_id", *attrs)).alias("a")
    return (catalog.groupBy("artist_id").agg(first)
            .select("artist_id", "a.name", "a.location", "a.latitude", "a.longitude"))


def dim_users(log: DataFrame, mode: str = "latest") -> DataFrame:
    """Users with a play: names from the first play, level from the last.

    ``mode='distinct'`` keeps a row per distinct (user, names, level) instead.
    """
    p = known(plays(log, distinct=False)).withColumn("user_id", as_int("userId"))
    if mode == "distinct":
        return p.select("user_id", F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level").distinct()
    order = _order_struct()
    return (p.groupBy("user_id")
            .agg(F.min_by(F.struct(F.col("firstName").alias("first_name"),
                                   F.col("lastName").alias("last_name"),
                                   F.col("gender")), order).alias("f"),
                 F.max_by("level", order).alias("level"))
            .select("user_id", "f.first_name", "f.last_name", "f.gender", "level"))


def time_parts(start_time: str = "start_time", weekday_style: str = "sunday0") -> list[Column]:
    t = F.col(start_time)
    return [t, F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"),
            F.weekofyear(t).alias("week"), F.month(t).alias("month"), F.year(t).alias("year"),
            weekday(t, weekday_style).alias("weekday")]


def dim_time(log: DataFrame, weekday_style: str = "sunday0") -> DataFrame:
    """One row per distinct play start time with its UTC calendar parts."""
    starts = plays(log, distinct=False).select(epoch_ms_to_ts("ts").alias("start_time")).distinct()
    return starts.select(*time_parts("start_time", weekday_style))


def dim_time_from_fact(fact: DataFrame, weekday_style: str = "sunday0") -> DataFrame:
    return fact.select("start_time").distinct().select(*time_parts("start_time", weekday_style))


# ------------------------------------------------------------ play facts

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def _play_columns(start: Column) -> list[Column]:
    return [start.alias("start_time"), as_int("userId").alias("user_id"), F.col("level"),
            F.col("sessionId").alias("session_id"), F.col("location"),
            F.col("userAgent").alias("user_agent")]


SONG_KEY = ["song_key", "song_check"]


def _with_song_key(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with 128 bits of hashes that stand for title, artist and length in a join, so
    that the texts stay behind; NULL, which matches nothing, if one of them is missing."""
    filled = F.lit(True)
    for c in columns:
        filled = filled & F.col(c).isNotNull()
    return rows.withColumns({name: F.when(filled, F.xxhash64(*order))
                             for name, order in zip(SONG_KEY, (columns, (F.lit(1), *columns[::-1])))})


def plays_lookup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact per distinct play; ids from the exact (title, artist, duration) match
    with the smallest song id, else NULL; numbered 1, 2, ... in play order."""
    rows = _with_song_key(plays(log, distinct=False), "song", "artist", "length").select(
        "ts", as_int("userId").alias("user_id"), *LOG_KEY, "level", "location", "userAgent", *SONG_KEY)
    numbered = surrogate_key(
        rows, "songplay_id",
        order=[F.col("ts"), F.col("user_id").asc_nulls_first(), F.col("sessionId"),
               F.col("itemInSession"), F.col("userId")],
        start=1, distinct_on=["ts", "user_id", *LOG_KEY])
    # hashes are shorter than ids, so songs are looked up after the plays are in order
    found = lookup_first(numbered.select("songplay_id", "ts", "userId", "sessionId", "level", "location", "userAgent", *SONG_KEY),
                         _with_song_key(catalog, "title", "artist_name", "duration"),
                         SONG_KEY, SONG_KEY, ["song_id"], ["song_id", "artist_id"])
    return (found.select("songplay_id", *_play_columns(epoch_ms_to_ts("ts")), "song_id", "artist_id")
            .select("songplay_id", *FACT_COLUMNS))


def matched_fact_rows(log: DataFrame, catalog: DataFrame, distinct: bool = True) -> DataFrame:
    """Fact rows of plays joined to every catalog row with equal (title, artist); repeats
    collapse unless ``distinct`` is False."""
    p = plays(log, distinct=False)
    c = catalog.select(F.col("title").alias("c_title"), F.col("artist_name").alias("c_artist"),
                       "song_id", "artist_id")
    joined = p.join(c, (p["song"] == c["c_title"]) & (p["artist"] == c["c_artist"]))
    rows = joined.select(*_play_columns(epoch_ms_to_ts("ts")), "song_id", "artist_id").select(*FACT_COLUMNS)
    return rows.distinct() if distinct else rows


def plays_matched(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The matched fact numbered 0, 1, ... in the order of all eight columns, NULLs first."""
    return surrogate_key(matched_fact_rows(log, catalog, distinct=False), "songplay_id",
                         order=[F.col(c).asc_nulls_first() for c in FACT_COLUMNS], start=0,
                         distinct_on=FACT_COLUMNS)


def plays_by_title(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (distinct play, distinct catalog row) pair with an equal title, with the
    UTC year and month of the play; ids are assigned after the join.

    Many songs can share a title, so the plays of a title are spread over ``SPREAD``
    tasks, and pairs are never shuffled."""
    p = plays(log, distinct=False).withColumn("part", F.pmod(F.hash(*LOG_KEY), F.lit(SPREAD)))
    p = single(p, ["song", "part"])
    c = (catalog.dropDuplicates(["song_id"])
         .select(F.col("title").alias("c_title"), "song_id", "artist_id",
                 F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("c_part")))
    joined = p.join(c, (p["song"] == c["c_title"]) & (p["part"] == c["c_part"]))
    start = epoch_ms_to_ts("ts")
    fact = joined.select(*_play_columns(start), "song_id", "artist_id") \
                 .select(*FACT_COLUMNS, F.year("start_time").alias("year"),
                         F.month("start_time").alias("month"))
    return unique_id(fact, "songplay_id")


def plays_hashed(log: DataFrame, catalog: DataFrame, *more: Column) -> DataFrame:
    """Distinct plays left-joined to distinct catalog rows on (title, artist, duration);
    time cut to whole seconds; id = MD5(session id text + 'yyyy-MM-dd HH:mm:ss').
    Rows come together by the columns ``more``, if any, ready to be stored by them."""
    p = _with_song_key(plays(log, distinct=False), "song", "artist", "length")
    c = (_with_song_key(catalog.dropDuplicates(["song_id"]), "title", "artist_name", "duration")
         .select(*SONG_KEY, "song_id", "artist_id"))
    joined = p.join(c, SONG_KEY, "left")
    near = joined.select(*more).columns
    rows = joined.drop(*near).select("*", *more)
    rows = rows.withColumn("part", F.pmod(F.hash(*LOG_KEY), F.lit(SPREAD)))
    rows = single(rows, [*near, "part"] if near else None, also=("song_id",))
    fact = rows.select(*_play_columns(epoch_ms_to_whole_second("ts")), "song_id", "artist_id", *near)
    songplay_id = F.md5(F.concat(F.col("session_id").cast("string"),
                                 F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")))
    return fact.select(songplay_id.alias("songplay_id"), *FACT_COLUMNS, *fact.columns[len(FACT_COLUMNS):])


# ---------------------------------------------------------------- reports

def top_artists(fact: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """Most-played artist names (ties by name)."""
    named = fact.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    return (named.groupBy("artist_name").agg(F.count(F.lit(1)).alias("plays"))
            .orderBy(F.col("plays").desc(), F.col("artist_name").asc_nulls_last()).limit(k))


def top_songs_for_segment(fact: DataFrame, songs: DataFrame, users: DataFrame,
                          gender: str = "F", k: int = 1) -> DataFrame:
    """Most-played titles among users of one gender (ties by title)."""
    seg = users.where(F.col("gender") == gender).select("user_id")
    rows = (fact.join(seg, "user_id", "left_semi")
            .join(songs.select("song_id", F.col("title").alias("song")), "song_id"))
    return (rows.groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
            .orderBy(F.col("plays").desc(), F.col("song").asc_nulls_last()).limit(k)
            .select("song", F.lit(gender).alias("gender"), "plays"))


# ------------------------------------------------------- query-first tables

def with_artist(log: DataFrame) -> DataFrame:
    """Log rows that name an artist (not NULL, not empty)."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def consolidated_events(log: DataFrame) -> DataFrame:
    """The eleven log fields the keyed tables need, for rows that name an artist."""
    return (with_artist(log)
            .select("artist", "firstName", "gender", "itemInSession", "lastName", "length",
                    "level", "location", "sessionId", "song", "userId"))


CONSOLIDATED_SCHEMA = ("artist string, firstName string, gender string, itemInSession int, "
                       "lastName string, length double, level string, location string, "
                       "sessionId int, song string, userId string")


def session_item(events: DataFrame, last_write: Column | None = None) -> DataFrame:
    """Keyed by (session, item): artist, title, length; the last write wins.

    ``last_write`` orders competing rows (default: greatest userId).
    """
    order = last_write if last_write is not None else F.col("userId")
    return (events.groupBy(F.col("sessionId").alias("session_id"),
                           F.col("itemInSession").alias("item_in_session"))
            .agg(F.max_by(F.struct(F.col("artist"), F.col("song").alias("song_title"),
                                   F.col("length").cast("float").alias("song_length")),
                          order).alias("v"))
            .select("session_id", "item_in_session", "v.artist", "v.song_title", "v.song_length"))


def session_playlist(events: DataFrame, last_write: Column | None = None) -> DataFrame:
    """Keyed by ((user, session), item): artist, title and the user's full name."""
    order = last_write if last_write is not None else F.struct("artist", "song", "firstName", "lastName")
    rows = known(events)
    return (rows.groupBy(as_int("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"))
            .agg(F.max_by(F.struct(F.col("artist"), F.col("song").alias("song_title"),
                                   full_name("firstName", "lastName").alias("user")),
                          order).alias("v"))
            .select("user_id", "session_id", "item_in_session", "v.artist", "v.song_title", "v.user"))


def song_listeners(events: DataFrame, last_write: Column | None = None) -> DataFrame:
    """Keyed by (title, user): each listener of a title once, with the latest name."""
    order = last_write if last_write is not None else F.struct("firstName", "lastName")
    rows = known(events)
    return (rows.groupBy(F.col("song").alias("song_title"), as_int("userId").alias("user_id"))
            .agg(F.max_by(full_name("firstName", "lastName"), order).alias("user")))


def session_lookup(playlist: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One (user, session) partition of the playlist table in clustering order;
    on the stored keyed table the equality on both key columns reads one bucket."""
    return (keyed_lookup(playlist, {"user_id": user_id, "session_id": session_id},
                         ["item_in_session"])
            .select("item_in_session", "artist", "song_title", "user"))


def busiest_session(playlist: DataFrame, user_id: int) -> DataFrame:
    """The session of a user with the most playlist rows (ties: smallest id)."""
    return (playlist.where(F.col("user_id") == user_id).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("session_id").asc()).limit(1))


# ------------------------------------------------------------- features

FEATURE_PAGES = {
    "plays": "NextSong", "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist",
    "friend_adds": "Add Friend", "adverts": "Roll Advert", "help_visits": "Help", "errors": "Error",
    "upgrades": "Submit Upgrade", "downgrades": "Submit Downgrade"}
CANCELLED_PAGE = "Cancellation Confirmation"


def page_counts(log: DataFrame) -> DataFrame:
    """``(user_id, pages, sessions)``: per identified user a map from page to row count."""
    rows = known(log).dropDuplicates(LOG_KEY).groupBy("userId", "sessionId", "page").agg(F.count(F.lit(1)).alias("n"))
    sessions = rows.groupBy("userId").agg(F.count_distinct("sessionId").alias("sessions"))
    pages = (rows.groupBy("userId", "page").agg(F.sum("n").alias("n"))
             .groupBy("userId").agg(F.map_from_entries(F.collect_list(F.struct("page", "n"))).alias("pages")))
    return pages.join(sessions, "userId").select(F.col("userId").alias("user_id"), "pages", "sessions")


def listener_features(counts: DataFrame) -> DataFrame:
    """A column per kind of action, 0 where the user has none, and whether the user cancelled."""
    wide = map_to_columns(counts, "pages", [*FEATURE_PAGES.values(), CANCELLED_PAGE], keep=["user_id", "sessions"])
    return wide.select("user_id", *[F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(c) for c, p in FEATURE_PAGES.items()],
                       "sessions", F.col(CANCELLED_PAGE).isNotNull().alias("cancelled"))
