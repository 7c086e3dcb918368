"""Reference SQL (DuckDB dialect) for the music questions.

Each constant states in plain SQL what one music query returns, over views
named like the raw tables (``listen_log``, ``song_catalog``).  The tests run
them in DuckDB and compare with the Spark jobs.
"""

_PLAYS = "(SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')"
_KNOWN = "(SELECT * FROM listen_log WHERE userId IS NOT NULL AND userId <> '')"

EVENT_PHASE_SQL = f"""
SELECT userId, sessionId, itemInSession, ts, page,
       CAST(SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM (SELECT DISTINCT * FROM {_KNOWN})
"""

EVENTS_BETWEEN_MARKERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE page IN ('NextSong', 'Home')),
p AS (SELECT userId, page,
             SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
                 PARTITION BY userId ORDER BY ts DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
      FROM r)
SELECT userId, CAST(period AS BIGINT) AS period, CAST(COUNT(*) AS BIGINT) AS plays
FROM p WHERE page = 'NextSong' GROUP BY userId, period
"""

AVG_EVENTS_BETWEEN_MARKERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE page IN ('NextSong', 'Home')),
p AS (SELECT userId, page,
             SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
                 PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
      FROM r),
c AS (SELECT userId, period, COUNT(*) AS plays FROM p WHERE page = 'NextSong'
      GROUP BY userId, period)
SELECT CAST(AVG(plays) AS DOUBLE) AS avg_plays FROM c
"""

DAILY_USAGE_SQL = f"""
WITH ud AS (SELECT userId, CAST(epoch_ms(ts) AS DATE) AS day, COUNT(*) AS plays,
                   COALESCE(SUM(length), 0) AS seconds
            FROM {_PLAYS} WHERE userId IS NOT NULL AND userId <> ''
            GROUP BY userId, day)
SELECT day, CAST(COUNT(*) AS BIGINT) AS users, CAST(AVG(plays) AS DOUBLE) AS avg_plays,
       CAST(AVG(seconds) AS DOUBLE) AS avg_seconds
FROM ud GROUP BY day
"""

ACTIVE_USERS_SQL = f"""
WITH g AS (
  SELECT 'day' AS grain, CAST(epoch_ms(ts) AS DATE) AS period_start, userId, level, ts,
         sessionId, itemInSession FROM {_KNOWN}
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', epoch_ms(ts)) AS DATE), userId, level, ts,
         sessionId, itemInSession FROM {_KNOWN}),
u AS (SELECT grain, period_start, userId,
             FIRST(level ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS level
      FROM g GROUP BY grain, period_start, userId)
SELECT grain, period_start, level, CAST(COUNT(*) AS BIGINT) AS users
FROM u GROUP BY grain, period_start, level
"""

COHORT_CONVERSION_SQL = f"""
WITH u AS (SELECT userId, MIN(ts) AS f,
                  MIN(CASE WHEN page = 'Submit Upgrade' THEN ts END) AS up,
                  MIN(CASE WHEN page = 'Cancellation Confirmation' THEN ts END) AS ca
           FROM {_KNOWN} GROUP BY userId)
SELECT CAST(date_trunc('week', epoch_ms(f)) AS DATE) AS cohort,
       CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE epoch_ms(up) < epoch_ms(f) + INTERVAL 3 MONTH) AS BIGINT)
           AS upgraded_users,
       CAST(COUNT(*) FILTER (WHERE epoch_ms(ca) < epoch_ms(f) + INTERVAL 3 MONTH) AS DOUBLE)
           / COUNT(*) AS cancel_share
FROM u GROUP BY cohort
"""

PAGES_NEVER_VISITED_SQL = """
SELECT page FROM listen_log EXCEPT SELECT page FROM listen_log WHERE userId = ''
"""

DISTINCT_USERS_BY_SEGMENT_SQL = f"""
SELECT gender, level, CAST(COUNT(DISTINCT userId) AS BIGINT) AS users
FROM {_KNOWN} GROUP BY gender, level
"""

PLAY_LENGTH_STATS_SQL = f"""
SELECT CAST(COUNT(length) AS BIGINT) AS n, CAST(AVG(length) AS DOUBLE) AS mean,
       CAST(STDDEV_SAMP(length) AS DOUBLE) AS stddev, MIN(length) AS min, MAX(length) AS max
FROM {_PLAYS}
"""

KNOWN_USER_EVENTS_SQL = """
SELECT ts, userId, sessionId, itemInSession, page, level FROM listen_log
WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''
"""

HEAVY_LISTENERS_SQL = f"""
SELECT userId, CAST(COUNT(*) AS BIGINT) AS plays FROM {_PLAYS}
WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId HAVING COUNT(*) >= 50
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS plays
FROM {_PLAYS} GROUP BY 1 ORDER BY 1
"""

PLAY_TITLE_TERMS_SQL = f"""
WITH t AS (SELECT unnest(regexp_split_to_array(lower(song), '\\s+')) AS term
           FROM {_PLAYS} WHERE song IS NOT NULL)
SELECT term, CAST(COUNT(*) AS BIGINT) AS n FROM t WHERE term <> '' GROUP BY term
"""

DIM_SONGS_SQL = """
SELECT song_id,
       FIRST(title ORDER BY title, artist_id, year, duration) AS title,
       FIRST(artist_id ORDER BY title, artist_id, year, duration) AS artist_id,
       FIRST(year ORDER BY title, artist_id, year, duration) AS year,
       FIRST(duration ORDER BY title, artist_id, year, duration) AS duration
FROM song_catalog GROUP BY song_id
"""

_FIRST_ARTIST = "ORDER BY song_id, artist_name, artist_location, artist_latitude, artist_longitude"
DIM_ARTISTS_SQL = f"""
SELECT artist_id,
       FIRST(artist_name {_FIRST_ARTIST}) AS name,
       FIRST(artist_location {_FIRST_ARTIST}) AS location,
       FIRST(artist_latitude {_FIRST_ARTIST}) AS latitude,
       FIRST(artist_longitude {_FIRST_ARTIST}) AS longitude
FROM song_catalog GROUP BY artist_id
"""

_DIM_USERS = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id,
       FIRST(firstName ORDER BY ts, sessionId, itemInSession) AS first_name,
       FIRST(lastName ORDER BY ts, sessionId, itemInSession) AS last_name,
       FIRST(gender ORDER BY ts, sessionId, itemInSession) AS gender,
       FIRST(level ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS level
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY 1
"""
DIM_USERS_SQL = _DIM_USERS

DIM_TIME_SQL = """
WITH s AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM s
"""

_MATCHED = """
(SELECT DISTINCT epoch_ms(l.ts) AS start_time, TRY_CAST(l.userId AS INTEGER) AS user_id,
        l.level, c.song_id, c.artist_id, l.sessionId AS session_id, l.location,
        l.userAgent AS user_agent
 FROM listen_log l JOIN song_catalog c ON l.song = c.title AND l.artist = c.artist_name
 WHERE l.page = 'NextSong')
"""

MUSIC_STAR_MATCHED_LOAD_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
            level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
            session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT)
           AS songplay_id, *
FROM {_MATCHED}
"""

TOP_ARTISTS_SQL = f"""
WITH a AS ({DIM_ARTISTS_SQL})
SELECT a.name AS artist_name, CAST(COUNT(*) AS BIGINT) AS plays
FROM {_MATCHED} f JOIN a ON f.artist_id = a.artist_id
GROUP BY a.name ORDER BY plays DESC, artist_name ASC NULLS LAST LIMIT 5
"""

TOP_SONGS_FOR_SEGMENT_SQL = f"""
WITH s AS ({DIM_SONGS_SQL}), u AS ({_DIM_USERS})
SELECT s.title AS song, 'F' AS gender, CAST(COUNT(*) AS BIGINT) AS plays
FROM {_MATCHED} f JOIN s ON f.song_id = s.song_id
WHERE f.user_id IN (SELECT user_id FROM u WHERE gender = 'F')
GROUP BY s.title ORDER BY plays DESC, song ASC NULLS LAST LIMIT 1
"""

MUSIC_STAR_LOOKUP_LOAD_SQL = f"""
WITH p AS {_PLAYS},
m AS (SELECT title, artist_name, duration, MIN(song_id) AS song_id,
             arg_min(artist_id, song_id) AS artist_id
      FROM song_catalog GROUP BY title, artist_name, duration)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.ts, TRY_CAST(p.userId AS INTEGER) NULLS FIRST,
            p.sessionId, p.itemInSession, p.userId) AS BIGINT) AS songplay_id,
       epoch_ms(p.ts) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level,
       m.song_id, m.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.length = m.duration
"""

MUSIC_STAR_HASHED_LOAD_SQL = f"""
WITH p AS {_PLAYS}, c AS (SELECT DISTINCT * FROM song_catalog)
SELECT md5(CAST(p.sessionId AS VARCHAR)
           || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

MUSIC_LAKE_ETL_COUNT_SQL = f"""
SELECT COUNT(*) FROM {_PLAYS} p JOIN (SELECT DISTINCT * FROM song_catalog) c ON p.song = c.title
"""

_WITH_ARTIST = "(SELECT * FROM listen_log WHERE artist IS NOT NULL AND artist <> '')"

EVENT_CSV_CONSOLIDATE_SQL = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location,
       sessionId, song, userId FROM {_WITH_ARTIST}
"""

SESSION_ITEM_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       FIRST(artist ORDER BY ts DESC, userId DESC) AS artist,
       FIRST(song ORDER BY ts DESC, userId DESC) AS song_title,
       CAST(FIRST(length ORDER BY ts DESC, userId DESC) AS FLOAT) AS song_length
FROM {_WITH_ARTIST} GROUP BY sessionId, itemInSession
"""

SESSION_PLAYLIST_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session,
       FIRST(artist ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS artist,
       FIRST(song ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS song_title,
       FIRST(firstName || ' ' || lastName ORDER BY ts DESC, sessionId DESC, itemInSession DESC)
           AS "user"
FROM {_WITH_ARTIST} WHERE userId <> '' GROUP BY 1, 2, 3
"""

SONG_LISTENERS_SQL = f"""
SELECT song AS song_title, TRY_CAST(userId AS INTEGER) AS user_id,
       FIRST(firstName || ' ' || lastName ORDER BY ts DESC, sessionId DESC, itemInSession DESC)
           AS "user"
FROM {_WITH_ARTIST} WHERE userId <> '' GROUP BY 1, 2
"""

SESSION_LOOKUP_SQL = f"""
WITH pl AS ({SESSION_PLAYLIST_SQL}),
s AS (SELECT session_id FROM pl WHERE user_id = 7 GROUP BY session_id
      ORDER BY COUNT(*) DESC, session_id ASC LIMIT 1)
SELECT item_in_session, artist, song_title, "user" FROM pl
WHERE user_id = 7 AND session_id = (SELECT session_id FROM s) ORDER BY item_in_session
"""

SESSION_TABLES_LOAD_SQL = f"""
SELECT 'songs_session' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT sessionId, itemInSession FROM {_WITH_ARTIST})
UNION ALL
SELECT 'songs_user', COUNT(*) FROM (SELECT DISTINCT TRY_CAST(userId AS INTEGER), sessionId,
       itemInSession FROM {_WITH_ARTIST} WHERE userId <> '')
UNION ALL
SELECT 'songs_history', COUNT(*) FROM (SELECT DISTINCT song, TRY_CAST(userId AS INTEGER)
       FROM {_WITH_ARTIST} WHERE userId <> '')
"""

_FILE_DAY = "CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE)"

LOG_LOAD_PERIOD_SQL = f"""
SELECT {_FILE_DAY} AS load_day, * EXCLUDE (file_name), file_name FROM listen_log
WHERE {_FILE_DAY} IN (DATE '2021-03-10', DATE '2021-03-11', DATE '2021-03-12')
"""

_USER_ORDER = f"{_FILE_DAY}, ts, sessionId, itemInSession"

USERS_UPSERT_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id,
       FIRST(firstName ORDER BY {_USER_ORDER}) AS first_name,
       FIRST(lastName ORDER BY {_USER_ORDER}) AS last_name,
       FIRST(gender ORDER BY {_USER_ORDER}) AS gender,
       LAST(level ORDER BY {_USER_ORDER}) AS level
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY 1
"""

USERS_INSERT_IGNORE_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id,
       FIRST(firstName ORDER BY {_USER_ORDER}) AS first_name,
       FIRST(lastName ORDER BY {_USER_ORDER}) AS last_name,
       FIRST(gender ORDER BY {_USER_ORDER}) AS gender,
       FIRST(level ORDER BY {_USER_ORDER}) AS level,
       FIRST(location ORDER BY {_USER_ORDER}) AS location
FROM listen_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1
"""


def _conformed(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\s*$') THEN NULL ELSE left({col}, 256) END"


LOG_STAGE_CONFORM_SQL = f"""
SELECT epoch_ms(ts) AS start_time, TRY_CAST({_conformed('userId')} AS INTEGER) AS user_id,
       sessionId AS session_id, itemInSession AS item_in_session, {_conformed('page')} AS page,
       {_conformed('artist')} AS artist, {_conformed('song')} AS song, length,
       {_conformed('firstName')} AS first_name, {_conformed('lastName')} AS last_name,
       {_conformed('level')} AS level, {_conformed('location')} AS location,
       {_conformed('userAgent')} AS user_agent
FROM listen_log
WHERE {_conformed('userId')} IS NULL OR TRY_CAST({_conformed('userId')} AS INTEGER) IS NOT NULL
"""

USER_LEVEL_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_log WHERE userId <> ''),
runs AS (SELECT * FROM e QUALIFY lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)
         IS DISTINCT FROM level)
SELECT userId AS user_id, CAST(row_number() OVER w AS INTEGER) AS version, level,
       make_timestamp(ts * 1000) AS start_time, make_timestamp(lead(ts) OVER w * 1000) AS end_time
FROM runs WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)
"""

WEEKLY_SONG_CHART_SQL = """
WITH p AS (SELECT DISTINCT userId, sessionId, itemInSession, ts, artist, song FROM listen_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
c AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week, artist, song,
             COUNT(*) AS plays FROM p GROUP BY ALL),
chart AS (SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song, artist) AS INTEGER)
                 AS place, artist, song, plays FROM c QUALIFY place <= 10)
SELECT a.*, b.place AS previous_place
FROM chart a LEFT JOIN chart b ON a.artist = b.artist AND a.song = b.song AND b.week = a.week - 7
"""

LISTENER_CUBE_SQL = """
SELECT CASE GROUPING(day, level, gender) WHEN 7 THEN 'total' WHEN 3 THEN 'day' WHEN 5 THEN 'level' WHEN 6 THEN 'gender'
            WHEN 1 THEN 'day_level' WHEN 2 THEN 'day_gender' WHEN 4 THEN 'level_gender' ELSE 'day_level_gender' END AS grouping,
       day, level, gender, COUNT(DISTINCT userId) AS listeners
FROM (SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, gender, userId FROM listen_log
      WHERE page = 'NextSong' AND userId <> '')
GROUP BY CUBE (day, level, gender)
"""

LISTENER_FEATURES_SQL = """
SELECT userId AS user_id, COUNT(*) FILTER (page = 'NextSong') AS plays, COUNT(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       COUNT(*) FILTER (page = 'Thumbs Down') AS thumbs_down, COUNT(*) FILTER (page = 'Add to Playlist') AS playlist_adds,
       COUNT(*) FILTER (page = 'Add Friend') AS friend_adds, COUNT(*) FILTER (page = 'Roll Advert') AS adverts,
       COUNT(*) FILTER (page = 'Help') AS help_visits, COUNT(*) FILTER (page = 'Error') AS errors,
       COUNT(*) FILTER (page = 'Submit Upgrade') AS upgrades, COUNT(*) FILTER (page = 'Submit Downgrade') AS downgrades,
       COUNT(DISTINCT sessionId) AS sessions, bool_or(page = 'Cancellation Confirmation') AS cancelled
FROM (SELECT DISTINCT * FROM listen_log WHERE userId <> '') GROUP BY userId
"""
