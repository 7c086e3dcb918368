"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from starloom.plans import incident_sql, music_sql

_HASHED = f"({music_sql.MUSIC_STAR_HASHED_LOAD_SQL})"

STAR_HAS_ROWS_SQL = f"""
WITH c AS (
  SELECT 'songplays' AS table_name, COUNT(*) AS observed FROM {_HASHED}
  UNION ALL SELECT 'users', COUNT(*) FROM ({music_sql.DIM_USERS_SQL})
  UNION ALL SELECT 'songs', COUNT(DISTINCT song_id) FROM song_catalog
  UNION ALL SELECT 'artists', COUNT(DISTINCT artist_id) FROM song_catalog
  UNION ALL SELECT 'time', COUNT(*) FROM ({music_sql.DIM_TIME_SQL}))
SELECT table_name, CAST(observed AS BIGINT) AS observed, observed >= 1 AS passed FROM c
"""

CHECK_EXPECTED_SQL = f"""
SELECT 'users_without_id' AS "check", CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT)
           AS observed, CAST(0 AS BIGINT) AS expected,
       COUNT(*) FILTER (WHERE user_id IS NULL) = 0 AS passed
FROM ({music_sql.DIM_USERS_SQL})
"""

CHECK_NOT_NULL_SQL = f"""
WITH f AS {_HASHED}
SELECT * FROM (
  SELECT 'songplay_id' AS column_name, COUNT(*) FILTER (WHERE songplay_id IS NULL) AS nulls FROM f
  UNION ALL SELECT 'start_time', COUNT(*) FILTER (WHERE start_time IS NULL) FROM f
  UNION ALL SELECT 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM f
  UNION ALL SELECT 'session_id', COUNT(*) FILTER (WHERE session_id IS NULL) FROM f
  UNION ALL SELECT 'song_id', COUNT(*) FILTER (WHERE song_id IS NULL) FROM f
  UNION ALL SELECT 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM f)
"""

CHECK_NOT_NULL_REPORT_SQL = f"""
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, nulls = 0 AS passed FROM ({CHECK_NOT_NULL_SQL})
"""

CHECK_UNIQUE_SQL = f"""
WITH d AS (
  SELECT 'songplays' AS table_name, 'songplay_id' AS key_columns,
         (SELECT COUNT(*) FROM (SELECT songplay_id FROM {_HASHED} WHERE songplay_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1)) AS duplicate_keys
  UNION ALL SELECT 'neighborhoods', 'id',
         (SELECT COUNT(*) FROM (SELECT id FROM neighborhoods WHERE id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'neighborhoods', 'force_id,id',
         (SELECT COUNT(*) FROM (SELECT force_id, id FROM neighborhoods
                                WHERE force_id IS NOT NULL AND id IS NOT NULL
                                GROUP BY 1, 2 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'bike_stations', 'id',
         (SELECT COUNT(*) FROM (SELECT id FROM bike_stations WHERE id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1)))
SELECT table_name, key_columns, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       duplicate_keys = 0 AS passed FROM d
"""

CHECK_FOREIGN_KEY_SQL = """
WITH o AS (
  SELECT 'bike_trips.from_station_id' AS child, 'bike_stations.id' AS parent,
         (SELECT COUNT(*) FROM bike_trips WHERE from_station_id IS NOT NULL
            AND from_station_id NOT IN (SELECT id FROM bike_stations WHERE id IS NOT NULL))
         AS orphans
  UNION ALL SELECT 'bike_trips.to_station_id', 'bike_stations.id',
         (SELECT COUNT(*) FROM bike_trips WHERE to_station_id IS NOT NULL
            AND to_station_id NOT IN (SELECT id FROM bike_stations WHERE id IS NOT NULL))
  UNION ALL SELECT 'force_officers.force_id', 'police_forces.id',
         (SELECT COUNT(*) FROM force_officers WHERE force_id IS NOT NULL
            AND force_id NOT IN (SELECT id FROM police_forces WHERE id IS NOT NULL))
  UNION ALL SELECT 'neighborhoods.force_id', 'police_forces.id',
         (SELECT COUNT(*) FROM neighborhoods WHERE force_id IS NOT NULL
            AND force_id NOT IN (SELECT id FROM police_forces WHERE id IS NOT NULL)))
SELECT child, parent, CAST(orphans AS BIGINT) AS orphans, orphans = 0 AS passed FROM o
"""

CHECK_DOMAIN_SQL = """
WITH v AS (
  SELECT 'song_year' AS rule, (SELECT COUNT(*) FROM song_catalog
      WHERE NOT COALESCE(year = 0 OR year BETWEEN 1900 AND 2030, FALSE)) AS violations
  UNION ALL SELECT 'log_level', (SELECT COUNT(*) FROM listen_log
      WHERE NOT COALESCE(level IN ('free', 'paid'), FALSE))
  UNION ALL SELECT 'log_status', (SELECT COUNT(*) FROM listen_log
      WHERE NOT COALESCE(status IN (200, 307, 404), FALSE))
  UNION ALL SELECT 'trip_duration', (SELECT COUNT(*) FROM bike_trips
      WHERE NOT COALESCE(tripduration >= 0, FALSE))
  UNION ALL SELECT 'trip_birthyear', (SELECT COUNT(*) FROM bike_trips
      WHERE NOT (birthyear IS NULL OR birthyear BETWEEN 1900 AND 2010)))
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""

CHECK_RECONCILE_SQL = f"""
WITH s AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') GROUP BY 1),
t AS (SELECT CAST(start_time AS DATE) AS day, COUNT(*) AS n
      FROM ({music_sql.MUSIC_STAR_LOOKUP_LOAD_SQL}) GROUP BY 1)
SELECT COALESCE(s.day, t.day) AS day, CAST(COALESCE(s.n, 0) AS BIGINT) AS source_rows,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS target_rows, COALESCE(s.n, 0) = COALESCE(t.n, 0) AS passed
FROM s FULL JOIN t ON s.day = t.day
"""

CHECK_FRESHNESS_SQL = """
WITH l AS (
  SELECT 'listen_log' AS table_name, MAX(epoch_ms(ts)) AS latest,
         TIMESTAMP '2021-05-01 00:00:00' AS as_of FROM listen_log
  UNION ALL SELECT 'crime_feed', timezone('UTC', MAX(arrival_time)),
         TIMESTAMP '2022-03-15 00:00:00' FROM crime_feed
  UNION ALL SELECT 'bike_trips', MAX(start_time), TIMESTAMP '2019-07-01 00:00:00' FROM bike_trips)
SELECT table_name, latest,
       CAST(floor(epoch_us(as_of - latest) / 1000000) AS BIGINT) AS lag_seconds,
       floor(epoch_us(as_of - latest) / 1000000) <= 86400 AS passed
FROM l
"""

CHECK_NO_SENSITIVE_SQL = f"""
WITH c AS {incident_sql.CRIME_ROWS}
SELECT * FROM (
  SELECT 'force_officers.bio' AS column_name, 'email' AS pattern,
         CAST(COUNT(*) FILTER (WHERE regexp_matches(bio,
             '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')) AS BIGINT) AS matches
  FROM force_officers
  UNION ALL SELECT 'force_officers.bio', 'phone',
         COUNT(*) FILTER (WHERE regexp_matches(bio, '0[0-9]{{4}} [0-9]{{6}}')) FROM force_officers
  UNION ALL SELECT 'stream_crimes.context', 'email',
         COUNT(*) FILTER (WHERE regexp_matches(context,
             '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')) FROM c
  UNION ALL SELECT 'stream_crimes.context', 'phone',
         COUNT(*) FILTER (WHERE regexp_matches(context, '0[0-9]{{4}} [0-9]{{6}}')) FROM c)
"""

CHECK_NO_SENSITIVE_REPORT_SQL = f"""
SELECT column_name, pattern, matches, matches = 0 AS passed FROM ({CHECK_NO_SENSITIVE_SQL})
"""
