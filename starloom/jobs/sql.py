"""Runnable SQL jobs: parameterized SQL over views, and SQL user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.listening import ListeningRuns
from starloom.operators import sql
from starloom.session import use_utc
from starloom.sources.tables import Lake

# Views over the activity log, each built on the one before.
LISTENING_VIEWS = {
    "plays": ("SELECT DISTINCT userId, sessionId, itemInSession, ts, level, length FROM "
              "(SELECT /*+ REPARTITION(userId, sessionId, itemInSession) */ * FROM listen_log WHERE page = 'NextSong')"),
    "known_plays": "SELECT * FROM plays WHERE userId IS NOT NULL AND userId <> ''",
    "plays_per_user_level": ("SELECT userId, level, COUNT(*) AS plays, SUM(length) AS seconds "
                             "FROM known_plays GROUP BY userId, level"),
}

LISTENING_QUERY = """
SELECT level, COUNT(*) AS users, SUM(plays) AS plays, AVG(seconds) AS avg_seconds
FROM plays_per_user_level WHERE plays >= :min_plays GROUP BY level
"""


def sql_over_views(spark: SparkSession, root: str, min_plays: int = 1) -> DataFrame:
    """Listening per level among users with at least ``min_plays`` plays, from SQL
    views stacked over the log and a bound parameter."""
    use_utc(spark)
    lake = Lake(spark, root)
    return sql.sql_over_views(spark, {"listen_log": lake.listen_log}, LISTENING_QUERY,
                              {"min_plays": min_plays}, LISTENING_VIEWS)


# A scalar and a table-valued SQL function over the activity log.
LISTENING_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION play_hour(ts BIGINT) RETURNS INT "
    "RETURN hour(timestamp_millis(ts))",
    "CREATE OR REPLACE TEMPORARY FUNCTION plays_between(lo BIGINT, hi BIGINT) "
    "RETURNS TABLE (userId STRING, song STRING, ts BIGINT) "
    "RETURN SELECT userId, song, ts FROM listen_log "
    "WHERE page = 'NextSong' AND ts >= lo AND ts < hi",
]

FUNCTION_QUERY = """
SELECT play_hour(ts) AS hour, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM plays_between((SELECT MIN(ts) FROM listen_log), (SELECT MAX(ts) + 1 FROM listen_log))
GROUP BY play_hour(ts)
"""


def sql_with_functions(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per UTC hour through a scalar and a table SQL function,
    over the whole log."""
    use_utc(spark)
    lake = Lake(spark, root)
    return sql.sql_with_functions(spark, {"listen_log": lake.listen_log}, LISTENING_FUNCTIONS,
                                  FUNCTION_QUERY)


RUNS_QUERY = """
WITH plays AS (
  SELECT DISTINCT userId, sessionId, itemInSession, ts FROM listen_log WHERE page = 'NextSong' AND userId <> ''
), timed AS (SELECT userId, CAST(timestamp_millis(ts) AS DATE) AS day, ts FROM plays)
SELECT * FROM listening_runs(TABLE(timed) PARTITION BY (userId, day) ORDER BY ts)
"""


def listening_runs(spark: SparkSession, root: str) -> DataFrame:
    """How long known users listen in one go: per user and UTC day, each run of plays
    whose starts lie at most 30 minutes apart, from a table function called in SQL."""
    use_utc(spark)
    return sql.sql_with_table_functions(spark, {"listen_log": Lake(spark, root).listen_log},
                                        {"listening_runs": ListeningRuns}, RUNS_QUERY)


LISTENING_RUNS_SQL = """
WITH plays AS (SELECT DISTINCT userId, sessionId, itemInSession, ts FROM listen_log
               WHERE page = 'NextSong' AND userId <> ''),
timed AS (SELECT userId, CAST(epoch_ms(ts) AS DATE) AS day, ts FROM plays),
cut AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800000 THEN 0 ELSE 1 END AS fresh
        FROM timed WINDOW w AS (PARTITION BY userId, day ORDER BY ts)),
numbered AS (SELECT *, SUM(fresh) OVER (PARTITION BY userId, day ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM cut)
SELECT userId, day, MIN(ts) AS started, MAX(ts) AS ended, COUNT(*) AS plays
FROM numbered GROUP BY userId, day, run
"""

SQL_OVER_VIEWS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
u AS (SELECT userId, level, COUNT(*) AS plays, SUM(length) AS seconds FROM p
      WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId, level)
SELECT level, CAST(COUNT(*) AS BIGINT) AS users, CAST(SUM(plays) AS BIGINT) AS plays,
       AVG(seconds) AS avg_seconds
FROM u WHERE plays >= 1 GROUP BY level
"""

SQL_WITH_FUNCTIONS_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS plays,
       CAST(COUNT(DISTINCT userId) AS BIGINT) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""
