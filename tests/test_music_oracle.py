"""Music jobs against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from starloom.jobs import music as jobs
from starloom.plans import music_sql as sql
from tests.conftest import assert_same, duck

CASES = [
    (jobs.event_phase, sql.EVENT_PHASE_SQL),
    (jobs.events_between_markers, sql.EVENTS_BETWEEN_MARKERS_SQL),
    (jobs.avg_events_between_markers, sql.AVG_EVENTS_BETWEEN_MARKERS_SQL),
    (jobs.daily_usage, sql.DAILY_USAGE_SQL),
    (jobs.active_users, sql.ACTIVE_USERS_SQL),
    (jobs.user_level_history, sql.USER_LEVEL_HISTORY_SQL),
    (jobs.weekly_song_chart, sql.WEEKLY_SONG_CHART_SQL),
    (jobs.cohort_conversion, sql.COHORT_CONVERSION_SQL),
    (jobs.pages_never_visited, sql.PAGES_NEVER_VISITED_SQL),
    (jobs.distinct_users_by_segment, sql.DISTINCT_USERS_BY_SEGMENT_SQL),
    (jobs.play_length_stats, sql.PLAY_LENGTH_STATS_SQL),
    (jobs.known_user_events, sql.KNOWN_USER_EVENTS_SQL),
    (jobs.heavy_listeners, sql.HEAVY_LISTENERS_SQL),
    (jobs.plays_by_hour, sql.PLAYS_BY_HOUR_SQL),
    (jobs.play_title_terms, sql.PLAY_TITLE_TERMS_SQL),
    (jobs.dim_songs, sql.DIM_SONGS_SQL),
    (jobs.dim_artists, sql.DIM_ARTISTS_SQL),
    (jobs.dim_users, sql.DIM_USERS_SQL),
    (jobs.dim_time, sql.DIM_TIME_SQL),
    (jobs.top_artists, sql.TOP_ARTISTS_SQL),
    (jobs.top_songs_for_segment, sql.TOP_SONGS_FOR_SEGMENT_SQL),
    (jobs.music_star_matched_load, sql.MUSIC_STAR_MATCHED_LOAD_SQL),
    (jobs.music_star_lookup_load, sql.MUSIC_STAR_LOOKUP_LOAD_SQL),
    (jobs.music_star_hashed_load, sql.MUSIC_STAR_HASHED_LOAD_SQL),
    (jobs.event_csv_consolidate, sql.EVENT_CSV_CONSOLIDATE_SQL),
    (jobs.session_item, sql.SESSION_ITEM_SQL),
    (jobs.session_playlist, sql.SESSION_PLAYLIST_SQL),
    (jobs.song_listeners, sql.SONG_LISTENERS_SQL),
    (jobs.session_lookup, sql.SESSION_LOOKUP_SQL),
    (jobs.session_tables_load, sql.SESSION_TABLES_LOAD_SQL),
    (jobs.log_load_period, sql.LOG_LOAD_PERIOD_SQL),
    (jobs.users_upsert, sql.USERS_UPSERT_SQL),
    (jobs.users_insert_ignore, sql.USERS_INSERT_IGNORE_SQL),
    (jobs.log_stage_conform, sql.LOG_STAGE_CONFORM_SQL),
    (jobs.listener_cube, sql.LISTENER_CUBE_SQL),
    (jobs.listener_features, sql.LISTENER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_music_matches_reference_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), duck(sf001), query)


def test_lake_etl_fact_size(spark, sf001):
    got = jobs.music_lake_etl(spark, sf001)
    want = duck(sf001).execute(sql.MUSIC_LAKE_ETL_COUNT_SQL).fetchone()[0]
    assert got.count() == want
    assert got.select("songplay_id").distinct().count() == want
