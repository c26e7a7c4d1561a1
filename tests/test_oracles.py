"""Every job whose result plain SQL can state is compared, row for row, with
that SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, source_dir
from encore.analytics import audience, dashboard, listening
from encore.plans import enrichment, history, increment, landing, monitoring, recovery, runs, streams

READ_ONLY = [
    (landing.flatten_plays, landing.FLATTEN_PLAYS_SQL),
    (landing.validate_play_pages, landing.VALIDATE_PLAY_PAGES_SQL),
    (landing.flatten_artists, landing.FLATTEN_ARTISTS_SQL),
    (landing.genres_to_text, landing.GENRES_TO_TEXT_SQL),
    (landing.project_features, landing.PROJECT_FEATURES_SQL),
    (landing.latest_play_per_key, landing.LATEST_PLAY_PER_KEY_SQL),
    (landing.latest_artist_per_key, landing.LATEST_ARTIST_PER_KEY_SQL),
    (landing.latest_feature_per_key, landing.LATEST_FEATURE_PER_KEY_SQL),
    (landing.primary_key_violations, landing.PRIMARY_KEY_VIOLATIONS_SQL),
    (landing.late_plays_report, landing.LATE_PLAYS_REPORT_SQL),
    (landing.overlapping_pages_report, landing.OVERLAPPING_PAGES_REPORT_SQL),
    (increment.listener_cursor, increment.LISTENER_CURSOR_SQL),
    (increment.plays_after_cursor, increment.PLAYS_AFTER_CURSOR_SQL),
    (increment.cap_increment, increment.CAP_INCREMENT_SQL),
    (increment.distinct_batch_artists, increment.DISTINCT_BATCH_ARTISTS_SQL),
    (increment.lookup_artists, increment.LOOKUP_ARTISTS_SQL),
    (increment.lookup_features, increment.LOOKUP_FEATURES_SQL),
    (enrichment.enrich_join, enrichment.ENRICH_JOIN_SQL),
    (enrichment.rebuild_enriched_full, enrichment.REBUILD_ENRICHED_FULL_SQL),
    (enrichment.stale_enriched_rows, enrichment.STALE_ENRICHED_ROWS_SQL),
    (enrichment.plays_missing_artist, enrichment.PLAYS_MISSING_ARTIST_SQL),
    (enrichment.plays_missing_features, enrichment.PLAYS_MISSING_FEATURES_SQL),
    (enrichment.pending_backlog, enrichment.PENDING_BACKLOG_SQL),
    (enrichment.reconcile_raw_enriched, enrichment.RECONCILE_RAW_ENRICHED_SQL),
    (enrichment.column_null_profile, enrichment.COLUMN_NULL_PROFILE_SQL),
    (increment.run_summary, increment.RUN_SUMMARY_SQL),
    (listening.daily_listening_summary, listening.DAILY_LISTENING_SUMMARY_SQL),
    (listening.top_tracks_per_listener, listening.TOP_TRACKS_PER_LISTENER_SQL),
    (listening.top_artists_global, listening.TOP_ARTISTS_GLOBAL_SQL),
    (listening.genre_share_per_listener, listening.GENRE_SHARE_PER_LISTENER_SQL),
    (listening.weekly_genre_trend, listening.WEEKLY_GENRE_TREND_SQL),
    (listening.listening_sessions, listening.LISTENING_SESSIONS_SQL),
    (listening.track_transitions, listening.TRACK_TRANSITIONS_SQL),
    (listening.repeat_listens, listening.REPEAT_LISTENS_SQL),
    (listening.hourly_activity_profile, listening.HOURLY_ACTIVITY_PROFILE_SQL),
    (listening.audio_profile_per_listener, listening.AUDIO_PROFILE_PER_LISTENER_SQL),
    (listening.artist_discovery_monthly, listening.ARTIST_DISCOVERY_MONTHLY_SQL),
    (listening.listening_streaks, listening.LISTENING_STREAKS_SQL),
    (listening.artist_daily_rank, listening.ARTIST_DAILY_RANK_SQL),
    (listening.tempo_histogram, listening.TEMPO_HISTOGRAM_SQL),
    (audience.listener_retention, audience.LISTENER_RETENTION_SQL),
    (audience.monthly_listener_recap, audience.MONTHLY_LISTENER_RECAP_SQL),
    (audience.skip_rate_per_track, audience.SKIP_RATE_PER_TRACK_SQL),
    (audience.related_artists, audience.RELATED_ARTISTS_SQL),
    (dashboard.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    (recovery.unfetched_history, recovery.UNFETCHED_HISTORY_SQL),
    (history.artist_genre_history, history.ARTIST_GENRE_HISTORY_SQL),
    (history.enrich_as_of, history.ENRICH_AS_OF_SQL),
    (monitoring.ingestion_lag_per_listener, monitoring.INGESTION_LAG_PER_LISTENER_SQL),
    (monitoring.dimension_churn_daily, monitoring.DIMENSION_CHURN_DAILY_SQL),
    (monitoring.quarantine_summary, monitoring.QUARANTINE_SUMMARY_SQL),
]

WRITING = [
    (runs.initialize_tables, runs.INITIALIZE_TABLES_SQL),
    (runs.ingest_increment, runs.INGEST_INCREMENT_SQL),
    (runs.backfill_full_load, runs.BACKFILL_FULL_LOAD_SQL),
    (runs.enrich_pending, runs.ENRICH_PENDING_SQL),
    (runs.hourly_run, runs.HOURLY_RUN_SQL),
    (runs.recover_interrupted_run, runs.RECOVER_INTERRUPTED_RUN_SQL),
    (runs.upsert_plays, runs.UPSERT_PLAYS_SQL),
    (runs.upsert_artists, runs.UPSERT_ARTISTS_SQL),
    (runs.upsert_features, runs.UPSERT_FEATURES_SQL),
    (runs.upsert_enriched, runs.UPSERT_ENRICHED_SQL),
    (runs.mark_processed, runs.MARK_PROCESSED_SQL),
    (runs.rebuild_enriched_table, enrichment.REBUILD_ENRICHED_FULL_SQL),
    (runs.repair_enrichment_gaps, runs.REPAIR_ENRICHMENT_GAPS_SQL),
    (recovery.recover_missed_plays, recovery.RECOVER_MISSED_PLAYS_SQL),
    (recovery.identify_local_files, recovery.IDENTIFY_LOCAL_FILES_SQL),
    (runs.export_increment_csv, runs.EXPORT_INCREMENT_CSV_SQL),
    (streams.stream_dedup_plays, streams.STREAM_DEDUP_PLAYS_SQL),
    (streams.stream_artist_refresh, streams.STREAM_ARTIST_REFRESH_SQL),
    (streams.stream_hourly_play_counts, streams.STREAM_HOURLY_PLAY_COUNTS_SQL),
    (streams.stream_session_windows, streams.STREAM_SESSION_WINDOWS_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", READ_ONLY, ids=_ids(READ_ONLY))
def test_read_only_job_matches_sql(spark, scale, job, sql):
    d = source_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", WRITING, ids=_ids(WRITING))
def test_writing_job_matches_sql(spark, scale, job, sql):
    d = source_dir(scale)
    assert_same_rows(job(spark, d), duck_for(d), sql)
