"""The streaming jobs run over a source folder's landed tables.

Each function streams the landed table with ``availableNow`` into a fresh
output folder under the shared work folder (with its own checkpoint) and
returns the final result read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from encore.plans.landing import ARTIST_RECORDS_CTE
from encore.plans.runs import open_store
from encore.plans.sql_fragments import ITEMS_CTE, genres_text_sql
from encore.session import new_work_dir
from encore.sources import landed
from encore.streaming import pipeline as sp


def stream_dedup_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each play emitted once, from its first arrival in the page stream."""
    return sp.stream_dedup_plays(spark, landed.table_path(source_dir, "play_pages"), new_work_dir(spark, "stream"))


STREAM_DEDUP_PLAYS_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT listener_id, played_at, page_id, track_id, track_name, artist_id, artist_name, album_name FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id, played_at ORDER BY fetched_at, page_id, position) AS _f
  FROM items_ok) WHERE _f = 1"""
)


def stream_artist_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artist table kept current from the stream of artist responses."""
    store = open_store(spark, source_dir)
    return sp.stream_artist_refresh(
        spark, landed.table_path(source_dir, "artist_responses"), store, f"{store.root}/_stream"
    )


STREAM_ARTIST_REFRESH_SQL = (
    "WITH "
    + ARTIST_RECORDS_CTE
    + f""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
                 FROM artist_recs WHERE artist_id IS NOT NULL) WHERE _w = 1
)
SELECT artist_id, artist_name, genres, timezone('UTC', updated_at) AS updated_at FROM stored_artists
WHERE artist_id NOT IN (SELECT artist_id FROM latest)
UNION ALL
SELECT artist_id, artist_name, {genres_text_sql('genres')}, fetched_at FROM latest"""
)


def stream_hourly_play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running distinct plays and listeners per hour of play time."""
    return sp.stream_hourly_play_counts(
        spark, landed.table_path(source_dir, "play_pages"), new_work_dir(spark, "stream")
    )


STREAM_HOURLY_PLAY_COUNTS_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT date_trunc('hour', played_at) AS window_start, count(DISTINCT (listener_id, played_at)) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM items_ok GROUP BY 1"""
)


def stream_session_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening sessions maintained on the page stream (30-minute gap)."""
    return sp.stream_session_windows(
        spark, landed.table_path(source_dir, "play_pages"), new_work_dir(spark, "stream")
    )


STREAM_SESSION_WINDOWS_SQL = (
    "WITH "
    + ITEMS_CTE
    + """,
k AS (SELECT DISTINCT listener_id, played_at FROM items_ok),
o AS (SELECT *, lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS prev_at FROM k),
s AS (SELECT *, sum(CASE WHEN prev_at IS NULL OR played_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY listener_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT listener_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays
FROM s GROUP BY listener_id, sn"""
)


def stream_ingest_enrich(spark: SparkSession, source_dir: str, now: str = "2024-04-02T00:00:00+00:00") -> DataFrame:
    """Continuous ingestion and enrichment of the page stream; the wide table.  New rows are stamped ``now``."""
    store = open_store(spark, source_dir)
    return sp.stream_ingest_enrich(
        spark,
        landed.table_path(source_dir, "play_pages"),
        landed.artist_responses(spark, source_dir),
        landed.feature_responses(spark, source_dir),
        store,
        f"{store.root}/_stream",
        now=dt.datetime.fromisoformat(now),
    )


def _stream_ingest_enrich_values_sql() -> str:
    from encore.plans.increment import ARTIST_RECS_BY_RUN, FEATURE_RECS_BY_RUN
    from encore.plans.sql_fragments import LATEST_PLAYS_CTE, MEASURE_LIST

    m = [x.strip() for x in MEASURE_LIST.split(",")]
    play_cols = "listener_id, played_at, track_id, track_name, artist_id, artist_name, album_name"
    return (
        "WITH "
        + LATEST_PLAYS_CTE
        + ","
        + ARTIST_RECS_BY_RUN
        + ","
        + FEATURE_RECS_BY_RUN
        + f""",
new_art AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w2
                 FROM artist_recs) WHERE _w2 = 1
),
artists AS (
  SELECT artist_id, genres FROM stored_artists WHERE artist_id NOT IN (SELECT artist_id FROM new_art)
  UNION ALL SELECT artist_id, {genres_text_sql('genres')} FROM new_art
),
new_feat AS (SELECT * FROM feature_latest),
features AS (
  SELECT id, {MEASURE_LIST} FROM stored_features WHERE id NOT IN (SELECT id FROM new_feat)
  UNION ALL SELECT id, {MEASURE_LIST} FROM new_feat
),
sp AS (SELECT {play_cols.replace('played_at', "timezone('UTC', played_at) AS played_at")}, transformed FROM stored_plays),
plays AS (
  SELECT {play_cols} FROM sp WHERE transformed = FALSE AND NOT EXISTS (
    SELECT 1 FROM latest_plays l WHERE l.listener_id = sp.listener_id AND l.played_at = sp.played_at)
  UNION ALL SELECT {play_cols} FROM latest_plays
),
rows AS (
  SELECT p.*, a.genres, {', '.join('f.' + x for x in m)}
  FROM plays p LEFT JOIN artists a ON p.artist_id = a.artist_id LEFT JOIN features f ON p.track_id = f.id
),
se AS (
  SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id, track_name, artist_id, artist_name,
         album_name, genres, {MEASURE_LIST} FROM stored_enriched
)
SELECT * FROM rows
UNION ALL
SELECT * FROM se WHERE NOT EXISTS (
  SELECT 1 FROM rows r WHERE r.listener_id = se.listener_id AND r.played_at = se.played_at)"""
    )


# The continuous job's result without updated_at, which is the processing
# time of the micro-batch that first enriched a play.
STREAM_INGEST_ENRICH_VALUES_SQL = _stream_ingest_enrich_values_sql()
