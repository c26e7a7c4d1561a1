"""The write jobs run end to end against a source folder.

Each function opens a fresh table store in the shared work folder, imports
the source folder's stored tables into it (the state the hourly jobs found),
runs the job against the landed payloads, and returns the resulting table as
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.cursor import cap_increment
from encore.operators.lookup import lookup_artists, lookup_features
from encore.plans import catchup, jobs
from encore.plans.increment import AFTER_CURSOR_CTE, ARTIST_RECS_BY_RUN, FEATURE_RECS_BY_RUN
from encore.plans.landing import ARTIST_RECORDS_CTE, FEATURE_RECORDS_CTE
from encore.plans.sql_fragments import LATEST_PLAYS_CTE, MEASURE_LIST, genres_text_sql
from encore.schemas import PLAY_COLUMNS
from encore.session import new_work_dir, prepare
from encore.sources import archive, landed
from encore.sources.store import StopRequested, TableStore

RUN_TS = "2024-04-02T00:00:00Z"
LANDING_DAY = "2024-03-15"
PLAY_DAY = "2024-02-20"

# Stored table -> the source folder's table holding its prior content.
PRIOR_CONTENT = {
    "plays_raw": "stored_plays",
    "artists_raw": "stored_artists",
    "features_raw": "stored_features",
    "plays_enriched": "stored_enriched",
}


def open_store(spark: SparkSession, source_dir: str) -> TableStore:
    """A new store seeded with the source folder's stored tables."""
    prepare(spark)
    store = TableStore(spark, new_work_dir(spark, "store"))
    store.create_tables(seed={t: landed.read_table(spark, source_dir, s) for t, s in PRIOR_CONTENT.items()})
    return store


def landed_inputs(spark: SparkSession, source_dir: str):
    """The landed pages, artist responses and feature responses of a source folder."""
    return (
        landed.play_pages(spark, source_dir, whole=True),
        landed.artist_responses(spark, source_dir),
        landed.feature_responses(spark, source_dir),
    )


def initialize_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the four stored tables where absent (twice, to show it is a
    no-op on existing tables) and report each table's columns and rows."""
    store = open_store(spark, source_dir)
    store.create_tables()
    return store.counts()


def ingest_increment(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """One hourly cursor-driven ingestion run; returns the raw play table."""
    store = open_store(spark, source_dir)
    work = store.root
    jobs.ingest_increment(
        store, *landed_inputs(spark, source_dir), run_ts, archive_dir=f"{work}/_archive", quarantine_dir=f"{work}/_quarantine"
    )
    return store.read("plays_raw")


def backfill_full_load(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Bulk load of every accepted landed play; returns the raw play table."""
    store = open_store(spark, source_dir)
    jobs.backfill_full_load(store, *landed_inputs(spark, source_dir), run_ts, quarantine_dir=f"{store.root}/_quarantine")
    return store.read("plays_raw")


def enrich_pending(spark: SparkSession, source_dir: str, now: dt.datetime | str = RUN_TS) -> DataFrame:
    """Enrich every pending stored play; returns the wide table."""
    store = open_store(spark, source_dir)
    jobs.enrich_pending(store, now)
    return store.read("plays_enriched")


def hourly_run(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """The scheduled hourly job (ingest, then enrich); returns the wide table."""
    store = open_store(spark, source_dir)
    work = store.root
    jobs.hourly_run(
        store, *landed_inputs(spark, source_dir), run_ts, archive_dir=f"{work}/_archive", quarantine_dir=f"{work}/_quarantine"
    )
    return store.read("plays_enriched")


def catch_up_runs(
    spark: SparkSession, source_dir: str, start: str = "2024-03-01T01:00:00Z", end: str = "2024-04-02T00:00:00Z"
) -> DataFrame:
    """The wide table after an hourly run at every hour from ``start`` to ``end``."""
    store = open_store(spark, source_dir)
    catchup.catch_up_runs(store, *landed_inputs(spark, source_dir), start, end, quarantine_dir=f"{store.root}/_quarantine")
    return store.read("plays_enriched")


STOP_POINTS = [
    f"{phase}:{table}"
    for table in ("artists_raw", "features_raw", "plays_raw", "plays_enriched")
    for phase in ("during", "after")
]


def interrupted_hourly_run(
    spark: SparkSession, source_dir: str, stop_at: str, run_ts: dt.datetime | str = RUN_TS
) -> TableStore:
    """Run the hourly job, stop it at ``stop_at``, then rerun it to completion."""
    store = open_store(spark, source_dir)
    store.stop_at = stop_at
    inputs = landed_inputs(spark, source_dir)
    try:
        jobs.hourly_run(store, *inputs, run_ts)
    except StopRequested:
        pass
    rerun = TableStore(spark, store.root)
    jobs.hourly_run(rerun, *inputs, run_ts)
    return rerun


def recover_interrupted_run(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """An hourly run stopped in the middle of writing the raw plays, from which
    cursors come, then rerun; returns the wide table."""
    return interrupted_hourly_run(spark, source_dir, "during:plays_raw", run_ts).read("plays_enriched")


def upsert_plays(
    spark: SparkSession, source_dir: str, day: str = LANDING_DAY, run_ts: dt.datetime | str = RUN_TS
) -> DataFrame:
    """Upsert the plays of the pages landed on one UTC day; returns the play table."""
    store = open_store(spark, source_dir)
    pages = landed.play_pages(spark, source_dir, whole=True).where(F.to_date("fetched_at") == F.lit(day).cast("date"))
    jobs.upsert_play_batch(store, pages, run_ts, quarantine_dir=f"{store.root}/_quarantine")
    return store.read("plays_raw")


def upsert_artists(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Upsert the latest landed artist records; returns the artist table."""
    store = open_store(spark, source_dir)
    jobs.upsert_artist_records(store, landed.artist_responses(spark, source_dir), run_ts)
    return store.read("artists_raw")


def upsert_features(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Upsert the latest landed feature records; returns the feature table."""
    store = open_store(spark, source_dir)
    jobs.upsert_feature_records(store, landed.feature_responses(spark, source_dir), run_ts)
    return store.read("features_raw")


def upsert_enriched(
    spark: SparkSession, source_dir: str, day: str = PLAY_DAY, now: dt.datetime | str = RUN_TS
) -> DataFrame:
    """Re-enrich one play date with current dimensions; returns the wide table."""
    store = open_store(spark, source_dir)
    jobs.reenrich_day(store, dt.date.fromisoformat(day), now)
    return store.read("plays_enriched")


def mark_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag every pending stored play processed; returns the play table."""
    store = open_store(spark, source_dir)
    jobs.mark_all_processed(store)
    return store.read("plays_raw")


def rebuild_enriched_table(spark: SparkSession, source_dir: str, now: dt.datetime | str = RUN_TS) -> DataFrame:
    """Rebuild and replace the whole wide table; returns it."""
    store = open_store(spark, source_dir)
    jobs.rebuild_enriched(store, now)
    return store.read("plays_enriched")


def repair_enrichment_gaps(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Fill what enrichment could not find at the time; returns the wide table."""
    store = open_store(spark, source_dir)
    jobs.repair_enrichment_gaps(store, landed.artist_responses(spark, source_dir), landed.feature_responses(spark, source_dir), run_ts)
    return store.read("plays_enriched")


PLAYS_CSV_SCHEMA = T.StructType(
    [T.StructField("index", T.LongType())]
    + [T.StructField("listener_id", T.LongType()), T.StructField("played_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in PLAY_COLUMNS]
    + [T.StructField("transformed", T.BooleanType()), T.StructField("updated_at", T.TimestampType())]
)


def export_increment_csv(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Archive one capped run's three batches as CSV; returns the plays
    dataset read back with its declared types."""
    store = TableStore(spark, new_work_dir(spark, "archive"))
    pages, artists, features = landed_inputs(spark, source_dir)
    batch = store.once("plays_batch", cap_increment(pages, landed.stored_plays(spark, source_dir), run_ts))
    found = lookup_artists(batch, artists, run_ts), lookup_features(batch, features, run_ts)
    paths = jobs.archive_batches(batch, *found, f"{store.root}/_archive", run_ts)
    return archive.read_csv(spark, paths["plays"], PLAYS_CSV_SCHEMA)


# ---------------------------------------------------------------------------
# What the jobs above return, stated in DuckDB SQL over the source tables.

_PLAY_COLS = "listener_id, played_at, track_id, track_name, artist_id, artist_name, album_name"
_MEAS = [m.strip() for m in MEASURE_LIST.split(",")]
_STORED_PLAYS = (
    "SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id, track_name, artist_id, artist_name, "
    "album_name, timezone('UTC', updated_at) AS updated_at, transformed FROM stored_plays"
)
_STORED_ENRICHED = (
    f"SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id, track_name, artist_id, artist_name, "
    f"album_name, genres, {MEASURE_LIST}, timezone('UTC', updated_at) AS updated_at FROM stored_enriched"
)

INITIALIZE_TABLES_SQL = """
SELECT 'plays_raw' AS table_name, 9 AS column_count, (SELECT count(*) FROM stored_plays) AS row_count
UNION ALL SELECT 'artists_raw', 4, (SELECT count(*) FROM stored_artists)
UNION ALL SELECT 'features_raw', 19, (SELECT count(*) FROM stored_features)
UNION ALL SELECT 'plays_enriched', 22, (SELECT count(*) FROM stored_enriched)"""

INGEST_INCREMENT_SQL = (
    "WITH "
    + AFTER_CURSOR_CTE
    + f"""
{_STORED_PLAYS}
UNION ALL
SELECT {_PLAY_COLS}, TIMESTAMP '2024-04-02 00:00:00', FALSE FROM capped"""
)

BACKFILL_FULL_LOAD_SQL = (
    "WITH "
    + LATEST_PLAYS_CTE
    + f""",
sp AS ({_STORED_PLAYS})
SELECT * FROM sp WHERE NOT EXISTS (
  SELECT 1 FROM latest_plays l WHERE l.listener_id = sp.listener_id AND l.played_at = sp.played_at)
UNION ALL
SELECT {_PLAY_COLS}, TIMESTAMP '2024-04-02 00:00:00', FALSE FROM latest_plays"""
)

UPSERT_PLAYS_SQL = (
    "WITH "
    + LATEST_PLAYS_CTE.replace(
        "FROM items_ok) WHERE _w = 1", "FROM items_ok WHERE CAST(fetched_at AS DATE) = DATE '2024-03-15') WHERE _w = 1"
    )
    + f""",
sp AS ({_STORED_PLAYS})
SELECT * FROM sp WHERE NOT EXISTS (
  SELECT 1 FROM latest_plays l WHERE l.listener_id = sp.listener_id AND l.played_at = sp.played_at)
UNION ALL
SELECT {_PLAY_COLS}, TIMESTAMP '2024-04-02 00:00:00', FALSE FROM latest_plays"""
)

MARK_PROCESSED_SQL = f"""
SELECT listener_id, timezone('UTC', played_at) AS played_at, track_id, track_name, artist_id, artist_name,
       album_name, timezone('UTC', updated_at) AS updated_at,
       CASE WHEN transformed = FALSE THEN TRUE ELSE transformed END AS transformed
FROM stored_plays"""

_LATEST_ARTISTS = (
    ARTIST_RECORDS_CTE
    + """,
latest_artists AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
                 FROM artist_recs WHERE artist_id IS NOT NULL) WHERE _w = 1
)"""
)

UPSERT_ARTISTS_SQL = (
    "WITH "
    + _LATEST_ARTISTS
    + f"""
SELECT artist_id, artist_name, genres, timezone('UTC', updated_at) AS updated_at FROM stored_artists
WHERE artist_id NOT IN (SELECT artist_id FROM latest_artists)
UNION ALL
SELECT artist_id, artist_name, {genres_text_sql('genres')}, TIMESTAMP '2024-04-02 00:00:00' FROM latest_artists"""
)

_LATEST_FEATURES = (
    FEATURE_RECORDS_CTE
    + """,
latest_features AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
                 FROM feature_recs WHERE id IS NOT NULL) WHERE _w = 1
)"""
)

UPSERT_FEATURES_SQL = (
    "WITH "
    + _LATEST_FEATURES
    + f"""
SELECT id, danceability, energy, track_name, artist_id, artist_name, album_name,
       {', '.join(_MEAS[2:])}, timezone('UTC', updated_at) AS updated_at
FROM stored_features WHERE id NOT IN (SELECT id FROM latest_features)
UNION ALL
SELECT l.id, l.danceability, l.energy, s.track_name, s.artist_id, s.artist_name, s.album_name,
       {', '.join('l.' + m for m in _MEAS[2:])}, TIMESTAMP '2024-04-02 00:00:00'
FROM latest_features l LEFT JOIN stored_features s ON l.id = s.id"""
)


def upsert_into_enriched(rows_cte: str, now: str = "TIMESTAMP '2024-04-02 00:00:00'") -> str:
    return f"""{rows_cte},
se AS ({_STORED_ENRICHED})
SELECT r.*, CASE WHEN se.listener_id IS NOT NULL THEN se.updated_at ELSE {now} END AS updated_at
FROM rows r LEFT JOIN se ON r.listener_id = se.listener_id AND r.played_at = se.played_at
UNION ALL
SELECT * FROM se WHERE NOT EXISTS (
  SELECT 1 FROM rows r WHERE r.listener_id = se.listener_id AND r.played_at = se.played_at)"""


ENRICH_ROWS = f"""
SELECT p.listener_id, p.played_at, p.track_id, p.track_name, p.artist_id, p.artist_name, p.album_name,
       a.genres, {', '.join('f.' + m for m in _MEAS)}
FROM plays p LEFT JOIN artists a ON p.artist_id = a.artist_id LEFT JOIN features f ON p.track_id = f.id"""

ENRICH_PENDING_SQL = upsert_into_enriched(
    f"""WITH plays AS (SELECT {_PLAY_COLS.replace('played_at', "timezone('UTC', played_at) AS played_at")}
                  FROM stored_plays WHERE transformed = FALSE),
artists AS (SELECT artist_id, genres FROM stored_artists),
features AS (SELECT id, {MEASURE_LIST} FROM stored_features),
rows AS ({ENRICH_ROWS})"""
)

UPSERT_ENRICHED_SQL = upsert_into_enriched(
    f"""WITH plays AS (SELECT {_PLAY_COLS.replace('played_at', "timezone('UTC', played_at) AS played_at")}
                  FROM stored_plays WHERE CAST(timezone('UTC', played_at) AS DATE) = DATE '2024-02-20'),
artists AS (SELECT artist_id, genres FROM stored_artists),
features AS (SELECT id, {MEASURE_LIST} FROM stored_features),
rows AS ({ENRICH_ROWS})"""
)

HOURLY_RUN_SQL = upsert_into_enriched(
    "WITH "
    + AFTER_CURSOR_CTE
    + ","
    + ARTIST_RECS_BY_RUN
    + ","
    + FEATURE_RECS_BY_RUN
    + f""",
new_art AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w2
                 FROM artist_recs WHERE artist_id IN (SELECT artist_id FROM capped)) WHERE _w2 = 1
),
artists AS (
  SELECT artist_id, genres FROM stored_artists WHERE artist_id NOT IN (SELECT artist_id FROM new_art)
  UNION ALL SELECT artist_id, {genres_text_sql('genres')} FROM new_art
),
new_feat AS (SELECT * FROM feature_latest WHERE id IN (SELECT track_id FROM capped)),
features AS (
  SELECT id, {MEASURE_LIST} FROM stored_features WHERE id NOT IN (SELECT id FROM new_feat)
  UNION ALL SELECT id, {MEASURE_LIST} FROM new_feat
),
plays AS (
  SELECT {_PLAY_COLS.replace('played_at', "timezone('UTC', played_at) AS played_at")}
  FROM stored_plays WHERE transformed = FALSE
  UNION ALL SELECT {_PLAY_COLS} FROM capped
),
rows AS ({ENRICH_ROWS})"""
)

RECOVER_INTERRUPTED_RUN_SQL = HOURLY_RUN_SQL

EXPORT_INCREMENT_CSV_SQL = (
    "WITH "
    + AFTER_CURSOR_CTE
    + f"""
SELECT row_number() OVER (ORDER BY listener_id, played_at) - 1 AS index, {_PLAY_COLS},
       FALSE AS transformed, TIMESTAMP '2024-04-02 00:00:00' AS updated_at
FROM capped"""
)

REPAIR_ENRICHMENT_GAPS_SQL = (
    f"WITH {ARTIST_RECS_BY_RUN.strip()},{FEATURE_RECS_BY_RUN}"
    + f""",
landed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
           FROM artist_recs WHERE artist_id IS NOT NULL) WHERE _w = 1),
artists AS (SELECT artist_id, genres FROM stored_artists WHERE artist_id NOT IN (SELECT artist_id FROM landed)
            UNION ALL SELECT artist_id, {genres_text_sql('genres')} FROM landed),
features AS (SELECT id, {MEASURE_LIST} FROM stored_features WHERE id NOT IN (SELECT id FROM feature_latest)
             UNION ALL SELECT id, {MEASURE_LIST} FROM feature_latest),
se AS ({_STORED_ENRICHED})
SELECT {', '.join('se.' + c.strip() for c in _PLAY_COLS.split(','))}, coalesce(se.genres, a.genres) AS genres,
       {', '.join(f'CASE WHEN coalesce({", ".join("se." + m + "::VARCHAR" for m in _MEAS)}) IS NULL THEN f.{m} ELSE se.{m} END AS {m}' for m in _MEAS)},
       se.updated_at
FROM se LEFT JOIN artists a ON se.artist_id = a.artist_id LEFT JOIN features f ON se.track_id = f.id"""
)
