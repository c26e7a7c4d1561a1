"""One hourly run's increment: cursor, new plays, cap, lookups and run summary.

Every job here is read-only and parameterised by the run time, so the same
code serves the scheduled run, a replay and an audit of what a run took in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparse import run_stamp, ts_lit
from encore.operators import cursor as cu
from encore.operators import lookup as lk
from encore.operators import pages as pg
from encore.plans.sql_fragments import LATEST_PLAYS_CTE, MEASURE_LIST
from encore.session import prepare
from encore.sources import landed

RUN_TS = "2024-04-02T00:00:00Z"


def listener_cursor(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Per listener: newest stored play and the cursor the next fetch starts from."""
    prepare(spark)
    return cu.listener_cursor(
        landed.stored_plays(spark, source_dir), landed.play_pages(spark, source_dir), run_ts
    )


LISTENER_CURSOR_SQL = """
WITH marks AS (
  SELECT listener_id, max(timezone('UTC', played_at)) AS high_water, count(*) AS stored_plays
  FROM stored_plays GROUP BY listener_id
), ids AS (
  SELECT listener_id FROM stored_plays UNION SELECT listener_id FROM play_pages
)
SELECT ids.listener_id, m.high_water,
       COALESCE(m.high_water, TIMESTAMP '2024-03-03 00:00:00') AS cursor,
       epoch_us(COALESCE(m.high_water, TIMESTAMP '2024-03-03 00:00:00')) // 1000 AS cursor_ms,
       COALESCE(m.stored_plays, 0) AS stored_plays
FROM ids LEFT JOIN marks m USING (listener_id)"""

# Plays after each listener's cursor, as of the default run time.
AFTER_CURSOR_CTE = (
    LATEST_PLAYS_CTE
    + """,
marks AS (
  SELECT listener_id, max(timezone('UTC', played_at)) AS high_water FROM stored_plays GROUP BY listener_id
),
after_cursor AS (
  SELECT l.listener_id, l.played_at, l.track_id, l.track_name, l.artist_id, l.artist_name, l.album_name
  FROM latest_plays l LEFT JOIN marks m USING (listener_id)
  WHERE l.played_at > COALESCE(m.high_water, TIMESTAMP '2024-03-03 00:00:00')
    AND l.fetched_at <= TIMESTAMP '2024-04-02 00:00:00'
),
capped AS (
  SELECT listener_id, played_at,
         CAST(row_number() OVER (PARTITION BY listener_id ORDER BY played_at) AS INTEGER) AS rank,
         track_id, track_name, artist_id, artist_name, album_name
  FROM after_cursor QUALIFY rank <= 50
)"""
)


def plays_after_cursor(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """All plays newer than their listener's cursor, before any cap."""
    prepare(spark)
    return cu.plays_after_cursor(
        landed.play_pages(spark, source_dir), landed.stored_plays(spark, source_dir), run_ts
    )


PLAYS_AFTER_CURSOR_SQL = "WITH " + AFTER_CURSOR_CTE + "\nSELECT * FROM after_cursor"


def capped_batch(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str, limit: int | None) -> DataFrame:
    return cu.cap_increment(
        landed.play_pages(spark, source_dir), landed.stored_plays(spark, source_dir), run_ts, limit
    )


def cap_increment(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS, limit: int = cu.RUN_LIMIT
) -> DataFrame:
    """One run's new plays: each listener's earliest ``limit`` after its cursor."""
    prepare(spark)
    return capped_batch(spark, source_dir, run_ts, limit)


CAP_INCREMENT_SQL = "WITH " + AFTER_CURSOR_CTE + "\nSELECT * FROM capped"


def distinct_batch_artists(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS, limit: int = cu.RUN_LIMIT
) -> DataFrame:
    """Distinct first-credited artists of one capped run, which the lookup fetches."""
    prepare(spark)
    return lk.distinct_batch_artists(capped_batch(spark, source_dir, run_ts, limit))


DISTINCT_BATCH_ARTISTS_SQL = (
    "WITH "
    + AFTER_CURSOR_CTE
    + """
SELECT artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM capped WHERE artist_id IS NOT NULL GROUP BY artist_id"""
)


def lookup_artists(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS, limit: int = cu.RUN_LIMIT
) -> DataFrame:
    """Current landed record of every artist of one capped run."""
    prepare(spark)
    batch = capped_batch(spark, source_dir, run_ts, limit)
    found = lk.lookup_artists(batch, landed.artist_responses(spark, source_dir), run_ts)
    return found.select("artist_id", "artist_name", "genres")


ARTIST_RECS_BY_RUN = """
artist_recs AS (
  SELECT response_id, position, fetched_at, rec.id AS artist_id, rec.name AS artist_name, rec.genres AS genres
  FROM (SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
               generate_subscripts(artists, 1) - 1 AS position, unnest(artists) AS rec
        FROM artist_responses)
  WHERE rec IS NOT NULL AND fetched_at <= TIMESTAMP '2024-04-02 00:00:00'
)"""

LOOKUP_ARTISTS_SQL = (
    "WITH "
    + AFTER_CURSOR_CTE
    + ","
    + ARTIST_RECS_BY_RUN
    + """
SELECT artist_id, artist_name, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
  FROM artist_recs WHERE artist_id IN (SELECT artist_id FROM capped)) WHERE _w = 1"""
)


def lookup_features(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS, limit: int = cu.RUN_LIMIT
) -> DataFrame:
    """One landed feature record per new play of one capped run."""
    prepare(spark)
    batch = capped_batch(spark, source_dir, run_ts, limit)
    return lk.lookup_features(batch, landed.feature_responses(spark, source_dir), run_ts)


FEATURE_RECS_BY_RUN = f"""
feature_recs AS (
  SELECT response_id, position, fetched_at, rec.id AS id,
         {', '.join('rec.' + m.strip() + ' AS ' + m.strip() for m in MEASURE_LIST.split(','))}
  FROM (SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
               generate_subscripts(audio_features, 1) - 1 AS position, unnest(audio_features) AS rec
        FROM feature_responses)
  WHERE rec IS NOT NULL AND fetched_at <= TIMESTAMP '2024-04-02 00:00:00'
),
feature_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
    FROM feature_recs WHERE id IS NOT NULL) WHERE _w = 1
)"""

LOOKUP_FEATURES_SQL = (
    "WITH "
    + AFTER_CURSOR_CTE
    + ","
    + FEATURE_RECS_BY_RUN
    + f"""
SELECT c.listener_id, c.played_at, f.id, {', '.join('f.' + m.strip() for m in MEASURE_LIST.split(','))}
FROM capped c JOIN feature_latest f ON c.track_id = f.id"""
)


def batched_lookup(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Audit of a chunked remote lookup over every track id played after the
    listeners' cursors: each id with the size and first id of the request
    that carried it.  Every id is requested exactly once, in chunks of at
    most 50."""
    prepare(spark)
    plays = cu.plays_after_cursor(
        landed.play_pages(spark, source_dir), landed.stored_plays(spark, source_dir), run_ts
    )
    ids = plays.select(F.col("track_id").alias("id"))
    return lk.batched_lookup(
        ids, lk.request_log_fetch, lk.REQUEST_LOG_SCHEMA, size=lk.CHUNK, partitions=spark.sparkContext.defaultParallelism
    )


def run_summary(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS, limit: int = cu.RUN_LIMIT
) -> DataFrame:
    """One status row for an ingestion run."""
    prepare(spark)
    pages = landed.play_pages(spark, source_dir)
    batch = capped_batch(spark, source_dir, run_ts, limit).cache()
    artists = lk.lookup_artists(batch, landed.artist_responses(spark, source_dir), run_ts)
    features = lk.lookup_features(batch, landed.feature_responses(spark, source_dir), run_ts)
    plays = batch.agg(F.count("*").alias("plays"), F.count_distinct("listener_id").alias("listeners"))
    n_artists = artists.agg(F.count("*").alias("artists"))
    n_features = features.agg(F.count("*").alias("feature_records"))
    rejected = pg.validate_play_pages(pages.where(F.col("fetched_at") <= ts_lit(run_ts))).agg(
        F.count("*").alias("rejected_pages")
    )
    row = plays.crossJoin(n_artists).crossJoin(n_features).crossJoin(rejected)
    return row.select(
        F.lit(run_stamp(run_ts)).alias("run_stamp"),
        F.when(F.col("plays") == 0, F.lit("skipped")).otherwise(F.lit("loaded")).alias("status"),
        "plays",
        "listeners",
        "artists",
        "feature_records",
        "rejected_pages",
    )


RUN_SUMMARY_SQL = (
    "WITH "
    + AFTER_CURSOR_CTE
    + ","
    + ARTIST_RECS_BY_RUN
    + ","
    + FEATURE_RECS_BY_RUN
    + """,
found_artists AS (
  SELECT DISTINCT artist_id FROM artist_recs WHERE artist_id IN (SELECT artist_id FROM capped)
),
found_features AS (
  SELECT c.listener_id FROM capped c JOIN feature_latest f ON c.track_id = f.id
),
rejected AS (
  SELECT DISTINCT page_id FROM items_parsed
  WHERE played_at IS NULL AND fetched_at <= TIMESTAMP '2024-04-02 00:00:00'
)
SELECT '20240402000000' AS run_stamp,
       CASE WHEN (SELECT count(*) FROM capped) = 0 THEN 'skipped' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM capped) AS plays,
       (SELECT count(DISTINCT listener_id) FROM capped) AS listeners,
       (SELECT count(*) FROM found_artists) AS artists,
       (SELECT count(*) FROM found_features) AS feature_records,
       (SELECT count(*) FROM rejected) AS rejected_pages"""
)
