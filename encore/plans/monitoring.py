"""Operational monitoring of the ingestion: how far each listener's stored
history trails what has landed, and how much the dimensions churn per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparse import cursor_or_lookback
from encore.operators import cursor as cu
from encore.operators import history as hi
from encore.operators import pages as pg
from encore.operators.responses import project_features
from encore.operators.sequences import with_previous
from encore.plans.history import _HISTORY_CTE
from encore.plans.increment import RUN_TS
from encore.plans.landing import FEATURE_RECORDS_CTE
from encore.plans.sql_fragments import ITEMS_CTE, LATEST_PLAYS_CTE, MEASURE_LIST
from encore.schemas import MEASURES
from encore.session import prepare
from encore.sources import landed


def ingestion_lag_per_listener(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = RUN_TS) -> DataFrame:
    """Per listener with landed plays: the newest stored play, the newest
    accepted landed play, the lag between them in seconds, and how many
    accepted plays wait beyond the listener's cursor (what the next runs
    must still take in, 50 at a time)."""
    prepare(spark)
    plays = cu.landed_plays(landed.play_pages(spark, source_dir), run_ts)
    marks = cu.high_water_marks(landed.stored_plays(spark, source_dir)).select("listener_id", "high_water")
    cursor = cursor_or_lookback(F.col("high_water"), run_ts, cu.LOOKBACK_DAYS)
    joined = plays.join(marks, "listener_id", "left")
    per = joined.groupBy("listener_id").agg(
        F.max("high_water").alias("newest_stored"),
        F.max("played_at").alias("newest_landed"),
        F.count(F.when(F.col("played_at") > cursor, 1)).alias("waiting_plays"),
    )
    lag = F.unix_micros("newest_landed") - F.unix_micros("newest_stored")
    return per.select(
        "listener_id",
        "newest_stored",
        "newest_landed",
        (F.greatest(lag, F.lit(0)) / 1_000_000).alias("lag_seconds"),
        "waiting_plays",
    )


INGESTION_LAG_PER_LISTENER_SQL = (
    "WITH "
    + LATEST_PLAYS_CTE
    + """,
marks AS (
  SELECT listener_id, max(timezone('UTC', played_at)) AS high_water FROM stored_plays GROUP BY listener_id
)
SELECT l.listener_id, max(m.high_water) AS newest_stored, max(l.played_at) AS newest_landed,
       greatest(epoch_us(max(l.played_at)) - epoch_us(max(m.high_water)), 0) / 1000000 AS lag_seconds,
       count(*) FILTER (WHERE l.played_at > COALESCE(m.high_water, TIMESTAMP '2024-03-03 00:00:00')) AS waiting_plays
FROM latest_plays l LEFT JOIN marks m USING (listener_id)
WHERE l.fetched_at <= TIMESTAMP '2024-04-02 00:00:00'
GROUP BY l.listener_id"""
)


def dimension_churn_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of fetching: artists whose name or genres changed (a new
    version began that day, first sightings excluded) and tracks whose
    feature record differs from the previous record of the same track."""
    prepare(spark)
    versions = hi.artist_versions(landed.artist_responses(spark, source_dir))
    artist_changes = (
        versions.where(F.col("version") > 1)
        .groupBy(F.to_date("valid_from").alias("day"))
        .agg(F.count_distinct("artist_id").alias("artists_changed"))
    )
    recs = project_features(landed.feature_responses(spark, source_dir)).where(F.col("id").isNotNull())
    prev = with_previous(
        recs.withColumn("_m", F.struct(*MEASURES)), ["id"], ["fetched_at", "response_id", "position"], ["_m"]
    )
    changed = prev.where(F.col("prev_fetched_at").isNotNull() & ~F.col("_m").eqNullSafe(F.col("prev__m")))
    track_changes = changed.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count_distinct("id").alias("tracks_reanalysed")
    )
    return artist_changes.join(track_changes, "day", "full_outer").select(
        "day",
        F.coalesce("artists_changed", F.lit(0)).alias("artists_changed"),
        F.coalesce("tracks_reanalysed", F.lit(0)).alias("tracks_reanalysed"),
    )


_M = [m.strip() for m in MEASURE_LIST.split(",")]

DIMENSION_CHURN_DAILY_SQL = (
    "WITH "
    + _HISTORY_CTE
    + ","
    + FEATURE_RECORDS_CTE
    + f""",
a AS (
  SELECT CAST(valid_from AS DATE) AS day, count(DISTINCT artist_id) AS artists_changed
  FROM hist WHERE version > 1 GROUP BY 1
),
fo AS (
  SELECT id, fetched_at, struct_pack({', '.join(m + ' := ' + m for m in _M)}) AS m,
         lag(struct_pack({', '.join(m + ' := ' + m for m in _M)}))
           OVER (PARTITION BY id ORDER BY fetched_at, response_id, position) AS pm,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, position) AS rn
  FROM feature_recs WHERE id IS NOT NULL
),
t AS (
  SELECT CAST(fetched_at AS DATE) AS day, count(DISTINCT id) AS tracks_reanalysed
  FROM fo WHERE rn > 1 AND m IS DISTINCT FROM pm GROUP BY 1
)
SELECT COALESCE(a.day, t.day) AS day, COALESCE(artists_changed, 0) AS artists_changed,
       COALESCE(tracks_reanalysed, 0) AS tracks_reanalysed
FROM a FULL OUTER JOIN t ON a.day = t.day"""
)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC landing day and kind of problem (missing or invalid play time):
    how many distinct pages are rejected for it, how many items carry it,
    and how many listeners those pages belong to."""
    prepare(spark)
    checked = pg.with_page_checks(landed.play_pages(spark, source_dir))
    rejected = pg.distinct_pages(checked.where((F.col("null_items") + F.col("invalid_items")) > 0))
    kinds = F.explode(
        F.array(
            F.struct(F.lit("missing played_at").alias("problem"), F.col("null_items").alias("n")),
            F.struct(F.lit("invalid played_at").alias("problem"), F.col("invalid_items").alias("n")),
        )
    )
    per_kind = rejected.select(F.to_date("fetched_at").alias("landing_day"), "page_id", "listener_id", kinds.alias("k"))
    per_kind = per_kind.where(F.col("k.n") > 0)
    return per_kind.groupBy("landing_day", F.col("k.problem").alias("problem")).agg(
        F.count("*").alias("pages"),
        F.sum(F.col("k.n")).cast("bigint").alias("items"),
        F.count_distinct("listener_id").alias("listeners"),
    )


QUARANTINE_SUMMARY_SQL = (
    "WITH "
    + ITEMS_CTE
    + """,
bad AS (
  SELECT page_id, any_value(listener_id) AS listener_id, CAST(any_value(fetched_at) AS DATE) AS landing_day,
         count(*) FILTER (WHERE played_at_text IS NULL) AS missing,
         count(*) FILTER (WHERE played_at_text IS NOT NULL AND played_at IS NULL) AS invalid
  FROM items_parsed GROUP BY page_id HAVING count(*) FILTER (WHERE played_at IS NULL) > 0
)
SELECT landing_day, 'missing played_at' AS problem, count(*) AS pages, CAST(sum(missing) AS BIGINT) AS items,
       count(DISTINCT listener_id) AS listeners
FROM bad WHERE missing > 0 GROUP BY landing_day
UNION ALL
SELECT landing_day, 'invalid played_at', count(*), CAST(sum(invalid) AS BIGINT), count(DISTINCT listener_id)
FROM bad WHERE invalid > 0 GROUP BY landing_day"""
)
