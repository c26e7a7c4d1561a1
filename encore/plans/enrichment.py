"""Read-only jobs over the stored tables: the enrichment query, a full rebuild
of the wide table, and the data-quality reports that watch the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparse import utc_date
from encore.operators import enrich as en
from encore.plans.sql_fragments import MEASURE_LIST
from encore.schemas import PLAY_KEY
from encore.session import prepare
from encore.sources import landed

NOW = "2024-04-02T00:00:00Z"

_M = [m.strip() for m in MEASURE_LIST.split(",")]


def enrich_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending plays left-joined to artist genres and track features."""
    prepare(spark)
    return en.enrich_join(
        landed.stored_plays(spark, source_dir),
        landed.stored_artists(spark, source_dir),
        landed.stored_features(spark, source_dir),
    )


_ENRICH_SELECT = f"""
SELECT p.listener_id, timezone('UTC', p.played_at) AS played_at, p.track_id, p.track_name, p.artist_id,
       p.artist_name, p.album_name, a.genres, {', '.join('f.' + m for m in _M)}"""

ENRICH_JOIN_SQL = (
    _ENRICH_SELECT
    + """
FROM stored_plays p
LEFT JOIN stored_artists a ON p.artist_id = a.artist_id
LEFT JOIN stored_features f ON p.track_id = f.id
WHERE p.transformed = FALSE"""
)


def rebuild_enriched_full(spark: SparkSession, source_dir: str, now: dt.datetime | str = NOW) -> DataFrame:
    """Whole wide table recomputed from all stored plays and current dimensions."""
    prepare(spark)
    return en.rebuild_enriched(
        landed.stored_plays(spark, source_dir),
        landed.stored_artists(spark, source_dir),
        landed.stored_features(spark, source_dir),
        landed.stored_enriched(spark, source_dir),
        now,
    )


REBUILD_ENRICHED_FULL_SQL = (
    _ENRICH_SELECT
    + """,
       CASE WHEN e.listener_id IS NOT NULL THEN timezone('UTC', e.updated_at)
            ELSE TIMESTAMP '2024-04-02 00:00:00' END AS updated_at
FROM stored_plays p
LEFT JOIN stored_artists a ON p.artist_id = a.artist_id
LEFT JOIN stored_features f ON p.track_id = f.id
LEFT JOIN stored_enriched e ON p.listener_id = e.listener_id AND p.played_at = e.played_at"""
)


def stale_enriched_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide rows whose genres or audio features no longer match the dimensions."""
    prepare(spark)
    return en.stale_enriched_rows(
        landed.stored_enriched(spark, source_dir),
        landed.stored_artists(spark, source_dir),
        landed.stored_features(spark, source_dir),
    )


STALE_ENRICHED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT e.listener_id, timezone('UTC', e.played_at) AS played_at, e.artist_id, e.track_id,
         e.genres IS DISTINCT FROM a.genres AS genres_stale,
         ({' OR '.join(f'e.{m} IS DISTINCT FROM f.{m}' for m in _M)}) AS features_stale,
         a.genres AS current_genres
  FROM stored_enriched e
  LEFT JOIN stored_artists a ON e.artist_id = a.artist_id
  LEFT JOIN stored_features f ON e.track_id = f.id)
WHERE genres_stale OR features_stale"""


def plays_missing_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist ids referenced by stored plays but absent from the artist table."""
    prepare(spark)
    plays = landed.stored_plays(spark, source_dir).where(F.col("artist_id").isNotNull())
    missing = plays.join(landed.stored_artists(spark, source_dir).select("artist_id"), "artist_id", "left_anti")
    return missing.groupBy("artist_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )


PLAYS_MISSING_ARTIST_SQL = """
SELECT artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       min(timezone('UTC', played_at)) AS first_played, max(timezone('UTC', played_at)) AS last_played
FROM stored_plays
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM stored_artists)
GROUP BY artist_id"""


def plays_missing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track ids referenced by stored plays but absent from the feature table."""
    prepare(spark)
    plays = landed.stored_plays(spark, source_dir).where(F.col("track_id").isNotNull())
    missing = plays.join(
        landed.stored_features(spark, source_dir).select(F.col("id").alias("track_id")), "track_id", "left_anti"
    )
    # Latest play wins the name: largest played_at, then smallest listener.
    latest = F.max(F.struct("played_at", (-F.col("listener_id")).alias("neg_listener"), "track_name"))
    return missing.groupBy("track_id").agg(
        latest["track_name"].alias("track_name"),
        F.count("*").alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
    )


PLAYS_MISSING_FEATURES_SQL = """
SELECT track_id, arg_max_null(track_name, struct_pack(p := played_at, l := -listener_id)) AS track_name,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM stored_plays
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM stored_features)
GROUP BY track_id"""


def pending_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener and play day: plays still pending or with an undefined flag."""
    prepare(spark)
    plays = landed.stored_plays(spark, source_dir)
    flag = F.col("transformed")
    grouped = plays.groupBy("listener_id", utc_date(F.col("played_at")).alias("play_date")).agg(
        F.count(F.when(flag == F.lit(False), 1)).alias("pending"),
        F.count(F.when(flag.isNull(), 1)).alias("undefined"),
        F.count(F.when(flag == F.lit(True), 1)).alias("processed"),
        F.min(F.when(flag == F.lit(False), F.col("played_at"))).alias("oldest_pending"),
    )
    return grouped.where((F.col("pending") + F.col("undefined")) > 0)


PENDING_BACKLOG_SQL = """
SELECT listener_id, CAST(timezone('UTC', played_at) AS DATE) AS play_date,
       count(*) FILTER (WHERE transformed = FALSE) AS pending,
       count(*) FILTER (WHERE transformed IS NULL) AS undefined,
       count(*) FILTER (WHERE transformed = TRUE) AS processed,
       min(timezone('UTC', played_at)) FILTER (WHERE transformed = FALSE) AS oldest_pending
FROM stored_plays GROUP BY 1, 2
HAVING count(*) FILTER (WHERE transformed = FALSE OR transformed IS NULL) > 0"""


def reconcile_raw_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per play day, the raw play table against the wide table."""
    prepare(spark)
    raw = landed.stored_plays(spark, source_dir).select(*PLAY_KEY, "transformed", F.lit(True).alias("_raw"))
    wide = landed.stored_enriched(spark, source_dir).select(*PLAY_KEY, F.lit(True).alias("_wide"))
    # Keys are unique in both tables, so one full outer join on the key
    # classifies every row; grouping by date then needs no second shuffle of plays.
    both = raw.join(wide, PLAY_KEY, "full_outer")
    return both.groupBy(utc_date(F.col("played_at")).alias("play_date")).agg(
        F.count("_raw").alias("raw_rows"),
        F.count("_wide").alias("enriched_rows"),
        F.count(F.when(F.col("transformed") == F.lit(False), 1)).alias("pending"),
        F.count(F.when((F.col("transformed") == F.lit(True)) & F.col("_wide").isNull(), 1)).alias("processed_missing"),
        F.count(F.when(F.col("_raw").isNull(), 1)).alias("orphan_enriched"),
    )


RECONCILE_RAW_ENRICHED_SQL = """
WITH r AS (SELECT DISTINCT listener_id, played_at, transformed FROM stored_plays),
     e AS (SELECT DISTINCT listener_id, played_at FROM stored_enriched),
     j AS (SELECT COALESCE(r.played_at, e.played_at) AS played_at, r.listener_id AS rl, e.listener_id AS el,
                  r.transformed
           FROM r FULL OUTER JOIN e ON r.listener_id = e.listener_id AND r.played_at = e.played_at)
SELECT CAST(timezone('UTC', played_at) AS DATE) AS play_date,
       count(rl) AS raw_rows, count(el) AS enriched_rows,
       count(*) FILTER (WHERE transformed = FALSE) AS pending,
       count(*) FILTER (WHERE transformed = TRUE AND el IS NULL) AS processed_missing,
       count(*) FILTER (WHERE rl IS NULL) AS orphan_enriched
FROM j GROUP BY 1"""


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null (and blank) counts of every column of the four stored tables.

    One scan per table computes all its counts in a single aggregation; the
    wide result is then unpivoted into one row per column.
    """
    prepare(spark)
    out = None
    for name in ("stored_plays", "stored_artists", "stored_features", "stored_enriched"):
        df = landed.read_table(spark, source_dir, name)
        aggs = [F.count("*").alias("_rows")]
        for f in df.schema.fields:
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
            blank = F.count(F.when(~F.col(f.name).rlike(r"\S"), 1)) if f.dataType.typeName() == "string" else F.lit(0)
            aggs.append(blank.cast("bigint").alias(f"e_{f.name}"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("n"), F.col(f"e_{f.name}").alias("e"))
                for f in df.schema.fields
            ]
        )
        long = wide.select(F.col("_rows"), F.explode(entries).alias("c")).select(
            F.lit(name).alias("table_name"),
            F.col("c.column_name").alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col("c.n").alias("null_count"),
            F.col("c.e").alias("empty_count"),
        )
        out = long if out is None else out.unionByName(long)
    return out


def _null_profile_sql() -> str:
    from encore.schemas import SOURCE_TABLES

    parts = []
    for name in ("stored_plays", "stored_artists", "stored_features", "stored_enriched"):
        for f in SOURCE_TABLES[name].fields:
            blank = (
                f"count(*) FILTER (WHERE trim({f.name}) = '')" if f.dataType.typeName() == "string" else "CAST(0 AS BIGINT)"
            )
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({f.name}) AS null_count, {blank} AS empty_count FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()
