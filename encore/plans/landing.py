"""Jobs over the landed payloads: flattening, validation, collapsing copies and
delivery reports.  Each takes a session and a source folder and returns a
DataFrame; only validation writes (the rejected pages, to quarantine)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import pages as pg
from encore.operators import plays as pl
from encore.operators import responses as rs
from encore.plans.sql_fragments import ITEMS_CTE, LATEST_PLAYS_CTE, MEASURE_LIST, genres_text_sql
from encore.session import new_work_dir, prepare
from encore.sources import landed


def flatten_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per item of every distinct landed page, valid or not."""
    prepare(spark)
    return pg.flatten_plays(pg.distinct_pages(landed.play_pages(spark, source_dir)))


FLATTEN_PLAYS_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT page_id, position, listener_id, fetched_at, played_at, played_at_text,
       track_id, track_name, artist_id, artist_name, album_name
FROM items_parsed"""
)


def validate_play_pages(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Pages to reject: an item's play time is missing or not a valid instant.

    The rejected pages are also written, unchanged and with their reason, to
    ``quarantine_dir`` (a fresh folder under the shared work folder by default).
    """
    prepare(spark)
    pages = landed.play_pages(spark, source_dir)
    whole = landed.play_pages(spark, source_dir, whole=True)
    pg.quarantine(pg.distinct_pages(pg.rejected_pages(whole)), quarantine_dir or new_work_dir(spark, "quarantine"))
    return pg.validate_play_pages(pages)


VALIDATE_PLAY_PAGES_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT p.page_id, p.listener_id, timezone('UTC', p.fetched_at) AS fetched_at,
       CAST(count(*) FILTER (WHERE i.played_at_text IS NULL) AS INTEGER) AS null_items,
       CAST(count(*) FILTER (WHERE i.played_at_text IS NOT NULL AND i.played_at IS NULL) AS INTEGER)
         AS invalid_items,
       CAST(len(p.items) AS INTEGER) AS items
FROM pages_d p JOIN items_parsed i USING (page_id)
GROUP BY p.page_id, p.listener_id, p.fetched_at, len(p.items)
HAVING count(*) FILTER (WHERE i.played_at IS NULL) > 0"""
)


def flatten_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per non-NULL artist record of every landed response."""
    prepare(spark)
    return rs.flatten_artists(landed.artist_responses(spark, source_dir))


ARTIST_RECORDS_CTE = """
artist_recs AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at,
         rec.id AS artist_id, rec.name AS artist_name, rec.genres AS genres
  FROM (SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
               generate_subscripts(artists, 1) - 1 AS position, unnest(artists) AS rec
        FROM artist_responses)
  WHERE rec IS NOT NULL
)"""

FLATTEN_ARTISTS_SQL = (
    "WITH "
    + ARTIST_RECORDS_CTE
    + "\nSELECT response_id, position, fetched_at, artist_id, artist_name, genres FROM artist_recs"
)


def genres_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each returned artist record's genre list as stored array-literal text."""
    prepare(spark)
    return rs.genres_text_per_record(landed.artist_responses(spark, source_dir))


GENRES_TO_TEXT_SQL = (
    "WITH "
    + ARTIST_RECORDS_CTE
    + f"\nSELECT response_id, position, artist_id, {genres_text_sql('genres')} AS genres_text FROM artist_recs"
)


def project_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per non-NULL feature record: id and the 13 measures."""
    prepare(spark)
    return rs.project_features(landed.feature_responses(spark, source_dir))


FEATURE_RECORDS_CTE = f"""
feature_recs AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at, rec.id AS id,
         {', '.join('rec.' + m.strip() + ' AS ' + m.strip() for m in MEASURE_LIST.split(','))}
  FROM (SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
               generate_subscripts(audio_features, 1) - 1 AS position, unnest(audio_features) AS rec
        FROM feature_responses)
  WHERE rec IS NOT NULL
)"""

PROJECT_FEATURES_SQL = (
    "WITH " + FEATURE_RECORDS_CTE + f"\nSELECT response_id, position, fetched_at, id, {MEASURE_LIST} FROM feature_recs"
)


def latest_play_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """All copies of each play from accepted pages collapsed, last copy winning."""
    prepare(spark)
    return pl.latest_play_per_key(landed.play_pages(spark, source_dir))


LATEST_PLAY_PER_KEY_SQL = (
    "WITH "
    + LATEST_PLAYS_CTE
    + """
SELECT listener_id, played_at, page_id, track_id, track_name, artist_id, artist_name, album_name, copies
FROM latest_plays"""
)


def latest_artist_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every artist seen in the landed responses."""
    prepare(spark)
    return rs.latest_artist_per_key(landed.artist_responses(spark, source_dir))


LATEST_ARTIST_PER_KEY_SQL = (
    "WITH "
    + ARTIST_RECORDS_CTE
    + """
SELECT artist_id, artist_name, genres, fetched_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w,
         count(DISTINCT struct_pack(n := artist_name, g := genres)) OVER (PARTITION BY artist_id) AS versions
  FROM artist_recs WHERE artist_id IS NOT NULL) WHERE _w = 1"""
)


def latest_feature_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current audio-feature record of every track seen in the landed responses."""
    prepare(spark)
    return rs.latest_feature_per_key(landed.feature_responses(spark, source_dir))


LATEST_FEATURE_PER_KEY_SQL = (
    "WITH "
    + FEATURE_RECORDS_CTE
    + f"""
SELECT id, {MEASURE_LIST}, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w
  FROM feature_recs WHERE id IS NOT NULL) WHERE _w = 1"""
)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play keys that would break the raw table's primary key."""
    prepare(spark)
    return pl.primary_key_violations(landed.play_pages(spark, source_dir))


PRIMARY_KEY_VIOLATIONS_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT listener_id, played_at, count(*) AS occurrences, count(DISTINCT page_id) AS pages
FROM items_parsed GROUP BY listener_id, played_at
HAVING played_at IS NULL OR count(*) >= 2"""
)


def late_plays_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays delivered at or before their page's request cursor."""
    prepare(spark)
    return pl.late_plays_report(landed.play_pages(spark, source_dir))


LATE_PLAYS_REPORT_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT page_id, position, listener_id, played_at, after_ms, after_ms - epoch_us(played_at) // 1000 AS lateness_ms
FROM items_ok WHERE epoch_us(played_at) // 1000 <= after_ms"""
)


def overlapping_pages_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays delivered by more than one page, and whether the copies disagree."""
    prepare(spark)
    return pl.overlapping_pages_report(landed.play_pages(spark, source_dir))


OVERLAPPING_PAGES_REPORT_SQL = (
    "WITH "
    + ITEMS_CTE
    + """
SELECT listener_id, played_at, count(DISTINCT page_id) AS pages, count(*) AS copies,
       count(DISTINCT struct_pack(a := track_id, b := track_name, c := artist_id, d := album_name)) > 1 AS differing
FROM items_ok GROUP BY listener_id, played_at HAVING count(DISTINCT page_id) >= 2"""
)
