"""Jobs that mend the listening history: plays that hourly runs never reach, stretches that
were never fetched, plays of local files without ids, and tables that were lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.timeparse import cursor_or_lookback, run_stamp, ts_lit
from encore.operators import coverage
from encore.operators import enrich as en
from encore.operators import lookup as lk
from encore.operators import merge as mg
from encore.operators import pages as pg
from encore.operators.cursor import LOOKBACK_DAYS
from encore.operators.latest import latest_by
from encore.operators.plays import collapse_plays
from encore.plans import jobs, runs
from encore.plans.increment import AFTER_CURSOR_CTE, ARTIST_RECS_BY_RUN, FEATURE_RECS_BY_RUN
from encore.plans.sql_fragments import ITEMS_CTE, MEASURE_LIST, genres_text_sql
from encore.schemas import FEATURES_RAW, MEASURES, PLAY_COLUMNS, PLAY_KEY, measure_type
from encore.session import prepare
from encore.sources import archive, landed
from encore.sources.store import TableStore


def take_in_missed_plays(
    store: TableStore,
    pages: DataFrame,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
    run_ts: dt.datetime | str,
    quarantine_dir: str | None = None,
) -> dict:
    """Store and enrich landed plays at or before their listener's cursor that aren't stored.

    Hourly runs only take in what lies after the cursor, so a play that lands late stays out
    for good.  The raw plays are written last: until then a rerun finds the same plays missing.
    """
    pages = pages.where(F.col("fetched_at") <= ts_lit(run_ts))
    rejected = jobs.quarantine_rejected(store, pages, quarantine_dir)
    marks = store.high_water_marks().select("listener_id", "high_water")
    cursor = cursor_or_lookback(F.col("high_water"), run_ts, LOOKBACK_DAYS)
    behind = pg.accepted_items(pages).join(marks, "listener_id", "left").where(F.col("played_at") <= cursor)
    missed = behind.join(store.read("plays_raw").select(*PLAY_KEY), PLAY_KEY, "left_anti")
    plays, counts = store.counted("missed_plays", collapse_plays(missed).select(*PLAY_KEY, *PLAY_COLUMNS), recovered=F.count(F.lit(1)))
    if counts["recovered"]:
        label = f"recover-{run_stamp(run_ts)}"
        artists = store.once("missed_artists", lk.lookup_artists(plays, artist_responses, run_ts))
        ids = plays.where(F.col("track_id").isNotNull()).select(F.col("track_id").alias("id")).distinct()
        features = store.once("missed_features", lk.latest_features_for(ids, feature_responses, run_ts))
        store.merge("artists_raw", artists, lambda stored: mg.upsert_artists(stored, artists, run_ts), label)
        store.merge("features_raw", features, lambda stored: mg.upsert_features(stored, features, run_ts), label)
        rows = store.once("missed_enriched", en.enrich(plays, store.read("artists_raw"), store.read("features_raw")))
        store.merge("plays_enriched", rows, lambda stored: mg.upsert_enriched(stored, rows, run_ts), label)
        store.merge("plays_raw", plays, lambda stored: mg.mark_processed(mg.upsert_plays(stored, plays, run_ts), plays), label)
    return counts | {"rejected_pages": rejected}


def recover_missed_plays(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = runs.RUN_TS) -> DataFrame:
    """Take in all landed plays behind the cursors; returns the wide table."""
    store = runs.open_store(spark, source_dir)
    take_in_missed_plays(store, *runs.landed_inputs(spark, source_dir), run_ts, quarantine_dir=f"{store.root}/_quarantine")
    return store.read("plays_enriched")


def _plain(name: str) -> Column:
    """A name in lower case with single spaces, NULL if it is blank."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(plain != "", plain)


def identify_plays(store: TableStore, run_ts: dt.datetime | str) -> dict:
    """Give plays without a track id the ids that the same song mostly has elsewhere, and flag them pending.

    Only play dates on which a play gains its ids are written.
    """
    song = ["song_track", "song_artist"]
    plays = store.read("plays_raw").select("*", _plain("track_name").alias(song[0]), _plain("artist_name").alias(song[1]))
    unknown = plays.where(F.col("track_id").isNull())
    counts = plays.where("track_id IS NOT NULL AND artist_id IS NOT NULL").groupBy(*song, "track_id", "artist_id").agg(F.count("*").alias("n"))
    best = counts.groupBy(*song).agg(F.min(F.struct((-F.col("n")).alias("n"), "track_id", "artist_id")).alias("ids"))
    songs = store.once("songs", best.join(unknown.select(*song).distinct(), song, "left_semi"))
    found, gained = store.counted("identified", unknown.join(songs, song, "left_semi").select(*PLAY_KEY), identified=F.count(F.lit(1)))

    def with_ids(stored: DataFrame) -> DataFrame:
        named = stored.select("*", _plain("track_name").alias(song[0]), _plain("artist_name").alias(song[1])).join(songs, song, "left")
        new = {"track_id": F.col("ids.track_id"), "artist_id": F.col("ids.artist_id"), "updated_at": ts_lit(run_ts), "transformed": F.lit(False)}
        gains = F.col("track_id").isNull() & F.col("ids").isNotNull()
        return named.select(*[F.when(gains, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in stored.columns])

    store.merge("plays_raw", found, with_ids, f"identify-{run_stamp(run_ts)}")
    return gained


def identify_local_files(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str = runs.RUN_TS) -> DataFrame:
    """Find the ids of plays of local files by song; returns the raw play table."""
    store = runs.open_store(spark, source_dir)
    identify_plays(store, run_ts)
    return store.read("plays_raw")


def unfetched_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of each listener's history to fetch again, as no accepted page surely covers them."""
    prepare(spark)
    return coverage.unfetched_history(landed.play_pages(spark, source_dir))


RECOVER_MISSED_PLAYS_SQL = runs.upsert_into_enriched(
    f"WITH {AFTER_CURSOR_CTE},{ARTIST_RECS_BY_RUN},{FEATURE_RECS_BY_RUN}"
    + f""",
plays AS (
  SELECT l.listener_id, l.played_at, l.track_id, l.track_name, l.artist_id, l.artist_name, l.album_name
  FROM latest_plays l LEFT JOIN marks m USING (listener_id)
  WHERE l.played_at <= COALESCE(m.high_water, TIMESTAMP '2024-03-03 00:00:00') AND NOT EXISTS (
    SELECT 1 FROM stored_plays s WHERE s.listener_id = l.listener_id AND timezone('UTC', s.played_at) = l.played_at)
),
new_art AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS _w2
                 FROM artist_recs WHERE artist_id IS NOT NULL) WHERE _w2 = 1
),
artists AS (
  SELECT artist_id, genres FROM stored_artists WHERE artist_id NOT IN (SELECT artist_id FROM new_art)
  UNION ALL SELECT artist_id, {genres_text_sql('genres')} FROM new_art
),
features AS (
  SELECT id, {MEASURE_LIST} FROM stored_features WHERE id NOT IN (SELECT id FROM feature_latest)
  UNION ALL SELECT id, {MEASURE_LIST} FROM feature_latest
),
rows AS ({runs.ENRICH_ROWS})"""
)

IDENTIFY_LOCAL_FILES_SQL = r"""
WITH named AS (
  SELECT *, nullif(trim(regexp_replace(lower(track_name), '\s+', ' ', 'g')), '') AS song,
         nullif(trim(regexp_replace(lower(artist_name), '\s+', ' ', 'g')), '') AS singer
  FROM stored_plays
), ids AS (
  SELECT song, singer, track_id, artist_id FROM named
  WHERE track_id IS NOT NULL AND artist_id IS NOT NULL AND song IS NOT NULL AND singer IS NOT NULL
  GROUP BY song, singer, track_id, artist_id QUALIFY row_number() OVER (PARTITION BY song, singer ORDER BY count(*) DESC, track_id, artist_id) = 1
)
SELECT n.listener_id, timezone('UTC', n.played_at) AS played_at, coalesce(n.track_id, i.track_id) AS track_id, n.track_name,
       CASE WHEN i.track_id IS NULL THEN n.artist_id ELSE i.artist_id END AS artist_id, n.artist_name, n.album_name,
       CASE WHEN i.track_id IS NULL THEN timezone('UTC', n.updated_at) ELSE TIMESTAMP '2024-04-02 00:00:00' END AS updated_at,
       CASE WHEN i.track_id IS NULL THEN n.transformed ELSE FALSE END AS transformed
FROM named n LEFT JOIN ids i ON n.track_id IS NULL AND n.song = i.song AND n.singer = i.singer"""

# A gap starts at an end that no stretch reaches beyond, and lasts until the next start.
UNFETCHED_HISTORY_SQL = (
    "WITH "
    + ITEMS_CTE
    + """,
asked AS (SELECT page_id, listener_id, make_timestamp(after_ms * 1000) AS after, timezone('UTC', fetched_at) AS fetched,
                 coalesce(len(items), 0) AS n FROM pages_d),
stretches AS (
  SELECT listener_id, after AS s, fetched AS e FROM asked WHERE n < 50 AND page_id NOT IN (SELECT page_id FROM bad_pages)
  UNION ALL
  SELECT a.listener_id, min(i.played_at), max(i.played_at) FROM asked a JOIN items_ok i USING (page_id)
  WHERE n >= 50 AND i.played_at > after GROUP BY a.page_id, a.listener_id
),
span AS (SELECT listener_id, min(after) AS lo, max(fetched) AS hi FROM asked GROUP BY 1),
known AS (SELECT * FROM stretches WHERE s <= e UNION ALL SELECT listener_id, lo, lo FROM span UNION ALL SELECT listener_id, hi, hi FROM span),
ends AS (SELECT DISTINCT k.listener_id, e FROM known k JOIN span USING (listener_id) WHERE e < hi)
SELECT listener_id, e AS gap_start, (SELECT min(s) FROM known k WHERE k.listener_id = ends.listener_id AND k.s > ends.e) AS gap_end,
       epoch_us(e) // 1000 AS refetch_after_ms
FROM ends WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.listener_id = ends.listener_id AND k.s <= ends.e AND k.e > ends.e)"""
)


ARTISTS_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("index", "artist_id", "artist_name", "genres")] + [T.StructField("updated_at", T.TimestampType())]
)
FEATURES_CSV_SCHEMA = T.StructType(
    [T.StructField("index", T.StringType()), T.StructField("id", T.StringType())]
    + [T.StructField(m, measure_type(m)) for m in MEASURES]
    + [T.StructField("updated_at", T.TimestampType())]
)


def restore_tables(store: TableStore, archive_dir: str) -> None:
    """Rebuild the three raw tables from nothing but the CSV archives of past runs.

    Runs count in the order of their stamps: a later one replaces all columns of a key, as
    its upsert did.  All runs are read in one pass, and each key keeps its latest row.
    Restored plays are pending, so the next enrichment makes their wide rows anew.  The
    plays are written last; until then a rerun starts over.
    """

    def newest(dataset: str, schema: T.StructType, key: list[str]) -> DataFrame:
        values = [c for c in schema.fieldNames() if c not in ("index", *key)]
        return latest_by(archive.read_runs(store.spark, archive_dir, dataset, schema), key, ["run_stamp"], values)

    artists = newest("artists_raw", ARTISTS_CSV_SCHEMA, ["artist_id"]).withColumn("genres", F.from_json("genres", "array<string>"))
    features = newest("audio_features_raw", FEATURES_CSV_SCHEMA, ["id"]).drop("run_stamp")
    no_features = store.spark.createDataFrame([], FEATURES_RAW)
    plays = newest("recent_plays_raw", runs.PLAYS_CSV_SCHEMA, PLAY_KEY)
    store.write("artists_raw", mg.artist_batch_rows(artists.withColumnRenamed("updated_at", "fetched_at"), None), whole=True, label="restore")
    store.write("features_raw", mg.merge_features(no_features, features), whole=True, label="restore")
    store.write("plays_raw", plays, whole=True, label="restore")
