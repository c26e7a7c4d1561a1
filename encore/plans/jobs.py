"""The write jobs: hourly ingestion, enrichment, the hourly run, a bulk first
load and the single-table maintenance upserts.

Order of writes in an ingestion run: artist and feature dimensions first,
plays last.  The cursor is derived from the plays table, so if a run stops
after the dimensions are written, the rerun takes in the same plays again and
the dimension upserts repeat idempotently; no play is ever stranded behind
the cursor without its lookups.  The batch of new plays is written and read
back before any table is touched, which fixes it for the rest of the run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparse import run_stamp, ts_lit
from encore.operators import cursor as cu
from encore.operators import enrich as en
from encore.operators import lookup as lk
from encore.operators import merge as mg
from encore.operators import pages as pg
from encore.operators.plays import collapse_plays
from encore.operators.responses import latest_artist_per_key, latest_feature_per_key
from encore.schemas import MEASURES, PLAY_COLUMNS, PLAY_KEY
from encore.sources import archive
from encore.sources.store import TableStore

log = logging.getLogger("encore.jobs")


def _landed_by(df: DataFrame, run_ts) -> DataFrame:
    return df.where(F.col("fetched_at") <= ts_lit(run_ts))


def quarantine_rejected(store: TableStore, pages: DataFrame, quarantine_dir: str | None) -> int:
    """Write rejected pages (unchanged, with a reason) and return how many."""
    rejected, counts = store.counted("rejected_pages", pg.distinct_pages(pg.rejected_pages(pages)), pages=F.count(F.lit(1)))
    if quarantine_dir is not None and counts["pages"]:
        pg.quarantine(rejected.withColumn("quarantined_at", F.current_timestamp()), quarantine_dir)
    return counts["pages"]


#: Ranges of listener ids over which plays are counted for the archive's index.
INDEX_RANGES = 1000


def play_index(batch: DataFrame) -> DataFrame:
    """0-based position of each play when ordered by listener, then play time.

    Listener ids are cut into ranges.  A play's position is the number of plays in
    lower ranges, of lower listeners in its range, and of earlier ones of its listener.
    """
    low, high = batch.agg(F.min("listener_id"), F.max("listener_id")).first()
    width = ((high or 0) - (low or 0)) // INDEX_RANGES + 1
    per_listener = batch.groupBy("listener_id").agg(F.count("*").alias("_n"))
    per_listener = per_listener.withColumn("_range", F.expr(f"(listener_id - {low or 0}) div {width}"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_listener.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", F.sum("_n").over(before).alias("_lower"))
    inside = Window.partitionBy("_range").orderBy("listener_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_listener.withColumn("_inside", F.sum("_n").over(inside)).join(ranges, "_range").select(
        "listener_id", (F.coalesce("_lower", F.lit(0)) + F.coalesce("_inside", F.lit(0))).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("listener_id").orderBy("played_at")) - 1
    return batch.join(offsets, "listener_id").withColumn("index", (F.col("_offset") + within).cast("bigint")).drop(
        "_offset"
    )


def archive_batches(
    plays: DataFrame, artists: DataFrame, features: DataFrame, archive_dir: str, run_ts
) -> dict[str, str]:
    """Write the run's three batches as CSV datasets labelled with the run stamp."""
    stamp = run_stamp(run_ts)
    indexed = play_index(plays).cache()
    plays_out = indexed.select(
        "index", *PLAY_KEY, *PLAY_COLUMNS, F.lit(False).alias("transformed"), ts_lit(run_ts).alias("updated_at")
    )
    artists_out = artists.select(
        F.col("artist_id").alias("index"),
        "artist_id",
        "artist_name",
        F.to_json("genres").alias("genres"),
        ts_lit(run_ts).alias("updated_at"),
    )
    features_out = features.join(indexed.select(*PLAY_KEY, "index"), PLAY_KEY).select(
        "index", "id", *MEASURES, ts_lit(run_ts).alias("updated_at")
    )
    paths = {
        "plays": archive.write_csv(plays_out, archive_dir, "recent_plays_raw", stamp),
        "artists": archive.write_csv(artists_out, archive_dir, "artists_raw", stamp),
        "features": archive.write_csv(features_out, archive_dir, "audio_features_raw", stamp),
    }
    indexed.unpersist()
    return paths


def ingest_increment(
    store: TableStore,
    pages: DataFrame,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
    run_ts: dt.datetime | str,
    limit: int | None = cu.RUN_LIMIT,
    archive_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> dict:
    """One cursor-driven run from landed pages into the three raw tables.

    A run is taken in once: if the plays of this run stamp were already
    written (a rerun after a stop), ingestion reports so and writes nothing.
    """
    label = f"ingest-{run_stamp(run_ts)}"
    if store.has_version("plays_raw", label):
        return {"run_stamp": run_stamp(run_ts), "status": "already loaded"}
    pages = _landed_by(pages, run_ts)
    rejected = quarantine_rejected(store, pages, quarantine_dir)
    batch, counts = store.counted(
        "plays_batch", cu.next_plays(pages, store.high_water_marks(), run_ts, limit),
        plays=F.count(F.lit(1)), listeners=F.count_if(F.col("rank") == 1), longest=F.max("rank"),
    )
    summary = {
        "run_stamp": run_stamp(run_ts),
        "status": "loaded" if counts["plays"] else "skipped",
        "plays": counts["plays"],
        "listeners": counts["listeners"],
        # True when some listener had at least as many new plays as the cap allows.
        "capped": limit is not None and counts["longest"] >= limit,
        "artists": 0,
        "feature_records": 0,
        "rejected_pages": rejected,
    }
    log.info("run %s fetched %d plays", summary["run_stamp"], counts["plays"])
    if not counts["plays"]:
        return summary

    mg.enforce_primary_key(batch, PLAY_KEY, "plays batch")
    artists, found = store.counted("artists_batch", lk.lookup_artists(batch, artist_responses, run_ts), artists=F.count(F.lit(1)))
    mg.enforce_primary_key(artists, ["artist_id"], "artists batch")
    features, records = store.counted(
        "features_batch", lk.lookup_features(batch, feature_responses, run_ts), feature_records=F.count(F.lit(1))
    )
    summary |= found | records
    if archive_dir:
        archive_batches(batch, artists, features, archive_dir, run_ts)

    # Dimensions first, plays last.
    one_per_track = features.select("id", *MEASURES).dropDuplicates(["id"])
    load(store, batch, artists, one_per_track, run_ts, label)
    return summary


def load(store: TableStore, plays: DataFrame, artists: DataFrame, features: DataFrame, run_ts: dt.datetime | str, label: str) -> None:
    """Upsert a batch into the three raw tables, the plays last, since cursors come from them."""
    store.upsert("artists_raw", mg.artist_batch_rows(artists, run_ts), label=label)
    store.upsert("features_raw", mg.feature_batch_rows(features, run_ts), mg.kept_features(), label)
    store.upsert("plays_raw", mg.play_batch_rows(plays, run_ts), label=label)


def enrich_pending(store: TableStore, now: dt.datetime | str) -> dict:
    """Enrich every pending play into the wide table, then flag exactly those plays.

    The wide table is written before the flags, so a stop in between only
    repeats an idempotent upsert.  Only play dates with pending plays are read
    and rewritten; the store's marks tell which these are.
    """
    dates = store.pending_dates()
    if not dates:
        return {"enriched": 0}
    label = f"enrich-{run_stamp(now)}"
    plays = store.read("plays_raw", dates)
    waiting = en.enrich_join(plays, store.read("artists_raw"), store.read("features_raw"))
    rows, counts = store.counted("enrich_batch", waiting, enriched=F.count(F.lit(1)))
    store.upsert("plays_enriched", rows, {"updated_at": ts_lit(now)}, label)
    # A version never changes, so the pending plays among these are those just enriched.
    store.write("plays_raw", mg.mark_processed(plays), label=label, in_place=True)
    return counts


def hourly_run(
    store: TableStore,
    pages: DataFrame,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
    run_ts: dt.datetime | str,
    limit: int | None = cu.RUN_LIMIT,
    archive_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> dict:
    """Ingestion, then enrichment of everything pending (also after a skip).

    The scheduler starts one run at a time on a store.
    """
    summary = ingest_increment(store, pages, artist_responses, feature_responses, run_ts, limit, archive_dir, quarantine_dir)
    return summary | enrich_pending(store, run_ts)


def backfill_full_load(
    store: TableStore,
    pages: DataFrame,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
    run_ts: dt.datetime | str,
    quarantine_dir: str | None = None,
) -> dict:
    """Bulk load of every accepted landed play: no cursor, no cap, late plays
    included; artist and feature tables refreshed for everything loaded."""
    pages = _landed_by(pages, run_ts)
    rejected = quarantine_rejected(store, pages, quarantine_dir)
    landed = collapse_plays(pg.accepted_items(pages)).select(*PLAY_KEY, *PLAY_COLUMNS)
    plays, counts = store.counted("backfill_plays", landed, plays=F.count(F.lit(1)))
    artists = store.once("backfill_artists", lk.lookup_artists(plays, artist_responses, run_ts))
    ids = plays.where(F.col("track_id").isNotNull()).select(F.col("track_id").alias("id")).distinct()
    features = store.once("backfill_features", lk.latest_features_for(ids, feature_responses, run_ts))
    load(store, plays, artists, features, run_ts, f"backfill-{run_stamp(run_ts)}")
    return counts | {"rejected_pages": rejected}


def upsert_play_batch(store: TableStore, pages: DataFrame, run_ts, quarantine_dir: str | None = None) -> int:
    """Upsert the plays of a set of landed pages (copies collapsed within the
    batch); pages with a bad play time are quarantined, not loaded.  Returns
    the number of play dates written."""
    quarantine_rejected(store, pages, quarantine_dir)
    plays = store.once("play_batch", collapse_plays(pg.accepted_items(pages)).select(*PLAY_KEY, *PLAY_COLUMNS))
    return len(store.merge("plays_raw", plays, lambda stored: mg.upsert_plays(stored, plays, run_ts)))


def upsert_artist_records(store: TableStore, responses: DataFrame, run_ts) -> None:
    """Upsert the latest landed record of every artist."""
    latest = store.once("artist_records", latest_artist_per_key(responses))
    store.merge("artists_raw", latest, lambda stored: mg.upsert_artists(stored, latest, run_ts))


def upsert_feature_records(store: TableStore, responses: DataFrame, run_ts) -> None:
    """Upsert the latest landed record of every track."""
    latest = store.once("feature_records", latest_feature_per_key(responses))
    store.merge("features_raw", latest, lambda stored: mg.upsert_features(stored, latest, run_ts))


def reenrich_day(store: TableStore, day: dt.date, now) -> None:
    """Re-enrich every stored play of one play date with current dimensions,
    keeping first-enriched times; flags are not touched."""
    rows = en.enrich(store.read("plays_raw", [day]), store.read("artists_raw"), store.read("features_raw"))
    store.write("plays_enriched", mg.upsert_enriched(store.read("plays_enriched", [day]), store.once("reenrich", rows), now))


def mark_all_processed(store: TableStore) -> None:
    """Flag every pending play processed, rewriting only dates that hold one."""
    if dates := store.pending_dates():
        store.write("plays_raw", mg.mark_processed(store.read("plays_raw", dates)), in_place=True)


def repair_enrichment_gaps(store: TableStore, artist_responses: DataFrame, feature_responses: DataFrame, run_ts: dt.datetime | str) -> dict:
    """Fill genres and measures that no lookup had when a play was enriched.

    A row with an artist but no genres takes the latest record landed by ``run_ts``, else the
    artist table's row; a row with a track but no measure likewise.  Nothing else in the
    wide table changes, and only dates on which a value is found are written.
    """
    no_genres = F.col("artist_id").isNotNull() & F.col("genres").isNull()
    no_measures = F.col("track_id").isNotNull() & F.coalesce(*[F.col(m).cast("string") for m in MEASURES]).isNull()
    wide = store.read("plays_enriched")
    gaps, counts = store.counted("gaps", wide.where(no_genres | no_measures), gaps=F.count(F.lit(1)))
    artists = store.once("gap_artists", lk.lookup_artists(gaps.where(no_genres), artist_responses, run_ts))
    ids = gaps.where(no_measures).select(F.col("track_id").alias("id")).distinct()
    features = store.once("gap_features", lk.latest_features_for(ids, feature_responses, run_ts))

    known_artists = mg.upsert_artists(store.read("artists_raw"), artists, run_ts)
    known_features = mg.upsert_features(store.read("features_raw"), features, run_ts)
    found = en.enrich(gaps, known_artists, known_features).select(
        *PLAY_KEY, F.col("genres").alias("found_genres"), F.struct(*MEASURES).alias("found")
    )
    filled = gaps.join(found, PLAY_KEY).withColumns(
        {"genres": F.coalesce("genres", "found_genres")} | {m: F.when(no_measures, F.col(f"found.{m}")).otherwise(F.col(m)) for m in MEASURES}
    )
    better = (no_genres & F.col("found_genres").isNotNull()) | (no_measures & F.coalesce(*[F.col(f"found.{m}").cast("string") for m in MEASURES]).isNotNull())
    gained = gaps.join(found, PLAY_KEY).where(better).select(*PLAY_KEY)
    filled, repaired = store.counted("filled", filled.select(*wide.columns).join(gained, PLAY_KEY, "left_semi"), repaired=F.count(F.lit(1)))
    if repaired["repaired"]:
        label = f"repair-{run_stamp(run_ts)}"
        store.merge("artists_raw", artists, lambda stored: mg.upsert_artists(stored, artists, run_ts), label)
        store.merge("features_raw", features, lambda stored: mg.upsert_features(stored, features, run_ts), label)
        store.merge("plays_enriched", filled, lambda stored: mg.replace_rows(stored, filled, PLAY_KEY), label)
    return counts | repaired


def rebuild_enriched(store: TableStore, now) -> None:
    """Replace the whole wide table with a rebuild from all stored plays."""
    rows = en.rebuild_enriched(
        store.read("plays_raw"), store.read("artists_raw"), store.read("features_raw"), store.read("plays_enriched"), now
    )
    store.write("plays_enriched", rows, whole=True)
