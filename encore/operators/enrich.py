"""Enrichment: plays joined to their artist's genres and their track's features.

Both joins are many-to-one left joins.  Only the columns the wide table needs
are taken from each dimension, so the scans prune the rest.  Small
dimensions are broadcast by adaptive execution once their measured size is
under the threshold; large ones use a sort-merge join, and a hot artist or
track is split by the skew-join handling instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparse import ts_lit
from encore.schemas import ENRICHED_COLUMNS, MEASURES, PLAY_COLUMNS, PLAY_KEY

ENRICHED_VALUES = [c for c in ENRICHED_COLUMNS if c != "updated_at"]


def pending(plays: DataFrame) -> DataFrame:
    """Plays waiting for enrichment; a NULL flag is not pending."""
    return plays.where(F.col("transformed") == F.lit(False))


def enrich(plays: DataFrame, artists: DataFrame, features: DataFrame) -> DataFrame:
    """One row per play with the 20 enriched columns (artist name from the play)."""
    a = artists.select(F.col("artist_id").alias("_a_id"), "genres")
    f = features.select(F.col("id").alias("_f_id"), *MEASURES)
    p = plays.select(*PLAY_KEY, *PLAY_COLUMNS)
    joined = p.join(a, p["artist_id"] == a["_a_id"], "left").join(f, p["track_id"] == f["_f_id"], "left")
    return joined.select(*ENRICHED_VALUES)


def enrich_join(plays: DataFrame, artists: DataFrame, features: DataFrame) -> DataFrame:
    """The enrichment query alone: pending plays, enriched, nothing written."""
    return enrich(pending(plays), artists, features)


def rebuild_enriched(
    plays: DataFrame, artists: DataFrame, features: DataFrame, enriched: DataFrame, now: dt.datetime | str
) -> DataFrame:
    """Whole wide table from all stored plays and current dimensions, keeping
    each play's first-enriched time; keys only in the old table are dropped."""
    rows = enrich(plays, artists, features)
    first = enriched.select(*PLAY_KEY, F.col("updated_at").alias("_first"), F.lit(True).alias("_had"))
    joined = rows.join(first, PLAY_KEY, "left")
    updated = F.when(F.col("_had").isNotNull(), F.col("_first")).otherwise(ts_lit(now))
    return joined.select(*ENRICHED_VALUES, updated.alias("updated_at"))


def stale_enriched_rows(enriched: DataFrame, artists: DataFrame, features: DataFrame) -> DataFrame:
    """Wide rows whose genres or measures differ (NULL-safe) from today's dimensions."""
    a = artists.select(F.col("artist_id").alias("_a_id"), F.col("genres").alias("current_genres"))
    f = features.select(F.col("id").alias("_f_id"), *[F.col(m).alias(f"_cur_{m}") for m in MEASURES])
    e = enriched
    joined = e.join(a, e["artist_id"] == a["_a_id"], "left").join(f, e["track_id"] == f["_f_id"], "left")
    genres_stale = ~F.col("genres").eqNullSafe(F.col("current_genres"))
    features_stale = F.lit(False)
    for m in MEASURES:
        features_stale = features_stale | ~F.col(m).eqNullSafe(F.col(f"_cur_{m}"))
    flagged = joined.select(
        *PLAY_KEY,
        "artist_id",
        "track_id",
        genres_stale.alias("genres_stale"),
        features_stale.alias("features_stale"),
        "current_genres",
    )
    return flagged.where(F.col("genres_stale") | F.col("features_stale"))
