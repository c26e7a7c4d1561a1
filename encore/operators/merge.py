"""Keyed upserts and the processed flag, as pure DataFrame transformations.

Parquet has no MERGE, so an upsert is expressed as "target rows whose key is
not in the batch" (a left anti join) plus the batch rows.  Where a batch row
must keep some of the stored values (the four never-written feature columns,
the wide table's first-enriched time), the batch is left-joined to the
target's key and kept columns first; a marker column tells an existing key
from a new one, because a stored NULL must stay NULL, not fall back to the
insert default.  The batch must hold at most one row per key (see
``encore.operators.latest``).

Writers in ``encore.sources.store`` apply these to only the partitions a
batch touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.genres import genres_to_text
from encore.functions.timeparse import ts_lit
from encore.schemas import (
    ARTISTS_RAW,
    ENRICHED_COLUMNS,
    FEATURE_UNWRITTEN,
    FEATURES_RAW,
    MEASURES,
    PLAY_COLUMNS,
    PLAY_KEY,
    PLAYS_RAW,
)


def _ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def replace_rows(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert or replace whole rows by key."""
    key = list(key)
    kept = target.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep_on_update: dict[str, Column],
) -> DataFrame:
    """Insert or update by key; columns in ``keep_on_update`` keep their stored
    value for an existing key and take the given default for a new one."""
    key = list(key)
    stored = target.select(*key, *keep_on_update, F.lit(True).alias("_stored"))
    renamed = stored.select(*key, *[F.col(c).alias(f"_old_{c}") for c in keep_on_update], "_stored")
    joined = batch.drop(*[c for c in keep_on_update if c in batch.columns]).join(renamed, key, "left")
    completed = joined.withColumns(
        {
            c: F.when(F.col("_stored").isNotNull(), F.col(f"_old_{c}")).otherwise(default)
            for c, default in keep_on_update.items()
        }
    )
    return replace_rows(target, completed.select(*target.columns), key)


def merge_together(target: DataFrame, batch: DataFrame, keep_on_update: dict[str, Column], key: Sequence[str], place: dict[str, Column]) -> DataFrame:
    """As :func:`merge_rows`, with the rows of both sides brought together by ``place``.

    ``place`` names columns to add, which follow from the key and say where a row is written.
    Rows move once, to that place, and are matched by key there; a join would move them by
    their key first.
    """
    stored = target.select("*", F.lit(False).alias("_new"))
    added = batch.select(*[keep_on_update.get(c, F.col(c)).alias(c) for c in target.columns], F.lit(True).alias("_new"))
    both = stored.unionByName(added).withColumns(place).repartition(*place)
    same = Window.partitionBy(*place, *key)
    known = {f"_old_{c}": F.max(F.when(~F.col("_new"), F.col(c))).over(same) for c in keep_on_update}
    matched = both.withColumns({"_replaced": F.max("_new").over(same), "_known": ~F.min("_new").over(same)} | known)
    kept = {c: F.when(F.col("_new") & F.col("_known"), F.col(f"_old_{c}")).otherwise(F.col(c)) for c in keep_on_update}
    return matched.where("_new = _replaced").select(*[kept.get(c, F.col(c)).alias(c) for c in target.columns], *place)


def existing_keys(target: DataFrame, batch: DataFrame, key: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Keys of ``batch`` that ``target`` has too, with the stored values of the columns ``keep``.  NULLs are equal."""
    stored = target.select(*key, *keep, F.lit(False).alias("_new"))
    both = stored.unionByName(batch.select(*key, F.lit(True).alias("_new")), allowMissingColumns=True)
    found = both.groupBy(*key).agg(*[F.max(c).alias(c) for c in keep], F.max("_new").alias("_added"), F.min("_new").alias("_absent"))
    return found.where("_added AND NOT _absent").select(*key, *keep)


def _few(known: DataFrame, key: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """``known`` for a join in which every task gets all of it, its columns renamed."""
    return F.broadcast(known.select(*[F.col(c).alias(f"_old_{c}") for c in [*key, *values]], F.lit(True).alias("_known")))


def _same_key(key: Sequence[str]) -> Column:
    return reduce(and_, (F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in key))


def without_keys(target: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``target`` but those of a few ``known`` keys."""
    return target.join(_few(known, key), _same_key(key), "left_anti")


def with_kept_values(batch: DataFrame, known: DataFrame, keep_on_update: dict[str, Column], key: Sequence[str]) -> DataFrame:
    """``batch`` with the columns ``keep_on_update``: stored values for the few ``known`` keys, else the defaults."""
    if not keep_on_update:
        return batch
    joined = batch.join(_few(known, key, list(keep_on_update)), _same_key(key), "left")
    values = {c: F.when(F.col("_known"), F.col(f"_old_{c}")).otherwise(default) for c, default in keep_on_update.items()}
    return joined.withColumns(values)


def play_batch_rows(plays: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Raw-table rows for a batch of plays: stamped with the run and pending."""
    return plays.select(
        *PLAY_KEY,
        *PLAY_COLUMNS,
        ts_lit(run_ts).alias("updated_at"),
        F.lit(False).alias("transformed"),
    )


def upsert_plays(target: DataFrame, plays: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Replace all columns of existing keys, so a replayed play is pending again."""
    return replace_rows(target, play_batch_rows(plays, run_ts), PLAY_KEY)


def artist_batch_rows(artists: DataFrame, run_ts: dt.datetime | str | None) -> DataFrame:
    """Raw-table rows for artist records (genres as array-literal text).

    With ``run_ts`` None, each row is stamped with its record's fetched_at.
    """
    stamp = F.col("fetched_at") if run_ts is None else ts_lit(run_ts)
    return artists.select(
        "artist_id",
        "artist_name",
        genres_to_text(F.col("genres")).alias("genres"),
        stamp.alias("updated_at"),
    )


def upsert_artists(target: DataFrame, artists: DataFrame, run_ts: dt.datetime | str | None) -> DataFrame:
    """Overwrite name and genres of existing artists, even with NULL."""
    return _ordered(replace_rows(target, artist_batch_rows(artists, run_ts), ["artist_id"]), ARTISTS_RAW.fieldNames())


def feature_batch_rows(features: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    return features.select("id", *MEASURES, ts_lit(run_ts).alias("updated_at"))


def kept_features() -> dict[str, Column]:
    """The four feature columns that are kept on update, and NULL on insert."""
    return {c: F.lit(None).cast("string") for c in FEATURE_UNWRITTEN}


def merge_features(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Write the 13 measures and updated_at; the four other columns are kept on
    update and NULL on insert."""
    return _ordered(merge_rows(target, rows, ["id"], kept_features()), FEATURES_RAW.fieldNames())


def upsert_features(target: DataFrame, features: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """As :func:`merge_features`, with every row stamped ``run_ts``."""
    return merge_features(target, feature_batch_rows(features, run_ts))


def upsert_enriched(target: DataFrame, rows: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Write 20 enriched columns; updated_at records the first enrichment."""
    keep = {"updated_at": ts_lit(now)}
    return _ordered(merge_rows(target, rows, PLAY_KEY, keep), ENRICHED_COLUMNS)


def flag_processed(transformed: Column) -> Column:
    """FALSE becomes TRUE; TRUE and NULL stay as they are."""
    return F.when(transformed == F.lit(False), F.lit(True)).otherwise(transformed)


def mark_processed(plays: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Flag pending plays processed, optionally only those whose key is in ``keys``."""
    if keys is None:
        return plays.withColumn("transformed", flag_processed(F.col("transformed")))
    marked = keys.select(*PLAY_KEY).distinct().withColumn("_hit", F.lit(True))
    joined = plays.join(marked, PLAY_KEY, "left")
    flagged = F.when(F.col("_hit").isNotNull(), flag_processed(F.col("transformed"))).otherwise(F.col("transformed"))
    return joined.withColumn("transformed", flagged).select(*PLAYS_RAW.fieldNames())


class KeyViolation(ValueError):
    """A batch holds NULL or repeated primary keys."""


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys of ``df`` that are NULL in any part or occur more than once."""
    key = list(key)
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*key).agg(F.count("*").alias("rows"))
    return counted.where(null_key | (F.col("rows") > 1))


def enforce_primary_key(df: DataFrame, key: Sequence[str], what: str) -> DataFrame:
    """Fail the whole batch when a key is NULL or repeated; returns ``df``.

    Applied to staged batches before they are written, so a bad batch
    changes no table."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        raise KeyViolation(f"{what}: {len(bad)}+ NULL or repeated keys, e.g. {[tuple(r) for r in bad]}")
    return df
