"""Landed play pages: copy removal, validation, quarantine and flattening.

Validation is a narrow, per-page map over the ``items`` array (higher-order
``filter``/``size``), so accepting or rejecting pages never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparse import is_valid_instant, parse_instant
from encore.session import path_exists


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id.  Rows sharing a page_id are exact copies (a page
    landed twice), so keeping any one of them is exact."""
    return pages.dropDuplicates(["page_id"])


def _items() -> Column:
    return F.coalesce(F.col("items"), F.array())


def null_item_count(items: Column | None = None) -> Column:
    items = _items() if items is None else items
    return F.size(F.filter(items, lambda it: it["played_at"].isNull()))


def invalid_item_count(items: Column | None = None) -> Column:
    items = _items() if items is None else items
    return F.size(F.filter(items, lambda it: it["played_at"].isNotNull() & ~is_valid_instant(it["played_at"])))


def with_page_checks(pages: DataFrame) -> DataFrame:
    """Adds null_items, invalid_items and items (counts per page)."""
    return pages.withColumns(
        {
            "null_items": null_item_count(),
            "invalid_items": invalid_item_count(),
            "item_count": F.size(_items()),
        }
    )


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Pages whose every item has a valid play time (pages with no items pass)."""
    return pages.where(~F.exists(_items(), lambda it: ~is_valid_instant(it["played_at"])))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages holding at least one item with a NULL or invalid play time,
    unchanged, plus a human-readable ``reason``."""
    checked = with_page_checks(pages).where((F.col("null_items") + F.col("invalid_items")) > 0)
    reason = F.concat_ws(
        "; ",
        F.when(F.col("null_items") > 0, F.format_string("%d item(s) without played_at", "null_items")),
        F.when(F.col("invalid_items") > 0, F.format_string("%d item(s) with invalid played_at", "invalid_items")),
    )
    return checked.withColumn("reason", reason).drop("null_items", "invalid_items", "item_count")


def validate_play_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct rejected page with its problem counts.

    Pages are checked first (a narrow map) and only the rejected ones go
    through copy removal, so the shuffle carries a small fraction of pages.
    """
    checked = with_page_checks(pages).where((F.col("null_items") + F.col("invalid_items")) > 0)
    return distinct_pages(checked).select(
        "page_id",
        "listener_id",
        "fetched_at",
        F.col("null_items").cast("int").alias("null_items"),
        F.col("invalid_items").cast("int").alias("invalid_items"),
        F.col("item_count").cast("int").alias("items"),
    )


def quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected pages, unchanged and with their reason, for inspection.

    A page that is there already is not added again, so runs that see all landed
    pages, and replayed micro-batches, leave one row per page.
    """
    spark = rejected.sparkSession
    if path_exists(spark, path):
        known = spark.read.schema("page_id long").parquet(path)
        rejected = rejected.join(known, "page_id", "left_anti")
    rejected.write.mode("append").parquet(path)


def flatten_plays(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item: time, track, first credited artist and album.

    ``F.get`` returns NULL for an empty or NULL artist list instead of failing,
    and every nested access is NULL-safe, so a NULL track yields NULL columns.
    ``keep`` names extra page columns to carry onto every item.
    """
    exploded = pages.select(
        "page_id",
        "listener_id",
        "fetched_at",
        *keep,
        F.posexplode(_items()).alias("position", "item"),
    )
    track = F.col("item.track")
    first_artist = F.get(track["artists"], 0)
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "listener_id",
        "fetched_at",
        parse_instant(F.col("item.played_at")).alias("played_at"),
        F.col("item.played_at").alias("played_at_text"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        first_artist["id"].alias("artist_id"),
        first_artist["name"].alias("artist_name"),
        track["album"]["name"].alias("album_name"),
        *keep,
    )


def accepted_items(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened items of the accepted pages (every played_at valid).

    Copies of a page (same page_id) are not removed here: they carry the same
    items, so last-wins collapses are unaffected, and counts over distinct
    page rows use distinct (page_id, position).  This spares a shuffle of
    the whole page table.
    """
    return flatten_plays(accepted_pages(pages), keep)
