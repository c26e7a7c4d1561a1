"""Play-level operators over landed pages: collapsing copies, key checks and
delivery reports.

A play is keyed by (listener_id, played_at instant); different spellings of
one instant are one key.  When several copies exist, the winning copy comes
from the page with the latest fetched_at, then the larger page_id, then the
later position in the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparse import epoch_millis
from encore.operators.latest import latest_by
from encore.operators.pages import accepted_items, flatten_plays
from encore.schemas import PLAY_COLUMNS, PLAY_KEY

COPY_ORDER = ["fetched_at", "page_id", "position"]


def collapse_plays(items: DataFrame) -> DataFrame:
    """One row per play key: the winning copy's fetched_at, page_id and play columns.

    ``items`` are flattened items of distinct, accepted pages.
    """
    return latest_by(items, PLAY_KEY, COPY_ORDER, PLAY_COLUMNS)


def latest_play_per_key(pages: DataFrame) -> DataFrame:
    """All copies of each play from accepted pages collapsed into one row."""
    items = accepted_items(pages)
    # Count copies in the same aggregation as the winner: one shuffle, not two.
    agg = items.groupBy(*PLAY_KEY).agg(
        F.max(F.struct(*COPY_ORDER, *PLAY_COLUMNS)).alias("_w"),
        F.count_distinct("page_id", "position").alias("copies"),
    )
    return agg.select(
        *PLAY_KEY, F.col("_w.page_id").alias("page_id"), *[F.col(f"_w.{c}").alias(c) for c in PLAY_COLUMNS], "copies"
    )


def primary_key_violations(pages: DataFrame) -> DataFrame:
    """Keys that would break the raw table's primary key.

    One row per (listener, instant) found in two or more items of distinct
    pages, plus one row per listener with items lacking a valid play time
    (played_at NULL).  All pages count here, accepted or not.
    """
    items = flatten_plays(pages)
    grouped = items.groupBy(*PLAY_KEY).agg(
        F.count_distinct("page_id", "position").alias("occurrences"), F.count_distinct("page_id").alias("pages")
    )
    # A NULL played_at groups all bad items of a listener together.
    return grouped.where(F.col("played_at").isNull() | (F.col("occurrences") >= 2))


def late_plays_report(pages: DataFrame) -> DataFrame:
    """Items delivered at or before their page's request cursor."""
    items = accepted_items(pages, keep=("after_ms",))
    ms = epoch_millis(F.col("played_at"))
    # Late items are few: copies of a page are removed after the filter.
    late = items.where(ms <= F.col("after_ms")).dropDuplicates(["page_id", "position"])
    return late.select(
        "page_id",
        "position",
        "listener_id",
        "played_at",
        "after_ms",
        (F.col("after_ms") - ms).alias("lateness_ms"),
    )


def overlapping_pages_report(pages: DataFrame) -> DataFrame:
    """Plays delivered by more than one page and whether the copies disagree."""
    items = accepted_items(pages)
    content = F.struct("track_id", "track_name", "artist_id", "album_name")
    grouped = items.groupBy(*PLAY_KEY).agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("page_id", "position").alias("copies"),
        F.count_distinct(content).alias("_versions"),
    )
    return grouped.where(F.col("pages") >= 2).select(
        *PLAY_KEY, "pages", "copies", (F.col("_versions") > 1).alias("differing")
    )
