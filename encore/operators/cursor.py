"""Per-listener cursor, the increment after it, and the per-run cap.

The cursor of a listener is its newest stored play, or the run time minus
30 days when it has none.  It works as a zero-delay watermark: a play at or
before the cursor is never taken in by cursor-driven ingestion.  The cursor
is computed for all listeners at once (a grouped max joined back to the
increment), never as a driver-side literal per listener.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparse import cursor_or_lookback, epoch_millis, ts_lit
from encore.operators.latest import latest_by
from encore.operators.pages import accepted_items
from encore.operators.plays import COPY_ORDER, collapse_plays
from encore.schemas import PLAY_COLUMNS, PLAY_KEY

LOOKBACK_DAYS = 30
RUN_LIMIT = 50


def high_water_marks(stored_plays: DataFrame) -> DataFrame:
    """Latest stored play and stored row count per listener."""
    return stored_plays.groupBy("listener_id").agg(
        F.max("played_at").alias("high_water"), F.count("*").alias("stored_plays")
    )


def listener_cursor(stored_plays: DataFrame, pages: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """One row per listener of the stored plays or the landed pages."""
    marks = high_water_marks(stored_plays)
    seen = pages.select("listener_id").distinct()
    listeners = marks.join(seen, "listener_id", "full_outer")
    cursor = cursor_or_lookback(F.col("high_water"), run_ts, LOOKBACK_DAYS)
    return listeners.select(
        "listener_id",
        "high_water",
        cursor.alias("cursor"),
        epoch_millis(cursor).alias("cursor_ms"),
        F.coalesce("stored_plays", F.lit(0)).cast("bigint").alias("stored_plays"),
    )


def landed_plays(pages: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Plays of accepted pages fetched by ``run_ts``, one row per key (last copy wins)."""
    if run_ts is not None:
        pages = pages.where(F.col("fetched_at") <= ts_lit(run_ts))
    return collapse_plays(accepted_items(pages))


def plays_after_cursor(
    pages: DataFrame, stored_plays: DataFrame, run_ts: dt.datetime | str
) -> DataFrame:
    """Plays strictly newer than their listener's cursor, before any cap."""
    return plays_after_marks(pages, high_water_marks(stored_plays), run_ts)


def _items_after_marks(pages: DataFrame, marks: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Items of accepted pages, copies included, that are newer than their listener's cursor.

    The cursor looks at the key only, so old items can go before copies are collapsed.
    """
    items = accepted_items(pages.where(F.col("fetched_at") <= ts_lit(run_ts)))
    marks = marks.select("listener_id", "high_water")
    cursor = cursor_or_lookback(F.col("high_water"), run_ts, LOOKBACK_DAYS)
    return items.join(marks, "listener_id", "left").where(F.col("played_at") > cursor).drop("high_water")


def plays_after_marks(pages: DataFrame, marks: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """As :func:`plays_after_cursor`, with the per-listener high-water marks
    given (for example from a store's marks index)."""
    # Dealt out by play, which also spreads the plays of a busy listener.
    new = _items_after_marks(pages, marks, run_ts).repartition(*PLAY_KEY)
    return collapse_plays(new).select(*PLAY_KEY, *PLAY_COLUMNS)


def next_plays(pages: DataFrame, marks: DataFrame, run_ts: dt.datetime | str, limit: int | None = RUN_LIMIT) -> DataFrame:
    """Each listener's ``limit`` earliest plays after the cursor, with their 1-based rank.

    Play times are ranked with all copies of their plays.  So each task drops what lies
    beyond the limit before the shuffle, and copies are collapsed where they arrive.
    """
    if limit is None:
        return cap_per_listener(plays_after_marks(pages, marks, run_ts), None)
    rank = F.dense_rank().over(Window.partitionBy("listener_id").orderBy("played_at"))
    first = _items_after_marks(pages, marks, run_ts).withColumn("rank", rank).where(F.col("rank") <= limit)
    return latest_by(first, [*PLAY_KEY, "rank"], COPY_ORDER, PLAY_COLUMNS).select(*PLAY_KEY, "rank", *PLAY_COLUMNS)


def cap_per_listener(plays: DataFrame, limit: int | None = RUN_LIMIT) -> DataFrame:
    """Each listener's ``limit`` earliest plays with their 1-based rank.

    The rank filter becomes a per-partition group limit before the shuffle,
    so even a listener with a huge backlog only ships ``limit`` rows per task.
    ``limit=None`` keeps every play (bulk loads).
    """
    rank = F.row_number().over(Window.partitionBy("listener_id").orderBy("played_at"))
    ranked = plays.withColumn("rank", rank.cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select(*PLAY_KEY, "rank", *PLAY_COLUMNS)


def cap_increment(
    pages: DataFrame, stored_plays: DataFrame, run_ts: dt.datetime | str, limit: int | None = RUN_LIMIT
) -> DataFrame:
    """One run's new plays: the earliest ``limit`` after each listener's cursor."""
    return next_plays(pages, high_water_marks(stored_plays), run_ts, limit)
