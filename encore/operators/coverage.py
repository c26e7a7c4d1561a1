"""Which stretches of each listener's history the landed pages surely cover.

A page's request asks for the plays after a time, up to a page's size.  A page that isn't
full holds all of them; a full one may have left some out at either end of its items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparse import epoch_millis, parse_instant
from encore.operators.pages import accepted_pages

#: Most plays that one request returns.
PAGE_SIZE = 50


def covered_stretches(pages: DataFrame) -> DataFrame:
    """One row per accepted page that covers a stretch: listener_id, start and end."""
    asked = F.timestamp_millis("after_ms")
    later = F.filter(F.transform("items", lambda item: parse_instant(item["played_at"])), lambda at: at > asked)
    full = F.coalesce(F.size("items"), F.lit(0)) >= PAGE_SIZE
    stretches = accepted_pages(pages).select(
        "listener_id",
        F.when(full, F.array_min(later)).otherwise(asked).alias("start"),
        F.when(full, F.array_max(later)).otherwise(F.col("fetched_at")).alias("end"),
    )
    return stretches.where(F.col("start") <= F.col("end"))


def unfetched_history(pages: DataFrame) -> DataFrame:
    """Per listener, the gaps that no accepted page covers between their first request and last fetch.

    A gap ends where a stretch starts after all earlier ones have ended.  The latest end so far
    is found within each day of starts, then carried over from the days before, so a listener
    with very many pages isn't sorted in one task.
    """
    span = pages.groupBy("listener_id").agg(F.min(F.timestamp_millis("after_ms")).alias("first"), F.max("fetched_at").alias("last"))
    bounds = span.where("first < last").select("listener_id", F.explode(F.array("first", "last")).alias("start"), "last")
    rows = covered_stretches(pages).unionByName(bounds.withColumn("end", F.col("start")), allowMissingColumns=True)
    # Of stretches that start together only the longest counts; copies of a page go here as well.
    rows = rows.groupBy("listener_id", F.to_date("start").alias("day"), "start").agg(F.max("end").alias("end"), F.max("last").alias("last"))

    before = Window.partitionBy("listener_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("listener_id", "day").agg(F.max("end").alias("end"), F.max("last").alias("last"))
    listener = Window.partitionBy("listener_id")
    days_before = listener.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("listener_id", "day", F.max("end").over(days_before).alias("carried"), F.max("last").over(listener).alias("until"))
    reached = rows.withColumn("within", F.max("end").over(before)).join(carried, ["listener_id", "day"])
    gaps = reached.select("listener_id", F.greatest("within", "carried").alias("gap_start"), F.col("start").alias("gap_end"), "until")
    gaps = gaps.where("gap_start < gap_end AND gap_start < until").drop("until")
    return gaps.withColumn("refetch_after_ms", epoch_millis(F.col("gap_start")))
