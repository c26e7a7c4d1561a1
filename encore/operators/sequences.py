"""Ordered per-listener computations without gathering a listener into one task.

A naive ``Window.partitionBy("listener_id").orderBy("played_at")`` sends a
listener's entire history to one task; a heavy listener (or a bot) would
then dominate a stage.  Here every row-level window is partitioned by
(listener, UTC day), which is bounded by how much one person can play in a
day, and the day boundaries are stitched through a per-listener-day summary
table (one row per active day) whose windows are cheap.

``with_previous`` gives each row the columns of the listener's previous row;
``running_sum`` gives the running total of a column in listener time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = "_day"


def _day(order_col: str):
    return F.to_date(F.col(order_col))


def _order(order_col: str | Sequence[str]) -> list[str]:
    return [order_col] if isinstance(order_col, str) else list(order_col)


def with_previous(
    df: DataFrame, by: Sequence[str], order_col: str | Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Adds ``prev_<c>`` for the order column(s) and every ``carry`` column:
    the values of the previous row of the same ``by`` group in order (NULL
    for the group's first row).  The order must be unique per group; its
    first column is a timestamp whose UTC day bounds the row-level windows."""
    by, carry, order = list(by), list(carry), _order(order_col)
    cols = [*order, *[c for c in carry if c not in order]]
    base = df.withColumn(DAY, _day(order[0]))
    w_day = Window.partitionBy(*by, DAY).orderBy(*order)
    within = base.withColumns({f"_in_prev_{c}": F.lag(c).over(w_day) for c in cols})
    within = within.withColumn("_first_of_day", F.row_number().over(w_day) == 1)

    last_of_day = base.groupBy(*by, DAY).agg(F.max(F.struct(*cols)).alias("_last"))
    w_days = Window.partitionBy(*by).orderBy(DAY)
    prev_day = last_of_day.select(*by, DAY, F.lag("_last").over(w_days).alias("_prev_day_last"))

    joined = within.join(prev_day, [*by, DAY], "left")
    prev = {
        f"prev_{c}": F.when(F.col("_first_of_day"), F.col(f"_prev_day_last.{c}")).otherwise(F.col(f"_in_prev_{c}"))
        for c in cols
    }
    drop = [f"_in_prev_{c}" for c in cols] + ["_first_of_day", "_prev_day_last", DAY]
    return joined.withColumns(prev).drop(*drop)


def running_sum(df: DataFrame, by: Sequence[str], order_col: str | Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows up to and
    including this one, in order."""
    by, order = list(by), _order(order_col)
    base = df.withColumn(DAY, _day(order[0]))
    w_day = Window.partitionBy(*by, DAY).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = base.withColumn("_within", F.sum(value).over(w_day))
    totals = base.groupBy(*by, DAY).agg(F.sum(value).alias("_day_total"))
    w_days = Window.partitionBy(*by).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, DAY, F.coalesce(F.sum("_day_total").over(w_days), F.lit(0)).alias("_offset"))
    joined = within.join(offsets, [*by, DAY], "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_within")).cast("bigint")).drop("_within", "_offset", DAY)


def sessionize(plays: DataFrame, gap_seconds: int = 1800, carry: Sequence[str] = ()) -> DataFrame:
    """Adds ``session_no`` (1, 2, ... per listener in time order) and the
    previous row's columns.  A play starts a session when it is the
    listener's first or follows the previous play by more than the gap."""
    with_prev = with_previous(plays, ["listener_id"], "played_at", carry)
    gap = F.unix_micros("played_at") - F.unix_micros("prev_played_at")
    starts = F.when(F.col("prev_played_at").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    flagged = with_prev.withColumn("_starts", starts)
    return running_sum(flagged, ["listener_id"], "played_at", "_starts", "session_no").drop("_starts")
