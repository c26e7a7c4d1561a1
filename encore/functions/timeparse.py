"""Play-time text parsing and time formatting, as column expressions.

A play time is accepted only in the strict ISO-8601 shape
``yyyy-MM-ddTHH:mm:ss[.f{1,9}](Z|+HH:MM|-HH:MM)`` naming a real calendar
date and time.  Everything stays inside Spark's code generation: a regular
expression checks the shape and a strict ``try_to_timestamp`` rejects
impossible dates and applies the zone offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shape of an accepted play time.
ISO_INSTANT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(?:Z|([+-])([0-9]{2}):([0-9]{2}))$"
)


# Parsing pattern for the accepted shape: an optional fraction of 1 to 9
# digits and a zone given as Z or +HH:MM / -HH:MM.  Parsing is strict, so
# impossible dates and times (30 February, hour 25) give NULL.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parse_instant(text: Column) -> Column:
    """Instant named by the text, or NULL when it is NULL or invalid.

    Fractions beyond microseconds are truncated; an offset is converted to UTC.
    """
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text, F.lit(ISO_PATTERN)))


def is_valid_instant(text: Column) -> Column:
    """TRUE for an accepted play time, FALSE otherwise (NULL text is FALSE)."""
    return F.coalesce(parse_instant(text).isNotNull(), F.lit(False))


def epoch_millis(ts: Column) -> Column:
    """Unix epoch milliseconds, truncating sub-millisecond digits."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def run_stamp(run_ts: dt.datetime) -> str:
    """The 14-digit UTC label of a run, e.g. 20240402000000."""
    return as_utc(run_ts).strftime("%Y%m%d%H%M%S")


def run_stamp_col(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMddHHmmss")


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Normalise a run time given as datetime or ISO text to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    utc = as_utc(value)
    micros = (utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def cursor_or_lookback(high_water: Column, run_ts: dt.datetime | str, days: int = 30) -> Column:
    """The listener's newest stored play, or run time minus ``days`` when it has none.

    An old high-water mark is used as it is: the look-back only replaces a
    missing one.
    """
    return F.coalesce(high_water, ts_lit(as_utc(run_ts) - dt.timedelta(days=days)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)
