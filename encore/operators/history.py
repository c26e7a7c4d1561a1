"""Versioned dimensions and point-in-time (as-of) enrichment.

``artist_versions`` turns the stream of landed artist records into a history
table with validity intervals (slowly changing dimension, type 2).

``asof_join`` attaches to each left row the latest right row of the same key
at or before the left row's time.  Spark has no native as-of join, and a
key-only join would pair every play of a hot artist with every version of
it.  Instead both sides are merged in time order and the last record seen is
carried forward.  This runs per key and UTC day, so a hot key's rows spread
over its days; what a day opens with is carried over from earlier days on a
summary with one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.latest import latest_by
from encore.operators.responses import RECORD_ORDER, flatten_artists, project_features
from encore.operators.sequences import running_sum, with_previous
from encore.schemas import MEASURES


def artist_versions(responses: DataFrame) -> DataFrame:
    """One row per version of each artist: consecutive records with equal name
    and genres (exact, NULL-safe) form one version; a value that returns
    later starts a new one."""
    recs = flatten_artists(responses).where(F.col("artist_id").isNotNull())
    prev = with_previous(recs, ["artist_id"], RECORD_ORDER, ["artist_name", "genres"])
    same = F.col("artist_name").eqNullSafe(F.col("prev_artist_name")) & F.col("genres").eqNullSafe(F.col("prev_genres"))
    starts = F.when(F.col("prev_fetched_at").isNotNull() & same, 0).otherwise(1)
    numbered = running_sum(prev.withColumn("_starts", starts), ["artist_id"], RECORD_ORDER, "_starts", "version")
    # The version's first record (earliest fetched_at, response, position) gives its values.
    versions = numbered.groupBy("artist_id", "version").agg(
        F.min(F.struct(*RECORD_ORDER, "artist_name", "genres")).alias("_first")
    )
    w = Window.partitionBy("artist_id").orderBy("version")
    return versions.select(
        "artist_id",
        F.col("version").cast("int").alias("version"),
        F.col("_first.artist_name").alias("artist_name"),
        F.col("_first.genres").alias("genres"),
        F.col("_first.fetched_at").alias("valid_from"),
        F.lead(F.col("_first.fetched_at")).over(w).alias("valid_to"),
        F.lead(F.col("version")).over(w).isNull().alias("is_current"),
    )


def feature_records_by_fetch(responses: DataFrame) -> DataFrame:
    """Per track and fetch time, the winning record: id, fetched_at and the measures.

    A hot track, repeated once per play in a response, shrinks to one row per
    lookup in the partial aggregation already.
    """
    recs = project_features(responses).where(F.col("id").isNotNull())
    return latest_by(recs, ["id", "fetched_at"], ["response_id", "position"], MEASURES).drop("response_id", "position")


def asof_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str, right_time: str, values: Sequence[str]
) -> DataFrame:
    """Left rows with ``values`` of the right row of the same key that is latest at or
    before ``left_time`` (NULL when none, or when the key is NULL).

    ``right`` has one row per key and time.  ``values`` must not be columns of ``left``.
    """
    found = F.struct(*values)
    row_type, found_type = left.select(F.struct(*left.columns).alias("s")).schema[0].dataType, right.select(found.alias("s")).schema[0].dataType
    rows = left.where(F.col(left_key).isNotNull()).select(
        F.col(left_key).alias("key"), F.col(left_time).alias("at"), F.struct(*left.columns).alias("row"), F.lit(None).cast(found_type).alias("found")
    )
    records = right.select(F.col(right_key).alias("key"), F.col(right_time).alias("at"), F.lit(None).cast(row_type).alias("row"), found.alias("found"))
    rows, records = (side.withColumn("day", F.to_date("at")) for side in (rows, records))

    # What each day with left rows opens with: the last record of an earlier day.
    last = records.groupBy("key", "day").agg(F.max_by("found", "at").alias("found"), F.lit(False).alias("wanted"))
    wanted = rows.select("key", "day").distinct().select("key", "day", F.lit(None).cast(found_type).alias("found"), F.lit(True).alias("wanted"))
    days = last.unionByName(wanted).groupBy("key", "day").agg(F.first("found", ignorenulls=True).alias("found"), F.max("wanted").alias("wanted"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = days.withColumn("found", F.last("found", ignorenulls=True).over(before)).where("wanted AND found IS NOT NULL")
    openings = openings.select("key", F.col("day").cast("timestamp").alias("at"), F.lit(None).cast(row_type).alias("row"), "found", "day")

    # At one instant an opening comes first, then the record, then the left rows.
    merged = openings.withColumn("turn", F.lit(0)).unionByName(records.withColumn("turn", F.lit(1))).unionByName(rows.withColumn("turn", F.lit(2)))
    so_far = Window.partitionBy("key", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = merged.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("turn = 2").select("row.*", *[F.col(f"found.{v}") for v in values])
    keyless = left.where(F.col(left_key).isNull()).select("*", *[F.lit(None).cast(found_type[v].dataType).alias(v) for v in values])
    return matched.unionByName(keyless)


def valid_spans(records: DataFrame, key: str, since: str, values: Sequence[str]) -> DataFrame:
    """Spans of time in which a key's ``values`` stay the same: from ``since`` until ``until`` (NULL: to this day).

    ``records`` has one row per key and time.
    """
    in_order, found = Window.partitionBy(key).orderBy(since), F.struct(*values)
    changes = records.withColumn("_before", F.lag(found).over(in_order)).where(~F.col("_before").eqNullSafe(found))
    return changes.select(key, since, F.lead(since).over(in_order).alias("until"), *values)


def join_valid(left: DataFrame, spans: DataFrame, key: str, at: str) -> DataFrame:
    """``left`` with the values of the span (see :func:`valid_spans`) that holds at its time ``at``, or NULLs.

    For keys whose values seldom change: each row is compared with all spans of its key.  Rows
    move once, and those of a hot key are split over tasks as in any join.
    """
    spans = spans.withColumnRenamed(key, "_key")
    holds = (F.col(key) == F.col("_key")) & (F.col("since") <= F.col(at)) & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    return left.join(spans, holds, "left").drop("_key", "since", "until")
