"""Catching up on missed hours: what the hourly job would have left behind had it run
at every hour of a period, computed in one pass instead of hour by hour.

An hourly run takes each listener's earliest plays after the cursor, ``limit`` at most, out
of what had landed by then.  So a listener's plays form a queue that is served once an hour.
One ordered pass per listener tells which run takes which play.  Everything else about a
run depends on its time only: a play has the values of its last copy landed by then, and the
genres and measures of the latest records landed by then.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.genres import genres_to_text
from encore.functions.timeparse import as_utc, run_stamp, ts_lit
from encore.operators import merge as mg
from encore.operators import pages as pg
from encore.operators.cursor import LOOKBACK_DAYS, RUN_LIMIT
from encore.operators.history import join_valid, valid_spans
from encore.operators.latest import latest_by
from encore.operators.plays import COPY_ORDER
from encore.operators.responses import RECORD_ORDER, flatten_artists, project_features
from encore.plans import jobs
from encore.schemas import MEASURES, PLAY_COLUMNS, PLAY_KEY
from encore.session import ship_library
from encore.sources.store import TableStore

HOUR = 3600 * 1_000_000


def serve(rows: Iterator[tuple[int, int, int, int | None]], limit: int, lookback: int) -> Iterator[tuple[int, int, int]]:
    """Which run takes which play: (listener, play time, run time), all in microseconds.

    ``rows`` are (listener, time of the first run that sees the play, play time, the
    listener's cursor or None), sorted.  Plays at or before the cursor are never taken.  Without
    a cursor, a run looks back ``lookback`` until it takes a first play.  Only plays that wait
    are held in memory.
    """
    listener, run, cursor, waiting = None, 0, None, []

    def runs_before(until: float) -> Iterator[tuple[int, int, int]]:
        nonlocal run, cursor
        while waiting and run < until:
            after = run - lookback if cursor is None else cursor
            taken = 0
            while waiting and taken < limit:
                played = heapq.heappop(waiting)
                if played > after:
                    yield listener, played, run
                    cursor, taken = played, taken + 1
            run += HOUR

    for who, seen, played, mark in rows:
        if who != listener:
            yield from runs_before(float("inf"))
            listener, run, cursor = who, seen, mark
        elif seen > run:
            yield from runs_before(seen)
            run = seen
        if cursor is None or played > cursor:
            heapq.heappush(waiting, played)
    yield from runs_before(float("inf"))


def first_run(fetched_at: Column, start: dt.datetime | str) -> Column:
    """Time, in microseconds, of the first hourly run from ``start`` on that sees what was fetched then."""
    first = F.unix_micros(ts_lit(start))
    late = F.greatest(F.lit(0), F.unix_micros(fetched_at) - first)
    return first + F.ceil(late / HOUR) * HOUR


def records_by_run(
    landed: DataFrame, stored: DataFrame, key: str, values: list[str], start: dt.datetime | str
) -> DataFrame:
    """What hourly runs from ``start`` on find for each ``key``, as spans of run times with equal values.

    That is the last of the ``landed`` records that a run sees, or the ``stored`` row before any
    landed; ``landed`` tells which.
    """
    since = F.timestamp_micros(first_run(F.col("fetched_at"), start))
    seen = latest_by(landed.where(F.col(key).isNotNull()).withColumn("since", since), [key, "since"], RECORD_ORDER, values)
    before = stored.select(key, F.timestamp_micros(F.lit(0)).alias("since"), *values, F.lit(False).alias("landed"))
    return valid_spans(seen.drop(*RECORD_ORDER).withColumn("landed", F.lit(True)).unionByName(before), key, "since", [*values, "landed"])


def plays_by_run(
    items: DataFrame, marks: DataFrame, start: dt.datetime | str, end: dt.datetime | str, limit: int = RUN_LIMIT
) -> DataFrame:
    """The plays (listener_id, played_at) that hourly runs from ``start`` to ``end`` take in,
    each with its ``run_ts``.

    ``items`` are those of accepted pages, ``marks`` the latest stored play per listener.
    """
    ship_library(items.sparkSession)
    plays = items.join(marks.select("listener_id", "high_water"), "listener_id", "left").where("high_water IS NULL OR played_at > high_water")
    plays = plays.groupBy(*PLAY_KEY).agg(first_run(F.min("fetched_at"), start).alias("seen"), F.unix_micros(F.first("high_water")).alias("mark"))
    plays = plays.select("listener_id", "seen", F.unix_micros("played_at").alias("played"), "mark")
    last = int(as_utc(end).timestamp()) * 1_000_000

    def queue(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found: list[tuple[int, int, int]] = []

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["listener_id", "played", "run"])

        for taken in serve(rows, limit, LOOKBACK_DAYS * 24 * HOUR):
            if taken[2] <= last:
                found.append(taken)
            if len(found) == 10_000:
                yield flushed()
        if found:
            yield flushed()

    order = ["listener_id", "seen", "played"]
    taken = plays.where(F.col("seen") <= last).repartition("listener_id").sortWithinPartitions(*order).mapInArrow(queue, "listener_id long, played long, run long")
    return taken.select("listener_id", F.timestamp_micros("played").alias("played_at"), F.timestamp_micros("run").alias("run_ts"))


def catch_up_runs(
    store: TableStore,
    pages: DataFrame,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    quarantine_dir: str | None = None,
) -> dict[str, int]:
    """Bring all tables to where hourly runs from ``start`` to ``end`` would have left them;
    returns the number of plays of each run that took any in, by run stamp.

    The first run is an ordinary one, which also enriches what was pending before.  All
    later ones are computed together, and each table is written once.  After a stop, a
    repeated call goes on with the first table that is missing: plays come last, since the
    queue starts from them.
    """
    label = f"catch-up-{run_stamp(end)}"
    first = jobs.hourly_run(store, pages, artist_responses, feature_responses, start, quarantine_dir=quarantine_dir)
    second = as_utc(start) + dt.timedelta(hours=1)
    counts = {run_stamp(start): first["plays"]} if first.get("plays") else {}
    if second > as_utc(end) or store.has_version("plays_raw", label):
        return counts

    landed = pages.where(F.col("fetched_at") <= ts_lit(end))
    jobs.quarantine_rejected(store, landed, quarantine_dir)
    items = pg.accepted_items(landed)
    runs = store.once("catch_up_runs", plays_by_run(items, store.high_water_marks(), second, end))
    counts |= {run_stamp(r["run_ts"]): r["count"] for r in runs.groupBy("run_ts").count().orderBy("run_ts").collect()}
    copies = items.join(runs, PLAY_KEY).where("fetched_at <= run_ts")
    plays = latest_by(copies, [*PLAY_KEY, "run_ts"], COPY_ORDER, PLAY_COLUMNS).drop(*COPY_ORDER)

    # The latest records landed by each play's run, or else the stored rows.
    artists = flatten_artists(artist_responses).withColumn("genres", genres_to_text(F.col("genres")))
    artists = records_by_run(artists, store.read("artists_raw"), "artist_id", ["artist_name", "genres"], second)
    artists = artists.withColumnsRenamed({"artist_name": "name", "landed": "artist_landed"})
    features = records_by_run(project_features(feature_responses), store.read("features_raw"), "id", MEASURES, second)
    features = features.withColumnsRenamed({"id": "track_id", "landed": "features_landed"})
    plays = join_valid(join_valid(plays, artists, "artist_id", "run_ts"), features, "track_id", "run_ts")
    plays = store.once("catch_up_plays", plays, like="plays_raw")

    if not store.has_version("plays_enriched", label):
        store.upsert("plays_enriched", plays, {"updated_at": F.col("run_ts")}, label, in_place=True)
    last_artists = latest_by(plays.where("artist_landed"), ["artist_id"], ["run_ts"], ["name", "genres"]).select(
        "artist_id", F.col("name").alias("artist_name"), "genres", F.col("run_ts").alias("updated_at")
    )
    store.upsert("artists_raw", last_artists, label=label)
    last_features = latest_by(plays.where("features_landed"), ["track_id"], ["run_ts"], MEASURES)
    last_features = last_features.select(F.col("track_id").alias("id"), *MEASURES, F.col("run_ts").alias("updated_at"))
    store.upsert("features_raw", last_features, mg.kept_features(), label)
    done = plays.select(*PLAY_KEY, *PLAY_COLUMNS, F.col("run_ts").alias("updated_at"), F.lit(True).alias("transformed"))
    store.upsert("plays_raw", done, label=label, in_place=True)
    return counts
