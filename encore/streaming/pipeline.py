"""Structured Streaming versions of the jobs.

Each stream reads landed files with a declared schema and processes every
micro-batch in ``foreachBatch``.  Progress (which files were consumed) lives
in the stream checkpoint; everything else lives in tables under ``out_root``,
partitioned by UTC play date, so state survives restarts and lost executors
and never accumulates in executor memory.  Every micro-batch write is
idempotent: a batch replayed after a stop (Spark re-runs the last
uncommitted batch) produces the same tables.

Micro-batches follow the landing order of files; within a batch, rows are
ordered by fetched_at, then page (or response) id, then list position.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions.timeparse import utc_date
from encore.operators import enrich as en
from encore.operators import merge as mg
from encore.operators import pages as pg
from encore.operators.latest import latest_by
from encore.operators.lookup import latest_features_for, lookup_artists
from encore.operators.responses import RECORD_ORDER, flatten_artists
from encore.operators.sequences import sessionize
from encore.plans import jobs
from encore.schemas import PLAY_COLUMNS, PLAY_KEY
from encore.session import hadoop_path, path_exists, prepare
from encore.sources.store import TableStore

DELIVERY_ORDER = ["fetched_at", "page_id", "position"]


# -- sources -------------------------------------------------------------------
def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: a landing folder as is, or a single
    landed file expressed as a one-file glob (file streams need a pattern)."""
    fs, p = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


#: Keeps the state of a stream on the executors' disks, not in their memory, with a copy in the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> StreamingQuery:
    """Process everything landed so far (``availableNow``) and stop; rerunning
    with the same checkpoint resumes after the last committed batch."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# -- table helpers ---------------------------------------------------------------
def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _dates_of(df: DataFrame, col: str = "played_at") -> list[dt.date]:
    # Distinct play dates of a micro-batch: bounded by the calendar.
    return sorted(r[0] for r in df.select(utc_date(F.col(col))).distinct().collect() if r[0] is not None)


def _overwrite_dates(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("play_date").option("partitionOverwriteMode", "dynamic").parquet(path)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialise a micro-batch intermediate in a folder of its own (a
    replayed batch gets a new folder) and read it back."""
    path = f"{path}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Parts into which the hash of its key cuts a stream's state; a micro-batch rewrites those it touches.
STATE_PARTS = 64


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(STATE_PARTS)).cast("int")


def _parts_of(df: DataFrame, key: str) -> set[int]:
    return {row[0] for row in df.select(_part(key)).distinct().collect()}


def _save_state(rows: DataFrame, path: str, epoch: int, key: str) -> None:
    """Write what micro-batch ``epoch`` made of the parts it touches, as a version of its own."""
    version = f"{path}/{epoch:012d}-{uuid.uuid4().hex[:8]}"
    rows.withColumn("part", _part(key)).write.partitionBy("part").parquet(version)


def _state(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None, parts: set[int] | None = None) -> DataFrame:
    """The state that micro-batches older than ``before`` left: the newest complete version of each part.

    Versions never change.  So the state stays readable wherever a stream stops, and a
    replayed micro-batch starts from the same state as the first time.
    """
    fs, root = hadoop_path(spark, path)
    wanted = set(range(STATE_PARTS)) if parts is None else parts
    newest: dict[int, str] = {}
    for version in sorted((f.getPath().getName() for f in fs.listStatus(root)), reverse=True) if fs.exists(root) else []:
        if len(newest) == len(wanted):
            break
        if (before is None or int(version.split("-")[0]) < before) and path_exists(spark, f"{path}/{version}/_SUCCESS"):
            for folder in fs.listStatus(hadoop_path(spark, f"{path}/{version}")[1]):
                name = folder.getPath().getName()
                if name.startswith("part=") and int(name[5:]) in wanted:
                    newest.setdefault(int(name[5:]), f"{path}/{version}/{name}")
    return spark.read.schema(schema).parquet(*newest.values()) if newest else spark.createDataFrame([], schema)


def quarantine_handler(path: str) -> Callable[[DataFrame, int], None]:
    """Write a micro-batch's rejected pages, with their reason, to quarantine."""

    def handle(batch: DataFrame, epoch: int) -> None:
        rejected = pg.distinct_pages(pg.rejected_pages(batch))
        pg.quarantine(rejected.withColumn("quarantined_at", F.current_timestamp()), path)

    return handle


def accepted_batch_items(pages: DataFrame, quarantine_dir: str | None) -> DataFrame:
    """Items of a micro-batch's distinct accepted pages; rejected pages are
    written to quarantine with their reason."""
    if quarantine_dir:
        quarantine_handler(quarantine_dir)(pages, 0)
    return pg.accepted_items(pages)


# -- first-arrival deduplication ---------------------------------------------------
FIRST_PLAYS = T.StructType(
    [T.StructField("listener_id", T.LongType()), T.StructField("played_at", T.TimestampType()),
     T.StructField("page_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PLAY_COLUMNS]
    + [T.StructField("play_date", T.DateType())]
)


def dedup_plays_handler(out_root: str, quarantine_dir: str | None = None) -> Callable[[DataFrame, int], None]:
    """Emit each play key once, from its first arrival; later copies are dropped.

    The emitted table is the memory of seen keys: a micro-batch's first
    copies are anti-joined against the emitted rows of the play dates it
    touches (partition pruning keeps that bounded) and appended.
    """
    path = f"{out_root}/first_plays"

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        items = accepted_batch_items(batch, quarantine_dir)
        first = items.groupBy(*PLAY_KEY).agg(F.min(F.struct(*DELIVERY_ORDER, *PLAY_COLUMNS)).alias("_f")).select(
            *PLAY_KEY, F.col("_f.page_id").alias("page_id"), *[F.col(f"_f.{c}").alias(c) for c in PLAY_COLUMNS]
        ).withColumn("play_date", utc_date(F.col("played_at")))
        first = _stage(spark, first, f"{out_root}/_batches/dedup/{epoch}")
        dates = _dates_of(first)
        if not dates:
            return
        seen = _read_or_empty(spark, path, FIRST_PLAYS).where(F.col("play_date").isin(dates))
        fresh = first.join(seen.select(*PLAY_KEY), PLAY_KEY, "left_anti")
        # A replayed batch finds its keys already emitted and appends nothing.
        fresh.write.mode("append").partitionBy("play_date").parquet(path)

    return handle


def stream_dedup_plays(spark: SparkSession, pages_path: str, out_root: str, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    handler = dedup_plays_handler(out_root, f"{out_root}/_quarantine")
    run_to_end(read_stream(spark, pages_path, schemas.WHOLE_PLAY_PAGE, max_files), handler, f"{out_root}/_checkpoints/dedup")
    return _read_or_empty(spark, f"{out_root}/first_plays", FIRST_PLAYS).drop("play_date")


# -- artist table refresh ----------------------------------------------------------
def stream_artist_refresh(
    spark: SparkSession, responses_path: str, store: TableStore, out_root: str, max_files: int | None = None
) -> DataFrame:
    """Keep the artist table current: each artist takes its last record so far.

    Spark's state holds that record with its order, so neither the cut into
    micro-batches nor a record that lands late changes the outcome.
    """
    prepare(spark)
    records = flatten_artists(read_stream(spark, responses_path, schemas.ARTIST_RESPONSE, max_files))
    latest = latest_by(records.where(F.col("artist_id").isNotNull()), ["artist_id"], RECORD_ORDER, ["artist_name", "genres"])

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = store.once("stream_artists", batch)
        store.merge("artists_raw", batch, lambda stored: mg.upsert_artists(stored, batch, None), f"stream-{epoch}")

    run_to_end(latest, handle, f"{out_root}/_checkpoints/artists", "update")
    return store.read("artists_raw")


# -- distinct plays per hour -------------------------------------------------------
PLAY_KEYS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("play_date", T.DateType()),
    ]
)
HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("plays", T.LongType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("play_date", T.DateType()),
    ]
)


def _new_keys(spark: SparkSession, batch: DataFrame, keys_path: str, out_root: str, name: str, epoch: int,
              quarantine_dir: str | None) -> tuple[DataFrame, list[dt.date]]:
    """The batch's distinct play keys and the play dates they touch; keys not
    seen before are added to the keys table (a replayed batch adds none)."""
    items = accepted_batch_items(batch, quarantine_dir)
    keys = items.select(*PLAY_KEY).distinct().withColumn("play_date", utc_date(F.col("played_at")))
    keys = _stage(spark, keys, f"{out_root}/_batches/{name}/{epoch}")
    dates = _dates_of(keys)
    if not dates:
        return keys.limit(0), dates
    seen = _read_or_empty(spark, keys_path, PLAY_KEYS).where(F.col("play_date").isin(dates))
    fresh = _stage(spark, keys.join(seen.select(*PLAY_KEY), PLAY_KEY, "left_anti"),
                   f"{out_root}/_batches/{name}_fresh/{epoch}")
    fresh.write.mode("append").partitionBy("play_date").parquet(keys_path)
    return keys, dates


def hourly_counts_handler(out_root: str, quarantine_dir: str | None = None) -> Callable[[DataFrame, int], None]:
    """Distinct plays and listeners per UTC hour of play time, late plays
    included: new keys join the keys table and the hours of the touched
    play dates are recounted from it."""
    keys_path, counts_path = f"{out_root}/hourly_keys", f"{out_root}/hourly_counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        _, dates = _new_keys(spark, batch, keys_path, out_root, "hourly", epoch, quarantine_dir)
        if not dates:
            return
        keys = _read_or_empty(spark, keys_path, PLAY_KEYS).where(F.col("play_date").isin(dates))
        counts = keys.groupBy(F.date_trunc("hour", "played_at").alias("window_start")).agg(
            F.count("*").alias("plays"), F.count_distinct("listener_id").alias("listeners")
        ).withColumn("play_date", F.to_date("window_start"))
        staged = _stage(spark, counts, f"{out_root}/_batches/hourly_counts/{epoch}")
        _overwrite_dates(staged, counts_path)

    return handle


def stream_hourly_play_counts(spark: SparkSession, pages_path: str, out_root: str, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    handler = hourly_counts_handler(out_root, f"{out_root}/_quarantine")
    run_to_end(read_stream(spark, pages_path, schemas.WHOLE_PLAY_PAGE, max_files), handler, f"{out_root}/_checkpoints/hourly")
    return _read_or_empty(spark, f"{out_root}/hourly_counts", HOURLY).drop("play_date")


# -- session windows ---------------------------------------------------------------
SESSIONS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("plays", T.LongType()),
    ]
)

def session_windows_handler(
    out_root: str, gap_seconds: int = 1800, quarantine_dir: str | None = None
) -> Callable[[DataFrame, int], None]:
    """Sessions per listener, maintained incrementally.

    New plays only affect sessions within one gap of them.  Per listener, the
    span [first new play - gap, last new play + gap] is widened to the
    stored sessions it overlaps; the plays in that span are re-sessionized
    and replace those sessions.  A late play that bridges two sessions thus
    merges them, and nothing outside the span is touched.
    """
    keys_path, sessions_path = f"{out_root}/session_keys", f"{out_root}/sessions"
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # Spans come from all of the batch's keys, not only unseen ones, so a
        # batch replayed after a stop rebuilds the same sessions.
        batch_keys, dates = _new_keys(spark, batch, keys_path, out_root, "sessions", epoch, quarantine_dir)
        if not dates:
            return
        spans = batch_keys.groupBy("listener_id").agg(
            (F.min("played_at") - gap).alias("lo"), (F.max("played_at") + gap).alias("hi")
        )
        old = _state(spark, sessions_path, SESSIONS, epoch, _parts_of(batch_keys, "listener_id"))
        overlapping = old.join(spans, "listener_id").where(
            (F.col("session_end") >= F.col("lo")) & (F.col("session_start") <= F.col("hi"))
        )
        widened = (
            spans.join(
                overlapping.groupBy("listener_id").agg(
                    F.min("session_start").alias("s_lo"), F.max("session_end").alias("s_hi")
                ),
                "listener_id",
                "left",
            )
            .select(
                "listener_id",
                F.least("lo", F.coalesce("s_lo", "lo")).alias("lo"),
                F.greatest("hi", F.coalesce("s_hi", "hi")).alias("hi"),
            )
        )
        widened = _stage(spark, widened, f"{out_root}/_batches/session_spans/{epoch}")
        days = widened.agg(F.to_date(F.min("lo")), F.to_date(F.max("hi"))).first()
        keys = _read_or_empty(spark, keys_path, PLAY_KEYS).where(F.col("play_date").between(*days))
        in_span = keys.join(widened, "listener_id").where(F.col("played_at").between(F.col("lo"), F.col("hi")))
        rebuilt = (
            sessionize(in_span.select(*PLAY_KEY), gap_seconds)
            .groupBy("listener_id", "session_no")
            .agg(F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"),
                 F.count("*").alias("plays"))
            .drop("session_no")
        )
        kept = old.join(widened, "listener_id", "left").where(
            F.col("lo").isNull() | (F.col("session_end") < F.col("lo")) | (F.col("session_start") > F.col("hi"))
        ).select(*SESSIONS.fieldNames())
        _save_state(kept.unionByName(rebuilt), sessions_path, epoch, "listener_id")

    return handle


def stream_session_windows(spark: SparkSession, pages_path: str, out_root: str, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    handler = session_windows_handler(out_root, quarantine_dir=f"{out_root}/_quarantine")
    run_to_end(read_stream(spark, pages_path, schemas.WHOLE_PLAY_PAGE, max_files), handler, f"{out_root}/_checkpoints/sessions")
    return _state(spark, f"{out_root}/sessions", SESSIONS)


# -- continuous ingestion and enrichment ---------------------------------------------
def ingest_enrich_handler(
    store: TableStore, artist_responses: DataFrame, feature_responses: DataFrame, now: dt.datetime | None = None
) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of plays (each as last delivered): upsert them, refresh the artists
    and tracks that they and all other pending plays refer to from the latest landed
    records, enrich everything pending and flag it.  There is no cursor and no cap, so late
    plays are taken in.  Rows written are stamped ``now``, or else the time of the micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        stamp = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        plays = store.once("stream_plays", batch.select(*PLAY_KEY, *PLAY_COLUMNS))
        waiting = en.pending(store.read("plays_raw", store.pending_dates())).select("artist_id", "track_id")
        ids = store.once("stream_ids", waiting.unionByName(plays.select("artist_id", "track_id")).distinct())
        artists = store.once("stream_artists", lookup_artists(ids, artist_responses, None))
        tracks = ids.where(F.col("track_id").isNotNull()).select(F.col("track_id").alias("id")).distinct()
        features = store.once("stream_features", latest_features_for(tracks, feature_responses, None))
        jobs.load(store, plays, artists, features, stamp, f"stream-{epoch}")
        jobs.enrich_pending(store, stamp)

    return handle


def stream_ingest_enrich(
    spark: SparkSession,
    pages_path: str,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
    store: TableStore,
    out_root: str,
    max_files: int | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Read landed pages as a stream into the wide table; returns it.

    Spark's state keeps the last delivered copy of every play, by delivery order.  A
    micro-batch brings the plays that it touches as they stand after it, so an older page
    that lands late changes nothing, and a replayed micro-batch brings the same plays again.
    Rejected pages go to quarantine in a stream of their own.
    """
    prepare(spark)
    pages = read_stream(spark, pages_path, schemas.WHOLE_PLAY_PAGE, max_files)
    run_to_end(pages, quarantine_handler(f"{out_root}/_quarantine"), f"{out_root}/_checkpoints/quarantine")
    plays = latest_by(pg.accepted_items(pages), PLAY_KEY, DELIVERY_ORDER, PLAY_COLUMNS)
    handler = ingest_enrich_handler(store, artist_responses, feature_responses, now)
    run_to_end(plays, handler, f"{out_root}/_checkpoints/ingest_enrich", "update")
    return store.read("plays_enriched")
