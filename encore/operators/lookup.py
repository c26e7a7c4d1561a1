"""Lookups of the artists and audio features a run's plays refer to.

The remote lookups are re-aimed as joins against the landed responses: for
each requested id, the latest record fetched by the run time.  The records
are first semi-joined to the requested ids and only then collapsed, so the
aggregation touches only the ids a run needs.  ``batched_lookup`` covers the
case where records must really be fetched from a service: ids are spread
over tasks and sent in chunks of at most 50.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.timeparse import ts_lit
from encore.operators.latest import latest_by
from encore.operators.responses import RECORD_ORDER, flatten_artists, project_features
from encore.schemas import MEASURES
from encore.session import ship_library

CHUNK = 50


def distinct_batch_artists(batch: DataFrame) -> DataFrame:
    """Distinct non-NULL first-credited artist ids of a batch, with plays and listeners."""
    return (
        batch.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count("*").alias("plays"), F.count_distinct("listener_id").alias("listeners"))
    )


def _landed_by(responses: DataFrame, run_ts: dt.datetime | str | None) -> DataFrame:
    if run_ts is None:
        return responses
    return responses.where(F.col("fetched_at") <= ts_lit(run_ts))


def lookup_artists(batch: DataFrame, responses: DataFrame, run_ts: dt.datetime | str | None) -> DataFrame:
    """Latest landed record of each artist the batch credits first."""
    ids = batch.where(F.col("artist_id").isNotNull()).select("artist_id").distinct()
    recs = flatten_artists(_landed_by(responses, run_ts)).join(ids, "artist_id", "left_semi")
    return latest_by(recs, ["artist_id"], RECORD_ORDER, ["artist_name", "genres"]).select(
        "artist_id", "artist_name", "genres", "fetched_at"
    )


def latest_features_for(track_ids: DataFrame, responses: DataFrame, run_ts: dt.datetime | str | None) -> DataFrame:
    """Latest landed feature record of each id in ``track_ids`` (column ``id``)."""
    recs = project_features(_landed_by(responses, run_ts)).join(track_ids, "id", "left_semi")
    return latest_by(recs, ["id"], RECORD_ORDER, MEASURES).select("id", *MEASURES, "fetched_at")


def lookup_features(batch: DataFrame, responses: DataFrame, run_ts: dt.datetime | str | None) -> DataFrame:
    """One feature record per play of the batch whose track has a landed record."""
    ids = batch.where(F.col("track_id").isNotNull()).select(F.col("track_id").alias("id")).distinct()
    latest = latest_features_for(ids, responses, run_ts)
    return batch.join(latest, batch["track_id"] == latest["id"], "inner").select(
        "listener_id", "played_at", latest["id"], *[latest[m] for m in MEASURES]
    )


def batched_lookup(
    ids: DataFrame,
    fetch: Callable[[list[str]], Iterable[dict]],
    schema: T.StructType,
    size: int = CHUNK,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch records for every id in column ``id`` in requests of at most ``size`` ids.

    Ids are de-duplicated and hash-spread over ``partitions`` tasks; each task
    cuts its ids into chunks and calls ``fetch`` once per chunk, keeping every
    chunk's records.  ``fetch`` returns dicts matching ``schema``; a ``None``
    record (unknown id) is dropped.
    """
    ship_library(ids.sparkSession)
    distinct_ids = ids.select(F.col("id").cast("string")).where(F.col("id").isNotNull()).distinct()
    if partitions:
        distinct_ids = distinct_ids.repartition(partitions, "id")
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []

        def flush(chunk: list[str]) -> pd.DataFrame:
            recs = [r for r in fetch(chunk) if r is not None]
            return pd.DataFrame.from_records(recs, columns=names)

        for pdf in batches:
            pending.extend(pdf["id"].tolist())
            while len(pending) >= size:
                chunk, pending = pending[:size], pending[size:]
                yield flush(chunk)
        if pending:
            yield flush(pending)

    return distinct_ids.mapInPandas(run, schema)


def request_log_fetch(chunk: list[str]) -> list[dict]:
    """A fetch that records what was requested: each id with its request's size
    and first id.  Used to audit the chunking of a lookup."""
    return [{"id": i, "request_size": len(chunk), "request_first_id": chunk[0]} for i in chunk]


REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("request_size", T.IntegerType()),
        T.StructField("request_first_id", T.StringType()),
    ]
)
