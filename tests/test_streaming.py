"""Streams over a landing folder that fills up in several steps: results
must not depend on micro-batch boundaries or on restarting from the
checkpoint, and must equal the one-shot result."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import source_dir
from encore import schemas
from encore.session import new_work_dir
from encore.sources import landed
from encore.sources.store import TableStore
from encore.streaming import pipeline as sp


def _land_in_parts(spark, root, parts=3):
    """Split the landed pages by fetch time into ``parts`` files, landed one
    call at a time; returns a function that lands the next part."""
    pages = landed.play_pages(spark, source_dir("sf0.001"))
    bounds = pages.approxQuantile("page_id", [i / parts for i in range(1, parts)], 0.0)
    cuts = [float("-inf")] + bounds + [float("inf")]
    state = {"next": 0}

    def land_next():
        i = state["next"]
        part = pages.where((F.col("page_id") > cuts[i]) & (F.col("page_id") <= cuts[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{root}/landing/part={i}")
        state["next"] += 1

    return land_next, pages


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_and_counts_survive_restarts(spark):
    root = new_work_dir(spark, "stream-test")
    land_next, pages = _land_in_parts(spark, root)
    out = f"{root}/out"
    landing_dir = f"{root}/landing"
    for _ in range(3):
        land_next()
        # Each call is a restart from the checkpoint that sees the new files only.
        first = sp.stream_dedup_plays(spark, landing_dir, out, max_files=1)
        counts = sp.stream_hourly_play_counts(spark, landing_dir, out, max_files=1)
        sessions = sp.stream_session_windows(spark, landing_dir, out, max_files=1)

    one_shot = f"{root}/one_shot"
    pages.write.parquet(f"{one_shot}/landing/part=0")
    assert _rows(first) == _rows(sp.stream_dedup_plays(spark, f"{one_shot}/landing", f"{one_shot}/out"))
    assert _rows(counts) == _rows(sp.stream_hourly_play_counts(spark, f"{one_shot}/landing", f"{one_shot}/out"))
    assert _rows(sessions) == _rows(sp.stream_session_windows(spark, f"{one_shot}/landing", f"{one_shot}/out"))


def test_replayed_micro_batch_changes_nothing(spark):
    root = new_work_dir(spark, "replay-test")
    batch = landed.play_pages(spark, source_dir("sf0.001"))
    handler = sp.dedup_plays_handler(root)
    handler(batch, 0)
    once = _rows(spark.read.schema(sp.FIRST_PLAYS).parquet(f"{root}/first_plays"))
    handler(batch, 0)
    assert _rows(spark.read.schema(sp.FIRST_PLAYS).parquet(f"{root}/first_plays")) == once
    assert len(once) > 0


def test_schema_is_declared_for_the_stream(spark):
    stream = sp.read_stream(spark, f"{source_dir('sf0.001')}/play_pages.parquet", schemas.PLAY_PAGE)
    assert stream.isStreaming and stream.schema == schemas.PLAY_PAGE


def test_ingest_enrich_stream_matches_sql_apart_from_enrichment_time(spark):
    from conftest import assert_same_rows, duck_for
    from encore.plans import streams

    for scale in ("sf0.001", "odd"):
        d = source_dir(scale)
        got = streams.stream_ingest_enrich(spark, d).drop("updated_at")
        assert_same_rows(got, duck_for(d), streams.STREAM_INGEST_ENRICH_VALUES_SQL)


def test_ingest_enrich_stream_over_two_landings_takes_late_plays(spark):
    from conftest import assert_same_rows, duck_for
    from encore.plans import runs, streams

    d = source_dir("sf0.001")
    root = new_work_dir(spark, "stream-enrich")
    land_next, _ = _land_in_parts(spark, root, parts=2)
    store = runs.open_store(spark, d)
    artists, features = landed.artist_responses(spark, d), landed.feature_responses(spark, d)
    for _ in range(2):
        land_next()
        # A restart per landing: the second run resumes from the checkpoint.
        out = sp.stream_ingest_enrich(spark, f"{root}/landing", artists, features, store, f"{root}/out", max_files=1)
    assert_same_rows(out.drop("updated_at"), duck_for(d), streams.STREAM_INGEST_ENRICH_VALUES_SQL)


def _landed(spark, at, plays):
    """A made-up page of plays ((time, track name) pairs) fetched at ``at``."""
    items = [(t, ("t1", name, [("a1", "Artist")], ("Album",), 1000, 5), None) for t, name in plays]
    page_id = int(at.timestamp())
    return spark.createDataFrame([(page_id, 1, at, 0, items)], schemas.WHOLE_PLAY_PAGE)


def test_an_older_page_that_lands_late_replaces_nothing(spark):
    import datetime as dt

    root = new_work_dir(spark, "stream-late")
    store = TableStore(spark, f"{root}/store")
    first, now = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    waiting = (2, first, "t2", "Stored", "a2", "Stored artist", None, first, False)
    done = (3, first, "t1", "Done", "a1", "Artist", None, first, True)
    store.create_tables({
        "plays_raw": spark.createDataFrame([waiting, done], schemas.PLAYS_RAW),
        "artists_raw": spark.createDataFrame([("a2", "Old", "{old}", first)], schemas.ARTISTS_RAW),
    })
    artists = spark.createDataFrame(
        [(1, first, [("a1", "Artist", ["rock"]), ("a2", "New", ["new"])]), (2, first, [("a1", "Artist", ["folk"])])], schemas.ARTIST_RESPONSE
    )
    measures = (0.5, 0.25, 5, -6.0, 1, 0.1, 0.2, 0.0, 0.3, 0.4, 120.0, 200000, 4)
    features = spark.createDataFrame([(1, first, [("t2", *measures), None])], schemas.FEATURE_RESPONSE)
    landings = [
        _landed(spark, dt.datetime(2024, 3, 2, 12), [("2024-03-02T10:00:00Z", "Newer"), ("2024-03-02T09:00:00Z", "Once")]),
        _landed(spark, dt.datetime(2024, 3, 2, 11), [("2024-03-02T12:00:00+02:00", "Older"), ("2024-03-02T08:00:00Z", "Late")]),
    ]
    for k, page in enumerate(landings):
        page.coalesce(1).write.parquet(f"{root}/landing/part={k}")
        wide = sp.stream_ingest_enrich(spark, f"{root}/landing", artists, features, store, f"{root}/out", now=now)
    found = {(r.listener_id, r.track_name): (r.genres, r.tempo, r.updated_at) for r in wide.collect()}
    stamp = now.replace(tzinfo=None)
    assert found == {
        (1, "Newer"): ("{folk}", None, stamp), (1, "Once"): ("{folk}", None, stamp), (1, "Late"): ("{folk}", None, stamp),
        # Pending from before the stream began: takes the latest landed records too.
        (2, "Stored"): ("{new}", 120.0, stamp),
    }
    assert store.pending_dates() == []


def test_a_replayed_micro_batch_of_plays_leaves_the_wide_table_as_it_is(spark):
    import datetime as dt

    from encore.plans import runs

    d = source_dir("sf0.001")
    store, now = runs.open_store(spark, d), dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    handle = sp.ingest_enrich_handler(store, landed.artist_responses(spark, d), landed.feature_responses(spark, d), now)
    plays = store.read("plays_raw").limit(200).cache()
    handle(plays, 0)
    once = _rows(store.read("plays_enriched"))
    handle(plays, 0)
    assert _rows(store.read("plays_enriched")) == once
