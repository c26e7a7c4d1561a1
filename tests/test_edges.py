"""Edge cases of the ingestion rules on small inputs built here (all ids,
names and times are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore import schemas
from encore.operators import cursor as cu
from encore.operators import lookup as lk
from encore.operators.pages import accepted_items
from encore.operators.plays import collapse_plays
from encore.plans import jobs
from encore.session import new_work_dir
from encore.sources.store import TableStore

UTC = dt.timezone.utc


def _page(page_id, listener, fetched, times, track="t1"):
    items = [(t, (track, "Song", [{"id": "a1", "name": "Band"}], {"name": "LP"})) for t in times]
    return (page_id, listener, fetched, 0, items)


def test_chunked_lookup_requests_every_id_once_in_chunks_of_fifty(spark):
    ids = spark.createDataFrame([(f"id{i}",) for i in range(230)] + [("id7",), (None,)], "id string")
    log = lk.batched_lookup(ids, lk.request_log_fetch, lk.REQUEST_LOG_SCHEMA, size=50, partitions=3).toPandas()
    assert sorted(log["id"]) == sorted(f"id{i}" for i in range(230))
    assert log["request_size"].max() <= 50
    assert (log.groupby("request_first_id").size() == log.groupby("request_first_id")["request_size"].first()).all()


def test_cap_gives_runs_of_fifty_fifty_and_the_rest(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=UTC)
    times = [(start + dt.timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%S.000Z") for i in range(120)]
    pages = spark.createDataFrame([_page(1, 7, start + dt.timedelta(days=1), times)], schemas.PLAY_PAGE)
    store = TableStore(spark, new_work_dir(spark, "cap"))
    store.create_tables()
    empty = spark.createDataFrame([], schemas.ARTIST_RESPONSE)
    no_features = spark.createDataFrame([], schemas.FEATURE_RESPONSE)
    sizes = [
        jobs.ingest_increment(store, pages, empty, no_features, f"2024-03-0{d}T00:00:00Z")["plays"] for d in (3, 4, 5, 6)
    ]
    assert sizes == [50, 50, 20, 0]
    assert store.read("plays_raw").count() == 120


def test_old_high_water_mark_is_used_as_is(spark):
    old = dt.datetime(2023, 12, 1, tzinfo=UTC)
    stored = spark.createDataFrame([(7, old, None, None, None, None, None, old, True)], schemas.PLAYS_RAW)
    pages = spark.createDataFrame(
        [_page(1, 7, old + dt.timedelta(days=200), ["2023-12-01T00:00:00Z", "2023-12-02T00:00:00Z"])], schemas.PLAY_PAGE
    )
    cur = cu.listener_cursor(stored, pages, "2024-03-01T00:00:00Z").first()
    assert cur["cursor"] == old.replace(tzinfo=None) and cur["cursor_ms"] == 1701388800000
    after = cu.plays_after_cursor(pages, stored, "2024-07-01T00:00:00Z").collect()
    assert [r["played_at"] for r in after] == [dt.datetime(2023, 12, 2)]


def test_offset_spellings_are_one_key_and_the_later_copy_wins(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    pages = spark.createDataFrame(
        [
            _page(1, 7, t, ["2024-03-01T10:00:00Z"], track="first"),
            _page(2, 7, t + dt.timedelta(hours=1), ["2024-03-01T12:00:00+02:00"], track="second"),
        ],
        schemas.PLAY_PAGE,
    )
    rows = collapse_plays(accepted_items(pages)).collect()
    assert len(rows) == 1 and rows[0]["track_id"] == "second"


def test_creating_tables_twice_keeps_rows(spark):
    store = TableStore(spark, new_work_dir(spark, "twice"))
    store.create_tables()
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = spark.createDataFrame([(1, t, "t", None, None, None, None, t, False)], schemas.PLAYS_RAW)
    store.write("plays_raw", rows)
    created = store.create_tables()
    assert not any(created.values())
    assert store.read("plays_raw").count() == 1
    counts = {r["table_name"]: (r["column_count"], r["row_count"]) for r in store.counts().collect()}
    assert counts == {"plays_raw": (9, 1), "artists_raw": (4, 0), "features_raw": (19, 0), "plays_enriched": (22, 0)}


def test_null_flag_is_neither_enriched_nor_flagged(spark):
    store = TableStore(spark, new_work_dir(spark, "nullflag"))
    store.create_tables()
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = spark.createDataFrame(
        [(1, t, "t", "x", "a", "Play Name", None, t, None), (2, t, None, None, "zz", "Other", None, t, False)],
        schemas.PLAYS_RAW,
    )
    store.write("plays_raw", rows)
    store.write("artists_raw", spark.createDataFrame([("zz", "Table Name", "{pop}", t)], schemas.ARTISTS_RAW))
    jobs.enrich_pending(store, "2024-04-02T00:00:00Z")
    wide = store.read("plays_enriched").collect()
    assert [(r["listener_id"], r["artist_name"], r["genres"], r["danceability"]) for r in wide] == [
        (2, "Other", "{pop}", None)
    ]
    flags = {r["listener_id"]: r["transformed"] for r in store.read("plays_raw").collect()}
    assert flags == {1: None, 2: True}
    assert store.read("plays_raw").where(F.col("updated_at") != F.lit(t)).count() == 0
