"""Jobs that mend the history: repeating them changes nothing, and gaps are those found by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import source_dir
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.coverage import unfetched_history
from encore.plans import jobs, recovery, runs
from encore.session import new_work_dir
from encore.sources.store import TableStore

DAY = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def page(page_id, after, fetched, plays=(), listener=1):
    """A made-up page: the request's time, the time of fetching and the play times, in minutes."""
    items = [{"played_at": at(m).strftime("%Y-%m-%dT%H:%M:%SZ") if m is not None else None} for m in plays]
    return {"page_id": page_id, "listener_id": listener, "after_ms": int(at(after).timestamp() * 1000), "fetched_at": at(fetched), "items": items}


def test_gaps_between_pages(spark):
    full = list(range(2010, 2060))
    pages = [
        page(1, 0, 10), page(1, 0, 10), page(2, 5, 100, [50]),  # cover 0 to 100, one landed twice
        page(3, 100, 90),  # ends before it starts
        page(4, 1500, 1600, [None]),  # rejected
        page(5, 2000, 2100, [1999, *full]),  # full: covers its items after 2000
        page(6, 3000, 4000),
        page(7, 0, 60, listener=2), page(8, 60, 90, listener=2),  # touch, so there is no gap
        page(9, 0, 500, full, listener=3),  # its items lie beyond the last fetch
        page(10, 0, 20, [None], listener=4),
    ]
    found = unfetched_history(spark.createDataFrame(pages, schemas.WHOLE_PLAY_PAGE)).collect()
    expected = {(1, 100, 2010), (1, 2059, 3000), (3, 0, 500), (4, 0, 20)}
    assert {(r.listener_id, r.refetch_after_ms, r.gap_end.timestamp()) for r in found} == {
        (i, int(at(a).timestamp() * 1000), at(b).timestamp()) for i, a, b in expected
    }


@pytest.mark.parametrize("job", ["missed", "identify"])
def test_repeating_a_job_changes_nothing(spark, job):
    source = source_dir("sf0.001")
    store, inputs = runs.open_store(spark, source), runs.landed_inputs(spark, source)

    def run(run_ts):
        if job == "identify":
            return recovery.identify_plays(store, run_ts)["identified"]
        return recovery.take_in_missed_plays(store, *inputs, run_ts)["recovered"]

    def tables():
        return [sorted(map(str, store.read(t).collect())) for t in ("plays_raw", "plays_enriched", "artists_raw")]

    assert run("2024-04-02T00:00:00Z") > 0
    before = tables()
    assert run("2024-04-02T01:00:00Z") == 0 and tables() == before


def rows(df, without=()):
    return sorted(map(repr, df.drop(*without).collect()))


def test_archives_give_back_what_the_runs_loaded(spark):
    inputs, archives = runs.landed_inputs(spark, source_dir("sf0.001")), new_work_dir(spark, "archives")
    store, restored = (TableStore(spark, new_work_dir(spark, "store")) for _ in range(2))
    store.create_tables()
    for day in ("2024-03-10T00:00:00Z", "2024-04-02T00:00:00Z"):
        jobs.ingest_increment(store, *inputs, day, archive_dir=archives)
    recovery.restore_tables(restored, archives)
    for table in ("plays_raw", "artists_raw", "features_raw"):
        assert rows(restored.read(table)) == rows(store.read(table)) != []


def test_a_later_run_wins_and_texts_come_back_unchanged(spark):
    texts = ['a,"b"', "", None, " outer ", "back\\slash\\", "two\nlines\r\n", '""', "NULL", "\\N", "\\"]  # made up to break CSV
    archives, store = new_work_dir(spark, "archives"), TableStore(spark, new_work_dir(spark, "store"))
    plays = "listener_id long, played_at timestamp, track_id string, track_name string, artist_id string, artist_name string, album_name string"
    no_artists = spark.createDataFrame([], "artist_id string, artist_name string, genres array<string>")
    no_features = spark.createDataFrame([], schemas.FEATURES_RAW).withColumns({"listener_id": F.lit(0), "played_at": F.current_timestamp()})
    for stamp, names in (("2024-03-02T00:00:00Z", texts), ("2024-03-01T00:00:00Z", ["older"] * len(texts))):
        batch = [(i, at(0) + dt.timedelta(microseconds=i), "t", name, None, "", name) for i, name in enumerate(names)]
        jobs.archive_batches(spark.createDataFrame(batch, plays), no_artists, no_features, archives, stamp)
    recovery.restore_tables(store, archives)
    found = sorted((r.listener_id, r.track_name, r.artist_id, r.artist_name, r.album_name, r.updated_at.day, r.transformed) for r in store.read("plays_raw").collect())
    assert found == [(i, name, None, "", name, 2, False) for i, name in enumerate(texts)]
    assert store.read("artists_raw").count() == store.read("features_raw").count() == 0


def test_no_archives_restore_empty_tables(spark):
    store = TableStore(spark, new_work_dir(spark, "store"))
    recovery.restore_tables(store, new_work_dir(spark, "archives"))
    assert store.read("plays_raw").count() == 0
