"""Write-once versions of the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import source_dir

from encore import schemas
from encore.plans import jobs, runs
from encore.session import new_work_dir
from encore.sources.store import StopRequested, TableStore

TABLES = ("plays_enriched", "plays_raw", "artists_raw", "features_raw")


def contents(store: TableStore) -> dict[str, list[tuple]]:
    return {table: sorted(map(tuple, store.read(table).collect()), key=repr) for table in TABLES}


@pytest.fixture(scope="module")
def uninterrupted(spark):
    d = source_dir("sf0.001")
    store = runs.open_store(spark, d)
    before = contents(store)
    jobs.hourly_run(store, *runs.landed_inputs(spark, d), runs.RUN_TS)
    return before, contents(store)


@pytest.mark.parametrize("stop_at", runs.STOP_POINTS)
def test_tables_stay_readable_and_a_rerun_completes_them(spark, uninterrupted, stop_at):
    d = source_dir("sf0.001")
    before, after = uninterrupted
    store = runs.open_store(spark, d)
    store.stop_at = stop_at
    with pytest.raises(StopRequested):
        jobs.hourly_run(store, *runs.landed_inputs(spark, d), runs.RUN_TS)
    phase, stopped = stop_at.split(":")
    found = contents(store)
    for table in TABLES:
        # Whole as before or whole as written; plays are first loaded, later flagged.
        assert found[table] in (before[table], after[table]) or table == "plays_raw" and len(found[table]) == len(after[table])
    assert phase == "after" or found[stopped] == before[stopped]
    rerun = TableStore(spark, store.root)
    jobs.hourly_run(rerun, *runs.landed_inputs(spark, d), runs.RUN_TS)
    assert contents(rerun) == after


def test_only_touched_parts_are_written(spark):
    store = TableStore(spark, new_work_dir(spark, "parts"))
    store.create_tables()
    t = dt.datetime(2024, 1, 5, 12)

    def play(day, track, flag):
        return (1, t + dt.timedelta(days=day), track, "n", "a", "b", "c", t, flag)

    store.write("plays_raw", spark.createDataFrame([play(0, "x", True), play(1, "y", None)], schemas.PLAYS_RAW), label="first")
    store.write("plays_raw", spark.createDataFrame([play(1, "z", False)], schemas.PLAYS_RAW), label="second")
    assert {r["track_id"] for r in store.read("plays_raw").collect()} == {"x", "z"}
    assert {r["track_id"] for r in store.read("plays_raw", [dt.date(2024, 1, 5)]).collect()} == {"x"}
    assert store.pending_dates() == [dt.date(2024, 1, 6)]
    assert store.high_water_marks().first()[1:] == (t + dt.timedelta(days=1), 2)
    assert store.has_version("plays_raw", "second") and not store.has_version("plays_raw", "third")
    assert [v.rsplit("/")[-1] for v in store.superseded("plays_raw")] == ["00000001-create-whole"]

    store.write("plays_raw", spark.createDataFrame([], schemas.PLAYS_RAW), whole=True)
    assert store.read("plays_raw").count() == 0 and store.pending_dates() == []
    assert len(store.superseded("plays_raw")) == 3


def test_enrichment_leaves_dates_without_pending_plays_alone(spark):
    store = runs.open_store(spark, source_dir("sf0.001"))
    waiting = {str(day) for day in store.pending_dates()}
    before = store._current("plays_raw")
    jobs.enrich_pending(store, runs.RUN_TS)
    after = store._current("plays_raw")
    assert {day for day in after if after[day] != before[day]} == waiting
    assert 0 < len(waiting) < len(after)


def test_new_plays_are_added_without_writing_stored_ones_again(spark):
    store = TableStore(spark, new_work_dir(spark, "more"))
    t = dt.datetime(2024, 1, 5, 12)

    def plays(*rows):
        made_up = [(who, t + dt.timedelta(minutes=minute), track, "n", "a", "b", "c", t, False) for who, minute, track in rows]
        return spark.createDataFrame(made_up, schemas.PLAYS_RAW)

    def found():
        return sorted((r.listener_id, r.played_at.minute, r.track_id) for r in store.read("plays_raw").collect())

    store.create_tables({"plays_raw": plays((1, 0, "x"), (2, 0, "y"))})
    first = store._current("plays_raw")["2024-01-05"]
    store.upsert("plays_raw", plays((1, 1, "z")), label="new")
    assert store._current("plays_raw")["2024-01-05"][1:] == first and store.has_version("plays_raw", "new")
    assert found() == [(1, 0, "x"), (1, 1, "z"), (2, 0, "y")]
    assert store.high_water_marks().where("listener_id = 1").first()[1:] == (t + dt.timedelta(minutes=1), 2)
    # A play that is there already is replaced, and the part is one version again.
    store.upsert("plays_raw", plays((1, 0, "w"), (3, 0, "v")))
    assert len(store._current("plays_raw")["2024-01-05"]) == 1 and len(store.superseded("plays_raw")) == 2
    assert found() == [(1, 0, "w"), (1, 1, "z"), (2, 0, "y"), (3, 0, "v")]


def test_tables_are_flagged_and_filled_where_they_are_read(spark, monkeypatch):
    """Rows that lie by part already aren't moved between tasks."""
    moved = []
    whole = TableStore._by_part
    monkeypatch.setattr(TableStore, "_by_part", lambda self, table, rows, in_place=False: moved.append((table, in_place)) or whole(self, table, rows, in_place))
    store = runs.open_store(spark, source_dir("sf0.001"))
    jobs.mark_all_processed(store)
    assert moved and all(in_place for _, in_place in moved)
    assert store.pending_dates() == []
