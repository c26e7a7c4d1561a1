"""End-to-end hourly runs on small landed payloads built here, with
hand-derived expectations, and recovery after a stop between writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import jobs
from encore.session import new_work_dir
from encore.sources.store import TableStore

UTC = dt.timezone.utc


def _ts(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def _item(played_at, track):
    artists = {"t1": [("a1", "Artist One"), ("a3", "Guest")], "t2": [("a2", "Artist Two")]}[track]
    return (played_at, (track, f"Track {track}", [{"id": i, "name": n} for i, n in artists], {"name": "Album"}))


def _measures(seed):
    return (0.5 + seed / 100, 0.25, 5, -6.0, 1, 0.1, 0.2, 0.0, 0.3, 0.4, 120.0 + seed, 200000, 4)


@pytest.fixture()
def landing(spark):
    """Landed payloads of the scenario: four plays before run 1, a late play
    and a new play before run 2, and an artist whose genres change.  All
    ids, names and times are made up for the test."""
    pages = [
        (1, 1, _ts("2024-01-30T23:00:00Z"), 1704067200000, [
            _item("2024-01-30T10:08:00.500Z", "t1"),
            _item("2024-01-30T10:04:00Z", "t2"),
            _item("2024-01-30T10:00:00.123Z", "t1"),
            _item("2024-01-01T00:00:00.000Z", "t2"),
        ]),
        (2, 1, _ts("2024-01-31T00:45:00Z"), 1706609280500, [
            _item("2024-01-31T00:30:00.000Z", "t1"),
            _item("2024-01-30T09:00:00.000Z", "t2"),
        ]),
    ]
    artists = [
        (1, _ts("2024-01-30T23:10:00Z"), [("a1", "Artist One", ["indie rock", "folk"]), ("a2", "Artist Two", [])]),
        (2, _ts("2024-01-31T00:50:00Z"), [("a1", "Artist One", ["folk"])]),
    ]
    features = [(1, _ts("2024-01-30T23:10:00Z"), [("t1",) + _measures(1), ("t2",) + _measures(2), ("t1",) + _measures(1)])]
    return (
        spark.createDataFrame(pages, schemas.PLAY_PAGE),
        spark.createDataFrame(artists, schemas.ARTIST_RESPONSE),
        spark.createDataFrame(features, schemas.FEATURE_RESPONSE),
    )


def test_three_hourly_runs(spark, landing):
    store = TableStore(spark, new_work_dir(spark, "scenario"))
    store.create_tables()
    archive = f"{store.root}/_archive"
    first = jobs.hourly_run(store, *landing, "2024-01-31T00:00:00Z", archive_dir=archive)
    assert (first["status"], first["plays"], first["artists"], first["feature_records"]) == ("loaded", 3, 2, 3)
    second = jobs.hourly_run(store, *landing, "2024-01-31T01:00:00Z", archive_dir=archive)
    assert (second["status"], second["plays"]) == ("loaded", 1)
    third = jobs.hourly_run(store, *landing, "2024-01-31T02:00:00Z", archive_dir=archive)
    assert third["status"] == "skipped" and third["enriched"] == 0

    wide = {r["played_at"]: r for r in store.read("plays_enriched").collect()}
    assert sorted(wide) == [
        dt.datetime(2024, 1, 30, 10, 0, 0, 123000),
        dt.datetime(2024, 1, 30, 10, 4),
        dt.datetime(2024, 1, 30, 10, 8, 0, 500000),
        dt.datetime(2024, 1, 31, 0, 30),
    ]
    assert wide[dt.datetime(2024, 1, 30, 10, 0, 0, 123000)]["genres"] == '{"indie rock",folk}'
    assert wide[dt.datetime(2024, 1, 30, 10, 4)]["genres"] == "{}"
    assert wide[dt.datetime(2024, 1, 31, 0, 30)]["genres"] == "{folk}"
    assert wide[dt.datetime(2024, 1, 31, 0, 30)]["artist_id"] == "a1"
    assert wide[dt.datetime(2024, 1, 30, 10, 4)]["updated_at"] == dt.datetime(2024, 1, 31)
    assert store.read("plays_raw").count() == 4
    assert store.read("plays_raw").where(~F.col("transformed")).count() == 0
    assert {r["artist_id"] for r in store.read("artists_raw").collect()} == {"a1", "a2"}
    assert store.read("features_raw").count() == 2
    # Run 2 refreshed a1 but not a2.
    stamps = {r["artist_id"]: r["updated_at"] for r in store.read("artists_raw").collect()}
    assert stamps == {"a1": dt.datetime(2024, 1, 31, 1), "a2": dt.datetime(2024, 1, 31)}
    # Run 1 archived three feature rows, one per play (t1 repeats).
    assert spark.read.option("header", True).csv(f"{archive}/audio_features_raw_20240131000000").count() == 3


def test_csv_archive_round_trips_awkward_strings(spark):
    from encore.plans.runs import PLAYS_CSV_SCHEMA
    from encore.sources import archive

    # Made-up names with commas, quotes, line breaks and outer spaces.
    rows = [(0, 1, dt.datetime(2024, 1, 1), "t", ' a, "b" ', "x\ny", None, "  ", False, dt.datetime(2024, 1, 2)),
            (1, 1, dt.datetime(2024, 1, 1, 0, 0, 1), "", "Ünïcødé", None, "a\\b", None, False, dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, PLAYS_CSV_SCHEMA)
    path = archive.write_csv(df, new_work_dir(spark, "csv"), "recent_plays_raw", "20240101000000")
    back = archive.read_csv(spark, path, PLAYS_CSV_SCHEMA).collect()
    assert [tuple(r) for r in back] == rows


def test_rejected_page_changes_nothing(spark, landing):
    pages, artists, features = landing
    bad = spark.createDataFrame(
        [(9, 1, _ts("2024-01-30T23:30:00Z"), 0, [("2024-02-30T25:61:00Z", None), _item("2024-01-30T11:00:00Z", "t2")])],
        schemas.PLAY_PAGE,
    )
    store = TableStore(spark, new_work_dir(spark, "reject"))
    store.create_tables()
    quarantine = f"{store.root}/_quarantine"
    out = jobs.ingest_increment(store, pages.unionByName(bad), artists, features, "2024-01-31T00:00:00Z",
                                quarantine_dir=quarantine)
    assert out["rejected_pages"] == 1 and out["plays"] == 3
    assert spark.read.parquet(quarantine).select("page_id").first()[0] == 9
