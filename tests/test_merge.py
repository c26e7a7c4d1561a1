"""Upsert semantics on small hand-built tables: NULLs overwrite, kept
columns survive, first-enriched times stay, flags, and idempotence.  The
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore import schemas
from encore.operators import merge as mg
from encore.operators.cursor import next_plays

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RUN = "2024-04-02T00:00:00Z"
RUN_NAIVE = dt.datetime(2024, 4, 2)


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_artist_upsert_overwrites_with_null_and_keeps_others(spark):
    target = spark.createDataFrame(
        [("a1", "One", '{"indie rock",folk}', T0), ("a2", "Two", "{}", T0)], schemas.ARTISTS_RAW
    )
    batch = spark.createDataFrame(
        [("a1", "ONE", None, None), ("a3", "Three", ["r&b"], None)],
        "artist_id string, artist_name string, genres array<string>, fetched_at timestamp",
    )
    out = _rows(mg.upsert_artists(target, batch, RUN), ["artist_id"])
    assert out[("a1",)]["artist_name"] == "ONE" and out[("a1",)]["genres"] is None
    assert out[("a1",)]["updated_at"] == RUN_NAIVE
    assert out[("a2",)]["genres"] == "{}" and out[("a2",)]["updated_at"] == T0.replace(tzinfo=None)
    assert out[("a3",)]["genres"] == "{r&b}"


def test_feature_upsert_keeps_unwritten_columns(spark):
    cols = schemas.FEATURES_RAW.fieldNames()
    stored = {c: None for c in cols}
    stored.update(id="t1", danceability=0.1, track_name="kept name", updated_at=T0)
    target = spark.createDataFrame([tuple(stored[c] for c in cols)], schemas.FEATURES_RAW)
    batch = spark.createDataFrame(
        [("t1",) + (None,) * 13, ("t2",) + (0.5, 0.5, 1, -3.0, 1, 0.1, 0.1, 0.1, 0.1, 0.1, 120.0, 1000, 4)],
        schemas.FEATURE_RECORD,
    )
    out = _rows(mg.upsert_features(target, batch, RUN), ["id"])
    assert out[("t1",)]["track_name"] == "kept name"
    assert out[("t1",)]["danceability"] is None
    assert out[("t2",)]["track_name"] is None and out[("t2",)]["tempo"] == 120.0
    assert list(mg.upsert_features(target, batch, RUN).columns) == cols


def test_enriched_upsert_keeps_first_enriched_time_even_if_null(spark):
    cols = schemas.ENRICHED_COLUMNS
    row = {c: None for c in cols}
    row.update(listener_id=1, played_at=T0, track_id="t1", updated_at=None)
    target = spark.createDataFrame([tuple(row[c] for c in cols)], schemas.PLAYS_ENRICHED)
    new = dict(row, track_name="refreshed")
    new2 = dict(row, listener_id=2)
    rows = spark.createDataFrame(
        [tuple(r[c] for c in cols if c != "updated_at") for r in (new, new2)],
        _values_schema(),
    )
    out = _rows(mg.upsert_enriched(target, rows, RUN), ["listener_id"])
    assert out[(1,)]["track_name"] == "refreshed" and out[(1,)]["updated_at"] is None
    assert out[(2,)]["updated_at"] == RUN_NAIVE


def _values_schema():
    from pyspark.sql import types as T

    return T.StructType([f for f in schemas.PLAYS_ENRICHED.fields if f.name != "updated_at"])


def test_play_upsert_makes_replayed_play_pending_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [(1, T0, "t1", "x", "a1", "A", "al", T0, True), (1, T0 + dt.timedelta(hours=1), "t2", "y", None, None, None, T0, None)],
        schemas.PLAYS_RAW,
    )
    batch = spark.createDataFrame(
        [(1, T0, "t9", "z", "a9", "Z", None)],
        "listener_id bigint, played_at timestamp, track_id string, track_name string, artist_id string, "
        "artist_name string, album_name string",
    )
    once = mg.upsert_plays(target, batch, RUN)
    twice = mg.upsert_plays(once, batch, RUN)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    out = _rows(once, ["listener_id", "played_at"])
    replayed = out[(1, T0.replace(tzinfo=None))]
    assert replayed["transformed"] is False and replayed["track_id"] == "t9" and replayed["updated_at"] == RUN_NAIVE


def test_mark_processed_leaves_null_flags(spark):
    plays = spark.createDataFrame(
        [(1, T0, None, None, None, None, None, T0, False), (2, T0, None, None, None, None, None, T0, None),
         (3, T0, None, None, None, None, None, T0, True)],
        schemas.PLAYS_RAW,
    )
    once = mg.mark_processed(plays)
    flags = {r["listener_id"]: r["transformed"] for r in once.collect()}
    assert flags == {1: True, 2: None, 3: True}
    assert once.where(F.col("updated_at") != F.lit(T0)).count() == 0
    keyed = mg.mark_processed(plays, keys=plays.where("listener_id = 3"))
    assert {r["listener_id"]: r["transformed"] for r in keyed.collect()}[1] is False


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[-1].count("Exchange hashpartitioning")


def test_rows_merged_at_their_place_move_once_and_equal_a_merge_by_join(spark):
    schema = "id long, day int, name string, since string"
    target = spark.createDataFrame([(i, i % 3, f"old {i}", None if i % 4 == 0 else "first") for i in range(40)], schema)
    batch = spark.createDataFrame([(i, i % 3, f"new {i}", "dropped") for i in range(20, 60)], schema)
    keep = {"since": F.concat(F.lit("now "), "name")}
    place = {"part": F.col("day") * 10}
    together = mg.merge_together(target, batch, keep, ["id"], place)
    joined = mg.merge_rows(target, batch, ["id"], keep).withColumn("part", place["part"])
    assert _shuffles(together) == 1
    assert sorted(map(str, together.collect())) == sorted(map(str, joined.collect()))


def test_plays_are_capped_before_they_move_and_copies_take_no_place(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    item = "struct<played_at:string,track:struct<id:string,name:string,artists:array<struct<id:string,name:string>>,album:struct<name:string>>>"

    def page(number, minutes):
        items = [(f"2024-03-01T00:{m:02d}:00Z", (f"t{m}-{number}", None, [], None)) for m in minutes]
        return number, 1, day + dt.timedelta(hours=number), items

    # Two pages that overlap: the later one has the last copy of minutes 5 to 9.
    pages = spark.createDataFrame([page(1, range(10)), page(2, range(5, 20))], f"page_id long, listener_id long, fetched_at timestamp, items array<{item}>")
    marks = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 0, 1, tzinfo=dt.timezone.utc))], "listener_id long, high_water timestamp")
    plays = next_plays(pages, F.broadcast(marks), "2024-03-02T00:00:00Z", 6)
    plan = plays._jdf.queryExecution().executedPlan().toString()
    before, after = plan.split("Exchange hashpartitioning(listener_id")
    assert "WindowGroupLimit" in after and "Exchange hashpartitioning" not in before
    assert [(r["rank"], r["track_id"]) for r in plays.orderBy("rank").collect()] == [(1, "t2-1"), (2, "t3-1"), (3, "t4-1"), (4, "t5-2"), (5, "t6-2"), (6, "t7-2")]
