"""Catching up in one pass against running every hour, against a plain-Python replay of
the cursor rules, and after a stop."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from conftest import source_dir
from encore.functions.timeparse import as_utc
from encore.operators.history import join_valid
from encore.plans import catchup, jobs, runs
from encore.sources.store import StopRequested

ISO = re.compile(r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$")
START, END = "2024-03-10T00:00:00Z", "2024-03-10T03:00:00Z"


def _instant(text):
    if text is None or not ISO.match(text):
        return None
    head, _, rest = text.partition(".")
    frac, zone = "", "Z"
    if rest:
        m = re.match(r"(\d+)(.*)", rest)
        frac, zone = m.group(1)[:6].ljust(6, "0"), m.group(2)
    else:
        head, zone = text[:19], text[19:]
    try:
        t = dt.datetime.fromisoformat(head[:19] + ("." + frac if frac else "") + ("+00:00" if zone == "Z" else zone))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def hours(start, end):
    t, stop = as_utc(start), as_utc(end)
    while t <= stop:
        yield t
        t += dt.timedelta(hours=1)


def _replay(d, start, end):
    """Plain-Python replay: per run, the plays of accepted pages fetched by then,
    cursor per listener, earliest 50 after it."""
    pages = {}
    for p in pq.read_table(f"{d}/play_pages.parquet").to_pylist():
        times = [_instant(item["played_at"]) for item in p["items"]]
        if None not in times:
            pages[p["page_id"]] = (p["fetched_at"].replace(tzinfo=None), p["listener_id"], times)
    cursors = {}
    for r in pq.read_table(f"{d}/stored_plays.parquet").to_pylist():
        played = r["played_at"].replace(tzinfo=None)
        cursors[r["listener_id"]] = max(played, cursors.get(r["listener_id"], played))
    waiting, landed, taken = sorted(pages.values()), {}, {}
    for run in hours(start, end):
        run = run.replace(tzinfo=None)
        while waiting and waiting[0][0] <= run:
            _, listener, times = waiting.pop(0)
            landed.setdefault(listener, set()).update(times)
        for listener, times in landed.items():
            cursor = cursors.get(listener, run - dt.timedelta(days=30))
            for played in sorted(t for t in times if t > cursor)[:50]:
                taken[(listener, played)] = run
                cursors[listener] = played
    return taken


@pytest.mark.parametrize("stop_at", [None, "after:plays_enriched", "during:features_raw", "during:plays_raw"])
def test_catch_up_equals_running_every_hour(spark, stop_at):
    d = source_dir("sf0.001")
    landed = runs.landed_inputs(spark, d)
    hourly = runs.open_store(spark, d)
    if stop_at is None:
        for run_ts in hours(START, END):
            jobs.hourly_run(hourly, *landed, run_ts)
        EXPECTED.update({table: rows(hourly, table) for table in TABLES})

    store = runs.open_store(spark, d)
    if stop_at:
        jobs.hourly_run(store, *landed, START)
        store.stop_at = stop_at
        with pytest.raises(StopRequested):
            catchup.catch_up_runs(store, *landed, START, END)
        store.stop_at = None
    catchup.catch_up_runs(store, *landed, START, END)
    for table in TABLES:
        assert rows(store, table) == EXPECTED[table], table


TABLES = ("plays_enriched", "plays_raw", "artists_raw", "features_raw")
EXPECTED: dict[str, list[tuple]] = {}


def rows(store, table):
    return sorted(map(tuple, store.read(table).collect()), key=repr)


def test_a_month_equals_a_plain_replay(spark):
    """Also where a listener's backlog takes several runs."""
    d = source_dir("sf0.001")
    start, end = "2024-03-01T01:00:00Z", "2024-04-02T00:00:00Z"
    expected = _replay(d, start, end)
    store = runs.open_store(spark, d)
    counts = catchup.catch_up_runs(store, *runs.landed_inputs(spark, d), start, end)
    new = store.read("plays_raw").where("updated_at >= timestamp'2024-03-01 01:00:00' AND transformed").collect()
    found = {(r["listener_id"], r["played_at"]): r["updated_at"] for r in new}
    assert {k: found.get(k) for k in expected} == expected
    assert sum(counts.values()) == len(expected)
    assert len(counts) > 20
    assert store.pending_dates() == []


def test_queue():
    hour, day = catchup.HOUR, 24 * catchup.HOUR
    # Listener 1 has a cursor and a backlog; listener 2 has none and looks back a day.
    first = [(1, 0, t, 3) for t in range(10)] + [(1, hour, 5, 3), (1, 3 * hour, 100, 3)]
    second = [(2, 5 * day, 4 * day, None), (2, 5 * day, 4 * day + 1, None), (2, 5 * day + hour, 4 * day, None)]
    assert list(catchup.serve(iter(first + second), 4, day)) == [
        *[(1, t, 0) for t in (4, 5, 6, 7)], (1, 8, hour), (1, 9, hour), (1, 100, 3 * hour), (2, 4 * day + 1, 5 * day)
    ]


def test_each_run_finds_the_records_landed_by_then(spark):
    """Made-up records: equal ones follow each other, a value returns, and one key has a stored row only."""
    start = dt.datetime(2024, 3, 1, 1, tzinfo=dt.timezone.utc)
    landings = [(1, 0, "a", "old"), (2, 90, "a", "new"), (3, 100, "a", "newer"), (4, 200, "a", "newer"), (5, 300, "a", "old")]
    landed = spark.createDataFrame([(n, 0, start + dt.timedelta(minutes=m), key, value) for n, m, key, value in landings],
                                   "response_id long, position int, fetched_at timestamp, id string, name string")
    stored = spark.createDataFrame([("a", "stored"), ("b", "stored")], "id string, name string")
    spans = catchup.records_by_run(landed, stored, "id", ["name"], start)
    assert spans.where("id = 'a'").count() == 4
    asked = spark.createDataFrame([(key, start + dt.timedelta(hours=h)) for key in ("a", "b", "c", None) for h in (0, 1, 2, 4, 5)], "id string, at timestamp")
    found = {(r.id, r.at.hour - 1): (r.name, r.landed) for r in join_valid(asked, spans, "id", "at").collect()}
    assert [found["a", h] for h in (0, 1, 2, 4, 5)] == [("old", True), ("old", True), ("newer", True), ("newer", True), ("old", True)]
    assert {found["b", h] for h in (0, 1, 2, 4, 5)} == {("stored", False)}
    assert {found[key, h] for key in ("c", None) for h in (0, 1, 2, 4, 5)} == {(None, None)}
