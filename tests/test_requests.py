"""Packages of the data held about listeners, against the tables' own rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from conftest import duck_for, source_dir
from encore.plans.requests import export_listener_data, records_held, write_packages
from encore.session import new_work_dir


def plain(value):
    """A value as its JSON form: instants in UTC with six digits."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def key(listener, table, record):
    return listener, table, json.dumps(record, sort_keys=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_packages_hold_every_row(spark, scale):
    expected, con = Counter(), duck_for(source_dir(scale))
    for table in ("play_pages", "stored_plays", "stored_enriched"):
        rows = con.sql(f"SELECT * FROM {table} WHERE listener_id IS NOT NULL")
        keys = [key(r[rows.columns.index("listener_id")], table, plain(dict(zip(rows.columns, r)))) for r in rows.fetchall()]
        expected.update(set(keys) if table == "play_pages" else keys)
    found = export_listener_data(spark, source_dir(scale)).collect()
    assert Counter(key(r.listener_id, r.table_name, json.loads(r.record)) for r in found) == expected
    for r in found:
        record = json.loads(r.record)
        assert r.page_id == record.get("page_id") and (r.played_at is None) == (r.table_name == "play_pages")


def test_a_package_holds_nobody_elses_data(spark):
    rows = spark.createDataFrame([(1, 'a "b"\n'), (2, None), (2, None), (None, "x"), (3, "")], "listener_id long, note string")
    target = new_work_dir(spark, "packages")
    write_packages(records_held({"notes": rows}, [1, 2, 99]), target)
    packages = {i: sorted(json.loads(r.record)["note"] or "" for r in spark.read.json(f"{target}/listener_id={i}").collect()) for i in (1, 2)}
    assert packages == {1: ['a "b"\n'], 2: ["", ""]}
    assert {r.listener_id for r in spark.read.json(target).collect()} == {1, 2}


def test_packages_are_compressed(spark):
    target = new_work_dir(spark, "packages")
    write_packages(records_held({"notes": spark.range(3).selectExpr("id AS listener_id", "'x' AS note")}), target)
    files = spark.read.json(target).inputFiles()
    assert len(files) == 3 and all(file.endswith(".json.gz") for file in files)
