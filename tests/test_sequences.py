"""Day-bounded ordered helpers against a plain pandas computation, on rows
that cross midnight, repeat tracks, carry NULL tracks and sit exactly on
the session gap."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from encore.operators.sequences import running_sum, sessionize, with_previous

GAP = 1800


def _plays(seed=3, listeners=4, n=400):
    # Plays made up for the test from a seeded random generator.
    rnd = random.Random(seed)
    rows = []
    for listener in range(listeners):
        t = dt.datetime(2024, 2, 28, 22, 0)
        for _ in range(n // listeners):
            # Gaps around the 30-minute boundary, including exactly 30 minutes,
            # and some long pauses that cross midnight.
            t += dt.timedelta(seconds=rnd.choice([60, 600, GAP, GAP + 1, 7200, 90000]))
            rows.append((listener, t, rnd.choice(["t1", "t2", "t3", None])))
    return rows


def test_with_previous_and_sessions_match_pandas(spark):
    rows = _plays()
    df = spark.createDataFrame(rows, "listener_id bigint, played_at timestamp, track_id string")
    got = sessionize(df, GAP, ["track_id"]).toPandas().sort_values(["listener_id", "played_at"]).reset_index(drop=True)

    pdf = pd.DataFrame(rows, columns=["listener_id", "played_at", "track_id"]).sort_values(["listener_id", "played_at"])
    pdf["prev_played_at"] = pdf.groupby("listener_id")["played_at"].shift()
    pdf["prev_track_id"] = pdf.groupby("listener_id")["track_id"].shift()
    starts = pdf["prev_played_at"].isna() | ((pdf["played_at"] - pdf["prev_played_at"]).dt.total_seconds() > GAP)
    pdf["session_no"] = starts.astype(int).groupby(pdf["listener_id"]).cumsum()
    pdf = pdf.reset_index(drop=True)

    assert list(got["session_no"]) == list(pdf["session_no"])
    assert list(got["prev_played_at"].astype(str)) == list(pdf["prev_played_at"].astype(str))
    assert list(got["prev_track_id"].fillna("~")) == list(pdf["prev_track_id"].fillna("~"))


def test_running_sum_crosses_days(spark):
    rows = [(1, dt.datetime(2024, 3, d, h), 1) for d in (1, 2, 5) for h in (0, 12, 23)]
    df = spark.createDataFrame(rows, "listener_id bigint, played_at timestamp, v int")
    got = [r["total"] for r in running_sum(df, ["listener_id"], "played_at", "v", "total").orderBy("played_at").collect()]
    assert got == list(range(1, 10))


def test_with_previous_first_row_has_no_previous(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 3, 1, 0, 0), "x")], "listener_id bigint, played_at timestamp, track_id string")
    r = with_previous(df, ["listener_id"], "played_at", ["track_id"]).first()
    assert r["prev_played_at"] is None and r["prev_track_id"] is None
