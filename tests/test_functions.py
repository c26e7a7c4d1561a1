"""Scalar column functions: play-time parsing, epoch milliseconds, run
stamps and the genre array-literal text with its inverse."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions.genres import genres_from_text, genres_to_text, normalised_genres
from encore.functions.timeparse import epoch_millis, parse_instant, run_stamp

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]


def test_accepts_iso_instants_and_converts_offsets(spark):
    got = _parse(
        spark,
        [
            "2024-03-01T10:00:00Z",
            "2024-03-01T10:00:00.123Z",
            "2024-03-01T12:00:00+02:00",
            "2024-03-01T08:30:00.5-01:30",
            "2024-01-01T00:00:07.179575Z",
            "2024-03-01T10:00:00.123456789Z",
            "2024-02-29T23:59:59Z",
        ],
    )
    assert got == [
        dt.datetime(2024, 3, 1, 10, 0, 0),
        dt.datetime(2024, 3, 1, 10, 0, 0, 123000),
        dt.datetime(2024, 3, 1, 10, 0, 0),
        dt.datetime(2024, 3, 1, 10, 0, 0, 500000),
        dt.datetime(2024, 1, 1, 0, 0, 7, 179575),
        dt.datetime(2024, 3, 1, 10, 0, 0, 123456),
        dt.datetime(2024, 2, 29, 23, 59, 59),
    ]


def test_rejects_malformed_and_impossible_instants(spark):
    bad = [
        None,
        "",
        "yesterday",
        "1709251200000",
        "2024-02-30T01:00:00Z",
        "2023-02-29T01:00:00Z",
        "2024-03-01T25:00:00Z",
        "2024-03-01T10:61:00Z",
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00:00",
        "2024-03-01T10:00:00.Z",
        "2024-03-01T10:00:00.1234567890Z",
        " 2024-03-01T10:00:00Z",
    ]
    assert _parse(spark, bad) == [None] * len(bad)


def test_epoch_millis_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 179575, tzinfo=UTC),)], "ts timestamp")
    assert df.select(epoch_millis(F.col("ts"))).first()[0] == 1704067207179


def test_run_stamp():
    assert run_stamp("2024-04-02T00:00:00Z") == "20240402000000"
    assert run_stamp(dt.datetime(2024, 1, 31, 1, 0, tzinfo=UTC)) == "20240131010000"


def _render(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "g array<string>")
    return [r[0] for r in df.select(genres_to_text(F.col("g"))).collect()]


def test_genres_to_text_examples(spark):
    assert _render(
        spark,
        [["indie rock", "folk"], ["r&b"], ["a,b"], ["", "null", None], [], None, ['the "new" wave', "back\\slash"]],
    ) == [
        '{"indie rock",folk}',
        "{r&b}",
        '{"a,b"}',
        '{"","null",NULL}',
        "{}",
        None,
        '{"the \\"new\\" wave","back\\\\slash"}',
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab ,{}"\\\tNULé', max_size=6)), max_size=5))
def test_genre_text_round_trips(spark, genres):
    df = spark.createDataFrame([(genres,)], "g array<string>")
    back = df.select(genres_from_text(genres_to_text(F.col("g")))).first()[0]
    assert back == genres


def test_normalised_genres_trim_lower_and_drop_blank(spark):
    df = spark.createDataFrame([('{" Pop ",pop,"",NULL,"Dream Pop"}',), (None,), ("{}",)], "t string")
    got = [r[0] for r in df.select(normalised_genres(F.col("t"))).collect()]
    assert got == [["pop", "dream pop"], None, []]
