"""Runs and micro-batches that are repeated, stopped or started twice."""

from __future__ import annotations

import datetime as dt

from conftest import source_dir
from pyspark.sql import functions as F

from encore.operators import pages as pg
from encore.plans import jobs
from encore.session import new_work_dir
from encore.sources import landed
from encore.streaming import pipeline as sp


def test_rejected_pages_are_kept_whole_and_once(spark):
    pages = landed.play_pages(spark, source_dir("sf0.01"), whole=True)
    rejected = pg.distinct_pages(pg.rejected_pages(pages))
    path = new_work_dir(spark, "quarantine")
    pg.quarantine(rejected, path)
    pg.quarantine(rejected, path)
    kept = spark.read.parquet(path)
    assert kept.count() == rejected.count() > 0
    source = spark.read.parquet(f"{source_dir('sf0.01')}/play_pages.parquet")
    assert kept.select(source.columns).exceptAll(source).count() == 0


def test_sessions_after_a_stop_and_a_replay_equal_one_pass(spark):
    pages = landed.play_pages(spark, source_dir("sf0.001"))
    halves = [pages.where(F.col("page_id") % 2 == i) for i in (0, 1)]
    once, twice = new_work_dir(spark, "once"), new_work_dir(spark, "twice")
    sp.session_windows_handler(once)(pages, 0)
    handle = sp.session_windows_handler(twice, quarantine_dir=f"{twice}/_quarantine")
    handle(halves[0], 0)
    # Made up: what a stop in the middle of the next write could leave, a version without its marker.
    wrong = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 9, 5)], "listener_id long, session_start timestamp, session_end timestamp, plays long, part int")
    wrong.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("part").parquet(f"{twice}/sessions/000000000001-stopped")
    handle(halves[1], 1)
    rejected = spark.read.parquet(f"{twice}/_quarantine").count()
    handle(halves[1], 1)
    found, expected = (sp._state(spark, f"{root}/sessions", sp.SESSIONS) for root in (twice, once))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert spark.read.parquet(f"{twice}/_quarantine").count() == rejected


def test_archive_index_numbers_plays_by_listener_and_time(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(listener, start + dt.timedelta(minutes=m)) for listener in (-5, 3, 4, 90_000) for m in (2, 0, 1)]
    found = jobs.play_index(spark.createDataFrame(rows, "listener_id long, played_at timestamp")).orderBy("listener_id", "played_at")
    assert [row["index"] for row in found.collect()] == list(range(12))
