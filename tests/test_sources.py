"""Sources: pages landed as raw JSON responses read with the declared
schema, and the primary-key check on batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from encore.operators import merge as mg
from encore.operators import pages as pg
from encore.session import new_work_dir
from encore.sources import landed


def test_json_pages_flatten_like_parquet(spark):
    pages = landed.play_pages(spark, source_dir("sf0.001"))
    path = new_work_dir(spark, "json-pages")
    pages.select(F.to_json(F.struct(*pages.columns)).alias("value")).write.text(path)
    from_json = landed.read_json_pages(spark, path)
    a = sorted(map(tuple, pg.flatten_plays(from_json).collect()), key=repr)
    b = sorted(map(tuple, pg.flatten_plays(pages).collect()), key=repr)
    assert a == b and len(a) > 0


def test_primary_key_check_rejects_null_and_repeated_keys(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert mg.enforce_primary_key(ok, ["k"], "ok") is ok
    for rows in ([(1, "a"), (1, "b")], [(None, "a")]):
        with pytest.raises(mg.KeyViolation):
            mg.enforce_primary_key(spark.createDataFrame(rows, "k bigint, v string"), ["k"], "bad")
