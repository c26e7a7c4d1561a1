"""Fill-in-the-middle texts against cuts found by listing all units, and back."""

from __future__ import annotations

import hashlib
import random
import re
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from texts import documents, frame

from encore.llm.infilling import SkipList, fill_in_middle, fill_in_middle_report, restored, unit_widths


def expected(doc_id: int, text: str) -> tuple:
    units = re.findall("(?s)[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [0, 1, 7, 8, 9, 1000])
def test_skip_list_finds_every_rank(size):
    widths = np.random.default_rng(size).integers(1, 9, size)
    units = SkipList(widths)
    assert [units.chars_before(k) for k in range(size + 1)] == [0, *np.cumsum(widths).tolist()]


def test_units():
    assert unit_widths("Ab cé1\U0001f600z").tolist() == [2, 1, 1, 1, 1, 1, 1]
    assert unit_widths("").tolist() == []


def test_texts_and_back(spark):
    rng = random.Random(3)
    odd = ["", None, "has <P> in it", "ends with <", "<<S", "\U0001f600", "a", "M>", "\n\n", "中<文>" * 50]
    rows = documents(3) + [(1000 + i, rng.choice(odd)) for i in range(80)]
    docs = frame(spark, [(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    texts = {i: t or "" for i, t in rows}
    assert len(made) == len(rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id])
        assert r.back == texts[r.doc_id]


def test_report(spark, tmp_path):
    rows = documents(4, 40)
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sha = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
    found = fill_in_middle_report(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.restored_sha256 for r in found} == sha
    assert {r.doc_id: r.output_sha256 for r in found} == {i: hashlib.sha256(expected(i, t or "")[4].encode()).hexdigest() for i, t in rows}
