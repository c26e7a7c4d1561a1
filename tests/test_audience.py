"""Artists with the same audience, over several blocks of artists."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from encore.analytics import audience
from encore.analytics.audience import related


def test_related_artists_equal_comparing_all(spark):
    rng = random.Random(4)
    fans = {f"a{i:03d}": {rng.randrange(60) for _ in range(rng.choice([2, 6, 20]))} | {1000} for i in range(90)}
    for i in range(0, 90, 9):
        fans[f"a{i:03d}"] = set(fans["a001"])
    rows = [(artist, listener) for artist, listeners in fans.items() for listener in listeners for _ in range(rng.choice([1, 3]))]
    rng.shuffle(rows)
    rows += [(None, listener) for listener in range(60)]
    expected = set()
    for a, own in fans.items():
        close = sorted((-len(own & o) / len(own | o), b, len(own & o)) for b, o in fans.items() if a != b and len(own & o) >= 3)
        expected |= {(a, rank, b, common, -less) for rank, (less, b, common) in enumerate(close[:4], 1)}
    plays = spark.createDataFrame(rows, "artist_id string, listener_id long")
    assert {tuple(r) for r in related(plays, k=4, size=12).collect()} == expected
    assert related(plays.where("false")).count() == 0


def test_artists_are_paired_through_their_narrower_listeners(monkeypatch):
    # Made-up plays: two listeners play all 3,000 artists, twenty others thirty each.
    counted = []
    monkeypatch.setattr(audience, "PAIRS", 500)
    unique = np.unique
    monkeypatch.setattr(np, "unique", lambda pairs, **more: counted.append(len(pairs)) or unique(pairs, **more))
    fans = [(artist, listener) for listener in (1, 2) for artist in range(3000)]
    fans += [(artist, 10 + i) for i in range(20) for artist in range(30 * i, 30 * i + 30)]
    table = pa.table({"place": [a for a, _ in fans], "listener_id": [b for _, b in fans]})
    found = audience._closest((pa.scalar(0), pa.scalar(0)), table, table, [1, 2], 10, 3)
    assert found["common"].to_pylist() == [3] * 6000
    assert sum(counted) == 20 * 30 * 30 and max(counted) <= 500
