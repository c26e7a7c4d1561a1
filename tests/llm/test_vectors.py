"""Groups of embedding vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.vector_duplicates import passes_needed, vector_groups


def expected(rows: dict[int, np.ndarray]) -> dict[int, tuple[int, int]]:
    ids = sorted(rows)
    unit = np.array([rows[i] / np.linalg.norm(rows[i]) for i in ids])
    near = unit @ unit.T >= 0.9
    label = np.arange(len(ids))
    while True:
        lower = np.where(near, label[None, :], len(ids)).min(axis=1)
        if (lower == label).all():
            return {i: (int(near[k].sum()) - 1, ids[label[k]]) for k, i in enumerate(ids)}
        label = lower


def around(rng: np.random.Generator, centre: np.ndarray, n: int, noise: float) -> np.ndarray:
    return centre + noise * np.linalg.norm(centre) / np.sqrt(len(centre)) * rng.standard_normal((n, len(centre)))


@pytest.mark.parametrize("kind", ["float", "double"])
def test_groups_equal_comparing_all_pairs(spark, kind):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    parts = [rng.standard_normal((500, 32)), around(rng, centres[0], 400, 0.1), np.repeat(centres[1:2], 300, axis=0), centres[1:2] * 7]
    parts += [around(rng, c, 5, 0.15) for c in centres[2:]]
    vectors = np.concatenate(parts).astype(np.float32 if kind == "float" else np.float64)
    order = rng.permutation(len(vectors))
    rows = {int(i): v.astype(float) for i, v in zip(order, vectors, strict=True)}
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [1.0]]
    data = [(i, v.tolist(), 0) for i, v in rows.items()] + [(5000 + k, v, 1) for k, v in enumerate(odd)] + [(0, rows[0].tolist(), 2), (None, [1.0], 3)]
    frame = spark.createDataFrame(data, f"vec_id long, embedding array<{kind}>, id int").repartition(5)
    found = {r.vec_id: r for r in vector_groups(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    wanted = expected(rows) | {5000 + k: (0, 5000 + k) for k in range(len(odd))}
    assert {i: r.component_id for i, r in found.items()} == {i: c for i, (_, c) in wanted.items()}
    assert {i: r.n_links for i, r in found.items()} == {i: n for i, (n, _) in wanted.items()}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_pairs_at_the_threshold_are_mostly_found(spark):
    rng = np.random.default_rng(2)
    a = rng.standard_normal((4000, 48))
    a /= np.linalg.norm(a, axis=1)[:, None]
    aside = rng.standard_normal(a.shape)
    aside -= (aside * a).sum(1)[:, None] * a
    b = 0.905 * a + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))], "vec_id long, embedding array<double>")
    groups = vector_groups(frame)
    assert groups.where("n_links > 1 OR component_id % 4000 != vec_id % 4000").count() == 0
    assert groups.agg(F.sum("n_links")).first()[0] / 2 >= 0.93 * len(a)


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_more_passes_for_more_rows():
    assert passes_needed(10, 0.9) == 1
    assert passes_needed(1000, 0.9) < passes_needed(1_000_000, 0.9) < 200
