"""Neighbours equal a comparison of all pairs, and far fewer pairs are compared when vectors cluster."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from propensity.operators import neighbours
from propensity.operators.neighbours import ROWS_PER_PIECE, candidate_pairs, nearest_neighbours, visits

K = 5


def _table(spark, x, copies):
    return spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, copies))],
                                 "vid long, x array<double>, c long")


def _slots(x, copies, i, k):
    """The vectors behind slots c..k of row i, by comparing it with every other row."""
    gaps = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
    rows = [j for _, j in sorted((gaps[j], j) for j in range(len(x)) if j != i) for _ in range(copies[j])]
    return dict(zip(range(int(copies[i]), k + 1), rows))


@pytest.fixture(scope="module")
def clustered():
    """3,000 vectors of 54 features around 60 points, some of them repeated rows."""
    rng = np.random.default_rng(3)
    x = rng.random((60, 54))[rng.integers(0, 60, 3000)] + rng.normal(scale=0.02, size=(3000, 54))
    return x, np.where(rng.random(3000) < 0.1, rng.integers(2, 9, 3000), 1)


def test_neighbours_equal_all_pairs_in_54_dimensions(spark, clustered):
    x, copies = clustered
    got = {}
    for r in nearest_neighbours(_table(spark, x, copies), K).collect():
        got.setdefault(r["vid"], {}).update({s: r["nid"] for s in range(r["first"], r["last"] + 1)})
    for i in range(len(x)):
        assert got.get(i, {}) == _slots(x, copies, i, K)


def test_few_pairs_are_compared(spark, clustered):
    x, copies = clustered
    vectors = _table(spark, x, copies).withColumn("need", F.lit(K) - F.col("c") + 1)
    compared = candidate_pairs(vectors, K).count() + 2 * ROWS_PER_PIECE * len(x)
    assert compared < 0.1 * len(x) ** 2


@pytest.mark.parametrize("n", [1, 2, 4, 130])
def test_small_and_spread_tables(spark, n):
    x = np.random.default_rng(n).random((n, 3)).round(1)
    x = np.unique(x, axis=0)
    copies, k = np.ones(len(x), dtype=int), min(K, len(x) - 1)
    got = {}
    for r in nearest_neighbours(_table(spark, x, copies), K).collect():
        got.setdefault(r["vid"], {}).update({s: r["nid"] for s in range(r["first"], r["last"] + 1)})
    want = {i: _slots(x, copies, i, k) for i in range(len(x)) if k}
    for i, slots in want.items():
        gap = lambda j: round(float(((x[i] - x[j]) ** 2).sum()), 9)
        assert {s: gap(j) for s, j in got[i].items()} == {s: gap(j) for s, j in slots.items()}


def test_no_rows_have_no_neighbours(spark):
    assert nearest_neighbours(_table(spark, np.zeros((0, 3)), []), K).collect() == []


def test_spread_vectors_travel_once_per_tile(spark):
    """No bound rules anything out here, yet a vector is sent once, not once per centre."""
    x = np.random.default_rng(5).random((400, 54))
    centres, shells = x[:50], pd.DataFrame({"tile": [0, 1] * 50, "cell": np.repeat(np.arange(50), 2), "lo": 0.0, "hi": 9.0})
    rows = [(i, v.tolist(), K, 0, 0, 9.0) for i, v in enumerate(x)]
    a = spark.createDataFrame(rows, "a long, xa array<double>, need long, cell int, tile long, r double")
    assert visits(a, shells, centres).groupBy("other").count().orderBy("other").collect() == [(0, 400), (1, 400)]


def test_neighbours_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECES_PER_TILE", 1)
    x = np.random.default_rng(6).random((300, 8))
    got = {}
    for r in nearest_neighbours(_table(spark, x, np.ones(300)), K).collect():
        got.setdefault(r["vid"], {})[r["first"]] = r["nid"]
    assert got == {i: _slots(x, np.ones(300, dtype=int), i, K) for i in range(300)}


def test_few_vectors_of_a_tile_are_compared(clustered):
    x, _ = clustered
    n = len(x)
    centres = neighbours.in_chain(x[np.random.default_rng(1).choice(n, n // 16, replace=False)])
    gaps = np.linalg.norm(x[:, None] - centres, axis=2)
    cell, depth = gaps.argmin(axis=1), gaps.min(axis=1)
    order = np.lexsort((depth, cell))
    rows = pd.DataFrame({"vid": order, "x": list(x[order]), "c": 1, "need": K, "cell": cell[order],
                         "depth": depth[order], "piece": np.minimum(np.arange(n) // ROWS_PER_PIECE, n // ROWS_PER_PIECE - 1)})
    a = neighbours._bounds(rows).rename(columns={"vid": "a", "x": "xa"})
    compared = neighbours.comparisons(a, rows.rename(columns={"vid": "b", "x": "xb"}), centres)
    assert sum(len(a.iloc[part]) * len(chosen) for part, chosen in compared) < 0.1 * n ** 2
