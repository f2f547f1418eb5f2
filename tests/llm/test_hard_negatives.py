"""Hard negatives against plain sorting of all scores."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int"


def expected(rows, positives=5, negatives=10):
    """The rule row by row with Python's whole numbers."""
    good = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
            if v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, c in good:
        if i % 10 == 0:
            scored = sorted((-score(v, w), j, d) for j, w, d in good if j != i)
            for p, pid, _ in [x for x in scored if x[2] == c][:positives]:
                fits = [x for x in scored if x[2] != c and 30 * -p <= 100 * -x[0] <= 90 * -p]
                out += [(i, pid, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(fits[:negatives])]
    return sorted(out)


def made_vectors():
    g, r = np.random.default_rng(2), random.Random(2)
    centers = g.standard_normal((8, 24))
    rows = [(i, (centers[i % 8] + g.standard_normal(24) * r.choice([0.1, 1, 3])).astype(np.float32).tolist(), i % 3) for i in range(600)]
    rows += [(600 + i, rows[i][1], r.choice([0, 1, 2, 9])) for i in range(100)]  # ties
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [1.0] * 40, [-0.001] * 24]
    rows += [(700 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(900, rows[0][1], None), (910, [50.0] * 24, 77)]
    return rows


def test_negatives_equal_sorted_scores(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_NUMBERS", 1000)
    monkeypatch.setattr(H, "TILE", 3000)
    rows = made_vectors()
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(5)
    got = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(x) for x in got) == expected(rows)


def test_bounds_drop_rows_but_no_score():
    g = np.random.default_rng(3)
    near = np.repeat(g.integers(-200, 200, (2, 8)), 8, 1) + g.integers(-9, 9, (2, 64))
    rows = np.concatenate([np.repeat(near, 50, 0) + g.integers(-5, 5, (100, 64)), -np.repeat(near, 50, 0)]).astype(float)
    parts = rows.reshape(len(rows), 16, 4)
    v = H.Vectors(np.arange(len(rows)), np.zeros(len(rows)), rows, parts.mean(2), parts.std(2))
    low = np.full(1, 0.8 * (rows[0] @ rows[0]))
    _, right = H.candidates(v.take(slice(0, 1)), v, low, np.full(1, np.inf))
    true = np.flatnonzero(rows @ rows[0] >= low[0])
    assert set(true) <= set(right) and len(right) < 120


def test_large_components_are_added_exactly():
    big = np.array([[2.0 ** 29 + 1, 3.0], [2.0 ** 29 - 1, -1.0]])
    v = H.Vectors(np.arange(2), np.zeros(2), big, big[:, :0], big[:, :0])
    assert H.exact_scores(v, v).tolist() == [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in big] for a in big]


def test_an_empty_table_has_no_negatives(spark):
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
