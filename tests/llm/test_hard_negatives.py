"""Hard negatives against a comparison with all rows. All vectors here are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import hard_negatives as mining


def brute(rows, is_anchor):
    usable = [(i, v, k) for i, v, k in rows if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in usable]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, k in usable:
        if is_anchor(i):
            ranked = sorted(((-dot(v, w), j, m) for j, w, m in usable if j != i))
            for p, j, _ in [r for r in ranked if r[2] == k][:5]:
                fits = [(s, n) for s, n, m in ranked if m != k and -30 * p <= -100 * s <= -90 * p]
                out += [(i, j, rank, n, -p, -s) for rank, (s, n) in enumerate(fits[:10], 1)]
    return out


@pytest.mark.parametrize("width, spread", [(5, 1), (16, 0.2), (3, 900)])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, width, spread):
    monkeypatch.setattr(mining, "ANCHORS", 7)
    rng = np.random.default_rng(width)
    rows = [(i, (rng.normal(size=width) * spread + 0.3 * spread).round(2).tolist(), i % 3) for i in range(150)]
    rows += [(i, rows[3][1], i % 3) for i in range(150, 190)]  # one vector many times
    rows += [(190, None, 1), (200, [1.0] * width, None), (210, [None] + [1.0] * (width - 1), 1), (220, [float("nan")] * width, 0), (230, [float("inf")] * width, 0), (240, [0.0] * width, 2), (250, [], 1)]
    order = rng.permutation(len(rows))
    table = spark.createDataFrame([(*rows[k], "x") for k in order], "vec_id long, embedding array<double>, label int, id string").repartition(3)
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(brute(rows, lambda i: i % 10 == 0)) and got
    assert mining.hard_negatives(table, F.lit(False)).count() == mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_subset_sums_give_exact_scores():
    rng = np.random.default_rng(1)
    for top in (3, 300, 2**20):
        a, x = rng.integers(-top, top, (4, 16)), rng.integers(-top, top, (9, 16))
        bits = top.bit_length() + 1
        assert (mining.scores(mining.subset_sums(a), mining.pack_planes(x, bits)) == x @ a.T).all()
