"""Hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from spark_insights.llm.hard_negatives import Block, _pack, mine_hard_negatives, product_intervals

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block string"


def mined(spark, rows):
    vectors = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=3, negatives=2)
    return sorted(tuple(r) for r in found.collect())


def brute_force(rows):
    least = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * x) for x in vector])
        least[i] = min(least.get(i, own), own)

    def closest(of, fits, count):
        scored = [(-sum(x * y for x, y in zip(least[of][1], v)), i) for i, (label, v) in least.items() if i != of and fits(label)]
        return lambda low, high: [(i, -s) for s, i in sorted(scored) if low <= -s * 100 <= high][:count]

    found = []
    for i, (label, _) in least.items():
        if i % 5 == 0:
            others = closest(i, lambda other: other != label, 2)
            for positive, score in closest(i, lambda other: other == label, 3)(-math.inf, math.inf):
                for rank, (negative, own) in enumerate(others(50 * score, 95 * score), 1):
                    found.append((i, positive, rank, negative, score, own))
    return sorted(found)


def test_equals_brute_force_with_copies_and_odd_rows(spark):
    rng = random.Random(2)
    rows = []
    for k in range(300):
        centre = rng.randrange(4)
        rows.append((k, rng.randrange(3), [float(np.float32(rng.gauss(j % 4 == centre, 0.3))) for j in range(70)]))
    rows += [(300 + k, k % 2, rows[0][2]) for k in range(60)]  # equal vectors tie
    rows += [(400, 1, None), (401, None, [1.0]), (None, 1, [1.0]), (402, 1, [1.0, None]), (403, 1, [math.nan]), (405, 1, [math.inf])]
    rows += [(410, 1, []), (411, 1, [3.0]), (415, 0, [2.0, -1.0]), (5, 0, [9.0]), rows[10]]  # short ones and repeated ids
    expected = brute_force(rows)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_nothing_to_mine(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(5, 1, [1.0]), (6, 2, [1.0])]) == []
    assert mined(spark, [(1, 1, [1.0]), (2, 1, [1.0])]) == []


def test_intervals_hold_every_product():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(200, 100)) * rng.choice([0, 1, 1000], (200, 1)))
    table = pa.table({"block": [0] * 200, "vec_id": np.arange(200), "label": np.zeros(200, int), "vector": vectors.tolist(), "width": [100] * 200})
    block = Block.unpacked(_pack(table))
    low, high = product_intervals(block[:50], block)
    products = vectors[:50] @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    lengths = np.linalg.norm(vectors, axis=1)
    # half an interval is well below the product of the lengths
    assert (high - low <= 0.3 * lengths[:50, None] * lengths + 1).mean() > 0.95
