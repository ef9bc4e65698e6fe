"""Profiling operators against brute-force numpy computations on hand-built rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from spark_insights.operators import profiling


def _values(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_histogram_counts_and_edges(spark):
    rng = random.Random(3)
    values = [rng.gauss(100, 30) for _ in range(500)] + [250.0, 250.0, -20.0] + [None, float("nan")]
    df = _values(spark, values)
    rows = sorted(profiling.histogram(df, "x").collect(), key=lambda r: r["bin"])
    xs = np.array([v for v in values if v is not None and not math.isnan(v)])
    assert sum(r["count"] for r in rows) == len(xs)
    assert rows[0]["lower"] == xs.min() and rows[-1]["upper"] == xs.max()
    q1, q3 = np.percentile(xs, [25, 75])
    k = profiling.auto_bin_count(len(xs), xs.min(), xs.max(), q1, q3)
    assert [r["bin"] for r in rows] == list(range(k))
    for r in rows:
        inside = (xs >= r["lower"]) & ((xs < r["upper"]) | ((r["bin"] == k - 1) & (xs <= r["upper"])))
        assert r["count"] == int(inside.sum())


def test_histogram_constant_column_is_one_bin(spark):
    rows = profiling.histogram(_values(spark, [3.0, 3.0, 3.0]), "x").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(0, 3.0, 3.0, 3)]


def test_kernel_density_matches_full_sum(spark):
    rng = random.Random(5)
    values = [rng.expovariate(0.1) for _ in range(300)] + [500.0]
    rows = sorted(profiling.kernel_density(_values(spark, values), "x", points=50).collect(), key=lambda r: r["point"])
    xs = np.array(values)
    n, s = len(xs), xs.std(ddof=1)
    bw = s * n ** -0.2
    grid = np.linspace(xs.min(), xs.max(), 50)
    want = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * math.sqrt(2 * math.pi))
    for r, g, d in zip(rows, grid, want):
        assert r["value"] == pytest.approx(g, rel=1e-12, abs=1e-12)
        assert r["density"] == pytest.approx(d, rel=1e-9, abs=1e-300)


def test_kernel_density_constant_is_null(spark):
    rows = profiling.kernel_density(_values(spark, [1.0, 1.0]), "x", points=5).collect()
    assert len(rows) == 5 and all(r["density"] is None for r in rows)


def test_box_stats_brute_force(spark):
    rng = random.Random(11)
    values = [rng.gauss(0, 1) for _ in range(400)] + [9.0, -8.0, 12.0]
    r = profiling.box_stats(_values(spark, values), ["x"]).first()
    xs = np.array(values)
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    iqr = q3 - q1
    lw = xs[xs >= q1 - 1.5 * iqr].min()
    uw = xs[xs <= q3 + 1.5 * iqr].max()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3), rel=1e-12)
    assert (r["lower_whisker"], r["upper_whisker"]) == (lw, uw)
    assert r["outliers"] == int(((xs < lw) | (xs > uw)).sum())


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5), (2.0, 5), (3.0, 5), (None, 1)], "price double, stock int")
    got = {(r["x"], r["y"]): r["r"] for r in profiling.correlation_matrix(df, ["price", "stock"]).collect()}
    assert got[("price", "price")] == 1.0
    assert got[("stock", "stock")] is not None  # the NULL-price row keeps stock non-constant on its own
    assert got[("price", "stock")] is None and got[("stock", "price")] is None


def test_correlation_is_symmetric(spark):
    rng = random.Random(2)
    rows = [(rng.random(), rng.randint(0, 50)) for _ in range(100)]
    df = spark.createDataFrame(rows, "price double, stock int")
    got = {(r["x"], r["y"]): r["r"] for r in profiling.correlation_matrix(df, ["price", "stock"]).collect()}
    xs, ys = np.array([a for a, _ in rows]), np.array([b for _, b in rows])
    assert got[("price", "stock")] == got[("stock", "price")] == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-9)


def test_describe_brute_force(spark):
    values = [1.0, 2.0, 3.0, 4.0, None]
    r = profiling.describe(_values(spark, values), ["x"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 2.5, 1.0, 4.0)
    assert r["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)
    one = profiling.describe(_values(spark, [7.0]), ["x"]).first()
    assert one["std"] is None and one["p50"] == 7.0


def test_auto_bin_rule():
    # Sturges alone when the quartiles agree; otherwise the narrower of the two widths.
    assert profiling.auto_bin_count(100, 0.0, 10.0, 5.0, 5.0) == math.ceil(10.0 / (10.0 / (math.log2(100) + 1)))
    n, lo, hi, q1, q3 = 1000, 0.0, 100.0, 40.0, 60.0
    width = min((hi - lo) / (math.log2(n) + 1), 2 * (q3 - q1) * n ** (-1 / 3))
    assert profiling.auto_bin_count(n, lo, hi, q1, q3) == math.ceil((hi - lo) / width)
    assert profiling.auto_bin_count(5, 3.0, 3.0, 3.0, 3.0) == 1
