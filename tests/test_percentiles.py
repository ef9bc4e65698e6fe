"""Exact distributed percentiles against brute force, and the approximate bounds' rank tolerance."""

from __future__ import annotations

import math
import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spark_insights.operators.percentiles import exact_percentiles, grouped_discrete_percentile
from spark_insights.plans import listings
from tests.conftest import data_root


def brute_discrete(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    from fractions import Fraction

    k = max(1, math.ceil(Fraction(repr(p)) * len(xs)))
    return xs[k - 1]


def brute_linear(values, q):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    pos = q * (len(xs) - 1)
    lo = math.floor(pos)
    frac = pos - lo
    if frac == 0:
        return xs[lo]
    return xs[lo] + (xs[lo + 1] - xs[lo]) * frac


def test_small_known_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    s = exact_percentiles(df, [("x", 0.5), ("x", 0.99)], "discrete")["x"]
    assert (s.percentiles[0.5], s.percentiles[0.99]) == (2.0, 4.0)
    s = exact_percentiles(df, [("x", 0.25), ("x", 0.5)], "linear")["x"]
    assert s.percentiles[0.25] == pytest.approx(1.75)
    assert s.percentiles[0.5] == pytest.approx(2.5)


def test_skewed_values_with_heavy_ties(spark):
    rng = random.Random(7)
    values = [rng.lognormvariate(2, 3) for _ in range(3000)] + [42.0] * 2000 + [None] * 5 + [float("nan")] * 3
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    shares = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    disc = exact_percentiles(df, [("x", p) for p in shares], "discrete")["x"]
    lin = exact_percentiles(df, [("x", p) for p in shares], "linear")["x"]
    for p in shares:
        assert disc.percentiles[p] == brute_discrete(values, p)
        assert lin.percentiles[p] == pytest.approx(brute_linear(values, p), rel=1e-12)


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    s = exact_percentiles(df, [("x", 0.5)], "discrete")["x"]
    assert s.count == 0 and s.percentiles[0.5] is None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.integers(min_value=-5, max_value=5) | st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60),
    p=st.sampled_from([0.01, 0.1, 0.5, 0.9, 0.99]),
)
def test_matches_brute_force_property(spark, values, p):
    vals = [float(v) for v in values]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_percentiles(df, [("x", p)], "discrete", accuracy=100, buckets=4)["x"].percentiles[p]
    assert got == brute_discrete(vals, p)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_approximate_bounds_within_rank_tolerance(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    flats = spark.read.parquet(os.path.join(data_dir, "flats.parquet"))
    approx = listings.flat_trim_bounds_approx(flats).first()
    columns = {
        "area_p99": ("total_area", 0.99),
        "rooms_p99": ("rooms", 0.99),
        "balcony_p99": ("balcony", 0.99),
        "ceiling_p99": ("ceiling_height", 0.99),
        "ceiling_p01": ("ceiling_height", 0.01),
    }
    for out, (column, p) in columns.items():
        xs = sorted(r[0] for r in flats.select(column).collect() if r[0] is not None)
        n = len(xs)
        target = math.ceil(p * n)
        v = approx[out]
        ranks = [i + 1 for i, x in enumerate(xs) if x == v]
        assert ranks, f"{out} is not a column value"
        assert min(abs(r - target) for r in ranks) <= 0.001 * n, out


def test_outlier_stretched_range_uses_the_sketch_and_stays_exact(spark):
    rng = random.Random(3)
    # Made-up values: 30,000 clustered values and two extreme outliers.
    values = [rng.random() for _ in range(30_000)] + [1e300, -1e300]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    s = exact_percentiles(df, [("x", 0.5), ("x", 0.99), ("x", 0.001)], "discrete")["x"]
    for p in (0.5, 0.99, 0.001):
        assert s.percentiles[p] == brute_discrete(values, p)


def test_geometric_values(spark):
    values = [float(2**k) for k in range(0, 1000, 3)] * 40
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = exact_percentiles(df, [("x", 0.5), ("x", 0.9)], "discrete")["x"]
    assert (s.percentiles[0.5], s.percentiles[0.9]) == (brute_discrete(values, 0.5), brute_discrete(values, 0.9))


def test_percentile_trim_is_strict_and_keeps_chosen_nulls(spark):
    from spark_insights.operators.percentiles import percentile_bounds, percentile_trim

    rows = [(float(v), float(v) if v % 10 else None) for v in range(1, 101)] + [(None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    bounds = percentile_bounds(df, upper={"a": 0.99, "b": 0.99}, lower={"a": 0.01})
    assert bounds["a"] == (1.0, 99.0)
    kept = percentile_trim(df, bounds, keep_null=["b"]).collect()
    got_a = sorted(r["a"] for r in kept)
    assert got_a == [float(v) for v in range(2, 99)]  # 1 and 99 tie with the bounds; NULL a is dropped
    assert any(r["b"] is None for r in kept)
    again = percentile_trim(spark.createDataFrame(kept, df.schema), bounds, keep_null=["b"]).count()
    assert again == len(kept)


def test_checkpointed_selection_matches(spark):
    from spark_insights.operators.percentiles import exact_percentiles_cached

    rng = random.Random(9)
    values = [rng.gauss(0, 1) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    persisted = exact_percentiles_cached(df, [("x", 0.9)], "discrete")["x"].percentiles[0.9]
    checkpointed = exact_percentiles_cached(df, [("x", 0.9)], "discrete", materialize="checkpoint")["x"]
    assert checkpointed.percentiles[0.9] == persisted == brute_discrete(values, 0.9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.floats(-1e9, 1e9, allow_nan=False) | st.none(),
            st.integers(-3, 3) | st.none(),
        ),
        min_size=1,
        max_size=70,
    ),
    q=st.sampled_from([0.0, 0.25, 0.5, 0.75, 0.9, 1.0]),
)
def test_linear_and_discrete_on_two_columns_match_brute_force(spark, rows, q):
    df = spark.createDataFrame([(a, None if b is None else float(b)) for a, b in rows], "a double, b double")
    xs = [a for a, _ in rows]
    ys = [None if b is None else float(b) for _, b in rows]
    lin = exact_percentiles(df, [("a", q), ("b", q)], "linear", accuracy=100, buckets=4)
    disc = exact_percentiles(df, [("a", q), ("b", q)], "discrete", accuracy=100, buckets=4)
    for column, values in (("a", xs), ("b", ys)):
        want = brute_linear(values, q)
        got = lin[column].percentiles[q]
        assert (got is None and want is None) or got == pytest.approx(want, rel=1e-12, abs=1e-6)
        assert disc[column].percentiles[q] == brute_discrete(values, q)


@pytest.mark.parametrize("accuracy", [20, 10_000])
@pytest.mark.parametrize("p", [0.0, 0.1, 0.5, 1.0])
def test_grouped_discrete_percentile_ranks_every_group(spark, p, accuracy):
    rng = random.Random(4)
    groups = {"one": [3.5], "pair": [2.0, 1.0], "ties": [1.0] * 50 + [2.0] * 50, "large": [rng.gauss(0, 9) for _ in range(5000)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), (None, 1.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    found = {r["g"]: (r["n"], r["value"]) for r in grouped_discrete_percentile(df, ["g"], "v", p, accuracy).collect()}
    expected = {g: (len(v), brute_discrete(v, p)) for g, v in groups.items()}
    assert found == expected
