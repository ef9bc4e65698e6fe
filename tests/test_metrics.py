"""Metric operators and parameter variants on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_insights.operators.metrics import combine_single_rows, period_growth, ranked_top_k, share_of_total
from spark_insights.operators.profiling import histogram
from spark_insights.plans import wholesale
from spark_insights.sources.tables import WHOLESALE_ORDERS_SCHEMA


def test_period_growth_skips_calendar_gaps(spark):
    rows = [(dt.date(2025, 1, 1), 10), (dt.date(2025, 4, 1), 15), (dt.date(2025, 10, 1), 30)]
    df = spark.createDataFrame(rows, "quarter date, n bigint")
    got = {r["quarter"]: r["g"] for r in period_growth(df, "quarter", "n", "g", grain="quarter").collect()}
    assert got[dt.date(2025, 1, 1)] is None
    assert got[dt.date(2025, 4, 1)] == pytest.approx(0.5)
    assert got[dt.date(2025, 10, 1)] is None  # the third quarter has no row


def test_share_within_groups(spark):
    df = spark.createDataFrame([("A", "x", 1), ("A", "y", 3), ("B", "x", 5)], "g string, k string, n bigint")
    got = {(r["g"], r["k"]): r["s"] for r in share_of_total(df, "n", "s", within=["g"], scale=100.0).collect()}
    assert got == {("A", "x"): 25.0, ("A", "y"): 75.0, ("B", "x"): 100.0}


def test_ranked_top_k_numbers_the_kept_rows(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a", 5.0), ("b", 7.0), ("c", 7.0), ("d", 1.0)], "k string, v double")
    got = [(r["rank"], r["k"]) for r in ranked_top_k(df, 3, [F.desc("v"), F.asc("k")]).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "a")]


def test_combine_single_rows_keeps_types(spark):
    a = spark.createDataFrame([(3, 0.5)], "n bigint, x double")
    b = spark.createDataFrame([(True, None)], "ok boolean, missing double")
    row = combine_single_rows(a, b).first()
    assert (row["n"], row["x"], row["ok"], row["missing"]) == (3, 0.5, True, None)
    assert dict(combine_single_rows(a, b).dtypes) == {"n": "bigint", "x": "double", "ok": "boolean", "missing": "double"}


def test_histogram_with_fixed_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]], "x double")
    rows = sorted(histogram(df, "x", bins=5).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 2]
    assert (rows[0]["lower"], rows[-1]["upper"]) == (0.0, 10.0)


def test_product_ranking_by_units(spark):
    # Sales lines made up for the test.
    rows = [
        (1, dt.date(2025, 1, 1), "R", "C", "S", "P", "cat", "big ticket", 1, 1000.0, 1000.0),
        (2, dt.date(2025, 1, 1), "R", "C", "S", "P", "cat", "many units", 50, 1.0, 50.0),
    ]
    sales = spark.createDataFrame(rows, WHOLESALE_ORDERS_SCHEMA)
    by_revenue = wholesale.product_ranking(sales, k=1).first()["product_name"]
    by_units = wholesale.product_ranking(sales, k=1, metric="units").first()["product_name"]
    assert (by_revenue, by_units) == ("big ticket", "many units")
    with pytest.raises(ValueError):
        wholesale.product_ranking(sales, metric="margin")


def _sales(spark, rows):
    # Sales lines made up for the test: (id, day, region, category, amount, quantity, price).
    full = [
        (i, day, region, "Опт", "Маркетплейс", "S", cat, f"p{i}", qty, price, amount)
        for i, (day, region, cat, amount, qty, price) in enumerate(rows)
    ]
    return spark.createDataFrame(full, WHOLESALE_ORDERS_SCHEMA)


def test_empty_slice_gives_null_sums_and_zero_regions(spark):
    sales = _sales(spark, [(dt.date(2024, 5, 1), "R1", "A", 10.0, 1, 10.0)])
    row = wholesale.wholesale_slice_metrics(sales, wholesale.MARKETPLACE_2025).first()
    assert (row["revenue"], row["units"], row["avg_ticket"], row["regions"]) == (None, None, None, 0)


def test_member_in_one_period_keeps_its_row(spark):
    sales = _sales(
        spark,
        [
            (dt.date(2024, 3, 1), "R1", "old", 100.0, 2, 50.0),
            (dt.date(2025, 3, 1), "R1", "new", 40.0, 4, 10.0),
            (dt.date(2025, 6, 1), None, "new", -10.0, -1, 10.0),
        ],
    )
    got = {r["category"]: r for r in wholesale.period_comparison(sales).collect()}
    old, new = got["old"], got["new"]
    assert (old["revenue_cur"], old["revenue_prev"], old["revenue_change_pct"]) == (0.0, 100.0, -100.0)
    assert (new["revenue_prev"], new["revenue_change_pct"], new["ticket_prev"]) == (0.0, None, None)
    assert (new["revenue_cur"], new["units_cur"], new["units_change_pct"]) == (30.0, 3, None)
    drivers = {(r["direction"], r["category"]) for r in wholesale.growth_drivers(sales).collect()}
    assert drivers == {("gain", "new"), ("loss", "old")}
