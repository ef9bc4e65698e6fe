"""Properties that must hold for any input: totals, symmetry and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spark_insights.operators.profiling import histogram
from spark_insights.plans import content, experiments, listings, shop, trips, wholesale
from spark_insights.sources.tables import APP_SESSIONS_SCHEMA, SHOP_ORDERS_SCHEMA
from tests.conftest import data_root, normalize_rows

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False) | st.none(), min_size=1, max_size=80))
def test_histogram_counts_add_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = histogram(df, "x").collect()
    present = [v for v in values if v is not None]
    assert sum(r["count"] for r in rows) == len(present)
    if present:
        assert sorted(r["bin"] for r in rows) == list(range(len(rows)))


@SETTINGS
@given(statuses=st.lists(st.sampled_from(["new", "paid", "shipped", "canceled", "odd"]), min_size=1, max_size=50))
def test_status_shares_add_to_one(spark, statuses):
    rows = [(f"o{i}", "b", "2026-02-01 10:00:00", s, 1.0) for i, s in enumerate(statuses)]
    window = shop.clean_shop_orders(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA)).table
    shares = [r["share"] for r in shop.status_distribution(window).collect()]
    assert sum(shares) == pytest.approx(1.0)
    matrix = shop.monthly_status_matrix(window).first()
    assert sum(matrix[s] for s in shop.STATUSES) == sum(1 for s in statuses if s in shop.STATUSES)


def test_swapping_arms_negates_z(spark):
    rows = []
    for i in range(300):
        arm = "A" if i % 2 else "B"
        pages = 5 if (i % 7 == 0 or (arm == "B" and i % 5 == 0)) else 1
        rows.append((f"u{i}", f"s{i}", dt.date(2026, 6, 8), dt.datetime(2026, 6, 8), dt.date(2026, 6, 1), 1, 0, pages, "North", "PC", arm))
    df = spark.createDataFrame(rows, APP_SESSIONS_SCHEMA)
    swapped = df.selectExpr(*[c if c != "test_group" else "CASE test_group WHEN 'A' THEN 'B' ELSE 'A' END AS test_group" for c in df.columns])
    z1 = experiments.proportion_z_test(df).first()["z_stat"]
    z2 = experiments.proportion_z_test(swapped).first()["z_stat"]
    assert z1 == pytest.approx(-z2)


@pytest.mark.parametrize(
    "job",
    [
        content.top_cities_by_hours_job,
        content.top_dual_format_titles_job,
        content.weekend_vs_weekday_job,
        listings.liquidity_segments_job,
        listings.flat_trim_bounds_job,
        trips.payment_summary_job,
        shop.order_kpis_job,
        wholesale.period_comparison_job,
    ],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, job):
    data_dir = os.path.join(data_root(), "sf0.01")
    base = normalize_rows(job(spark, data_dir).collect(), digits=15)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = normalize_rows(job(spark, data_dir).collect(), digits=15)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert other == base
