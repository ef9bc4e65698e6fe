"""Cleaning rules of the shop tables and the flat trim, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spark_insights.operators.profiling import duplicate_report
from spark_insights.plans import listings, shop
from spark_insights.sources.tables import FLATS_SCHEMA, SHOP_ORDERS_SCHEMA, SHOP_PRODUCTS_SCHEMA, SHOP_REVIEWS_SCHEMA
from tests.conftest import normalize_rows

NAN = float("nan")


def test_rating_labels(spark):
    rows = [(1, 10, "2026-01-02", 4.5), (2, 10, "2026-01-02", 4.0), (3, 10, "2026-01-02", 3.99), (4, 10, "2026-01-02", None), (5, 10, "2026-01-02", NAN)]
    cleaned = shop.clean_shop_reviews(spark.createDataFrame(rows, SHOP_REVIEWS_SCHEMA)).table
    got = {r["review_id"]: (r["rating"], r["rating_category"]) for r in cleaned.collect()}
    assert [got[i][1] for i in range(1, 6)] == ["High", "Medium", "Low", "Low", "Low"]
    assert got[5][0] is None
    assert cleaned.schema["review_date"].dataType.simpleString() == "date"


def test_order_dedupe_parse_and_report(spark):
    # Orders made up for the test, with repeated rows and the window's edges.
    rows = [
        ("o1", "b1", "2026-06-01 00:00:00", "paid", 10.0),
        ("o1", "b1", "2026-06-01 00:00:00", "paid", 10.0),
        ("o2", "b2", "2026-06-01 00:00:01", "new", None),
        ("o3", "b3", "2026-01-01 00:00:00", "canceled", None),
        ("o3", "b3", "2026-01-01 00:00:00", "canceled", None),
    ]
    cleaned = shop.clean_shop_orders(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA))
    got = cleaned.table.collect()
    assert len(got) == 3
    assert cleaned.report()["duplicates_removed"] == 2
    assert {r["order_date"] for r in got} == {
        dt.datetime(2026, 6, 1, 0, 0, 0),
        dt.datetime(2026, 6, 1, 0, 0, 1),
        dt.datetime(2026, 1, 1, 0, 0, 0),
    }
    window = shop.orders_in_period(cleaned.table, shop.EXPORT_START, shop.EXPORT_END)
    assert sorted(r["order_id"] for r in window.collect()) == ["o1", "o3"]


def test_unparseable_date_fails_the_job(spark):
    # A deliberately malformed date, made up for the test.
    rows = [("o1", "b1", "31/12/2026 10:00", "paid", 1.0)]
    cleaned = shop.clean_shop_orders(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA))
    with pytest.raises(Exception):
        cleaned.table.collect()


def test_products_repair_counted_after_dedupe(spark):
    rows = [
        (1, "a", "x", -5.0, 3),
        (1, "a", "x", -5.0, 3),
        (2, "b", None, None, None),
        (3, "c", "y", 7.5, 1),
        (4, "d", "y", NAN, 2),
        (4, "d", "y", NAN, 2),
    ]
    df = spark.createDataFrame(rows, SHOP_PRODUCTS_SCHEMA)
    cleaned = shop.clean_shop_products(df)
    got = {r["product_id"]: r["price"] for r in cleaned.table.collect()}
    report = cleaned.report()
    assert report["duplicates_removed"] == 2
    assert report["negative_prices_repaired"] == 1
    assert got[1] == 0.0 and got[2] is None and got[3] == 7.5
    again = shop.clean_shop_products(cleaned.table)
    assert normalize_rows(again.table.collect()) == normalize_rows(cleaned.table.collect())
    dup = duplicate_report({"p": df}).first()
    assert (dup["rows"], dup["distinct_rows"], dup["surplus"]) == (6, 4, 2)


def _flats(spark, areas, ceilings):
    rows = []
    for i, (a, c) in enumerate(zip(areas, ceilings)):
        rows.append((i, "C1", "TY1", a, None, c, 5, None, 1, None, 0, None, None, None, None))
    return spark.createDataFrame(rows, FLATS_SCHEMA)


def test_two_sided_trim(spark):
    ceilings = [float(v) for v in range(1, 101)] + [None]
    areas = [10.0] * 100 + [5.0]
    flats = _flats(spark, areas, ceilings)
    b = listings.trim_bounds(flats)
    assert (b.ceiling_p01, b.ceiling_p99) == (1.0, 99.0)
    kept = listings.clean_flats(flats, b)
    got = sorted((r["ceiling_height"] for r in kept.collect()), key=lambda v: -1 if v is None else v)
    # Area 10 ties with its own 99th percentile, so only the row below it survives the area test.
    assert got == [None]
    relaxed = listings.TrimBounds(area_p99=100.0, rooms_p99=5, balcony_p99=None, ceiling_p99=99.0, ceiling_p01=1.0)
    kept = listings.clean_flats(flats, relaxed)
    vals = [r["ceiling_height"] for r in kept.collect()]
    assert sorted(v for v in vals if v is not None) == [float(v) for v in range(2, 99)]
    assert vals.count(None) == 1


def test_trim_is_idempotent_with_same_bounds(spark):
    data = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.01", "flats.parquet")
    if not os.path.exists(data):
        pytest.skip("TEST_DATA_DIR is not set")
    flats = spark.read.parquet(data)
    b = listings.trim_bounds(flats)
    once = listings.clean_flats(flats, b)
    assert listings.clean_flats(once, b).count() == once.count()


def test_seasonality_needs_a_same_month_listing(spark):
    types = spark.createDataFrame([("TY1", "город")], "type_id string, type string")
    flats = _flats(spark, [50.0, 60.0], [2.7, 2.7])
    ads = spark.createDataFrame(
        [(0, dt.date(2026, 1, 10), 30.0, 5e6), (1, dt.date(2026, 2, 10), 30.0, 6e6)],
        "id bigint, first_day_exposition date, days_exposition double, last_price double",
    )
    loose = listings.TrimBounds(1e9, 100, 1e9, 1e9, 0.0)
    assert listings.listing_seasonality(ads, flats, types, loose).count() == 0
    months = listings.listing_seasonality(ads, flats, types, loose, all_months=True)
    assert sorted(r["month"] for r in months.collect()) == [1, 2, 3]


def test_csv_export_round_trip(spark):
    rows = [
        ("o1", "b1", "2026-03-01 12:00:00", "paid", 10.25),
        ("o2", "b2", "2026-06-01 00:00:00", "new", None),
        ("o3", "b3", "2025-12-31 23:59:59", "paid", 3.0),
    ]
    cleaned = shop.clean_shop_orders(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA)).table
    path = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "orders")
    first = shop.export_orders_window(cleaned, path)
    second = shop.export_orders_window(cleaned, path)
    assert (second.rows, second.columns) == (2, 5)
    got = sorted(map(tuple, second.table.collect()))
    want = sorted(map(tuple, shop.orders_in_period(cleaned, shop.EXPORT_START, shop.EXPORT_END).collect()))
    assert got == want
    assert first.rows == second.rows
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "order_id,buyer_id,order_date,status,total_amount"


def test_shop_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, "a", None, NAN, 1), (2, "b", "x", 1.0, None)], SHOP_PRODUCTS_SCHEMA)
    prof = {r["column_name"]: (r["rows"], r["present"], r["data_type"]) for r in shop.shop_table_profile({"p": df}).collect()}
    assert prof["price"] == (2, 1, "double")
    assert prof["stock_quantity"] == (2, 1, "int")
    nulls = {r["column_name"]: r["missing"] for r in shop.shop_null_report({"p": df}).collect()}
    assert nulls == {"product_id": 0, "product_name": 0, "category": 1, "price": 1, "stock_quantity": 1}


def test_cleaning_job_stores_its_report(spark):
    data_dir = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("TEST_DATA_DIR is not set")
    cleaned = shop.clean_shop_products_job(spark, data_dir)
    report = {r["metric"]: r["value"] for r in spark.table("clean_shop_products_report").collect()}
    raw = spark.read.parquet(os.path.join(data_dir, "shop_products.parquet"))
    assert report["rows_in"] == raw.count()
    assert report["rows_out"] == cleaned.count() == raw.dropDuplicates().count()
    assert report["duplicates_removed"] == report["rows_in"] - report["rows_out"]
    negatives = raw.dropDuplicates().where("price < 0").count()
    assert report["negative_prices_repaired"] == negatives


def test_clean_shop_tables_applies_each_cleaner(spark):
    tables = {
        "shop_orders": spark.createDataFrame([("o1", "b1", "2026-01-01 00:00:00", "paid", 1.0)], SHOP_ORDERS_SCHEMA),
        "shop_reviews": spark.createDataFrame([(1, 2, "2026-01-01", 4.7)], SHOP_REVIEWS_SCHEMA),
        "other": spark.createDataFrame([(1,)], "x int"),
    }
    cleaned = shop.clean_shop_tables(tables)
    assert sorted(cleaned) == ["shop_orders", "shop_reviews"]
    assert cleaned["shop_reviews"].table.first()["rating_category"] == "High"
    assert cleaned["shop_orders"].table.schema["order_date"].dataType.simpleString() == "timestamp_ntz"


def test_listing_period_restricts_publications(spark):
    types = spark.createDataFrame([("TY1", "город")], "type_id string, type string")
    flats = _flats(spark, [50.0, 60.0], [2.7, 2.7])
    ads = spark.createDataFrame(
        [(0, dt.date(2026, 1, 10), 0.0, 5e6), (1, dt.date(2027, 1, 10), 0.0, 6e6)],
        "id bigint, first_day_exposition date, days_exposition double, last_price double",
    )
    loose = listings.TrimBounds(1e9, 100, 1e9, 1e9, 0.0)
    everything = listings.listing_seasonality(ads, flats, types, loose).first()
    only_2026 = listings.listing_seasonality(
        ads, flats, types, loose, period=(dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    ).first()
    assert (everything["published"], only_2026["published"]) == (2, 1)


def test_listing_report_shares_bounds_and_matches_the_jobs(spark):
    data_dir = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.01")
    if not os.path.isdir(data_dir):
        pytest.skip("TEST_DATA_DIR is not set")

    def read(name):
        return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

    report = listings.listing_report(read("advertisement"), read("flats"), read("settlement_type"), read("city"))
    for name, frame in report.items():
        job = getattr(listings, f"{name}_job")
        assert normalize_rows(frame.collect()) == normalize_rows(job(spark, data_dir).collect()), name


def test_dashboard_metrics_edge_cases(spark):
    # Orders made up for the test: a month with no orders between January and March.
    rows = [
        ("o1", "b1", "2026-01-05 10:00:00", "new", 5.0),
        ("o2", "b1", "2026-01-06 10:00:00", "canceled", None),
        ("o3", "b2", "2026-03-01 00:00:00", "returned", 7.5),
        ("o4", "b3", "2026-03-02 00:00:00", "shipped", 2.5),
    ]
    window = shop.clean_shop_orders(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA)).table
    trend = {r["month"]: r for r in shop.monthly_order_trend(window).collect()}
    assert trend[dt.date(2026, 1, 1)]["order_growth"] is None
    assert trend[dt.date(2026, 3, 1)]["order_growth"] is None  # February has no orders
    kpis = shop.order_kpis(window).first()
    assert (kpis["orders"], kpis["buyers"], kpis["paid_revenue"], kpis["avg_paid_order"]) == (4, 3, None, None)
    assert kpis["total_revenue"] == 15.0 and kpis["canceled_share"] == 0.25
    matrix = {r["month"]: r for r in shop.monthly_status_matrix(window).collect()}
    march = matrix[dt.date(2026, 3, 1)]
    assert (march["new"], march["shipped"], march["paid"], march["canceled"]) == (0, 1, 0, 0)  # 'returned' counts nowhere


def test_localities_group_by_name_and_skip_the_metro_city(spark):
    # Made-up settlements: two ids share the name "Горки"; Q7NR is the metro city.
    cities = spark.createDataFrame([("A1", "Горки"), ("A2", "Горки"), ("Q7NR", "Северогорск")], "city_id string, city string")
    rows = []
    for i, cid in enumerate(["A1", "A2", "A2", "Q7NR", None]):
        rows.append((i, cid, "TY1", 40.0 + i, None, None, 5, None, 1, None, 0, None, None, None, None))
    flats = spark.createDataFrame(rows, FLATS_SCHEMA)
    ads = spark.createDataFrame(
        [(i, dt.date(2025, 1, 1), 10.0 if i % 2 else None, 4e6) for i in range(5)],
        "id bigint, first_day_exposition date, days_exposition double, last_price double",
    )
    loose = listings.TrimBounds(1e9, 100, 1e9, 1e9, 0.0)
    got = [tuple(r) for r in listings.top_localities(ads, flats, cities, loose).collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [("Горки", 3, 1)]


def test_buyer_cohorts(spark):
    rows = [
        ("o1", "ann", "2026-01-05 10:00:00", "paid", 10.0),
        ("o1", "ann", "2026-01-05 10:00:00", "paid", 10.0),  # a repeated row counts once
        ("o2", "ann", "2026-03-01 00:00:00", "new", None),
        ("o3", "bob", "2026-01-31 23:59:59", "canceled", 5.0),
        ("o4", "cyd", "2026-03-02 08:00:00", "paid", 7.0),
    ]
    cohorts = shop.buyer_cohorts(shop.clean_shop_orders(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA)).table)
    january, march = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert sorted(tuple(r) for r in cohorts.collect()) == [
        (january, january, 2, 2, 1.0, 2, 15.0),
        (january, march, 2, 1, 0.5, 1, None),
        (march, march, 1, 1, 1.0, 1, 7.0),
    ]


def test_review_ratings(spark):
    reviews = [(1, 10, "2026-01-01", 5.0), (1, 10, "2026-01-01", 5.0), (2, 10, "2026-01-02", 4.0), (3, 11, "2026-01-02", float("nan")), (4, 99, "2026-01-03", 1.0)]
    products = [(10, "Cup", "Kitchen", 3.0, 1), (11, "Pan", "Kitchen", 9.0, 1), (12, "Hat", None, 5.0, 1)]
    found = shop.review_ratings(
        shop.clean_shop_reviews(spark.createDataFrame(reviews, SHOP_REVIEWS_SCHEMA)).table,
        shop.clean_shop_products(spark.createDataFrame(products, SHOP_PRODUCTS_SCHEMA)).table,
    )
    assert {tuple(r) for r in found.collect()} == {
        ("product", "Kitchen", 10, "Cup", 2, 2, 4.5, 1, 1, 0),
        ("product", "Kitchen", 11, "Pan", 1, 0, None, 0, 0, 1),
        ("product", None, 99, None, 1, 1, 1.0, 0, 0, 1),
        ("category", "Kitchen", None, None, 3, 2, 4.5, 1, 1, 1),
        ("category", None, None, None, 1, 1, 1.0, 0, 0, 1),
    }


def test_dashboard_orders_are_filtered_before_repeats_are_removed(spark):
    # Made-up orders: two copies of one inside the period, one outside it, one without a date.
    start, end = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)
    columns = "order_id long, buyer_id long, order_date string, status string, total_amount double"
    pattern = shop.ORDER_TIME_FORMAT
    times = spark.range(1).select(
        *(F.date_format(F.lit(t).cast("timestamp_ntz"), pattern) for t in ("2026-03-02 10:00:00", "2025-12-31 10:00:00"))
    ).first()
    rows = [(1, 7, times[0], "paid", 5.0)] * 2 + [(2, 7, times[1], "paid", 5.0), (3, 7, None, "paid", 5.0)]
    window = shop.clean_orders_in_period(spark.createDataFrame(rows, columns), start, end)
    assert [(r["order_id"], r["order_date"]) for r in window.collect()] == [(1, dt.datetime(2026, 3, 2, 10))]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Filter") > plan.rindex("Exchange")
    with pytest.raises(Exception, match="(?i)parse"):
        shop.clean_orders_in_period(spark.createDataFrame([(1, 7, "soon", "paid", 5.0)], columns), start, end).collect()
