"""Analyses on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.operators.survival import survival_curve
from spark_insights.plans import content, experiments, listings, shop, trips, wholesale
from spark_insights.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Rows of a table that name only the columns that matter; the others are NULL."""
    names = SCHEMAS[name].names
    assert all(set(row) <= set(names) for row in rows)
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], SCHEMAS[name])


def result(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def sessions(spark, users: dict[str, list[tuple[int, int]]], day=dt.date(2026, 6, 8)) -> DataFrame:
    """Sessions by arm: each user has a number of them, of which some reach four pages."""
    rows = [
        {"user_id": f"{arm}{u}", "session_id": f"{arm}{u}-{k}", "session_date": day, "page_counter": 4 if k < won else 3, "test_group": arm[0]}
        for arm, counts in users.items()
        for u, (n, won) in enumerate(counts)
        for k in range(n)
    ]
    return table(spark, "app_sessions", rows)


# -- experiment ----------------------------------------------------------------------------------


def test_user_conversion_test(spark):
    visits = sessions(spark, {"A": [(1, 0), (2, 1), (3, 1)], "B": [(1, 1), (2, 1), (3, 3)]})
    both_arms = visits.where("user_id = 'A2'").withColumn("user_id", F.lit("C"))
    both_arms = both_arms.unionAll(both_arms.withColumn("test_group", F.lit("B"))).withColumn("session_id", F.concat("session_id", "test_group"))
    history = visits.withColumn("test_group", F.lit(None).cast("string"))
    for rows in (visits, visits.unionAll(visits).unionAll(both_arms).unionAll(history)):
        row = experiments.user_conversion_test(rows).first()
        assert (row.users_a, row.users_b, row.significant) == (3, 3, True)
        assert (row.p_a, row.p_b) == pytest.approx((1 / 3, 5 / 6))
        assert (row.z_stat, row.p_value) == pytest.approx((-2.520504, 0.005859), abs=1e-6)


def test_user_conversion_test_without_variance(spark):
    # every user has the same ratio, so both variances are 0 exactly
    same = sessions(spark, {"A": [(3, 1), (6, 2), (9, 3)], "B": [(7, 3), (14, 6)]})
    assert result(experiments.user_conversion_test(same)) == [(3, 2, 1 / 3, 3 / 7, None, None, None)]
    one = sessions(spark, {"A": [(2, 1)]})
    assert result(experiments.user_conversion_test(one)) == [(1, 0, 0.5, None, None, None, None)]
    assert result(experiments.user_conversion_test(one.limit(0))) == [(0, 0, None, None, None, None, None)]


def test_conversion_lift(spark):
    visits = sessions(spark, {"A": [(8, 2), (2, 1)], "B": [(5, 2)]})
    assert result(experiments.conversion_lift(visits)) == [(0.3, 0.4, 10.0)]


def test_arm_overlap(spark):
    visits = sessions(spark, {"A": [(1, 0), (1, 0)], "B": [(1, 0)]})
    moved = visits.where("user_id = 'A1'").withColumn("test_group", F.lit("B"))
    later = visits.where("user_id = 'A0'").withColumn("test_group", F.lit("B")).withColumn("session_date", F.lit(dt.date(2026, 6, 9)))
    assert result(experiments.arm_overlap(visits.unionAll(moved).unionAll(later))) == [("A1",)]


# -- property listings ---------------------------------------------------------------------------

TOWN = [{"type_id": "t", "type": "город"}, {"type_id": "v", "type": "деревня"}]
WIDE = listings.TrimBounds(1e6, 100, 100.0, 100.0, 0.0)


def flats_and_ads(spark, rows):
    """From (city, type, area, day of publication, days listed, price)."""
    flats = [{"id": k, "city_id": c, "type_id": t, "total_area": a, "rooms": k, "floor": k} for k, (c, t, a, *_) in enumerate(rows)]
    ads = [{"id": k, "first_day_exposition": d, "days_exposition": n, "last_price": p} for k, (*_, d, n, p) in enumerate(rows)]
    return table(spark, "advertisement", ads), table(spark, "flats", flats), table(spark, "settlement_type", TOWN)


def test_survival_curve_by_hand(spark):
    rows = spark.createDataFrame([(10.0, True), (20.0, False), (30.0, True)], "days double, gone boolean")
    assert result(survival_curve(rows, "days", F.col("gone"))) == [(10.0, 3, 1, pytest.approx(2 / 3)), (30.0, 1, 1, 0.0)]


def test_time_on_market_curve(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        ("x", "t", 50.0, day, 10.0, 1.0), ("x", "t", 50.0, day, 30.0, 1.0), ("x", "t", 50.0, day, None, 1.0),
        ("x", "t", 50.0, day, -5.0, 1.0), ("x", "t", 50.0, day, float("nan"), 1.0),
        ("x", "v", 50.0, day + dt.timedelta(20), 3.0, 1.0),  # a village; its day ends the archive
        (None, "t", 50.0, day, 7.0, 1.0), (listings.METRO_CITY_ID, "t", 50.0, day, None, 1.0),
    ]
    curve = result(listings.time_on_market_curve(*flats_and_ads(spark, rows), bounds=WIDE))
    assert curve == [("province", 10.0, 3, 1, pytest.approx(2 / 3)), ("province", 30.0, 1, 1, 0.0), (None, 7.0, 1, 1, 0.0)]


def test_liquidity_segments(spark):
    day, metro = dt.date(2024, 3, 1), listings.METRO_CITY_ID
    rows = [
        (metro, "t", 40.0, day, 30.0, 400.0), (metro, "t", 60.0, day, 1.0, 1200.0), (metro, "t", 60.0, day, 31.0, 60.0),
        ("x", "t", 10.0, day, 181.0, 5.0), ("x", "t", 10.0, day, None, 5.0), ("x", "v", 10.0, day, 5.0, 5.0),
    ]
    assert result(listings.liquidity_segments(*flats_and_ads(spark, rows), bounds=WIDE)) == [
        ("metro", "month", 2, 0.5, 15.0, 50.0, None, 0, None, 0),
        ("metro", "quarter", 1, 0.25, 1.0, 60.0, None, 2, None, 2),
        ("province", "over_half_year", 1, 0.25, 0.5, 10.0, None, 3, None, 3),
    ]


def test_study_window_keeps_bounds_and_removals(spark):
    first, last = listings.STUDY_WINDOW
    one = dt.timedelta(1)
    rows = [("x", "t", 10.0 + k, day, 40.0, 100.0) for k, day in enumerate([first - one, first, last, last + one])]
    ads, flats, types = flats_and_ads(spark, [*rows, ("x", "t", 900.0, first, 1.0, 1.0)])
    cities = table(spark, "city", [{"city_id": "x", "city": "X"}])
    stacked = listings.stacked_report(listings.listing_report(ads, flats, types, cities, period=listings.STUDY_WINDOW))
    rows = {r.analysis: r.asDict() for r in stacked.where("analysis <> 'seasonality'").collect()}
    assert rows["liquidity"]["listings"] == rows["localities"]["listings"] == 2
    assert rows["localities"]["removed"] == 2 and rows["localities"]["city"] == "X"
    whole = listings.listing_report(ads, flats, types, cities)
    always = listings.stacked_report(listings.listing_report(ads, flats, types, cities, period=(dt.date(1900, 1, 1), dt.date(2100, 1, 1))))
    assert sum(part.count() for part in whole.values()) == always.count()


# -- reading and listening service ---------------------------------------------------------------

BOOKS = [
    (1, "Dune", "Herbert", "Book"), (2, "Dune", "Herbert", "Audiobook"), (3, "Emma", None, "Book"), (4, "Emma", None, "Book"),
    (5, "Emma", "Austen", "Audiobook"), (6, "Ulysses", "Joyce", "Book"), (7, "Ulysses", "Joyce", "Audiobook"),
]


def catalogue(spark):
    return table(spark, "books", [dict(zip(SCHEMAS["books"].names, row)) for row in BOOKS])


def usage(spark, rows):
    """From (user, edition, platform, day, hours)."""
    names = ["puid", "main_content_id", "usage_platform_ru", "msk_business_dt_str", "hours"]
    return table(spark, "listen_log", [dict(zip(names, row)) for row in rows])


def test_audiobook_candidates(spark):
    ios, day = "Листок iOS", "2026-09-01"
    log = usage(spark, [
        (1, 3, ios, day, 1.0), (1, 4, "ЛИСТОК ANDROID", day, 2.0), (1, 2, ios, day, 1.0), (2, 3, ios, day, 4.0), (2, 3, ios, day, 4.0),
        (2, 2, "Листок Web", day, 1.0), (3, 3, ios, day, 0.0), (3, 1, ios, day, 5.0), (4, 6, ios, day, 5.0), (4, 99, ios, day, 5.0),
    ])
    # one Emma has no author and no audio edition; the other Emma's recording doesn't count for it
    assert result(content.audiobook_candidates(log, catalogue(spark))) == [("Emma", None, 11.0, 2, 1)]


def test_weekend_vs_weekday(spark):
    web = "Листок Web"
    log = usage(spark, [
        (1, 1, web, "2026-09-04", 4.0), (2, 3, web, "2026-09-04", 6.0), (1, 1, web, "2026-09-07", 20.0),  # Friday and Monday
        (1, 1, web, "2026-09-05", 3.0), (1, 2, web, "2026-09-06", 8.0), (1, 1, "Партнёр iOS", "2026-09-05", 99.0),  # Saturday and Sunday
    ])
    assert result(content.weekend_vs_weekday(log, catalogue(spark))) == [("Audiobook", 8.0, None), ("Book", 3.0, 15.0)]


def test_missing_tag_audit(spark):
    rows = [
        ("Магия гор", ["Фэнтези"]), ("Школа МАГИЯ", None), ("магия", ["Магия"]), ("Магия", [content.FICTION_TAG]), ("Горы", []),
    ]
    books = table(spark, "books", [{"main_content_name": n, "published_topic_title_list": tags} for n, tags in rows])
    assert result(content.missing_tag_audit(books)) == [(2,)]


# -- trips, shop and wholesale -------------------------------------------------------------------


def test_payment_summary(spark):
    rows = [("Cash", 1.0, None, 2.0), ("Cash", 4.0, 3.0, None), ("cash", None, None, None), (None, 5.0, 1.0, 7.5)]
    taxi = table(spark, "taxi_trips", [dict(zip(["payment_type", "fare", "tips", "trip_total"], row)) for row in rows])
    assert result(trips.payment_summary(taxi)) == [("Cash", 2, 2.5, 3.0, 2.0), ("cash", 1, None, None, None), (None, 1, 5.0, 1.0, 7.5)]


def test_cancelled_order_recovery(spark):
    rows = [
        ("a", "2026-01-01 10:00:00", "canceled", 10.0), ("a", "2026-01-08 10:00:00", "paid", 1.0),  # just in time
        ("b", "2026-01-01 10:00:00", "canceled", 20.0), ("b", "2026-01-08 10:00:01", "paid", 1.0),  # a second late
        ("c", "2026-01-01 10:00:00", "canceled", None), ("c", "2026-01-01 10:00:00", "paid", 1.0),  # at the same time
        ("d", "2026-02-01 10:00:00", "canceled", 5.0), ("d", "2026-02-02 10:00:00", "canceled", 6.0), ("d", "2026-02-03 10:00:00", "new", 1.0),
        ("e", "2026-02-05 10:00:00", "canceled", 7.0), ("f", "2026-02-10 10:00:00", "new", 1.0),  # its week isn't over
    ]
    names = ["order_id", "buyer_id", "order_date", "status", "total_amount"]
    orders = table(spark, "shop_orders", [dict(zip(names, (str(k), *row))) for k, row in enumerate(rows)])
    for given in (orders, orders.unionAll(orders)):
        assert result(shop.cancelled_order_recovery(shop.clean_shop_orders(given).table)) == [
            (dt.date(2026, 1, 1), 3, 1, pytest.approx(1 / 3), 30.0, 20.0),
            (dt.date(2026, 2, 1), 2, 2, 1.0, 11.0, None),
        ]
    assert result(shop.cancelled_order_recovery(shop.clean_shop_orders(orders.limit(0)).table)) == []


def sales(spark, rows):
    """From (year, category, product, quantity, revenue)."""
    names = ["sale_date", "category", "product_name", "quantity", "total_sale_amount"]
    return table(spark, "wholesale_orders", [dict(zip(names, (dt.date(y, 5, 1), *row))) for y, *row in rows])


def test_rankings_ignore_the_order_of_summing(spark):
    amounts = [0.1, 0.2, 0.3]
    rows = [(2025, "same", "b", 1, x) for x in amounts] + [(2025, "same", "a", 1, x) for x in reversed(amounts)]
    before = [(2024, "same", "b", 2, x) for x in 2 * amounts]
    assert result(wholesale.growth_drivers(sales(spark, [*rows, *before]).coalesce(1))) == []
    assert [r.product_name for r in wholesale.product_ranking(sales(spark, rows).coalesce(1)).orderBy("rank").collect()] == ["a", "b"]


def test_revenue_change_effects(spark):
    rows = [
        (2024, "tea", "green", 10, 100.0), (2025, "tea", "green", 15, 300.0),  # 5 more at 10, and 15 dearer by 10
        (2025, "tea", "white", 2, 8.0), (2024, "tea", "black", 3, 9.0), (2025, "tea", "black", -1, -3.0),
        (2024, "ice", "mint", 1, 2.0), (2024, "ice", "mint", -1, -2.0), (2023, "old", "jam", 1, 2.0),
    ]
    assert result(wholesale.revenue_change_effects(sales(spark, rows))) == [
        ("ice", 0.0, 0.0, 0.0, 0.0, 0.0),
        ("tea", 196.0, 50.0, 150.0, 8.0, -12.0),
    ]


def test_open_listing_valuation(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        ("x", "t", 50.9, day, None, 5090.0),  # comparable areas are 45 to 55
        ("x", "t", 45.0, day, 10.0, 45.0 * 80), ("x", "t", 55.9, day, float("nan"), 55.9 * 40), ("x", "t", 50.0, day, 0.0, 50.0 * 50),
        ("x", "t", 44.9, day, 10.0, 1.0), ("x", "t", 56.0, day, 10.0, 1.0), ("y", "t", 50.0, day, 10.0, 1.0),
        ("x", "v", 50.0, day, 10.0, 1.0), ("x", "t", 50.0, day, 10.0, 0.0), ("x", "t", 50.0, day, 10.0, float("nan")),
        (None, "t", 50.0, day, None, 7.0), (None, "t", 50.0, day, 10.0, 7.0),
    ]
    ads, flats, _ = flats_and_ads(spark, rows)
    flats = flats.withColumn("rooms", F.lit(2))
    valued = {r["id"]: tuple(r)[1:] for r in listings.open_listing_valuation(ads, flats, WIDE).collect()}
    assert valued == {
        0: (3, pytest.approx(50.0), pytest.approx(2545.0), 5090.0, pytest.approx(1.0)),
        10: (0, None, None, 7.0, None),
    }
