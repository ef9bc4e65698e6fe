"""Every job with an SQL statement of its result must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from spark_insights.plans import content, experiments, listings, shop, trips, wholesale
from tests.conftest import assert_same_rows, data_root
from tests.oracle import duckdb_rows

CASES = {
    "payment_summary": (trips.payment_summary_job, trips.PAYMENT_SUMMARY_SQL),
    "refresh_payment_mart": (trips.refresh_payment_mart_job, trips.PAYMENT_SUMMARY_SQL),
    "daily_payment_mart": (trips.daily_payment_mart_job, trips.DAILY_PAYMENT_MART_SQL),
    "top_cities_by_hours": (content.top_cities_by_hours_job, content.TOP_CITIES_BY_HOURS_SQL),
    "top_dual_format_titles": (content.top_dual_format_titles_job, content.TOP_DUAL_FORMAT_TITLES_SQL),
    "top_authors": (content.top_authors_job, content.TOP_AUTHORS_SQL),
    "preference_segments": (content.preference_segments_job, content.PREFERENCE_SEGMENTS_SQL),
    "user_preference_labels": (content.user_preference_labels_job, content.USER_PREFERENCE_LABELS_SQL),
    "weekend_vs_weekday": (content.weekend_vs_weekday_job, content.WEEKEND_VS_WEEKDAY_SQL),
    "latest_version_adoption": (content.latest_version_adoption_job, content.LATEST_VERSION_ADOPTION_SQL),
    "update_rate": (content.update_rate_job, content.UPDATE_RATE_SQL),
    "tagged_item_count": (content.tagged_item_count_job, content.TAGGED_ITEM_COUNT_SQL),
    "missing_tag_audit": (content.missing_tag_audit_job, content.MISSING_TAG_AUDIT_SQL),
    "tags_per_item": (content.tags_per_item_job, content.TAGS_PER_ITEM_SQL),
    "most_variable_segment": (content.most_variable_segment_job, content.MOST_VARIABLE_SEGMENT_SQL),
    "flat_trim_bounds": (listings.flat_trim_bounds_job, listings.FLAT_TRIM_BOUNDS_SQL),
    "clean_flats": (listings.clean_flats_job, listings.CLEAN_FLATS_SQL),
    "liquidity_segments": (listings.liquidity_segments_job, listings.LIQUIDITY_SEGMENTS_SQL),
    "listing_seasonality": (listings.listing_seasonality_job, listings.LISTING_SEASONALITY_SQL),
    "top_localities": (listings.top_localities_job, listings.TOP_LOCALITIES_SQL),
    "listing_date_range": (listings.listing_date_range_job, listings.LISTING_DATE_RANGE_SQL),
    "settlement_structure": (listings.settlement_structure_job, listings.SETTLEMENT_STRUCTURE_SQL),
    "exposure_stats": (listings.exposure_stats_job, listings.EXPOSURE_STATS_SQL),
    "region_split": (listings.region_split_job, listings.REGION_SPLIT_SQL),
    "price_per_area_stats": (listings.price_per_area_stats_job, listings.PRICE_PER_AREA_STATS_SQL),
    "listing_outlier_profile": (listings.listing_outlier_profile_job, listings.LISTING_OUTLIER_PROFILE_SQL),
    "sessions_per_user": (experiments.sessions_per_user_job, experiments.SESSIONS_PER_USER_SQL),
    "most_active_user_sessions": (experiments.most_active_user_sessions_job, experiments.MOST_ACTIVE_USER_SESSIONS_SQL),
    "daily_registration": (experiments.daily_registration_job, experiments.DAILY_REGISTRATION_SQL),
    "page_depth_distribution": (experiments.page_depth_distribution_job, experiments.PAGE_DEPTH_DISTRIBUTION_SQL),
    "daily_success_rate": (experiments.daily_success_rate_job, experiments.DAILY_SUCCESS_RATE_SQL),
    "required_sample_size": (experiments.required_sample_size_job, experiments.REQUIRED_SAMPLE_SIZE_SQL),
    "sample_size_by_segment": (experiments.sample_size_by_segment_job, experiments.SAMPLE_SIZE_BY_SEGMENT_SQL),
    "experiment_duration": (experiments.experiment_duration_job, experiments.EXPERIMENT_DURATION_SQL),
    "split_balance": (experiments.split_balance_job, experiments.SPLIT_BALANCE_SQL),
    "arm_overlap": (experiments.arm_overlap_job, experiments.ARM_OVERLAP_SQL),
    "exclude_overlap": (experiments.exclude_overlap_job, experiments.EXCLUDE_OVERLAP_SQL),
    "device_balance": (experiments.device_balance_job, experiments.DEVICE_BALANCE_SQL),
    "region_balance": (experiments.region_balance_job, experiments.REGION_BALANCE_SQL),
    "daily_sessions_by_arm": (experiments.daily_sessions_by_arm_job, experiments.DAILY_SESSIONS_BY_ARM_SQL),
    "conversion_lift": (experiments.conversion_lift_job, experiments.CONVERSION_LIFT_SQL),
    "proportion_precheck": (experiments.proportion_precheck_job, experiments.PROPORTION_PRECHECK_SQL),
    "shop_table_profile": (shop.shop_table_profile_job, shop.SHOP_TABLE_PROFILE_SQL),
    "shop_duplicate_report": (shop.shop_duplicate_report_job, shop.SHOP_DUPLICATE_REPORT_SQL),
    "shop_null_report": (shop.shop_null_report_job, shop.SHOP_NULL_REPORT_SQL),
    "clean_shop_orders": (shop.clean_shop_orders_job, shop.CLEAN_SHOP_ORDERS_SQL),
    "clean_shop_products": (shop.clean_shop_products_job, shop.CLEAN_SHOP_PRODUCTS_SQL),
    "clean_shop_reviews": (shop.clean_shop_reviews_job, shop.CLEAN_SHOP_REVIEWS_SQL),
    "price_stock_describe": (shop.price_stock_describe_job, shop.PRICE_STOCK_DESCRIBE_SQL),
    "price_stock_correlation": (shop.price_stock_correlation_job, shop.PRICE_STOCK_CORRELATION_SQL),
    "price_histogram": (shop.price_histogram_job, shop.PRICE_HISTOGRAM_SQL),
    "price_kernel_density": (shop.price_kernel_density_job, shop.PRICE_KERNEL_DENSITY_SQL),
    "price_stock_box_stats": (shop.price_stock_box_stats_job, shop.PRICE_STOCK_BOX_STATS_SQL),
    "export_orders_window": (shop.export_orders_window_job, shop.EXPORT_ORDERS_WINDOW_SQL),
    "order_kpis": (shop.order_kpis_job, shop.ORDER_KPIS_SQL),
    "monthly_order_trend": (shop.monthly_order_trend_job, shop.MONTHLY_ORDER_TREND_SQL),
    "status_distribution": (shop.status_distribution_job, shop.STATUS_DISTRIBUTION_SQL),
    "monthly_status_matrix": (shop.monthly_status_matrix_job, shop.MONTHLY_STATUS_MATRIX_SQL),
    "order_detail": (shop.order_detail_job, shop.ORDER_DETAIL_SQL),
    "wholesale_metrics": (wholesale.wholesale_metrics_job, wholesale.WHOLESALE_METRICS_SQL),
    "wholesale_slice_metrics": (wholesale.wholesale_slice_metrics_job, wholesale.WHOLESALE_SLICE_METRICS_SQL),
    "wholesale_trend": (wholesale.wholesale_trend_job, wholesale.WHOLESALE_TREND_SQL),
    "wholesale_by_region": (wholesale.wholesale_by_region_job, wholesale.WHOLESALE_BY_REGION_SQL),
    "period_comparison": (wholesale.period_comparison_job, wholesale.PERIOD_COMPARISON_SQL),
    "product_ranking": (wholesale.product_ranking_job, wholesale.PRODUCT_RANKING_SQL),
    "supplier_channel_deltas": (wholesale.supplier_channel_deltas_job, wholesale.SUPPLIER_CHANNEL_DELTAS_SQL),
    "growth_drivers": (wholesale.growth_drivers_job, wholesale.GROWTH_DRIVERS_SQL),
    "student_t_test": (experiments.student_t_test_job, experiments.STUDENT_T_TEST_SQL),
    "proportion_z_test": (experiments.proportion_z_test_job, experiments.PROPORTION_Z_TEST_SQL),
    "experiment_report": (experiments.experiment_report_job, experiments.EXPERIMENT_REPORT_SQL),
    "product_unit_drivers": (wholesale.product_unit_drivers_job, wholesale.PRODUCT_UNIT_DRIVERS_SQL),
    "latest_version_adoption_numeric": (
        content.latest_version_adoption_numeric_job,
        content.LATEST_VERSION_ADOPTION_NUMERIC_SQL,
    ),
    "user_conversion_test": (experiments.user_conversion_test_job, experiments.USER_CONVERSION_TEST_SQL),
    "open_listing_valuation": (listings.open_listing_valuation_job, listings.OPEN_LISTING_VALUATION_SQL),
    "time_on_market_curve": (listings.time_on_market_curve_job, listings.TIME_ON_MARKET_CURVE_SQL),
    "audiobook_candidates": (content.audiobook_candidates_job, content.AUDIOBOOK_CANDIDATES_SQL),
    "revenue_change_effects": (wholesale.revenue_change_effects_job, wholesale.REVENUE_CHANGE_EFFECTS_SQL),
    "cancelled_order_recovery": (shop.cancelled_order_recovery_job, shop.CANCELLED_ORDER_RECOVERY_SQL),
    "clean_payment_summary": (trips.clean_payment_summary_job, trips.CLEAN_PAYMENT_SUMMARY_SQL),
    "late_delivery_profile": (trips.late_delivery_profile_job, trips.LATE_DELIVERY_PROFILE_SQL),
    "wholesale_by_client_type": (wholesale.wholesale_by_client_type_job, wholesale.WHOLESALE_BY_CLIENT_TYPE_SQL),
}

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_in_duckdb(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} not available")
    job, sql = CASES[name]
    actual = [tuple(r) for r in job(spark, data_dir).collect()]
    expected = duckdb_rows(data_dir, sql)
    assert_same_rows(actual, expected)
