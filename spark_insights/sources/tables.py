"""Declared schemas of the input tables and readers for them.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers are
lazy: nothing is scanned until an action runs, so Catalyst prunes columns and
pushes filters into the Parquet scan of every analysis that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<string>": ArrayType(StringType()),
}


def schema_of(columns: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` using the simple types of these tables."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


TAXI_TRIPS_SCHEMA = schema_of(
    "trip_id bigint, taxi_id bigint, trip_start_timestamp timestamp_ntz, "
    "trip_end_timestamp timestamp_ntz, trip_seconds int, trip_miles double, fare double, "
    "tips double, tolls double, extras double, trip_total double, payment_type string, "
    "company string, batch_date date"
)

BOOKS_SCHEMA = schema_of(
    "main_content_id bigint, main_content_name string, main_author_name string, "
    "main_content_type string, published_topic_title_list array<string>"
)

LISTEN_LOG_SCHEMA = schema_of(
    "puid bigint, main_content_id bigint, usage_platform_ru string, usage_geo_id_name string, "
    "usage_country_name string, msk_business_dt_str string, app_version string, hours double, "
    "hours_sessions_long double"
)

FLATS_SCHEMA = schema_of(
    "id bigint, city_id string, type_id string, total_area double, rooms int, "
    "ceiling_height double, floors_total int, living_area double, floor int, is_apartment int, "
    "open_plan int, kitchen_area double, balcony double, airports_nearest double, "
    "parks_around3000 int"
)

ADVERTISEMENT_SCHEMA = schema_of(
    "id bigint, first_day_exposition date, days_exposition double, last_price double"
)

CITY_SCHEMA = schema_of("city_id string, city string")

SETTLEMENT_TYPE_SCHEMA = schema_of("type_id string, type string")

APP_SESSIONS_SCHEMA = schema_of(
    "user_id string, session_id string, session_date date, session_start_ts timestamp_ntz, "
    "install_date date, session_number int, registration_flag int, page_counter int, "
    "region string, device string, test_group string"
)

SHOP_ORDERS_SCHEMA = schema_of(
    "order_id string, buyer_id string, order_date string, status string, total_amount double"
)

SHOP_PRODUCTS_SCHEMA = schema_of(
    "product_id bigint, product_name string, category string, price double, stock_quantity int"
)

SHOP_REVIEWS_SCHEMA = schema_of(
    "review_id bigint, product_id bigint, review_date string, rating double"
)

WHOLESALE_ORDERS_SCHEMA = schema_of(
    "sale_id bigint, sale_date date, region_name string, client_type string, "
    "sales_channel string, supplier_name string, category string, product_name string, "
    "quantity bigint, sale_price double, total_sale_amount double"
)

SCHEMAS: dict[str, StructType] = {
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "books": BOOKS_SCHEMA,
    "listen_log": LISTEN_LOG_SCHEMA,
    "flats": FLATS_SCHEMA,
    "advertisement": ADVERTISEMENT_SCHEMA,
    "city": CITY_SCHEMA,
    "settlement_type": SETTLEMENT_TYPE_SCHEMA,
    "app_sessions": APP_SESSIONS_SCHEMA,
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "shop_products": SHOP_PRODUCTS_SCHEMA,
    "shop_reviews": SHOP_REVIEWS_SCHEMA,
    "wholesale_orders": WHOLESALE_ORDERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Read a named set of tables; each entry is an independent lazy scan."""
    return {name: read_table(spark, data_dir, name) for name in names}
