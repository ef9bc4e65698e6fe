"""Online shop: cleaning, profiling, order export and dashboard metrics.

Inputs are the shop's order, product and review exports. Cleaning removes
fully repeated rows, parses date texts strictly (a text that does not parse
fails the job rather than turning into NULL), repairs negative prices and
labels ratings. Repair counts are gathered with ``DataFrame.observe`` while
the cleaned table is written, so reporting costs no extra pass.

The dashboard metrics all read the export window: cleaned orders placed from
1 January to 1 June 2026, both ends included and compared as timestamps, so
an order at exactly midnight starting 1 June is in.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spark_insights.functions.columns import clamp_negative, nan_to_null, safe_ratio
from spark_insights.operators import profiling
from spark_insights.operators.metrics import period_growth, share_of_total
from spark_insights.sources.io import LOSSLESS_CSV, dataset_tag, output_dir, replace_table, table_location
from spark_insights.sources.tables import (
    SHOP_ORDERS_SCHEMA,
    SHOP_PRODUCTS_SCHEMA,
    SHOP_REVIEWS_SCHEMA,
    read_table,
    schema_of,
)

log = logging.getLogger(__name__)

SHOP_TABLES = ["shop_orders", "shop_products", "shop_reviews"]
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
REVIEW_DATE_FORMAT = "yyyy-MM-dd"
#: Export window of the dashboard, both ends included.
EXPORT_START = dt.datetime(2026, 1, 1, 0, 0, 0)
EXPORT_END = dt.datetime(2026, 6, 1, 0, 0, 0)
#: Order statuses shown on the dashboard.
STATUSES = ["new", "shipped", "paid", "canceled"]
#: Rating labels: at least 4.5 is High, at least 4 Medium, anything else Low.
HIGH_RATING = 4.5
MEDIUM_RATING = 4.0

CLEAN_ORDERS_SCHEMA = schema_of(
    "order_id string, buyer_id string, order_date timestamp_ntz, status string, total_amount double"
)


@dataclass
class Cleaned:
    """A cleaned table and the counts observed while it is computed.

    The counts are available after the first action on ``table`` (for
    example writing it); :meth:`report` waits for them.
    """

    table: DataFrame
    _observations: dict[str, Observation]

    def report(self) -> dict[str, int]:
        out: dict[str, int] = {}
        for obs in self._observations.values():
            out.update({k: int(v) for k, v in obs.get.items()})
        if "rows_in" in out and "rows_out" in out:
            out["duplicates_removed"] = out["rows_in"] - out["rows_out"]
        return out


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    # With ANSI mode on the parser raises by itself; this also fails the job
    # when ANSI mode is off instead of passing NULL on.
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.lit(f"cannot parse {what}"))).otherwise(parsed)


def _observation(name: str) -> Observation:
    # Metric names must be unique within a plan, and cleaned tables may be cleaned again.
    return Observation(f"{name}_{uuid.uuid4().hex[:12]}")


def _dedupe(df: DataFrame, name: str) -> tuple[DataFrame, dict[str, Observation]]:
    seen_in = _observation(f"{name}_in")
    seen_out = _observation(f"{name}_out")
    counted = df.observe(seen_in, F.count(F.lit(1)).alias("rows_in"))
    distinct = counted.dropDuplicates().observe(seen_out, F.count(F.lit(1)).alias("rows_out"))
    return distinct, {"in": seen_in, "out": seen_out}


def _order_time(written: str = "order_date") -> Column:
    raw = F.col(written)
    return _strict(F.to_timestamp_ntz(raw, F.lit(ORDER_TIME_FORMAT)), raw, "order_date")


def clean_shop_orders(orders: DataFrame) -> Cleaned:
    """Orders without repeated rows, with ``order_date`` parsed to a timestamp without time zone."""
    distinct, obs = _dedupe(orders, "orders")
    table = distinct.select("order_id", "buyer_id", _order_time().alias("order_date"), "status", "total_amount")
    return Cleaned(table, obs)


def clean_shop_products(products: DataFrame) -> Cleaned:
    """Products without repeated rows and with negative prices set to 0 (NULL stays NULL).

    The number of repaired prices is counted after de-duplication.
    """
    distinct, obs = _dedupe(products, "products")
    repaired = _observation("products_repaired")
    price = F.col("price")
    distinct = distinct.observe(repaired, F.count_if(price < 0).alias("negative_prices_repaired"))
    table = distinct.select(
        "product_id",
        "product_name",
        "category",
        clamp_negative(price).alias("price"),
        "stock_quantity",
    )
    obs["repaired"] = repaired
    return Cleaned(table, obs)


def rating_category(rating: Column) -> Column:
    """``'High'`` from 4.5, ``'Medium'`` from 4, else ``'Low'``; a missing rating is ``'Low'``."""
    return (
        F.when(rating >= F.lit(HIGH_RATING), F.lit("High"))
        .when(rating >= F.lit(MEDIUM_RATING), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def clean_shop_reviews(reviews: DataFrame) -> Cleaned:
    """Reviews without repeated rows, with parsed dates, NaN ratings as NULL and a rating label."""
    distinct, obs = _dedupe(reviews, "reviews")
    raw = F.col("review_date")
    parsed = _strict(F.to_date(raw, REVIEW_DATE_FORMAT), raw, "review_date")
    rating = nan_to_null("rating")
    table = distinct.select(
        "review_id",
        "product_id",
        parsed.alias("review_date"),
        rating.alias("rating"),
        rating_category(rating).alias("rating_category"),
    )
    return Cleaned(table, obs)


CLEANERS = {
    "shop_orders": clean_shop_orders,
    "shop_products": clean_shop_products,
    "shop_reviews": clean_shop_reviews,
}


def clean_shop_tables(tables: dict[str, DataFrame]) -> dict[str, Cleaned]:
    """Clean every known shop table of ``tables`` with its own rules; others are left out."""
    return {name: CLEANERS[name](df) for name, df in tables.items() if name in CLEANERS}


def shop_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: row count, Spark type and present (non-NULL, non-NaN) values."""
    return profiling.table_profile(tables)


def shop_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows and surplus copies."""
    return profiling.duplicate_report(tables)


def shop_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per table and column after removing repeated rows."""
    return profiling.null_report(tables)


def price_stock_describe(products: DataFrame) -> DataFrame:
    """Summary statistics of price and stock of the cleaned products."""
    return profiling.describe(clean_shop_products(products).table, ["price", "stock_quantity"])


def price_stock_correlation(products: DataFrame) -> DataFrame:
    """Pearson correlation matrix of price and stock of the cleaned products."""
    return profiling.correlation_matrix(clean_shop_products(products).table, ["price", "stock_quantity"])


def price_histogram(products: DataFrame) -> DataFrame:
    """Equal-width histogram of cleaned product prices with the automatic bin rule."""
    return profiling.histogram(clean_shop_products(products).table, "price")


def price_kernel_density(products: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of cleaned product prices on a grid."""
    return profiling.kernel_density(clean_shop_products(products).table, "price", points)


def price_stock_box_stats(products: DataFrame) -> DataFrame:
    """Box-plot numbers of price and stock of the cleaned products."""
    return profiling.box_stats(clean_shop_products(products).table, ["price", "stock_quantity"])


# -- export and dashboard --------------------------------------------------------------------------


def orders_in_period(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Cleaned orders with ``start <= order_date <= end`` (timestamps, both ends in)."""
    ts = F.col("order_date")
    return orders.where(ts.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def clean_orders_in_period(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The period's rows of :func:`clean_shop_orders`, without its counts: only they are searched for repeats."""
    placed = orders.withColumnRenamed("order_date", "written").withColumn("order_date", _order_time("written"))
    return orders_in_period(placed, start, end).dropDuplicates().select(CLEAN_ORDERS_SCHEMA.names)


@dataclass
class ExportResult:
    """What an export wrote: its location, row and column counts, and the rows read back."""

    path: str
    rows: int
    columns: int
    table: DataFrame


def export_orders_window(
    cleaned_orders: DataFrame, path: str, start: dt.datetime = EXPORT_START, end: dt.datetime = EXPORT_END
) -> ExportResult:
    """Write the cleaned orders of the window as a headed CSV folder at ``path``.

    Any earlier export at ``path`` is replaced. The row count is observed
    during the write; the returned table is the export read back with the
    order schema.
    """
    spark = cleaned_orders.sparkSession
    written = _observation("export_rows")
    window = orders_in_period(cleaned_orders, start, end).observe(written, F.count(F.lit(1)).alias("rows"))
    (
        window.write.mode("overwrite")
        .options(**LOSSLESS_CSV)
        .option("header", True)
        .option("timestampNTZFormat", ORDER_TIME_FORMAT)
        .csv(path)
    )
    rows = int(written.get["rows"])
    table = (
        spark.read.options(**LOSSLESS_CSV)
        .option("header", True)
        .option("timestampNTZFormat", ORDER_TIME_FORMAT)
        .schema(CLEAN_ORDERS_SCHEMA)
        .csv(path)
    )
    result = ExportResult(path, rows, len(cleaned_orders.columns), table)
    log.info("exported %d rows and %d columns to %s", result.rows, result.columns, path)
    return result


def order_kpis(window: DataFrame) -> DataFrame:
    """Dashboard tiles: orders, buyers, paid revenue and mean paid order, cancelled and paid shares, all revenue."""
    status = F.col("status")
    amount = F.col("total_amount")
    agg = window.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.sum(F.when(status == "paid", amount)).alias("paid_revenue"),
        F.avg(F.when(status == "paid", amount)).alias("avg_paid_order"),
        F.count_if(status == "canceled").alias("canceled"),
        F.count_if(status == "paid").alias("paid"),
        F.sum(amount).alias("total_revenue"),
    )
    return agg.select(
        F.col("orders").cast("bigint").alias("orders"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("paid_revenue").cast("double").alias("paid_revenue"),
        F.col("avg_paid_order").cast("double").alias("avg_paid_order"),
        safe_ratio("canceled", "orders").alias("canceled_share"),
        safe_ratio("paid", "orders").alias("paid_share"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )


def monthly_order_trend(window: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month, with growth in orders over the previous month.

    Growth is NULL for the first month and after a month without orders.
    """
    month = F.trunc("order_date", "month").alias("month")
    agg = window.groupBy(month).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    return period_growth(agg, "month", "orders", "order_growth", grain="month")


def status_distribution(window: DataFrame) -> DataFrame:
    """Orders per status and each status's share."""
    agg = window.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return share_of_total(agg, "orders", "share")


def monthly_status_matrix(window: DataFrame, statuses: Sequence[str] = tuple(STATUSES)) -> DataFrame:
    """Orders per calendar month broken down by status; other statuses are counted nowhere."""
    month = F.trunc("order_date", "month").alias("month")
    return window.groupBy(month).agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in statuses]
    )


def order_detail(
    window: DataFrame, start: dt.datetime, end: dt.datetime, statuses: Sequence[str]
) -> DataFrame:
    """Orders inside a period (both ends in) with a status in ``statuses``."""
    return orders_in_period(window, start, end).where(F.col("status").isin(list(statuses)))


# -- the same results in SQL, for checking with DuckDB, over tables shop_orders, shop_products and shop_reviews ---

def buyer_cohorts(cleaned_orders: DataFrame) -> DataFrame:
    """Buyers by the month of their first order, and how many of them order again in each month.

    One row per cohort and month with orders; ``retention`` is the ordering share of the cohort.
    """
    monthly = cleaned_orders.groupBy("buyer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    first = monthly.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_buyers"))
    active = (
        monthly.join(first, "buyer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month",
        "cohort_buyers",
        "buyers",
        (F.col("buyers") / F.col("cohort_buyers")).alias("retention"),
        "orders",
        "revenue",
    )


def review_ratings(cleaned_reviews: DataFrame, cleaned_products: DataFrame) -> DataFrame:
    """Reviews, mean rating and rating labels per product and per category.

    Reviews of unknown products stay, under a NULL name and category.
    """
    labels = {label.lower(): F.count_if(F.col("rating_category") == label) for label in ("High", "Medium", "Low")}
    by_product = cleaned_reviews.groupBy("product_id").agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
        *(count.alias(name) for name, count in labels.items()),
    )
    by_product = by_product.join(cleaned_products.select("product_id", "product_name", "category"), "product_id", "left")
    measures = ["reviews", "rated", "total", *labels]
    by_category = by_product.groupBy("category").agg(*(F.sum(m).alias(m) for m in measures))
    by_category = by_category.select(
        "category", F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("string").alias("product_name"), *measures
    )
    both = by_product.withColumn("level", F.lit("product")).unionByName(by_category.withColumn("level", F.lit("category")))
    average = F.try_divide("total", F.col("rated").cast("double")).alias("avg_rating")
    return both.select("level", "category", "product_id", "product_name", "reviews", "rated", average, *labels)


CLEAN_SHOP_ORDERS_SQL = """
SELECT order_id, buyer_id, strptime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date, status, total_amount
FROM (SELECT DISTINCT * FROM shop_orders)
"""

CLEAN_SHOP_PRODUCTS_SQL = """
SELECT product_id, product_name, category, CASE WHEN price < 0 THEN 0.0 ELSE price END AS price, stock_quantity
FROM (SELECT DISTINCT * FROM shop_products)
"""

CLEAN_SHOP_REVIEWS_SQL = """
SELECT review_id, product_id, review_date, rating,
       CASE WHEN rating >= 4.5 THEN 'High' WHEN rating >= 4 THEN 'Medium' ELSE 'Low' END AS rating_category
FROM (SELECT review_id, product_id, CAST(review_date AS DATE) AS review_date,
             CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
      FROM (SELECT DISTINCT * FROM shop_reviews))
"""

_WINDOW_SQL = f"""
SELECT * FROM ({CLEAN_SHOP_ORDERS_SQL})
WHERE order_date BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-01 00:00:00'
"""

EXPORT_ORDERS_WINDOW_SQL = _WINDOW_SQL

ORDER_KPIS_SQL = f"""
SELECT count(*) AS orders, count(DISTINCT buyer_id) AS buyers,
       sum(total_amount) FILTER (WHERE status = 'paid') AS paid_revenue,
       avg(total_amount) FILTER (WHERE status = 'paid') AS avg_paid_order,
       count(*) FILTER (WHERE status = 'canceled') / count(*) AS canceled_share,
       count(*) FILTER (WHERE status = 'paid') / count(*) AS paid_share,
       sum(total_amount) AS total_revenue
FROM ({_WINDOW_SQL})
"""

MONTHLY_ORDER_TREND_SQL = f"""
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, sum(total_amount) AS revenue
    FROM ({_WINDOW_SQL}) GROUP BY 1
)
SELECT month, orders, revenue,
       CASE WHEN lag(month) OVER (ORDER BY month) = CAST(month - INTERVAL 1 MONTH AS DATE)
            THEN orders / lag(orders) OVER (ORDER BY month) - 1 END AS order_growth
FROM m
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM ({_WINDOW_SQL}) GROUP BY status
"""

MONTHLY_STATUS_MATRIX_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) FILTER (WHERE status = 'new') AS new,
       count(*) FILTER (WHERE status = 'shipped') AS shipped,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'canceled') AS canceled
FROM ({_WINDOW_SQL}) GROUP BY 1
"""

ORDER_DETAIL_SQL = f"""
SELECT * FROM ({_WINDOW_SQL})
WHERE order_date BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
  AND status IN ('paid', 'canceled')
"""


def _profile_sql(name: str, schema: StructType) -> str:
    parts = []
    for f in schema.fields:
        present = f"{f.name} IS NOT NULL"
        if f.dataType.simpleString() in ("double", "float"):
            present += f" AND NOT isnan({f.name})"
        parts.append(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) AS rows, count(*) FILTER (WHERE {present}) AS present FROM {name}"
        )
    return " UNION ALL ".join(parts)


def _nulls_sql(name: str, schema: StructType) -> str:
    parts = []
    for f in schema.fields:
        missing = f"{f.name} IS NULL"
        if f.dataType.simpleString() in ("double", "float"):
            missing += f" OR isnan({f.name})"
        parts.append(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
            f"count(*) FILTER (WHERE {missing}) AS missing FROM (SELECT DISTINCT * FROM {name})"
        )
    return " UNION ALL ".join(parts)


_SHOP_SCHEMAS = {"shop_orders": SHOP_ORDERS_SCHEMA, "shop_products": SHOP_PRODUCTS_SCHEMA, "shop_reviews": SHOP_REVIEWS_SCHEMA}

SHOP_TABLE_PROFILE_SQL = " UNION ALL ".join(_profile_sql(n, s) for n, s in _SHOP_SCHEMAS.items())

SHOP_NULL_REPORT_SQL = " UNION ALL ".join(_nulls_sql(n, s) for n, s in _SHOP_SCHEMAS.items())

SHOP_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS surplus FROM {n}"
    for n in _SHOP_SCHEMAS
)

_CLEAN_VALUES_SQL = f"""
    SELECT CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END AS price,
           CAST(stock_quantity AS DOUBLE) AS stock_quantity
    FROM ({CLEAN_SHOP_PRODUCTS_SQL})
"""

PRICE_STOCK_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
           quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
           max({c}) AS max
    FROM ({_CLEAN_VALUES_SQL})"""
    for c in ("price", "stock_quantity")
)

PRICE_STOCK_CORRELATION_SQL = f"""
WITH v AS ({_CLEAN_VALUES_SQL}),
b AS (SELECT * FROM v WHERE price IS NOT NULL AND stock_quantity IS NOT NULL),
r AS (SELECT CASE WHEN count(*) >= 2
                  THEN covar_samp(price, stock_quantity)
                       / NULLIF(stddev_samp(price) * stddev_samp(stock_quantity), 0) END AS r FROM b)
SELECT 'price' AS x, 'price' AS y, (SELECT CASE WHEN var_samp(price) > 0 THEN 1.0 END FROM v) AS r
UNION ALL SELECT 'stock_quantity', 'stock_quantity', (SELECT CASE WHEN var_samp(stock_quantity) > 0 THEN 1.0 END FROM v)
UNION ALL SELECT 'price', 'stock_quantity', r FROM r
UNION ALL SELECT 'stock_quantity', 'price', r FROM r
"""

PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT price AS x FROM ({_CLEAN_VALUES_SQL}) WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
k AS (SELECT *, CASE WHEN hi = lo THEN 1
                     ELSE greatest(1, CAST(ceil((hi - lo) / CASE WHEN q3 - q1 > 0
                          THEN least((hi - lo) / (log2(n) + 1), 2 * (q3 - q1) * pow(n, -1.0 / 3.0))
                          ELSE (hi - lo) / (log2(n) + 1) END) AS BIGINT)) END AS k FROM s),
p AS (SELECT *, (hi - lo) / k AS step FROM k),
g AS (SELECT v.x, p.*, least(greatest(CAST(floor((v.x - p.lo) / p.step) AS BIGINT), 0), p.k - 1) AS guess
      FROM v, p WHERE p.hi > p.lo),
c AS (SELECT CASE WHEN x < lo + guess * step THEN guess - 1
                  WHEN guess < k - 1 AND x >= lo + (guess + 1) * step THEN guess + 1
                  ELSE guess END AS bin, count(*) AS count
      FROM g GROUP BY 1)
SELECT CAST(r.range AS INTEGER) AS bin, p.lo + r.range * p.step AS lower,
       CASE WHEN r.range = p.k - 1 THEN p.hi ELSE p.lo + (r.range + 1) * p.step END AS upper,
       coalesce(c.count, 0) AS count
FROM p, range(p.k) r LEFT JOIN c ON c.bin = r.range
WHERE p.hi > p.lo
UNION ALL
SELECT 0, lo, hi, n FROM s WHERE hi = lo
"""

PRICE_KERNEL_DENSITY_SQL = f"""
WITH v AS (SELECT price AS x FROM ({_CLEAN_VALUES_SQL}) WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(r.range AS INTEGER) AS point,
             CASE WHEN r.range = 199 THEN s.hi ELSE s.lo + r.range * ((s.hi - s.lo) / 199) END AS value,
             s.n, s.sd * pow(s.n, -0.2) AS bw, s.sd
      FROM s, range(200) r WHERE s.n > 0)
SELECT g.point, g.value,
       CASE WHEN g.n < 2 OR g.sd = 0 OR g.sd IS NULL THEN NULL
            ELSE sum(exp(-0.5 * ((g.value - v.x) / g.bw) * ((g.value - v.x) / g.bw)))
                 / (g.n * g.bw * sqrt(2 * pi())) END AS density
FROM g, v
GROUP BY g.point, g.value, g.n, g.bw, g.sd
"""

PRICE_STOCK_BOX_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, med AS median, q3, q3 - q1 AS iqr,
           (SELECT min({c}) FROM v{i} WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
           (SELECT max({c}) FROM v{i} WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
           (SELECT count(*) FROM v{i} WHERE {c} < (SELECT min({c}) FROM v{i} WHERE {c} >= q1 - 1.5 * (q3 - q1))
                                         OR {c} > (SELECT max({c}) FROM v{i} WHERE {c} <= q3 + 1.5 * (q3 - q1)))
               AS outliers
    FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3
          FROM v{i})"""
    for i, c in enumerate(("price", "stock_quantity"))
)
PRICE_STOCK_BOX_STATS_SQL = (
    f"WITH v0 AS (SELECT price FROM ({_CLEAN_VALUES_SQL}) WHERE price IS NOT NULL), "
    f"v1 AS (SELECT stock_quantity FROM ({_CLEAN_VALUES_SQL}) WHERE stock_quantity IS NOT NULL) "
    + PRICE_STOCK_BOX_STATS_SQL
)


# -- jobs over a folder of input tables ------------------------------------------------------------


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}


def write_report(spark: SparkSession, counts: dict[str, int], table: str, location: str | None = None) -> DataFrame:
    """Store a job's counts as table ``table`` with one ``(metric, value)`` row each."""
    rows = [(k, int(v)) for k, v in sorted(counts.items())]
    report = spark.createDataFrame(rows, "metric string, value bigint")
    log.info("%s: %s", table, dict(rows))
    return replace_table(report, table, location)


def _write_cleaned(cleaned: Cleaned, table: str, data_dir: str) -> DataFrame:
    """Write the cleaned table, then its repair counts as ``<table>_report``."""
    spark = cleaned.table.sparkSession
    stored = replace_table(cleaned.table, table, table_location(spark, data_dir, table))
    report = f"{table}_report"
    write_report(spark, cleaned.report(), report, table_location(spark, data_dir, report))
    return stored


def shop_table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_table_profile(_tables(spark, data_dir))


def shop_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_duplicate_report(_tables(spark, data_dir))


def shop_null_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_null_report(_tables(spark, data_dir))


def clean_shop_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the orders and write them as table ``clean_shop_orders``."""
    return _write_cleaned(clean_shop_orders(read_table(spark, data_dir, "shop_orders")), "clean_shop_orders", data_dir)


def clean_shop_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the products and write them as table ``clean_shop_products``."""
    return _write_cleaned(clean_shop_products(read_table(spark, data_dir, "shop_products")), "clean_shop_products", data_dir)


def clean_shop_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reviews and write them as table ``clean_shop_reviews``."""
    return _write_cleaned(clean_shop_reviews(read_table(spark, data_dir, "shop_reviews")), "clean_shop_reviews", data_dir)


def price_stock_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_stock_describe(read_table(spark, data_dir, "shop_products"))


def price_stock_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_stock_correlation(read_table(spark, data_dir, "shop_products"))


def price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_histogram(read_table(spark, data_dir, "shop_products"))


def price_kernel_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_kernel_density(read_table(spark, data_dir, "shop_products"))


def price_stock_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_stock_box_stats(read_table(spark, data_dir, "shop_products"))


def _window(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders_in_period(read_table(spark, data_dir, "shop_orders"), EXPORT_START, EXPORT_END)


def export_orders_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard export of ``data_dir``'s orders and return the rows written."""
    cleaned = clean_shop_orders(read_table(spark, data_dir, "shop_orders")).table
    path = output_dir(spark, "orders_export", dataset_tag(data_dir))
    result = export_orders_window(cleaned, path)
    report = "orders_export_report"
    write_report(spark, {"rows": result.rows, "columns": result.columns}, report, table_location(spark, data_dir, report))
    return result.table


def order_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_kpis(_window(spark, data_dir))


def monthly_order_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_order_trend(_window(spark, data_dir))


def status_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_distribution(_window(spark, data_dir))


def monthly_status_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_status_matrix(_window(spark, data_dir))


def order_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and cancelled orders of March 2026 from the export window."""
    return order_detail(
        _window(spark, data_dir), dt.datetime(2026, 3, 1, 0, 0, 0), dt.datetime(2026, 3, 31, 23, 59, 59), ["paid", "canceled"]
    )


def buyer_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts over all cleaned orders."""
    return buyer_cohorts(clean_shop_orders(read_table(spark, data_dir, "shop_orders")).table)


def review_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings over all cleaned reviews and products."""
    return review_ratings(
        clean_shop_reviews(read_table(spark, data_dir, "shop_reviews")).table,
        clean_shop_products(read_table(spark, data_dir, "shop_products")).table,
    )


def cancelled_order_recovery(orders: DataFrame, days: int = 7) -> DataFrame:
    """Per month, how many cancelled orders the buyer soon replaced, and the money lost with the rest.

    ``orders`` are cleaned ones. A cancelled order is recovered if its buyer placed another, not
    cancelled, later than it and within ``days`` times 24 hours; one order may recover several.
    Cancelled orders whose time is not over by the latest order are left out. Amounts are NULL
    where no order has one.
    """
    latest = orders.agg(F.max("order_date")).first()[0]
    over = F.lit(latest and latest.isoformat(" ")).cast("timestamp_ntz")
    cancelled, wait = F.col("status") == "canceled", F.expr(f"INTERVAL {24 * days} HOURS")
    # from the latest order back, the last one seen is the next in time; of several at once, cancelled ones come first
    later = Window.partitionBy("buyer_id").orderBy(F.desc("order_date"), cancelled.desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(~cancelled, F.col("order_date")), ignorenulls=True).over(later)
    known = orders.withColumn("following", following).where(cancelled & (F.col("order_date") + wait <= over))
    recovered = F.coalesce(F.col("following") <= F.col("order_date") + wait, F.lit(False))
    return known.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("cancelled"),
        F.count_if(recovered).alias("recovered"),
        (F.count_if(recovered) / F.count("*")).alias("recovery_share"),
        F.sum("total_amount").alias("cancelled_amount"),
        F.sum(F.when(~recovered, F.col("total_amount"))).alias("lost_amount"),
    )


def cancelled_order_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancelled_order_recovery(clean_shop_orders(read_table(spark, data_dir, "shop_orders")).table)


CANCELLED_ORDER_RECOVERY_SQL = """
WITH orders AS (
    SELECT DISTINCT order_id, buyer_id, order_date::TIMESTAMP AS placed, status, total_amount FROM shop_orders
), cancelled AS (
    SELECT *, EXISTS (
        SELECT 1 FROM orders AS o
        WHERE o.buyer_id = c.buyer_id AND o.status <> 'canceled' AND o.placed > c.placed AND o.placed <= c.placed + INTERVAL 168 HOURS
    ) AS recovered
    FROM orders AS c
    WHERE status = 'canceled' AND placed + INTERVAL 168 HOURS <= (SELECT max(placed) FROM orders)
)
SELECT date_trunc('month', placed)::DATE AS month, count(*) AS cancelled, count(*) FILTER (recovered) AS recovered,
       count(*) FILTER (recovered) / count(*) AS recovery_share, sum(total_amount) AS cancelled_amount,
       sum(total_amount) FILTER (NOT recovered) AS lost_amount
FROM cancelled GROUP BY month
"""
