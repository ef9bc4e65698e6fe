"""B2B wholesale sales: headline metrics, dashboard slices, trends and period comparison.

Input: ``wholesale_orders``, one row per sales line, returns included as
negative quantity and revenue. The headline metrics are revenue (sum of line
revenue), units (sum of quantity), the average ticket (plain mean of the unit
price over lines, not weighted by quantity) and region coverage (distinct
non-NULL regions).

Sums of amounts may differ by a hair with the order in which partitions are
combined; rankings compare them in millionths, so that equal ones tie. Period
comparisons read both periods
in one scan with conditional
aggregates: a member seen in only one period keeps its row, with sums of 0
and a NULL mean for the period without rows; a percent change from 0 is NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.metrics import ranked_top_k
from spark_insights.sources.tables import read_table

CURRENT_YEAR = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
PREVIOUS_YEAR = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
#: Decimals to which sums of amounts are compared.
_SUM_PLACES = 6


def sales_metrics_aggs() -> list[Column]:
    """The headline metrics as aggregate expressions."""
    return [
        F.sum("total_sale_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.avg("sale_price").alias("avg_ticket"),
        F.count_distinct("region_name").cast("bigint").alias("regions"),
    ]


def sales_metrics(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, units, average ticket and regions covered, overall or per ``by`` group."""
    return sales.groupBy(*by).agg(*sales_metrics_aggs())


@dataclass(frozen=True)
class SalesSlice:
    """Dashboard filters: an inclusive date range and optional allowed values per dimension.

    ``None`` means no filter on that dimension; a NULL value never matches a list.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    regions: Sequence[str] | None = None
    client_types: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    suppliers: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (F.col("sale_date") >= F.lit(self.start))
        if self.end is not None:
            cond = cond & (F.col("sale_date") <= F.lit(self.end))
        for column, values in (
            ("region_name", self.regions),
            ("client_type", self.client_types),
            ("sales_channel", self.channels),
            ("supplier_name", self.suppliers),
            ("category", self.categories),
        ):
            if values is not None:
                # A NULL value makes the predicate NULL, which ``where`` drops.
                cond = cond & F.col(column).isin(list(values))
        return cond


def sales_slice(sales: DataFrame, slice_: SalesSlice) -> DataFrame:
    """Lines kept by the dashboard filters; the predicates reach the Parquet scan."""
    return sales.where(slice_.predicate())


def wholesale_slice_metrics(sales: DataFrame, slice_: SalesSlice) -> DataFrame:
    """Headline metrics under the dashboard filters (sums NULL and regions 0 when nothing is kept)."""
    return sales_metrics(sales_slice(sales, slice_))


def wholesale_trend(sales: DataFrame, grain: str = "quarter") -> DataFrame:
    """Headline metrics per calendar ``grain`` (``'quarter'``, ``'month'`` or ``'year'``)."""
    return sales_metrics(sales.withColumn(grain, F.trunc("sale_date", grain)), by=[grain])


def wholesale_by_region(sales: DataFrame) -> DataFrame:
    """Revenue, units and average ticket per region (NULL region its own row)."""
    return sales_metrics(sales, by=["region_name"]).drop("regions")


def wholesale_by_client_type(sales: DataFrame) -> DataFrame:
    """Headline metrics per client type (exact text; NULL its own row)."""
    return sales_metrics(sales, by=["client_type"])


def _in(period: tuple[dt.date, dt.date]) -> Column:
    return F.col("sale_date").between(F.lit(period[0]), F.lit(period[1]))


def _pct_change(cur: Column, prev: Column) -> Column:
    return F.try_divide(F.lit(100.0) * (cur - prev).cast("double"), prev.cast("double"))


def period_comparison(
    sales: DataFrame,
    by: Sequence[str] = ("category",),
    current: tuple[dt.date, dt.date] = CURRENT_YEAR,
    previous: tuple[dt.date, dt.date] = PREVIOUS_YEAR,
) -> DataFrame:
    """Revenue, units and ticket per ``by`` group in two periods, with absolute and percent changes."""
    cur, prev = _in(current), _in(previous)
    amount, qty, price = F.col("total_sale_amount"), F.col("quantity"), F.col("sale_price")
    agg = (
        sales.where(cur | prev)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum(F.when(cur, amount)), F.lit(0.0)).alias("revenue_cur"),
            F.coalesce(F.sum(F.when(prev, amount)), F.lit(0.0)).alias("revenue_prev"),
            F.coalesce(F.sum(F.when(cur, qty)), F.lit(0)).cast("bigint").alias("units_cur"),
            F.coalesce(F.sum(F.when(prev, qty)), F.lit(0)).cast("bigint").alias("units_prev"),
            F.avg(F.when(cur, price)).alias("ticket_cur"),
            F.avg(F.when(prev, price)).alias("ticket_prev"),
        )
    )
    rc, rp, uc, up = (F.col(c) for c in ("revenue_cur", "revenue_prev", "units_cur", "units_prev"))
    return agg.select(
        *by,
        "revenue_cur",
        "revenue_prev",
        (rc - rp).alias("revenue_change"),
        _pct_change(rc, rp).alias("revenue_change_pct"),
        "units_cur",
        "units_prev",
        (uc - up).alias("units_change"),
        _pct_change(uc, up).alias("units_change_pct"),
        "ticket_cur",
        "ticket_prev",
    )


def product_ranking(sales: DataFrame, k: int = 10, metric: str = "revenue") -> DataFrame:
    """The ``k`` products with the highest ``metric`` (``"revenue"`` or ``"units"``), ranked 1 to ``k``.

    Ties go to the smaller product name.
    """
    if metric not in ("revenue", "units"):
        raise ValueError("metric must be 'revenue' or 'units'")
    agg = sales.groupBy("product_name").agg(
        F.sum("total_sale_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    top = ranked_top_k(agg, k, [F.round(metric, _SUM_PLACES).desc(), F.asc("product_name")])
    return top.select("rank", "product_name", "revenue", "units")


def supplier_channel_deltas(
    sales: DataFrame,
    current: tuple[dt.date, dt.date] = CURRENT_YEAR,
    previous: tuple[dt.date, dt.date] = PREVIOUS_YEAR,
) -> DataFrame:
    """Revenue change per supplier and channel (exact text) between two periods."""
    full = period_comparison(sales, ("supplier_name", "sales_channel"), current, previous)
    return full.select(
        "supplier_name", "sales_channel", "revenue_cur", "revenue_prev", "revenue_change", "revenue_change_pct"
    )


def growth_drivers(
    sales: DataFrame,
    dimension: str = "category",
    k: int = 5,
    current: tuple[dt.date, dt.date] = CURRENT_YEAR,
    previous: tuple[dt.date, dt.date] = PREVIOUS_YEAR,
) -> DataFrame:
    """The ``k`` largest revenue gains and the ``k`` largest losses by ``dimension``.

    Ties go to the smaller member. Each direction is a top-k over the
    aggregated members, ranked 1 to ``k`` within its direction.
    """
    changes = period_comparison(sales, (dimension,), current, previous).select(dimension, "revenue_change")
    change = F.round("revenue_change", _SUM_PLACES)
    gains = ranked_top_k(changes.where(change > 0), k, [change.desc(), F.asc(dimension)])
    losses = ranked_top_k(changes.where(change < 0), k, [change.asc(), F.asc(dimension)])
    columns = ["direction", "rank", dimension, "revenue_change"]
    return gains.withColumn("direction", F.lit("gain")).select(*columns).unionByName(
        losses.withColumn("direction", F.lit("loss")).select(*columns)
    )


def revenue_change_effects(
    sales: DataFrame,
    by: str = "category",
    current: tuple[dt.date, dt.date] = CURRENT_YEAR,
    previous: tuple[dt.date, dt.date] = PREVIOUS_YEAR,
) -> DataFrame:
    """What changed each ``by`` group's revenue between two periods: units, prices, new or dropped products.

    A product sold in both periods adds its change in units at the earlier price to
    ``volume_effect`` and its change in price (revenue per unit) on the later units to
    ``price_effect``. Other products add their whole change to ``new_products`` if they sold in
    the current period, else to ``dropped_products``. A product whose returns make up for its
    sales did not sell. The four effects add up to ``revenue_change``; all are rounded to 2 places.
    """
    products = period_comparison(sales, (by, "product_name"), current, previous)
    units_cur, units_prev, change = F.col("units_cur"), F.col("units_prev"), F.col("revenue_change")
    sold_cur, sold_prev = units_cur > 0, units_prev > 0
    price_cur, price_prev = F.try_divide("revenue_cur", units_cur), F.try_divide("revenue_prev", units_prev)

    def total(sold: Column, effect: Column, name: str) -> Column:
        return F.round(F.sum(F.when(sold, effect).otherwise(0.0)), 2).alias(name)

    return products.groupBy(by).agg(
        F.round(F.sum(change), 2).alias("revenue_change"),
        total(sold_cur & sold_prev, (units_cur - units_prev) * price_prev, "volume_effect"),
        total(sold_cur & sold_prev, (price_cur - price_prev) * units_cur, "price_effect"),
        total(sold_cur & ~sold_prev, change, "new_products"),
        total(~sold_cur, change, "dropped_products"),
    )


def product_unit_drivers(
    sales: DataFrame,
    k: int = 5,
    current: tuple[dt.date, dt.date] = CURRENT_YEAR,
    previous: tuple[dt.date, dt.date] = PREVIOUS_YEAR,
) -> DataFrame:
    """Products with the largest gains and losses in units sold between two periods.

    Per product (exact text): units in each period (0 without rows), the
    change and the percent change (NULL from 0). The ``k`` largest gains and
    the ``k`` largest losses, ties to the smaller name, ranked within their
    direction.
    """
    changes = period_comparison(sales, ("product_name",), current, previous).select(
        "product_name", "units_cur", "units_prev", "units_change", "units_change_pct"
    )
    change = F.col("units_change")
    gains = ranked_top_k(changes.where(change > 0), k, [F.desc("units_change"), F.asc("product_name")])
    losses = ranked_top_k(changes.where(change < 0), k, [F.asc("units_change"), F.asc("product_name")])
    columns = ["direction", "rank", "product_name", "units_cur", "units_prev", "units_change", "units_change_pct"]
    return gains.withColumn("direction", F.lit("gain")).select(*columns).unionByName(
        losses.withColumn("direction", F.lit("loss")).select(*columns)
    )


# -- the same results in SQL, for checking with DuckDB, over table wholesale_orders ----------------

_METRICS_SQL = """sum(total_sale_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       avg(sale_price) AS avg_ticket, count(DISTINCT region_name) AS regions"""

WHOLESALE_METRICS_SQL = f"SELECT {_METRICS_SQL} FROM wholesale_orders"

WHOLESALE_SLICE_METRICS_SQL = f"""
SELECT {_METRICS_SQL} FROM wholesale_orders
WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND client_type IN ('Опт', 'Дистрибьютор') AND sales_channel IN ('Маркетплейс')
"""

WHOLESALE_TREND_SQL = f"""
SELECT CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter, {_METRICS_SQL}
FROM wholesale_orders GROUP BY 1
"""

WHOLESALE_BY_REGION_SQL = """
SELECT region_name, sum(total_sale_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       avg(sale_price) AS avg_ticket
FROM wholesale_orders GROUP BY region_name
"""

WHOLESALE_BY_CLIENT_TYPE_SQL = f"""
SELECT client_type, {_METRICS_SQL}
FROM wholesale_orders GROUP BY client_type
"""

_CUR = "sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
_PREV = "sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"


def _comparison_sql(keys: str) -> str:
    return f"""
SELECT {keys}, rc AS revenue_cur, rp AS revenue_prev, rc - rp AS revenue_change,
       CASE WHEN rp = 0 THEN NULL ELSE 100.0 * (rc - rp) / rp END AS revenue_change_pct,
       uc AS units_cur, up AS units_prev, uc - up AS units_change,
       CASE WHEN up = 0 THEN NULL ELSE 100.0 * (uc - up) / up END AS units_change_pct,
       tc AS ticket_cur, tp AS ticket_prev
FROM (SELECT {keys},
             coalesce(sum(total_sale_amount) FILTER (WHERE {_CUR}), 0) AS rc,
             coalesce(sum(total_sale_amount) FILTER (WHERE {_PREV}), 0) AS rp,
             CAST(coalesce(sum(quantity) FILTER (WHERE {_CUR}), 0) AS BIGINT) AS uc,
             CAST(coalesce(sum(quantity) FILTER (WHERE {_PREV}), 0) AS BIGINT) AS up,
             avg(sale_price) FILTER (WHERE {_CUR}) AS tc,
             avg(sale_price) FILTER (WHERE {_PREV}) AS tp
      FROM wholesale_orders WHERE ({_CUR}) OR ({_PREV})
      GROUP BY {keys})
"""


PERIOD_COMPARISON_SQL = _comparison_sql("category")

SUPPLIER_CHANNEL_DELTAS_SQL = f"""
SELECT supplier_name, sales_channel, revenue_cur, revenue_prev, revenue_change, revenue_change_pct
FROM ({_comparison_sql("supplier_name, sales_channel")})
"""

PRODUCT_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name ASC) AS INTEGER) AS rank, product_name, revenue, units
FROM (SELECT product_name, sum(total_sale_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM wholesale_orders GROUP BY product_name)
ORDER BY revenue DESC, product_name ASC
LIMIT 10
"""

GROWTH_DRIVERS_SQL = f"""
WITH c AS (SELECT category, revenue_change FROM ({PERIOD_COMPARISON_SQL})),
g AS (SELECT 'gain' AS direction,
             CAST(row_number() OVER (ORDER BY revenue_change DESC, category ASC) AS INTEGER) AS rank,
             category, revenue_change FROM c WHERE revenue_change > 0),
l AS (SELECT 'loss' AS direction,
             CAST(row_number() OVER (ORDER BY revenue_change ASC, category ASC) AS INTEGER) AS rank,
             category, revenue_change FROM c WHERE revenue_change < 0)
SELECT * FROM g WHERE rank <= 5 UNION ALL SELECT * FROM l WHERE rank <= 5
"""


PRODUCT_UNIT_DRIVERS_SQL = f"""
WITH c AS (SELECT product_name, units_cur, units_prev, units_change, units_change_pct
           FROM ({_comparison_sql("product_name")})),
g AS (SELECT 'gain' AS direction,
             CAST(row_number() OVER (ORDER BY units_change DESC, product_name ASC) AS INTEGER) AS rank, *
      FROM c WHERE units_change > 0),
l AS (SELECT 'loss' AS direction,
             CAST(row_number() OVER (ORDER BY units_change ASC, product_name ASC) AS INTEGER) AS rank, *
      FROM c WHERE units_change < 0)
SELECT direction, rank, product_name, units_cur, units_prev, units_change, units_change_pct FROM g WHERE rank <= 5
UNION ALL
SELECT direction, rank, product_name, units_cur, units_prev, units_change, units_change_pct FROM l WHERE rank <= 5
"""


# -- jobs over a folder of input tables ------------------------------------------------------------


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wholesale_orders")


#: The dashboard slice used by the registered slice job: wholesale and distributor
#: clients buying through the marketplace in 2025.
MARKETPLACE_2025 = SalesSlice(
    start=dt.date(2025, 1, 1),
    end=dt.date(2025, 12, 31),
    client_types=("Опт", "Дистрибьютор"),
    channels=("Маркетплейс",),
)


def wholesale_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, average ticket and regions covered over all sales lines."""
    return sales_metrics(_sales(spark, data_dir))


def wholesale_slice_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wholesale_slice_metrics(_sales(spark, data_dir), MARKETPLACE_2025)


def wholesale_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wholesale_trend(_sales(spark, data_dir))


def wholesale_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wholesale_by_region(_sales(spark, data_dir))


def period_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_comparison(_sales(spark, data_dir))


def product_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ranking(_sales(spark, data_dir))


def supplier_channel_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_channel_deltas(_sales(spark, data_dir))


def growth_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_drivers(_sales(spark, data_dir))


def product_unit_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_unit_drivers(_sales(spark, data_dir))


def wholesale_by_client_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wholesale_by_client_type(_sales(spark, data_dir))


def revenue_change_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_change_effects(read_table(spark, data_dir, "wholesale_orders"))


REVENUE_CHANGE_EFFECTS_SQL = """
WITH products AS (
    SELECT category, product_name,
           coalesce(sum(total_sale_amount) FILTER (year(sale_date) = 2025), 0) AS revenue,
           coalesce(sum(total_sale_amount) FILTER (year(sale_date) = 2024), 0) AS revenue_before,
           coalesce(sum(quantity) FILTER (year(sale_date) = 2025), 0) AS units,
           coalesce(sum(quantity) FILTER (year(sale_date) = 2024), 0) AS units_before
    FROM wholesale_orders WHERE year(sale_date) IN (2024, 2025) GROUP BY category, product_name
), effects AS (
    SELECT category, revenue - revenue_before AS change, units > 0 AND units_before > 0 AS sold_in_both, units,
           (units - units_before) * revenue_before / nullif(units_before, 0) AS volume,
           (revenue / nullif(units, 0) - revenue_before / nullif(units_before, 0)) * units AS price
    FROM products
)
SELECT category, round(sum(change), 2) AS revenue_change,
       round(coalesce(sum(volume) FILTER (sold_in_both), 0), 2) AS volume_effect,
       round(coalesce(sum(price) FILTER (sold_in_both), 0), 2) AS price_effect,
       round(coalesce(sum(change) FILTER (units > 0 AND NOT sold_in_both), 0), 2) AS new_products,
       round(coalesce(sum(change) FILTER (units <= 0), 0), 2) AS dropped_products
FROM effects GROUP BY category
"""
