"""Metric operators over aggregated rows: shares of a total, period growth, ranked top-k.

These run after an aggregation, on a handful of rows per group (statuses,
months, regions, arms). The windows they use are therefore small: a share of a
grand total or a month-over-month lag never sees raw input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(
    agg: DataFrame, value: str, alias: str, within: Sequence[str] = (), scale: float = 1.0
) -> DataFrame:
    """Add ``alias = scale * value / sum(value)`` over all rows, or within ``within`` groups.

    Apply it to aggregated rows only. NULL when the total is 0.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    share = F.try_divide(F.lit(float(scale)) * F.col(value).cast("double"), total.cast("double"))
    return agg.withColumn(alias, share)


def period_growth(agg: DataFrame, period: str, value: str, alias: str, grain: str = "month") -> DataFrame:
    """Add ``alias = value / value of the previous period - 1``, over rows ordered by ``period``.

    ``period`` holds the first day of each period. Growth is NULL for the
    first period and after a calendar gap (when the previous row is not the
    immediately preceding period) and when the previous value is 0.
    """
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    w = Window.orderBy(period)
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    contiguous = prev_period == F.add_months(F.col(period), -months)
    growth = F.try_divide(F.col(value).cast("double"), prev_value.cast("double")) - F.lit(1.0)
    return agg.withColumn(alias, F.when(contiguous, growth))


def ranked_top_k(agg: DataFrame, k: int, order: Sequence[Column], rank_alias: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to ``k`` in column ``rank_alias``.

    The limit is planned as a top-k per partition followed by one merge of at
    most ``k`` rows per partition; ranks are numbered over the kept rows only.
    """
    top = agg.orderBy(*order).limit(k)
    return top.withColumn(rank_alias, F.row_number().over(Window.orderBy(*order)).cast("int"))


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put one-row frames side by side in one row, without joining them.

    Each frame is unpivoted to ``(metric, value)`` rows, the few rows are
    unioned, and one aggregate pivots them back. Column names must be unique
    across frames; values travel as doubles and are cast back to their types
    (exact for counts below 2**53, booleans and doubles).
    """
    long = None
    types = {}
    for f in frames:
        types.update({field.name: field.dataType for field in f.schema.fields})
        part = f.select(*[F.col(c).cast("double").alias(c) for c in f.columns]).unpivot(
            [], f.columns, "metric", "value"
        )
        long = part if long is None else long.unionByName(part)
    return long.agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).cast(t).alias(name) for name, t in types.items()]
    )
