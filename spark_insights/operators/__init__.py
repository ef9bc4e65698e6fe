"""Reusable relational operators.

* ``percentiles`` -- exact discrete and interpolated percentiles selected in
  distributed passes, for a whole table or for every group
* ``profiling``   -- describe, correlation matrix, histogram, kernel density,
  box-plot numbers, table profile, duplicate and missing-value reports
* ``metrics``     -- shares of a total, period-over-period growth, ranked
  top-k over aggregated rows, and one-row results combined without joins
* ``joins``       -- joins that treat NULL keys as equal
"""

from spark_insights.operators.joins import join_null_safe
from spark_insights.operators.metrics import combine_single_rows, period_growth, ranked_top_k, share_of_total
from spark_insights.operators.percentiles import (
    discrete_percentile_agg,
    exact_percentiles,
    exact_percentiles_cached,
    grouped_discrete_percentile,
    percentile_bounds,
    percentile_trim,
)

__all__ = [
    "combine_single_rows",
    "discrete_percentile_agg",
    "exact_percentiles",
    "exact_percentiles_cached",
    "grouped_discrete_percentile",
    "join_null_safe",
    "percentile_bounds",
    "percentile_trim",
    "period_growth",
    "ranked_top_k",
    "share_of_total",
]
