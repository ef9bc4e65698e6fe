"""Column helpers shared by the analyses."""

from spark_insights.functions.columns import (
    array_has,
    array_len,
    clamp_negative,
    contains_ci,
    equals_ci,
    is_weekend,
    nan_to_null,
    present,
    range_bucket,
    round_half_even,
    round_half_up,
    safe_ratio,
    threshold_flag,
)
from spark_insights.functions.stats import (
    normal_cdf,
    normal_quantile,
    student_t_two_sided_p,
)

__all__ = [
    "array_has",
    "array_len",
    "clamp_negative",
    "contains_ci",
    "equals_ci",
    "is_weekend",
    "nan_to_null",
    "present",
    "range_bucket",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "threshold_flag",
    "normal_cdf",
    "normal_quantile",
    "student_t_two_sided_p",
]
