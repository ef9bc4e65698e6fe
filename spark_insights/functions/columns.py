"""Column-level helpers.

All helpers return ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation and behave the same
with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

#: Decimals at which a value counts as the rounding tie that it lies beside: sums of doubles are off by less.
_TIE_PLACES = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties to even (banker's rounding).

    Scales, applies ``rint`` and scales back; on doubles this agrees with
    DuckDB's ``round_even`` where ``bround`` does not.
    """
    scale = float(10**places)
    return F.rint(F.round(_col(c).cast("double") * scale, _TIE_PLACES)) / scale + F.lit(0.0)


def round_half_up(c: str | Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties away from zero (SQL numeric rounding)."""
    scale = float(10**places)
    return F.round(F.round(_col(c).cast("double") * scale, _TIE_PLACES), 0) / scale + F.lit(0.0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def clamp_negative(c: str | Column) -> Column:
    """Negative values become 0; NULL and NaN pass unchanged (``greatest`` would turn NULL into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("double")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def present(c: str | Column, data_type: DataType | None = None) -> Column:
    """True when the value is neither NULL nor (for floating types) NaN."""
    c = _col(c)
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive substring test (Unicode lower-casing, so Cyrillic folds too)."""
    return F.lower(_col(c)).contains(needle.lower())


def equals_ci(c: str | Column, values: Iterable[str]) -> Column:
    """Case-insensitive equality with any of ``values``."""
    return F.lower(_col(c)).isin([v.lower() for v in values])


def array_has(c: str | Column, value: str) -> Column:
    """Array membership; a NULL array (or a NULL element) never yields NULL."""
    return F.coalesce(F.array_contains(_col(c), F.lit(value)), F.lit(False))


def array_len(c: str | Column) -> Column:
    """Number of elements; a NULL array counts as empty."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def is_weekend(c: str | Column) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(_col(c)).isin(1, 7)


def threshold_flag(c: str | Column, at: float) -> Column:
    """``c >= at`` where a NULL value counts as False."""
    return F.coalesce(_col(c) >= F.lit(at), F.lit(False))


def range_bucket(
    c: str | Column,
    ranges: Sequence[tuple[float, float, str]],
    default: str,
) -> Column:
    """Label ``c`` by the first inclusive ``(low, high, label)`` range it falls in.

    Values outside every range, including fractions between two ranges, take
    ``default``; a NULL value takes ``default`` as well.
    """
    c = _col(c)
    expr = None
    for low, high, label in ranges:
        cond = c.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
