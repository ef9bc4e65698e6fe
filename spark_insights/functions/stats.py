"""Distribution functions as Column expressions.

Spark SQL has no error function or incomplete beta function, but the Apache
Commons Math library ships on Spark's classpath. ``try_reflect`` calls its
static methods per row inside the JVM (returning NULL for NULL input), so the
statistical tests stay projections over aggregated rows with no Python UDF.

Quantiles of the standard normal are plan-time constants taken from the
standard library's ``statistics.NormalDist``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF_CLASS = "org.apache.commons.math3.special.Erf"
_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def normal_quantile(p: float) -> float:
    """Inverse of the standard normal distribution function."""
    return NormalDist().inv_cdf(p)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function, ``erfc(-z / sqrt(2)) / 2``."""
    return F.lit(0.5) * _reflect_double(_ERF_CLASS, "erfc", -z / F.lit(math.sqrt(2.0)))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    Uses ``P(|T| >= |t|) = I_x(df / 2, 1 / 2)`` with ``x = df / (df + t^2)``,
    the regularised incomplete beta function.
    """
    dfd = df.cast("double")
    x = F.try_divide(dfd, dfd + t * t)
    return _reflect_double(_BETA_CLASS, "regularizedBeta", x, dfd / F.lit(2.0), F.lit(0.5))
