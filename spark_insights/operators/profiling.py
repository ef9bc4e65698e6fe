"""Profiling operators: summary statistics, correlation, histogram, density, box plots,
and per-table shape, duplicate and missing-value reports.

All statistics are computed by Spark aggregates over the whole input.
Quartiles come from :mod:`spark_insights.operators.percentiles`, which selects
exact order statistics in distributed passes, so no column is gathered into a
single task. Results are small tables (one row per column, bin or grid point).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from spark_insights.operators.percentiles import exact_percentiles, exact_percentiles_cached


def _present(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _value(df: DataFrame, column: str) -> Column:
    return F.when(_present(df, column), F.col(column).cast("double"))


DESCRIBE_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("count", LongType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("min", DoubleType()),
        StructField("p25", DoubleType()),
        StructField("p50", DoubleType()),
        StructField("p75", DoubleType()),
        StructField("max", DoubleType()),
    ]
)


def describe_values(df: DataFrame, columns: Sequence[str], cache: bool = True) -> list[dict]:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    Values that are NULL or NaN are skipped. The sample deviation is NULL
    below two values. Quartiles interpolate linearly at ``q * (n - 1)``.
    Each entry also carries ``rows``, the input's row count.
    """
    narrow = df.select(*[_value(df, c).alias(c) for c in columns])
    requests = [(c, q) for c in columns for q in (0.25, 0.5, 0.75)]
    select = exact_percentiles_cached if cache else exact_percentiles
    summaries = select(narrow, requests, "linear")
    out = []
    for c in columns:
        s = summaries[c]
        out.append(
            {
                "column_name": c,
                "count": int(s.count),
                "mean": s.mean,
                "std": s.std,
                "min": s.minimum,
                "p25": s.percentiles[0.25],
                "p50": s.percentiles[0.5],
                "p75": s.percentiles[0.75],
                "max": s.maximum,
                "rows": s.rows,
            }
        )
    return out


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`describe_values` as a table, one row per column."""
    rows = describe_values(df, columns)
    return df.sparkSession.createDataFrame(
        [tuple(r[f.name] for f in DESCRIBE_SCHEMA.fields) for r in rows], DESCRIBE_SCHEMA
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` as rows ``(x, y, r)``.

    Each pair uses the rows where both values are present. ``r`` is NULL when
    either column is constant there or fewer than two rows remain; the
    diagonal is exactly 1 otherwise. All pairs come from one aggregate.
    """
    aggs = []
    pairs = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            both = _present(df, x) & _present(df, y)
            vx = F.when(both, F.col(x).cast("double"))
            vy = F.when(both, F.col(y).cast("double"))
            if i == j:
                r = F.when(F.var_samp(vx) > 0, F.lit(1.0))
            else:
                r = F.try_divide(F.covar_samp(vx, vy), F.stddev_samp(vx) * F.stddev_samp(vy))
                r = F.when(F.count(vx) >= 2, r)
            aggs.append(r.alias(f"r_{i}_{j}"))
            pairs.append((i, j))
    row = df.agg(*aggs).first()
    out = []
    for i, j in pairs:
        r = row[f"r_{i}_{j}"]
        out.append((columns[i], columns[j], r))
        if i != j:
            out.append((columns[j], columns[i], r))
    schema = StructType(
        [StructField("x", StringType()), StructField("y", StringType()), StructField("r", DoubleType())]
    )
    return df.sparkSession.createDataFrame(out, schema)


HISTOGRAM_SCHEMA = StructType(
    [
        StructField("bin", IntegerType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
        StructField("count", LongType()),
    ]
)


def auto_bin_count(n: int, minimum: float, maximum: float, q1: float, q3: float) -> int:
    """Number of equal-width bins by the automatic rule.

    The bin width is the smaller of Sturges' ``range / (log2(n) + 1)`` and
    Freedman-Diaconis' ``2 * IQR * n^(-1/3)``, or Sturges' alone when the
    interquartile range is 0. At least one bin.
    """
    span = maximum - minimum
    if n == 0 or span == 0:
        return 1
    sturges = span / (math.log2(n) + 1.0)
    iqr = q3 - q1
    width = min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0)) if iqr > 0 else sturges
    return max(1, math.ceil(span / width))


def histogram(df: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Equal-width histogram of a column's present values, empty bins included.

    ``k`` bins split ``[min, max]`` into equal parts; each holds
    ``lower <= value < upper`` and the last also holds the maximum. With
    ``bins=None`` the automatic rule of :func:`auto_bin_count` picks ``k``.
    Counting is one aggregate keyed by bin number; bins without values come
    from a generated range of ``k`` rows, so nothing is collected.
    """
    spark = df.sparkSession
    narrow = df.select(_value(df, column).alias("v")).where(F.col("v").isNotNull())
    s = exact_percentiles_cached(narrow, [("v", 0.25), ("v", 0.75)], "linear")["v"]
    if s.count == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = s.minimum, s.maximum
    k = bins if bins is not None else auto_bin_count(s.count, lo, hi, s.percentiles[0.25], s.percentiles[0.75])
    span = hi - lo
    if span == 0:
        return spark.createDataFrame([(0, lo, hi, s.count)], HISTOGRAM_SCHEMA)
    step = span / k

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(step)

    def upper_of(b: Column) -> Column:
        return F.when(b == k - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1).cast("double") * F.lit(step))

    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(step)).cast("int"), F.lit(0)), F.lit(k - 1))
    fixed = (
        F.when(F.col("v") < lower_of(guess), guess - 1)
        .when((guess < k - 1) & (F.col("v") >= upper_of(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = narrow.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        grid.join(counts, "bin", "left")
        .select(
            b,
            lower_of(b).alias("lower"),
            upper_of(b).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


KDE_SCHEMA = StructType(
    [StructField("point", IntegerType()), StructField("value", DoubleType()), StructField("density", DoubleType())]
)


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of a column on ``points`` equally spaced grid points.

    Bandwidth is Scott's rule ``s * n^(-1/5)``. Each value contributes only to
    the grid points within 40 bandwidths, beyond which its kernel term is
    exactly 0 in double precision, so the result equals the full sum while the
    work per value stays bounded. Contributions are summed with a partial
    aggregation keyed by grid point. NULL density when ``s`` is 0 or fewer
    than two values are present.
    """
    spark = df.sparkSession
    narrow = df.select(_value(df, column).alias("v")).where(F.col("v").isNotNull())
    st = narrow.agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if n == 0:
        return spark.createDataFrame([], KDE_SCHEMA)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0

    def grid_value(point: Column) -> Column:
        # Equally spaced from the minimum, with the last point exactly the maximum.
        return F.when(point == points - 1, F.lit(hi)).otherwise(F.lit(lo) + point.cast("double") * F.lit(step))

    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).withColumn(
        "value", grid_value(F.col("point"))
    )
    if n < 2 or s is None or s == 0:
        return grid.select("point", "value", F.lit(None).cast("double").alias("density"))
    bw = s * n ** (-0.2)
    reach = 40.0 * bw
    v = F.col("v")
    if step > 0:
        first = F.greatest(F.ceil((v - F.lit(reach) - F.lit(lo)) / F.lit(step)), F.lit(0)).cast("int")
        last = F.least(F.floor((v + F.lit(reach) - F.lit(lo)) / F.lit(step)), F.lit(points - 1)).cast("int")
    else:
        first, last = F.lit(0), F.lit(points - 1)
    z = (grid_value(F.col("point")) - v) / F.lit(bw)
    sums = (
        narrow.where(first <= last)
        .select(v, F.explode(F.sequence(first, last)).alias("point"))
        .groupBy("point")
        .agg(F.sum(F.exp(F.lit(-0.5) * z * z)).alias("k"))
    )
    norm = 1.0 / (n * bw * math.sqrt(2.0 * math.pi))
    return grid.join(sums, "point", "left").select(
        "point", "value", (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(norm)).alias("density")
    )


BOX_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("q1", DoubleType()),
        StructField("median", DoubleType()),
        StructField("q3", DoubleType()),
        StructField("iqr", DoubleType()),
        StructField("lower_whisker", DoubleType()),
        StructField("upper_whisker", DoubleType()),
        StructField("outliers", LongType()),
    ]
)


def box_stats(df: DataFrame, columns: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Box-plot numbers per column: quartiles, whiskers and the count of outliers.

    Whiskers are the most extreme values within ``whis * IQR`` of the
    quartiles; outliers lie beyond them. Quartiles interpolate linearly.
    The whiskers and outlier counts of all columns come from one aggregate
    after the quartiles.
    """
    narrow = df.select(*[_value(df, c).alias(c) for c in columns])
    summaries = exact_percentiles_cached(narrow, [(c, q) for c in columns for q in (0.25, 0.5, 0.75)], "linear")
    # No value lies between a fence and its whisker, so the outliers are the
    # values beyond the fences: whiskers and outliers come from one pass.
    aggs = []
    for i, c in enumerate(columns):
        s = summaries[c]
        if s.count == 0:
            continue
        q1, q3 = s.percentiles[0.25], s.percentiles[0.75]
        iqr = q3 - q1
        lo_fence, hi_fence = F.lit(q1 - whis * iqr), F.lit(q3 + whis * iqr)
        v = F.col(c)
        aggs += [
            F.min(F.when(v >= lo_fence, v)).alias(f"lw_{i}"),
            F.max(F.when(v <= hi_fence, v)).alias(f"uw_{i}"),
            F.count_if((v < lo_fence) | (v > hi_fence)).alias(f"o_{i}"),
        ]
    row = narrow.agg(*aggs).first() if aggs else None
    result = []
    for i, c in enumerate(columns):
        s = summaries[c]
        if s.count == 0:
            result.append((c, None, None, None, None, None, None, 0))
            continue
        q1, med, q3 = s.percentiles[0.25], s.percentiles[0.5], s.percentiles[0.75]
        result.append((c, q1, med, q3, q3 - q1, row[f"lw_{i}"], row[f"uw_{i}"], int(row[f"o_{i}"])))
    return df.sparkSession.createDataFrame(result, BOX_SCHEMA)


PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("rows", LongType()),
        StructField("present", LongType()),
    ]
)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type, row count and count of present (non-NULL, non-NaN) values.

    One aggregate per table computes every column's count, and ``stack``
    turns the one-row result into one row per column, so the profile stays
    a Spark plan end to end.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(_present(df, c)).cast("bigint").alias(f"p{i}"))
        wide = df.agg(*aggs)
        stack_args = ", ".join(
            f"'{c}', '{df.schema[c].dataType.simpleString()}', p{i}" for i, c in enumerate(df.columns)
        )
        part = wide.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").cast("bigint").alias("rows"),
            F.expr(f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, present)"),
        ).select("table_name", "column_name", "data_type", "rows", "present")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows and surplus copies of fully repeated rows.

    Rows are grouped on every column (NULL equals NULL and NaN equals NaN in
    Spark's grouping), with map-side partial aggregation so heavily repeated
    rows collapse before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        part = groups.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing (NULL or NaN) values per table and column, after removing repeated rows."""
    parts = []
    for name, df in tables.items():
        distinct = df.dropDuplicates()
        aggs = [F.count_if(~_present(df, c)).cast("bigint").alias(f"m{i}") for i, c in enumerate(df.columns)]
        stack_args = ", ".join(f"'{c}', m{i}" for i, c in enumerate(df.columns))
        part = distinct.agg(*aggs).select(
            F.lit(name).alias("table_name"),
            F.expr(f"stack({len(df.columns)}, {stack_args}) AS (column_name, missing)"),
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
