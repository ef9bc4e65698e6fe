"""Exact percentiles computed without gathering a column into one task.

Spark's built-in exact percentiles (``percentile``, ``percentile_disc``,
``median``) merge every distinct value of a group into one aggregation buffer.
Over a whole large table that buffer lives in a single task. This module
selects exact order statistics in a few distributed passes instead:

1. One plain aggregate computes, for every requested column, its count,
   minimum, maximum, mean and deviation. Each wanted rank starts with the
   bracket [minimum, maximum].
2. Each following pass keeps only the rows inside some open bracket and
   buckets their values into equal-width buckets (with map-side partial
   aggregation, so the shuffle carries at most ``buckets`` small rows per
   partition). The Spark driver reads the bucket counts, finds the bucket
   holding the wanted rank, and narrows the bracket to that bucket's smallest
   and largest value, so every pass adapts to where the data lies.
3. A bracket whose smallest and largest value agree is the answer.

If a pass fails to split a bracket (one bucket keeps most of its rows, as
when a few extreme outliers stretch the range), the next pass brackets the
rank with ``percentile_approx`` over that bracket's rows instead, and the
count of values below the new bracket is checked, so the answer stays exact.
Every pass brings only bucket counts to the Spark driver (bounded by
``buckets``).

Two percentile definitions are offered:

* ``discrete``: the smallest value ``v`` such that at least a share ``p`` of
  the non-missing values are at most ``v`` (SQL ``percentile_disc``);
* ``linear``: linear interpolation between the two nearest values at position
  ``q * (n - 1)`` in ascending order, counting from 0 (``describe`` quartiles).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_BUCKETS = 1_024
_MAX_PASSES = 200
_MAX_TIED_VALUES = 100_000
#: A pass that leaves more than this share of a bracket's rows in one bucket did not split it.
_POOR_SPLIT = 0.5
#: Brackets with fewer rows than this are narrowed by buckets alone.
_SMALL_BRACKET = 10_000


@dataclass
class ColumnSummary:
    """Count, extremes and requested percentiles of one column's present values."""

    count: int  # present (non-NULL, non-NaN) values
    minimum: float | None
    maximum: float | None
    mean: float | None = None
    std: float | None = None  # sample standard deviation, NULL below two values
    rows: int | None = None  # all rows of the input, missing values included
    percentiles: dict[float, float | None] = field(default_factory=dict)


def _value(df: DataFrame, column: str) -> Column:
    c = F.col(column).cast("double")
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def _fraction(p: float) -> Fraction:
    return Fraction(repr(float(p)))


def discrete_rank(p: float, n: int) -> int:
    """1-based rank of the discrete percentile ``p`` among ``n`` values."""
    return max(1, math.ceil(_fraction(p) * n))


@dataclass
class _Target:
    column: str
    rank: int
    lo: float
    hi: float
    below: int | None  # values strictly below ``lo``; None until counted
    inside: int | None = None  # values within [lo, hi], when known
    use_sketch: bool = False  # bracket the rank with percentile_approx next
    sketch_missed: bool = False  # a sketch bracket once missed the rank
    value: float | None = None
    done: bool = False


def _count_below(df: DataFrame, targets: list[_Target]) -> None:
    """Fill in how many values lie below each target's bracket: one aggregate, no row expansion."""
    probes: dict[tuple[str, float], int] = {}
    for t in targets:
        probes.setdefault((t.column, t.lo), len(probes))
    row = df.agg(
        *[F.count_if(_value(df, column) < F.lit(lo)).alias(f"b{pid}") for (column, lo), pid in probes.items()]
    ).first()
    for t in targets:
        t.below = int(row[f"b{probes[(t.column, t.lo)]}"])


def _sketch_brackets(df: DataFrame, targets: list[_Target], accuracy: int) -> None:
    """Re-bracket targets with ``percentile_approx`` over the rows of their current bracket.

    The approximate value's rank is within ``inside / accuracy`` of the wanted
    one, so a bracket of a few such errors around it holds the rank; the
    values below the new bracket are counted next, and a miss falls back to
    bucketing the full range.
    """
    delta = 3.0 / accuracy
    aggs = []
    for i, t in enumerate(targets):
        v = _value(df, t.column)
        within = F.when(v.between(F.lit(t.lo), F.lit(t.hi)), v)
        share = (t.rank - t.below) / t.inside
        ends = [max(0.0, share - delta), min(1.0, share + delta)]
        aggs.append(F.percentile_approx(within, F.array(*[F.lit(e) for e in ends]), accuracy).alias(f"a{i}"))
    row = df.agg(*aggs).first()
    for i, t in enumerate(targets):
        lo, hi = row[f"a{i}"]
        t.lo, t.hi, t.below, t.inside, t.use_sketch = lo, hi, None, None, False


def _select_ranks(
    df: DataFrame,
    targets: list[_Target],
    summaries: dict[str, ColumnSummary],
    buckets: int,
    accuracy: int,
) -> None:
    """Narrow every target's bracket until it holds exactly its rank's value."""
    for _ in range(_MAX_PASSES):
        active = [t for t in targets if not t.done]
        if not active:
            return
        sketch = [t for t in active if t.use_sketch]
        if sketch:
            _sketch_brackets(df, sketch, accuracy)
        uncounted = [t for t in active if t.below is None]
        if uncounted:
            _count_below(df, uncounted)
        probes: dict[tuple[str, float, float], int] = {}
        for t in active:
            probes.setdefault((t.column, t.lo, t.hi), len(probes))
        elements = []
        any_inside = F.lit(False)
        for (column, lo, hi), pid in probes.items():
            v = _value(df, column)
            if hi > lo:
                width = hi - lo
                bucket = F.least(
                    F.floor((v - F.lit(lo)) / F.lit(width) * F.lit(float(buckets))).cast("int"),
                    F.lit(buckets - 1),
                )
            else:
                bucket = F.lit(0)
            inside = v.between(F.lit(lo), F.lit(hi))
            any_inside = any_inside | inside
            elements.append(F.when(inside, F.struct(F.lit(pid).alias("p"), bucket.alias("b"), v.alias("v"))))
        # Only rows inside some bracket are expanded; after the first pass they are a small share.
        exploded = (
            df.where(any_inside)
            .select(F.explode(F.array(*elements)).alias("e"))
            .where(F.col("e").isNotNull())
        )
        rows = (
            exploded.groupBy(F.col("e.p").alias("p"), F.col("e.b").alias("b"))
            .agg(F.count("*").alias("n"), F.min("e.v").alias("mn"), F.max("e.v").alias("mx"))
            .collect()
        )
        hist: dict[int, list[tuple[int, int, float, float]]] = {}
        for r in rows:
            hist.setdefault(r["p"], []).append((r["b"], r["n"], r["mn"], r["mx"]))
        for t in active:
            cells = sorted(hist.get(probes[(t.column, t.lo, t.hi)], []))
            total_inside = sum(n for _, n, _, _ in cells)
            cum = t.below
            found = None
            if t.rank > cum:
                for _, n, mn, mx in cells:
                    if cum + n >= t.rank:
                        found = (n, mn, mx)
                        break
                    cum += n
            if found is None:
                # A sketch bracket missed the rank: search the full range by
                # buckets alone from now on.
                s = summaries[t.column]
                t.lo, t.hi, t.below, t.inside = s.minimum, s.maximum, 0, s.count
                t.sketch_missed = True
                continue
            n, mn, mx = found
            if mn == mx:
                t.value, t.done = mn, True
            elif (mn, mx) == (t.lo, t.hi) and n == total_inside and (n <= _SMALL_BRACKET or t.sketch_missed):
                # Bucket widths fell below double precision: the values left
                # (few distinct ones, within a few units of the last place)
                # are resolved by their exact counts.
                t.value, t.done = _resolve_by_value_counts(df, t.column, mn, mx, t.rank - cum), True
            else:
                t.use_sketch = not t.sketch_missed and n > _SMALL_BRACKET and n > _POOR_SPLIT * total_inside
                t.lo, t.hi, t.below, t.inside = mn, mx, cum, n
    raise RuntimeError("percentile selection did not converge")


def _resolve_by_value_counts(df: DataFrame, column: str, lo: float, hi: float, rank: int) -> float:
    v = _value(df, column)
    counts = (
        df.select(v.alias("v"))
        .where(F.col("v").between(F.lit(lo), F.lit(hi)))
        .groupBy("v")
        .count()
        .limit(_MAX_TIED_VALUES + 1)
        .collect()
    )
    if len(counts) > _MAX_TIED_VALUES:
        raise RuntimeError("too many distinct values within double precision of each other")
    cum = 0
    for r in sorted(counts, key=lambda r: r["v"]):
        cum += r["count"]
        if cum >= rank:
            return r["v"]
    raise RuntimeError("rank outside the counted values")


def _summaries(df: DataFrame, columns: list[str]) -> dict[str, ColumnSummary]:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, column in enumerate(columns):
        v = _value(df, column)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"mn{i}"),
            F.max(v).alias(f"mx{i}"),
            F.avg(v).alias(f"avg{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        column: ColumnSummary(
            row[f"n{i}"], row[f"mn{i}"], row[f"mx{i}"], row[f"avg{i}"], row[f"sd{i}"], row["__rows"]
        )
        for i, column in enumerate(columns)
    }


def exact_percentiles(
    df: DataFrame,
    requests: Sequence[tuple[str, float]],
    method: str = "discrete",
    accuracy: int = DEFAULT_ACCURACY,
    buckets: int = DEFAULT_BUCKETS,
) -> dict[str, ColumnSummary]:
    """Exact percentiles of several columns, ignoring NULL and NaN values.

    ``requests`` lists ``(column, share)`` pairs; ``method`` is ``"discrete"``
    or ``"linear"``. Returns one :class:`ColumnSummary` per column with its
    count, minimum, maximum, mean, sample deviation, the input's row count
    and the requested percentiles (NULL for a column without values).
    ``accuracy`` applies to the fallback sketch, ``buckets`` to each pass.
    """
    if method not in ("discrete", "linear"):
        raise ValueError("method must be 'discrete' or 'linear'")
    wanted: dict[str, list[float]] = {}
    for column, p in requests:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"share {p} outside [0, 1]")
        shares = wanted.setdefault(column, [])
        if p not in shares:
            shares.append(p)
    summaries = _summaries(df, list(wanted))

    targets: list[_Target] = []
    plans: list[tuple[str, float, list[_Target], float]] = []
    for column, shares in wanted.items():
        s = summaries[column]
        for p in shares:
            s.percentiles[p] = None
            if s.count == 0:
                continue
            if method == "discrete":
                ranks, frac = [discrete_rank(p, s.count)], 0.0
            else:
                pos = _fraction(p) * (s.count - 1)
                base = math.floor(pos)
                frac = float(pos - base)
                ranks = [base + 1] + ([base + 2] if frac > 0 else [])
            ts = [_Target(column, r, s.minimum, s.maximum, 0, s.count) for r in ranks]
            targets += ts
            plans.append((column, p, ts, frac))
    if targets:
        _select_ranks(df, targets, summaries, buckets, accuracy)
    for column, p, ts, frac in plans:
        if len(ts) == 1:
            value = ts[0].value
        else:
            a, b = ts[0].value, ts[1].value
            value = a + (b - a) * frac
        summaries[column].percentiles[p] = value
    return summaries


def percentile_bounds(
    df: DataFrame,
    upper: dict[str, float] | None = None,
    lower: dict[str, float] | None = None,
) -> dict[str, tuple[float | None, float | None]]:
    """Exact discrete percentile bounds per column: ``{column: (lower, upper)}``.

    ``upper`` and ``lower`` map columns to shares; a column without a share on
    one side has ``None`` there.
    """
    upper, lower = upper or {}, lower or {}
    requests = [(c, p) for c, p in upper.items()] + [(c, p) for c, p in lower.items()]
    s = exact_percentiles_cached(df, requests, "discrete")
    columns = list(dict.fromkeys([*upper, *lower]))
    return {
        c: (
            s[c].percentiles[lower[c]] if c in lower else None,
            s[c].percentiles[upper[c]] if c in upper else None,
        )
        for c in columns
    }


def percentile_trim(
    df: DataFrame,
    bounds: dict[str, tuple[float | None, float | None]],
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Rows whose values lie strictly inside their columns' bounds.

    ``bounds`` maps a column to ``(lower, upper)``; ``None`` leaves that side
    open. A NULL value is kept only for columns in ``keep_null``. The bounds
    enter the plan as literals, so the comparisons reach the Parquet scan.
    """
    keep = F.lit(True)
    for column, (lo, hi) in bounds.items():
        c = F.col(column)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c > F.lit(lo))
        if hi is not None:
            cond = cond & (c < F.lit(hi))
        if lo is None and hi is None:
            cond = c.isNotNull()
        keep = keep & ((cond | c.isNull()) if column in keep_null else cond)
    # A NULL outcome drops the row, as in SQL; the predicate stays bare for pushdown.
    return df.where(keep)


def exact_percentiles_cached(
    df: DataFrame,
    requests: Sequence[tuple[str, float]],
    method: str = "discrete",
    materialize: str = "persist",
    **kwargs,
) -> dict[str, ColumnSummary]:
    """:func:`exact_percentiles` over a materialised projection of the needed columns.

    The selection reads its input several times. ``materialize="persist"``
    keeps only the wanted columns in executor memory, spilling to disk, so
    upstream joins are not redone; lost blocks are rebuilt from lineage.
    ``"checkpoint"`` writes them once to the session's checkpoint folder
    (``spark.checkpoint.dir``, shared by the cluster), which cuts the lineage:
    an expensive upstream plan is never recomputed, even when executors are
    lost between passes.
    """
    columns = sorted({c for c, _ in requests})
    narrow = df.select(*columns)
    if materialize == "checkpoint":
        return exact_percentiles(narrow.checkpoint(eager=True), requests, method, **kwargs)
    if materialize != "persist":
        raise ValueError("materialize must be 'persist' or 'checkpoint'")
    narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return exact_percentiles(narrow, requests, method, **kwargs)
    finally:
        narrow.unpersist()


def discrete_percentile_agg(column: str, p: float) -> Column:
    """Aggregate expression for the discrete percentile ``p`` of ``column`` within a group.

    Spark's ``percentile_disc`` keeps a map of distinct values to counts per
    group and merges partial maps across partitions, so its memory is bounded
    by the number of distinct values in a group. Use it for low-cardinality
    measures (counts, floors, rooms); for continuous measures over a whole
    table use :func:`exact_percentiles`.
    """
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def grouped_discrete_percentile(df: DataFrame, keys: Sequence[str], column: str, p: float, accuracy: int = 10_000) -> DataFrame:
    """Exact discrete percentile ``p`` of a continuous ``column`` in every group: ``keys``, ``n`` and ``value``.

    No task holds a group's values. A sketch first brackets the rank within five times its
    greatest error; then the values below the bracket are only counted, and those inside it,
    about a thousandth of a large group, are ranked. Groups may be of any size. NULL values
    don't count, and groups without others, or with a NULL key, are left out.
    """
    share, margin = _fraction(p), 5 / accuracy
    ends = [max(0.0, p - margin), min(1.0, p + margin)]
    given = df.where(F.col(column).isNotNull()).select(*keys, F.col(column).cast("double").alias("value"))
    brackets = given.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx("value", ends, accuracy).alias("ends")
    )
    below = F.when(F.col("value") < F.col("ends")[0], F.lit(float("-inf"))).otherwise(F.col("value"))
    counted = (
        given.join(brackets, list(keys))
        .where(F.col("value") <= F.col("ends")[1])
        .groupBy(*keys, "n", below.alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    up_to = F.sum("rows").over(Window.partitionBy(*keys).orderBy("value"))
    reached = up_to * share.denominator >= F.col("n") * share.numerator
    return counted.withColumn("reached", reached).where("reached").groupBy(*keys, "n").agg(F.min("value").alias("value"))
