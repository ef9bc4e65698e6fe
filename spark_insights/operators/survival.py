"""Survival curves: how long things last when some haven't ended yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(rows: DataFrame, duration: str, ended: Column, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows that last longer than each duration at which some ended (product-limit estimate).

    ``duration`` is how long a row lasted, or has lasted so far if it has not ``ended``; such rows
    count until then. Returns one row per group of ``by`` and duration of an ended row:
    ``duration``, ``at_risk`` (rows that lasted at least as long), ``ended`` and ``share_left``.

    Rows are counted per duration first, so the running totals see only distinct durations.
    """
    counts = rows.groupBy(*by, duration).agg(F.count("*").alias("all"), F.count_if(ended).alias("ended"))
    group = Window.partitionBy(*by)
    shorter = group.orderBy(duration).rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.sum("all").over(group) - F.coalesce(F.sum("all").over(shorter), F.lit(0))
    until = group.orderBy(duration).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("at_risk", at_risk)
        .withColumn("share_left", F.product(1 - F.col("ended") / F.col("at_risk")).over(until))
        .where(F.col("ended") > 0)
        .select(*by, duration, "at_risk", "ended", "share_left")
    )
