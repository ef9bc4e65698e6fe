"""Column helpers: rounding, buckets, text and array tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spark_insights.functions.columns import (
    array_has,
    array_len,
    contains_ci,
    range_bucket,
    round_half_even,
    round_half_up,
    threshold_flag,
)
from spark_insights.plans.listings import DURATION_BUCKETS, DURATION_DEFAULT, region_of


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5, 0.125), (-2.5, -0.125), (3.5, 1.005)], "a double, b double")
    rows = df.select(
        round_half_even("a").alias("ea"),
        round_half_even("b", 2).alias("eb"),
        round_half_up("a").alias("ua"),
        round_half_up("b", 2).alias("ub"),
    ).collect()
    assert [tuple(r) for r in rows[:2]] == [(2.0, 0.12, 3.0, 0.13), (-2.0, -0.12, -3.0, -0.13)]
    assert rows[2]["ea"] == 4.0


def test_rounding_never_gives_negative_zero(spark):
    r = spark.range(1).select(round_half_even(F.lit(-0.001), 2).alias("x")).first()
    assert str(r["x"]) == "0.0"


def test_duration_buckets(spark):
    days = [1.0, 30.0, 31.0, 90.0, 91.0, 180.0, 0.0, 30.5, 181.0, -3.0]
    df = spark.createDataFrame([(d,) for d in days], "d double")
    got = [r[0] for r in df.select(range_bucket("d", DURATION_BUCKETS, DURATION_DEFAULT)).collect()]
    assert got == [
        "month",
        "month",
        "quarter",
        "quarter",
        "half_year",
        "half_year",
        "over_half_year",
        "over_half_year",
        "over_half_year",
        "over_half_year",
    ]


def test_case_folding_cyrillic(spark):
    df = spark.createDataFrame([("МАГИЯ и мечи",), ("Магия",), ("магический",), ("мага",)], "t string")
    assert [r[0] for r in df.select(contains_ci("t", "магия")).collect()] == [True, True, False, False]


def test_array_helpers_treat_null_as_empty(spark):
    df = spark.createDataFrame([(["Магия", "магия"],), (None,), ([],), (["x", None],)], "tags array<string>")
    rows = df.select(array_has("tags", "Магия").alias("has"), array_len("tags").alias("n")).collect()
    assert [(r["has"], r["n"]) for r in rows] == [(True, 2), (False, 0), (False, 0), (False, 2)]


def test_threshold_flag_missing_is_false(spark):
    df = spark.createDataFrame([(3,), (4,), (None,)], "p int")
    assert [r[0] for r in df.select(threshold_flag("p", 4)).collect()] == [False, True, False]


def test_region_labels(spark):
    df = spark.createDataFrame([("Q7NR",), ("ABCD",), (None,)], "city_id string")
    assert [r[0] for r in df.select(region_of("city_id")).collect()] == ["metro", "province", None]


def test_text_version_order_keeps_string_maximum(spark):
    df = spark.createDataFrame([("5.9",), ("5.10",)], "v string")
    assert df.agg(F.max("v")).first()[0] == "5.9"


def test_rounding_sees_ties_behind_double_noise(spark):
    seconds = spark.range(18).select((F.lit(3.0) / 3600).alias("hours"), (F.col("id") < 6).alias("few"))
    total = seconds.agg(
        round_half_even(F.sum("hours"), 2).alias("all"),
        round_half_even(F.sum(F.when(F.col("few"), F.col("hours"))), 2).alias("few"),
    ).first()
    assert tuple(total) == (0.02, 0.0)  # 0.015 and 0.005 hours
