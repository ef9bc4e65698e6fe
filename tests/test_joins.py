"""Joins on keys that may be NULL."""

from __future__ import annotations

from spark_insights.operators.joins import join_null_safe


def test_join_null_safe_matches_nulls(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, "x"), ("a", "y")], "k string, w string")
    got = sorted(map(tuple, join_null_safe(left, right, ["k"]).collect()), key=str)
    assert got == sorted([(None, 1, "x"), ("a", 2, "y")], key=str)
