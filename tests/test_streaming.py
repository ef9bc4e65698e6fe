"""Incremental payment mart: every landed file counts once across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from spark_insights.plans.trips import daily_payment_mart, payment_summary
from spark_insights.sources.tables import TAXI_TRIPS_SCHEMA
from spark_insights.streaming.payment_mart import refresh_until_caught_up
from tests.conftest import assert_same_rows


def _trips(spark, rows):
    # Trips made up for the test; only payment columns and delivery day vary.
    full = []
    for i, (ptype, fare, tips, total, day) in enumerate(rows):
        start = dt.datetime(2026, 2, 1, 8, 0)
        full.append((i, 7, start, start, 600, 2.0, fare, tips, None, None, total, ptype, None, day))
    return spark.createDataFrame(full, TAXI_TRIPS_SCHEMA)


def _summary_rows(df):
    return [tuple(r) for r in df.collect()]


def test_restart_neither_skips_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    wave1 = _trips(spark, [("Cash", 10.0, 0.0, 12.0, d1), ("cash", 5.0, None, 6.0, d1), (None, 3.0, 1.0, None, d1)])
    wave2 = _trips(spark, [("Cash", 20.0, 2.0, 25.0, d2), ("Cash", 20.0, 2.0, 25.0, d2), ("CREDIT CARD ", 8.0, 1.5, 10.0, d2)])
    wave1.coalesce(1).write.mode("append").parquet(landing)
    first = refresh_until_caught_up(spark, landing, checkpoint, "mart_stream_test")
    assert_same_rows(_summary_rows(first), _summary_rows(payment_summary(wave1)))

    wave2.coalesce(1).write.mode("append").parquet(landing)
    second = refresh_until_caught_up(spark, landing, checkpoint, "mart_stream_test")
    assert_same_rows(_summary_rows(second), _summary_rows(payment_summary(wave1.unionByName(wave2))))

    # A run with nothing new leaves the mart as it is.
    third = refresh_until_caught_up(spark, landing, checkpoint, "mart_stream_test")
    assert_same_rows(_summary_rows(third), _summary_rows(second))


def test_file_rewritten_in_place_is_not_read_again(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    day = dt.date(2026, 3, 1)
    wave = _trips(spark, [("Cash", 10.0, 1.0, 11.0, day)])
    wave.coalesce(1).write.mode("append").parquet(landing)
    before = refresh_until_caught_up(spark, landing, checkpoint, "mart_rewrite_test")
    name = next(f for f in os.listdir(landing) if f.endswith(".parquet"))
    path = os.path.join(landing, name)
    with open(path, "rb") as fh:
        content = fh.read()
    with open(path, "wb") as fh:
        fh.write(content)
    after = refresh_until_caught_up(spark, landing, checkpoint, "mart_rewrite_test")
    assert_same_rows(_summary_rows(after), _summary_rows(before))


def test_daily_mart_replaces_only_delivered_days(spark):
    mart = os.path.join(tempfile.mkdtemp(prefix="daily-mart-test-"), "mart")
    d1, d2, d3 = dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)
    first = _trips(spark, [("Cash", 10.0, 1.0, 11.0, d1), ("Card", 5.0, 0.5, 6.0, d2)])
    daily_payment_mart(first, mart)
    redelivered = _trips(spark, [("Cash", 7.0, 0.0, 7.0, d2), ("Cash", 9.0, 0.0, 9.0, d3)])
    out = daily_payment_mart(redelivered, mart).collect()
    got = sorted((r["batch_date"], r["payment_type"], r["trip_count"], r["sum_trip_total"]) for r in out)
    assert got == [(d1, "Cash", 1, 11.0), (d2, "Cash", 1, 7.0), (d3, "Cash", 1, 9.0)]
    again = daily_payment_mart(redelivered, mart).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_one_file_per_batch_gives_the_same_mart(spark):
    from spark_insights.streaming.payment_mart import refresh_on_arrival

    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    days = [dt.date(2026, 2, d) for d in (1, 2, 3)]
    waves = [_trips(spark, [("Cash", 10.0 + i, 1.0, 12.0, day), (None, 2.0, None, 3.0, day)]) for i, day in enumerate(days)]
    for wave in waves:
        wave.coalesce(1).write.mode("append").parquet(landing)
    query = refresh_on_arrival(spark, landing, checkpoint, "mart_batches_test", max_files_per_trigger=1)
    query.awaitTermination()
    assert query.lastProgress is not None
    spark.catalog.refreshTable("mart_batches_test")
    everything = waves[0].unionByName(waves[1]).unionByName(waves[2])
    assert_same_rows(_summary_rows(spark.table("mart_batches_test")), _summary_rows(payment_summary(everything)))


def test_days_on_arrival_matches_the_daily_mart(spark):
    from spark_insights.plans.trips import daily_payment_summary
    from spark_insights.streaming.payment_mart import refresh_days_until_caught_up

    root = tempfile.mkdtemp(prefix="stream-days-test-")
    landing, checkpoint, mart = (os.path.join(root, n) for n in ("landing", "checkpoint", "mart"))
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    first = _trips(spark, [("Cash", 10.0, 1.0, 11.0, d1), ("Card", 5.0, None, 6.0, d1)])
    second = _trips(spark, [("Cash", 7.0, 0.0, 7.0, d1), ("Cash", 9.0, 0.5, 9.5, d2)])
    first.coalesce(1).write.mode("append").parquet(landing)
    got = refresh_days_until_caught_up(spark, landing, checkpoint, mart).collect()
    assert_same_rows([tuple(r) for r in got], _summary_rows(daily_payment_summary(first)))
    # A second file for day 1 and a new day: day 1 is recomputed from both of its files.
    second.coalesce(1).write.mode("append").parquet(landing)
    got = refresh_days_until_caught_up(spark, landing, checkpoint, mart).collect()
    assert_same_rows([tuple(r) for r in got], _summary_rows(daily_payment_summary(first.unionByName(second))))


def test_stream_leaves_the_callers_session_settings_alone(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    _trips(spark, [("Cash", 1.0, 0.0, 1.0, dt.date(2026, 2, 1))]).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    refresh_until_caught_up(spark, landing, checkpoint, "mart_conf_test")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_each_file_counts_once_whatever_its_date(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    day = dt.date(2026, 2, 1)

    def land(amount, age_days):
        known = set(os.listdir(landing)) if os.path.isdir(landing) else set()
        _trips(spark, [("Cash", amount, 0.0, amount, day)]).coalesce(1).write.mode("append").parquet(landing)
        (name,) = (n for n in set(os.listdir(landing)) - known if n.endswith(".parquet"))
        then = dt.datetime.now().timestamp() - 86400 * age_days
        os.utime(os.path.join(landing, name), (then, then))
        return os.path.join(landing, name)

    land(1.0, 0)
    old = land(2.0, 10)
    refresh_until_caught_up(spark, landing, checkpoint, "mart_age_test")
    land(4.0, 8)  # landed after the first run, but dated a week before its newest file
    os.utime(old)  # touched after it was counted
    (row,) = refresh_until_caught_up(spark, landing, checkpoint, "mart_age_test").collect()
    assert (row[1], row[-1]) == (3, 7.0)
