"""Statistical operators checked against known values and brute-force formulas."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from spark_insights.plans import experiments
from spark_insights.plans.experiments import _solve_two_sided

SESSION_COLUMNS = (
    "user_id string, session_id string, session_date date, session_start_ts timestamp_ntz, "
    "install_date date, session_number int, registration_flag int, page_counter int, "
    "region string, device string, test_group string"
)


def _sessions(spark, rows):
    # Sessions made up for the test; only user, session, day, pages and arm vary.
    day = dt.date(2026, 6, 8)
    full = [
        (u, s, d or day, dt.datetime(2026, 6, 8, 10), day, 1, 0, pages, "North", "PC", arm)
        for (u, s, d, pages, arm) in rows
    ]
    return spark.createDataFrame(full, SESSION_COLUMNS)


def test_t_test_matches_known_values(spark):
    obs = [("A", float(v)) for v in range(1, 6)] + [("B", float(v)) for v in range(3, 8)]
    df = spark.createDataFrame(obs, "test_group string, sessions double")
    r = experiments.student_t_test(df).first()
    assert r["t_stat"] == pytest.approx(-2.0)
    assert r["df"] == 8
    assert r["p_value"] == pytest.approx(0.080516, abs=1e-6)
    assert r["significant"] is False


def test_t_test_swapping_arms_negates_t(spark):
    obs = [("A", 3.0), ("A", 9.0), ("A", 4.0), ("B", 1.0), ("B", 2.0), ("B", 2.5)]
    df = spark.createDataFrame(obs, "test_group string, sessions double")
    ab = experiments.student_t_test(df).first()
    ba = experiments.student_t_test(df, a="B", b="A").first()
    assert ab["t_stat"] == pytest.approx(-ba["t_stat"])
    assert ab["p_value"] == pytest.approx(ba["p_value"])


def test_t_test_single_observation_gives_null(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "test_group string, sessions double")
    r = experiments.student_t_test(df).first()
    assert r["p_value"] is None and r["significant"] is None


def test_z_test_matches_known_values(spark):
    rows = []
    for arm, n, wins in (("A", 1000, 300), ("B", 1000, 350)):
        for i in range(n):
            rows.append((f"{arm}{i}", f"{arm}s{i}", None, 5 if i < wins else 1, arm))
    z = experiments.proportion_z_test(_sessions(spark, rows)).first()
    assert z["z_stat"] == pytest.approx(-2.387050, abs=1e-6)
    assert z["p_value"] == pytest.approx(0.008492, abs=1e-6)
    assert z["significant"] is True


def test_success_flag_counts_missing_pages_as_failure(spark):
    rows = [("u1", "s1", None, 3, "A"), ("u2", "s2", None, 4, "A"), ("u3", "s3", None, None, "A"), ("u4", "s4", None, 4, "B")]
    pre = experiments.proportion_precheck(_sessions(spark, rows)).first()
    assert (pre["trials_a"], pre["successes_a"], pre["trials_b"], pre["successes_b"]) == (3, 1, 1, 1)
    assert pre["precheck_ok"] is False


def test_closed_form_sample_size_for_published_plan(spark):
    df = spark.range(1).select(F.lit(0.3).alias("p"))
    h = experiments.effect_size(F.col("p"))
    n = df.select(experiments.closed_form_size(h).alias("n")).first()["n"]
    assert int(n) == 41040


def test_solved_sample_size_satisfies_power_equation():
    nd = NormalDist()
    z = nd.inv_cdf(0.975)
    h = abs(2 * math.asin(math.sqrt(0.309)) - 2 * math.asin(math.sqrt(0.3)))
    n = _solve_two_sided(h, z, 0.8, 1.0)
    shift = h * math.sqrt(n / 2)
    assert nd.cdf(shift - z) + nd.cdf(-shift - z) == pytest.approx(0.8, abs=1e-9)
    closed = 2 * ((z + nd.inv_cdf(0.8)) / h) ** 2
    assert n < closed and closed - n < 1.0


def test_split_gap_signed_and_absolute(spark):
    rows = [(f"a{i}", f"sa{i}", None, 1, "A") for i in range(100)] + [
        (f"b{i}", f"sb{i}", None, 1, "B") for i in range(110)
    ]
    r = experiments.split_balance(_sessions(spark, rows)).first()
    assert (r["users_a"], r["users_b"]) == (100, 110)
    assert r["gap_pct"] == pytest.approx(-10.0)
    assert r["gap_pct_abs"] == pytest.approx(10.0)


def test_overlap_and_exclusion(spark):
    rows = [
        ("u1", "s1", None, 1, "A"),
        ("u1", "s2", dt.date(2026, 6, 9), 1, "B"),
        ("u2", "s3", None, 1, "A"),
        ("u2", "s3", None, 1, "A"),  # a repeated row stays repeated
        ("u3", "s4", None, 1, "B"),
        ("u4", "s5", None, 2, None),
    ]
    df = _sessions(spark, rows)
    assert experiments.arm_overlap(df).count() == 0  # u1 switches arm only on day two
    kept = experiments.exclude_overlap(df)
    assert sorted(r["user_id"] for r in kept.collect()) == ["u2", "u2", "u3"]


def test_experiment_report_is_one_row(spark):
    rows = [(f"u{i}", f"s{i}", dt.date(2026, 6, 8 + i % 3), 5 if i % 3 == 0 else 1, "A" if i % 2 else "B") for i in range(60)]
    rep = experiments.experiment_report(_sessions(spark, rows)).collect()
    assert len(rep) == 1
    assert rep[0]["test_days"] == 3
    assert rep[0]["decision"] in ("B wins", "no difference")


def test_given_baseline_and_alternatives(spark):
    rows = [(f"u{i}", f"s{i}", None, 5 if i % 3 == 0 else 1, None) for i in range(30)]
    sized = experiments.required_sample_size(_sessions(spark, rows), baseline=0.3).first()
    assert sized["baseline"] == 0.3 and sized["sample_size_int"] == 41040
    rows = []
    for arm, n, wins in (("A", 1000, 300), ("B", 1000, 350)):
        rows += [(f"{arm}{i}", f"{arm}s{i}", None, 5 if i < wins else 1, arm) for i in range(n)]
    df = _sessions(spark, rows)
    smaller = experiments.proportion_z_test(df).first()["p_value"]
    larger = experiments.proportion_z_test(df, alternative="larger").first()["p_value"]
    two = experiments.proportion_z_test(df, alternative="two-sided").first()["p_value"]
    assert smaller + larger == pytest.approx(1.0)
    assert two == pytest.approx(2 * smaller)


def test_t_test_per_segment(spark):
    obs = [("s1", "A", float(v)) for v in range(1, 6)] + [("s1", "B", float(v)) for v in range(3, 8)]
    obs += [("s2", "A", 1.0), ("s2", "A", 2.0), ("s2", "B", 1.0), ("s2", "B", 2.0)]
    df = spark.createDataFrame(obs, "segment string, test_group string, sessions double")
    got = {r["segment"]: r for r in experiments.student_t_test(df, by=["segment"]).collect()}
    assert got["s1"]["t_stat"] == pytest.approx(-2.0)
    assert got["s2"]["t_stat"] == pytest.approx(0.0) and got["s2"]["p_value"] == pytest.approx(1.0)


def test_sample_size_by_segment_is_null_without_effect(spark):
    rows = [(f"u{i}", f"s{i}", None, 1, None) for i in range(10)]  # no success at all: baseline 0
    out = experiments.sample_size_by_segment(_sessions(spark, rows)).first()
    assert out["baseline"] == 0.0 and out["effect_size"] == 0.0 and out["sample_size"] is None
