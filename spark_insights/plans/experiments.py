"""App A/B experiment: exploration of the history, sizing, split checks and tests.

Input: ``app_sessions``, one row per session, history and experiment
together. History rows have ``test_group`` NULL; experiment rows carry arm
``'A'`` or ``'B'``. A session is a *success* when it viewed at least four
pages; a missing page count is a failure that stays in the denominator.

Statistics stay in DataFrames: executors reduce the log to counts, means and
variances, and every test is a projection over those few rows. Normal
quantiles are plan-time constants; the normal and Student-t distribution
functions run in the JVM (see :mod:`spark_insights.functions.stats`). The
sizing and testing functions accept ``by`` columns, so one job can size or
test many segments at once.

The z-test treats sessions as independent trials although users, not
sessions, were assigned to the arms, which overstates significance when users
have many sessions. :func:`user_conversion_test` takes users as the units.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions.columns import round_half_even, safe_ratio, threshold_flag
from spark_insights.functions.stats import normal_cdf, normal_quantile, student_t_two_sided_p
from spark_insights.operators.metrics import combine_single_rows, share_of_total
from spark_insights.sources.tables import read_table

#: First day of the experiment.
FIRST_TEST_DAY = dt.date(2026, 6, 8)
#: Pages that make a session a success.
SUCCESS_PAGES = 4
#: Planning parameters: relative lift to detect, two-sided significance, power.
RELATIVE_LIFT = 0.03
ALPHA = 0.05
POWER = 0.8
ARM_A = "A"
ARM_B = "B"


def history(sessions: DataFrame) -> DataFrame:
    """Sessions before the experiment (no arm)."""
    return sessions.where(F.col("test_group").isNull())


def experiment(sessions: DataFrame) -> DataFrame:
    """Sessions of the experiment (either arm)."""
    return sessions.where(F.col("test_group").isNotNull())


def first_day(sessions: DataFrame, day: dt.date = FIRST_TEST_DAY) -> DataFrame:
    """Experiment sessions of one day, by default the first."""
    return experiment(sessions).where(F.col("session_date") == F.lit(day))


def success(at: int = SUCCESS_PAGES) -> Column:
    """True when the session viewed at least ``at`` pages; a missing count is False."""
    return threshold_flag("page_counter", at)


# -- exploration of the history --------------------------------------------------------------------


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per user in the history."""
    return history(sessions).groupBy("user_id").agg(F.count_distinct("session_id").cast("bigint").alias("sessions"))


def most_active_user_sessions(sessions: DataFrame) -> DataFrame:
    """Every history row of the user with the most distinct sessions (ties to the smaller id).

    The top user is one row, so it is broadcast into a semi-join.
    """
    top = sessions_per_user(sessions).orderBy(F.desc("sessions"), F.asc("user_id")).limit(1).select("user_id")
    return history(sessions).join(F.broadcast(top), "user_id", "left_semi").select(*sessions.columns)


def daily_registration(sessions: DataFrame) -> DataFrame:
    """Per history day: distinct users, registrations summed over rows, and their ratio.

    The sum assumes one session per user and day, so the share can exceed 1
    when that does not hold.
    """
    agg = history(sessions).groupBy("session_date").agg(
        F.count_distinct("user_id").alias("users"), F.sum("registration_flag").alias("registered")
    )
    return agg.select(
        "session_date",
        F.col("users").cast("bigint").alias("users"),
        F.col("registered").cast("bigint").alias("registered"),
        safe_ratio("registered", "users").alias("registered_share"),
    )


def page_depth_distribution(sessions: DataFrame) -> DataFrame:
    """History sessions at each page count (rows without a count are left out)."""
    return (
        history(sessions)
        .where(F.col("page_counter").isNotNull())
        .groupBy("page_counter")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def daily_success_rate(sessions: DataFrame, at: int = SUCCESS_PAGES) -> DataFrame:
    """Per history day: sessions, successes and the success share."""
    agg = history(sessions).groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(success(at)).alias("successes")
    )
    return agg.select(
        "session_date",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("successes").cast("bigint").alias("successes"),
        safe_ratio("successes", "sessions").alias("success_share"),
    )


# -- sizing ----------------------------------------------------------------------------------------


def effect_size(p1: Column, relative_lift: float = RELATIVE_LIFT) -> Column:
    """Cohen's h between ``p1`` and ``p1 * (1 + relative_lift)``, as an absolute value."""
    p2 = p1 * F.lit(1.0 + relative_lift)
    return F.abs(F.lit(2.0) * F.asin(F.sqrt(p2)) - F.lit(2.0) * F.asin(F.sqrt(p1)))


def closed_form_size(h: Column, alpha: float = ALPHA, power: float = POWER, ratio: float = 1.0) -> Column:
    """Sessions per arm, ``(1 + 1/ratio) * ((z(1 - alpha/2) + z(power)) / h)^2``; NULL when ``h`` is 0."""
    z = normal_quantile(1.0 - alpha / 2.0) + normal_quantile(power)
    return F.try_divide(F.lit((1.0 + 1.0 / ratio) * z * z), h * h)


def _baseline(sessions: DataFrame, by: Sequence[str], at: int) -> DataFrame:
    return history(sessions).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.avg(success(at).cast("double")).alias("baseline"),
    )


def required_sample_size(
    sessions: DataFrame,
    by: Sequence[str] = (),
    relative_lift: float = RELATIVE_LIFT,
    alpha: float = ALPHA,
    power: float = POWER,
    ratio: float = 1.0,
    at: int = SUCCESS_PAGES,
    baseline: float | None = None,
) -> DataFrame:
    """Sessions needed per arm to detect a relative lift of the history success share.

    The baseline is measured from the history (per ``by`` segment when given)
    unless ``baseline`` fixes it. ``ratio`` is the size of arm B over arm A.
    Returns ``baseline``, ``effect_size``, ``sample_size`` (unrounded) and
    ``sample_size_int`` (truncated); with ``by``, also the segment's sessions.
    """
    base = _baseline(sessions, by, at)
    if baseline is not None:
        base = base.withColumn("baseline", F.lit(float(baseline)))
    h = effect_size(F.col("baseline"), relative_lift)
    n = closed_form_size(F.col("effect_size"), alpha, power, ratio)
    out = base.withColumn("effect_size", h).withColumn("sample_size", n)
    if by:
        return out.select(*by, "sessions", "baseline", "effect_size", "sample_size")
    return out.select(
        "baseline", "effect_size", "sample_size", F.col("sample_size").cast("bigint").alias("sample_size_int")
    )


def sample_size_by_segment(sessions: DataFrame, by: Sequence[str] = ("region", "device"), **kwargs) -> DataFrame:
    """:func:`required_sample_size` per segment of the history."""
    return required_sample_size(sessions, by=by, **kwargs)


def _solve_two_sided(h: float, z: float, power: float, ratio: float) -> float | None:
    """Smallest ``n`` with two-tailed power equal to ``power`` (bisection on a monotone function)."""
    if h is None or not h > 0 or math.isnan(h):
        return None
    nd = NormalDist()
    k = 1.0 + 1.0 / ratio

    def achieved(n: float) -> float:
        shift = h * math.sqrt(n / k)
        return nd.cdf(shift - z) + nd.cdf(-shift - z)

    hi = k * ((z + nd.inv_cdf(power)) / h) ** 2  # one-tailed closed form: an upper bound
    while achieved(hi) < power:
        hi *= 2.0
    lo = 0.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if achieved(mid) < power:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-9 * max(1.0, hi):
            break
    return (lo + hi) / 2.0


def required_sample_size_solved(
    sessions: DataFrame,
    by: Sequence[str] = (),
    relative_lift: float = RELATIVE_LIFT,
    alpha: float = ALPHA,
    power: float = POWER,
    ratio: float = 1.0,
    at: int = SUCCESS_PAGES,
) -> DataFrame:
    """Sessions per arm that solve the two-sided power equation, counting both rejection tails.

    Solves ``Phi(h sqrt(n/k) - z) + Phi(-h sqrt(n/k) - z) = power`` with
    ``k = 1 + 1/ratio`` and ``z = z(1 - alpha/2)``. The equation has no
    closed form, so a small Arrow-batched Python helper bisects it for each
    aggregated baseline row (one per segment); the log itself is reduced by
    Spark first.
    """
    z = normal_quantile(1.0 - alpha / 2.0)

    @F.pandas_udf("double")
    def solve(h: pd.Series) -> pd.Series:
        return pd.Series([_solve_two_sided(x, z, power, ratio) for x in h], dtype="float64")

    base = _baseline(sessions, by, at).withColumn("effect_size", effect_size(F.col("baseline"), relative_lift))
    out = base.withColumn("sample_size", solve(F.col("effect_size")))
    return out.select(*by, "baseline", "effect_size", "sample_size")


def experiment_duration(
    sessions: DataFrame, relative_lift: float = RELATIVE_LIFT, alpha: float = ALPHA, power: float = POWER
) -> DataFrame:
    """Days the test must run: both arms' sessions over the mean daily users of the history.

    Mean daily users are rounded half to even to a whole number. One nested
    aggregation gives both inputs: per day the distinct users, sessions and
    successes; over the days the mean users and the success share (total
    successes over total sessions, the same baseline as
    :func:`required_sample_size`).
    """
    daily = history(sessions).groupBy("session_date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(success()).alias("successes"),
    )
    totals = daily.agg(
        round_half_even(F.avg("users")).cast("bigint").alias("avg_daily_users"),
        safe_ratio(F.sum("successes"), F.sum("sessions")).alias("baseline"),
    )
    n = closed_form_size(effect_size(F.col("baseline"), relative_lift), alpha, power)
    return totals.select("avg_daily_users", n.alias("sample_size")).select(
        "avg_daily_users",
        "sample_size",
        F.ceil(F.try_divide(F.lit(2.0) * F.col("sample_size"), F.col("avg_daily_users"))).cast("int").alias("test_days"),
    )


# -- split checks ----------------------------------------------------------------------------------


def split_balance(sessions: DataFrame, day: dt.date = FIRST_TEST_DAY) -> DataFrame:
    """Distinct users per arm on ``day`` and the gap ``100 * (A - B) / A``, signed and absolute."""
    arm = F.col("test_group")
    agg = first_day(sessions, day).agg(
        F.count_distinct(F.when(arm == ARM_A, F.col("user_id"))).cast("bigint").alias("users_a"),
        F.count_distinct(F.when(arm == ARM_B, F.col("user_id"))).cast("bigint").alias("users_b"),
    )
    gap = F.try_divide(F.lit(100.0) * (F.col("users_a") - F.col("users_b")), F.col("users_a").cast("double"))
    return agg.select("users_a", "users_b", gap.alias("gap_pct"), F.abs(gap).alias("gap_pct_abs"))


def _overlap_users(rows: DataFrame) -> DataFrame:
    arm = F.col("test_group")
    return (
        rows.groupBy("user_id")
        .agg(F.max((arm == ARM_A).cast("int")).alias("in_a"), F.max((arm == ARM_B).cast("int")).alias("in_b"))
        .where((F.col("in_a") == 1) & (F.col("in_b") == 1))
        .select("user_id")
    )


def arm_overlap(sessions: DataFrame, day: dt.date = FIRST_TEST_DAY) -> DataFrame:
    """Users with sessions in both arms on ``day``."""
    return _overlap_users(first_day(sessions, day))


def exclude_overlap(sessions: DataFrame) -> DataFrame:
    """Experiment rows without the users seen in both arms over the whole experiment.

    The overlap is one aggregate per user. Adaptive execution broadcasts it when it is small,
    and otherwise splits the partition of a very active user.
    """
    test = experiment(sessions)
    return test.join(_overlap_users(test), "user_id", "left_anti").select(*sessions.columns)


def covariate_balance(sessions: DataFrame, dimension: str, day: dt.date = FIRST_TEST_DAY) -> DataFrame:
    """Per arm and value of ``dimension`` on ``day``: distinct users and percent share within the arm.

    Shares divide by the sum over the arm's values, so a user seen with two
    values counts in both.
    """
    agg = first_day(sessions, day).groupBy("test_group", dimension).agg(
        F.count_distinct("user_id").cast("bigint").alias("users")
    )
    return share_of_total(agg, "users", "share_pct", within=["test_group"], scale=100.0)


def device_balance(sessions: DataFrame, day: dt.date = FIRST_TEST_DAY) -> DataFrame:
    """Per arm and device on ``day``: distinct users and their percent share within the arm."""
    return covariate_balance(sessions, "device", day)


def region_balance(sessions: DataFrame, day: dt.date = FIRST_TEST_DAY) -> DataFrame:
    """Per arm and region on ``day``: distinct users and their percent share within the arm."""
    return covariate_balance(sessions, "region", day)


# -- tests -----------------------------------------------------------------------------------------


def daily_sessions_by_arm(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per arm and day over the whole experiment."""
    return (
        experiment(sessions)
        .groupBy("test_group", "session_date")
        .agg(F.count_distinct("session_id").cast("bigint").alias("sessions"))
    )


def student_t_test(
    observations: DataFrame,
    value: str = "sessions",
    group: str = "test_group",
    a: str = ARM_A,
    b: str = ARM_B,
    alpha: float = ALPHA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Two-sided pooled-variance (Student's) t-test of ``value`` between groups ``a`` and ``b``.

    Returns counts, means, ``t_stat``, degrees of freedom, ``p_value`` and
    ``significant`` (``p_value <= alpha``, NULL when the p-value is NULL).
    """
    g = F.col(group)
    v = F.col(value).cast("double")
    stats = observations.groupBy(*by).agg(
        F.count(F.when(g == a, v)).alias("n_a"),
        F.count(F.when(g == b, v)).alias("n_b"),
        F.avg(F.when(g == a, v)).alias("mean_a"),
        F.avg(F.when(g == b, v)).alias("mean_b"),
        F.var_samp(F.when(g == a, v)).alias("var_a"),
        F.var_samp(F.when(g == b, v)).alias("var_b"),
    )
    df = F.col("n_a") + F.col("n_b") - F.lit(2)
    pooled = F.try_divide(
        (F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b"), df.cast("double")
    )
    inverse_sizes = F.try_divide(F.lit(1.0), F.col("n_a").cast("double")) + F.try_divide(
        F.lit(1.0), F.col("n_b").cast("double")
    )
    scale = F.sqrt(pooled * inverse_sizes)
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), scale)
    out = stats.select(
        *by,
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "mean_a",
        "mean_b",
        t.alias("t_stat"),
        df.cast("bigint").alias("df"),
    )
    p = F.when(F.col("df") > 0, student_t_two_sided_p(F.col("t_stat"), F.col("df")))
    return out.withColumn("p_value", p).withColumn("significant", F.col("p_value") <= F.lit(alpha))


def arm_counts(sessions: DataFrame, at: int = SUCCESS_PAGES, by: Sequence[str] = ()) -> DataFrame:
    """Trials and successes per arm over the experiment, and the number of test days, in one aggregate."""
    arm = F.col("test_group")
    ok = success(at)
    return experiment(sessions).groupBy(*by).agg(
        F.count_if(arm == ARM_A).cast("bigint").alias("trials_a"),
        F.count_if((arm == ARM_A) & ok).cast("bigint").alias("successes_a"),
        F.count_if(arm == ARM_B).cast("bigint").alias("trials_b"),
        F.count_if((arm == ARM_B) & ok).cast("bigint").alias("successes_b"),
        F.count_distinct("session_date").cast("bigint").alias("test_days"),
    )


def _share(arm: str) -> Column:
    return safe_ratio(f"successes_{arm}", f"trials_{arm}")


def _lift_pp() -> Column:
    """B - A success share in percentage points, 2 places, over :func:`arm_counts` columns."""
    return round_half_even(F.lit(100.0) * (_share("b") - _share("a")), 2)


def _precheck_ok(minimum: int) -> Column:
    cells = F.least(
        F.col("successes_a"),
        F.col("trials_a") - F.col("successes_a"),
        F.col("successes_b"),
        F.col("trials_b") - F.col("successes_b"),
    )
    return cells > minimum


def _z_stat() -> Column:
    pooled = safe_ratio(F.col("successes_a") + F.col("successes_b"), F.col("trials_a") + F.col("trials_b"))
    inv = F.try_divide(F.lit(1.0), F.col("trials_a").cast("double")) + F.try_divide(
        F.lit(1.0), F.col("trials_b").cast("double")
    )
    return F.try_divide(_share("a") - _share("b"), F.sqrt(pooled * (F.lit(1.0) - pooled) * inv))


def conversion_lift(sessions: DataFrame, at: int = SUCCESS_PAGES) -> DataFrame:
    """Success share per arm over the experiment and the lift B - A in percentage points (2 places)."""
    return arm_counts(sessions, at).select(
        _share("a").alias("share_a"), _share("b").alias("share_b"), _lift_pp().alias("lift_pp")
    )


def proportion_precheck(sessions: DataFrame, at: int = SUCCESS_PAGES, minimum: int = 10) -> DataFrame:
    """Trials and successes per arm, and whether successes and failures of both arms exceed ``minimum``."""
    return arm_counts(sessions, at).select(
        "trials_a", "successes_a", "trials_b", "successes_b", _precheck_ok(minimum).alias("precheck_ok")
    )


def z_test_p_value(z: Column, alternative: str = "smaller") -> Column:
    """P-value of a z statistic: ``"smaller"`` (A below B), ``"larger"`` or ``"two-sided"``."""
    if alternative == "smaller":
        return normal_cdf(z)
    if alternative == "larger":
        return normal_cdf(-z)
    if alternative == "two-sided":
        return F.lit(2.0) * normal_cdf(-F.abs(z))
    raise ValueError(f"unknown alternative {alternative}")


def proportion_z_test(
    sessions: DataFrame, at: int = SUCCESS_PAGES, alpha: float = ALPHA, alternative: str = "smaller"
) -> DataFrame:
    """Pooled two-proportion z-test of arm A's success share against B's.

    By default one-sided, that A is smaller (``p_value = Phi(z)``); runs
    whether or not the precheck passes.
    """
    out = arm_counts(sessions, at).select(
        _share("a").alias("p_a"), _share("b").alias("p_b"), _z_stat().alias("z_stat")
    )
    return out.withColumn("p_value", z_test_p_value(F.col("z_stat"), alternative)).withColumn(
        "significant", F.col("p_value") <= F.lit(alpha)
    )


def arm_users(sessions: DataFrame, at: int = SUCCESS_PAGES, by: Sequence[str] = ()) -> DataFrame:
    """Users with sessions in one arm only: ``test_group``, their ``sessions`` and how many were a ``success``.

    Copies of a session count once.
    """
    per_session = experiment(sessions).groupBy(*by, "user_id", "session_id").agg(
        F.max((F.col("test_group") == ARM_A).cast("int")).alias("in_a"),
        F.max((F.col("test_group") == ARM_B).cast("int")).alias("in_b"),
        F.max(success(at).cast("int")).alias("success"),
    )
    per_user = per_session.groupBy(*by, "user_id").agg(
        F.max("in_a").alias("in_a"),
        F.max("in_b").alias("in_b"),
        F.count("*").alias("sessions"),
        F.sum("success").alias("successes"),
    )
    arm = F.when(F.col("in_a") == 1, F.lit(ARM_A)).otherwise(F.lit(ARM_B))
    one_arm = per_user.where(F.col("in_a") + F.col("in_b") == 1)
    return one_arm.select(*by, "user_id", arm.alias("test_group"), "sessions", "successes")


def ratio_test(
    units: DataFrame,
    part: str,
    whole: str,
    group: str = "test_group",
    a: str = ARM_A,
    b: str = ARM_B,
    alpha: float = ALPHA,
    alternative: str = "smaller",
    by: Sequence[str] = (),
) -> DataFrame:
    """z-test of the ratio ``sum(part) / sum(whole)`` between groups of independent units.

    A unit's rows may depend on each other, so the variance comes from how far each unit's
    ``part`` lies from what the group's ratio makes of its ``whole`` (delta method). Both are
    counts, and the squares are summed as whole numbers, so units that all have the same ratio
    give a variance of exactly 0. Statistics are NULL for groups of fewer than two units.
    """

    def of(member: str, suffix: str) -> list[Column]:
        own = F.col(group) == member
        part_, whole_ = F.col(part).cast("decimal(12)"), F.col(whole).cast("decimal(12)")
        sums = {"part": part_, "whole": whole_, "pp": part_ * part_, "pw": part_ * whole_, "ww": whole_ * whole_}
        return [F.count_if(own).alias(f"users_{suffix}")] + [
            F.sum(F.when(own, value)).cast("decimal(38)").alias(f"{name}_{suffix}") for name, value in sums.items()
        ]

    def variance(suffix: str) -> Column:
        n, part_, whole_, pp, pw, ww = (F.col(f"{c}_{suffix}") for c in ("users", "part", "whole", "pp", "pw", "ww"))
        squares = whole_ * whole_ * pp - 2 * part_ * whole_ * pw + part_ * part_ * ww
        return F.when(n > 1, n / (n - 1) * squares.cast("double") / F.pow(whole_.cast("double"), 4))

    out = units.groupBy(*by).agg(*of(a, "a"), *of(b, "b"))
    p_a, p_b = safe_ratio("part_a", "whole_a"), safe_ratio("part_b", "whole_b")
    out = out.select(
        *by,
        "users_a",
        "users_b",
        p_a.alias("p_a"),
        p_b.alias("p_b"),
        F.try_divide(p_a - p_b, F.sqrt(variance("a") + variance("b"))).alias("z_stat"),
    )
    out = out.withColumn("p_value", z_test_p_value(F.col("z_stat"), alternative))
    return out.withColumn("significant", F.col("p_value") <= F.lit(alpha))


def user_conversion_test(sessions: DataFrame, at: int = SUCCESS_PAGES, alpha: float = ALPHA) -> DataFrame:
    """One-sided test that arm A's share of successful sessions is below arm B's, with users as the units."""
    return ratio_test(arm_users(sessions, at), "successes", "sessions", alpha=alpha)


def experiment_report(
    sessions: DataFrame, day: dt.date = FIRST_TEST_DAY, at: int = SUCCESS_PAGES, alpha: float = ALPHA
) -> DataFrame:
    """One-row verdict: split, overlap, duration, lift, both tests and the decision.

    Every part is a one-row aggregate; the parts are combined without joins
    (:func:`~spark_insights.operators.metrics.combine_single_rows`). Test
    days, lift, z-test and precheck are projections of the same one-row arm
    counts. The decision follows the z-test: ``'B wins'`` when
    its p-value is at most ``alpha``, ``'no difference'`` above, NULL without
    a p-value.
    """
    test = experiment(sessions)
    split = split_balance(sessions, day).select("users_a", "users_b", "gap_pct")
    overlap = _overlap_users(test).agg(F.count(F.lit(1)).cast("bigint").alias("overlap_users"))
    t = student_t_test(daily_sessions_by_arm(sessions), alpha=alpha).select(F.col("p_value").alias("t_p_value"))
    tests = arm_counts(sessions, at).select(
        "test_days",
        _lift_pp().alias("lift_pp"),
        normal_cdf(_z_stat()).alias("z_p_value"),
        _precheck_ok(10).alias("precheck_ok"),
    )
    report = combine_single_rows(split, overlap, tests, t).select(
        "users_a", "users_b", "gap_pct", "overlap_users", "test_days", "lift_pp", "t_p_value", "z_p_value", "precheck_ok"
    )
    decision = (
        F.when(F.col("z_p_value") <= F.lit(alpha), F.lit("B wins"))
        .when(F.col("z_p_value") > F.lit(alpha), F.lit("no difference"))
        .otherwise(F.lit(None).cast("string"))
    )
    return report.withColumn("decision", decision)


# -- the same results in SQL, for checking with DuckDB, over table app_sessions --------------------

_Z_SUM = normal_quantile(1.0 - ALPHA / 2.0) + normal_quantile(POWER)
_SUCCESS_SQL = "CASE WHEN page_counter >= 4 THEN 1.0 ELSE 0.0 END"
_FIRST_DAY_SQL = "session_date = DATE '2026-06-08' AND test_group IS NOT NULL"

SESSIONS_PER_USER_SQL = """
SELECT user_id, count(DISTINCT session_id) AS sessions
FROM app_sessions WHERE test_group IS NULL GROUP BY user_id
"""

MOST_ACTIVE_USER_SESSIONS_SQL = """
WITH top AS (
    SELECT user_id FROM app_sessions WHERE test_group IS NULL GROUP BY user_id
    ORDER BY count(DISTINCT session_id) DESC, user_id ASC LIMIT 1
)
SELECT s.* FROM app_sessions s WHERE s.test_group IS NULL AND s.user_id IN (SELECT user_id FROM top)
"""

DAILY_REGISTRATION_SQL = """
SELECT session_date, count(DISTINCT user_id) AS users, CAST(sum(registration_flag) AS BIGINT) AS registered,
       sum(registration_flag) / count(DISTINCT user_id) AS registered_share
FROM app_sessions WHERE test_group IS NULL GROUP BY session_date
"""

PAGE_DEPTH_DISTRIBUTION_SQL = """
SELECT page_counter, count(*) AS sessions
FROM app_sessions WHERE test_group IS NULL AND page_counter IS NOT NULL GROUP BY page_counter
"""

DAILY_SUCCESS_RATE_SQL = """
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE page_counter >= 4) AS successes,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS success_share
FROM app_sessions WHERE test_group IS NULL GROUP BY session_date
"""

_SIZE_SQL = f"""
    SELECT p1 AS baseline, h AS effect_size,
           CASE WHEN h = 0 THEN NULL ELSE 2 * power({_Z_SUM!r} / h, 2) END AS sample_size
    FROM (SELECT p1, abs(2 * asin(sqrt(p1 * 1.03)) - 2 * asin(sqrt(p1))) AS h
          FROM (SELECT avg({_SUCCESS_SQL}) AS p1 FROM app_sessions WHERE test_group IS NULL))
"""

REQUIRED_SAMPLE_SIZE_SQL = f"""
SELECT baseline, effect_size, sample_size, CAST(trunc(sample_size) AS BIGINT) AS sample_size_int
FROM ({_SIZE_SQL})
"""

SAMPLE_SIZE_BY_SEGMENT_SQL = f"""
SELECT region, device, sessions, p1 AS baseline, h AS effect_size,
       CASE WHEN h = 0 THEN NULL ELSE 2 * power({_Z_SUM!r} / h, 2) END AS sample_size
FROM (SELECT region, device, sessions, p1, abs(2 * asin(sqrt(p1 * 1.03)) - 2 * asin(sqrt(p1))) AS h
      FROM (SELECT region, device, count(*) AS sessions, avg({_SUCCESS_SQL}) AS p1
            FROM app_sessions WHERE test_group IS NULL GROUP BY region, device))
"""

EXPERIMENT_DURATION_SQL = f"""
WITH d AS (SELECT session_date, count(DISTINCT user_id) AS users
           FROM app_sessions WHERE test_group IS NULL GROUP BY session_date),
a AS (SELECT CAST(round_even(avg(users), 0) AS BIGINT) AS avg_daily_users FROM d)
SELECT a.avg_daily_users, n.sample_size, CAST(ceil(2 * n.sample_size / a.avg_daily_users) AS INTEGER) AS test_days
FROM a, ({_SIZE_SQL}) n
"""

SPLIT_BALANCE_SQL = f"""
SELECT users_a, users_b,
       CASE WHEN users_a = 0 THEN NULL ELSE 100.0 * (users_a - users_b) / users_a END AS gap_pct,
       CASE WHEN users_a = 0 THEN NULL ELSE abs(100.0 * (users_a - users_b) / users_a) END AS gap_pct_abs
FROM (SELECT count(DISTINCT user_id) FILTER (WHERE test_group = 'A') AS users_a,
             count(DISTINCT user_id) FILTER (WHERE test_group = 'B') AS users_b
      FROM app_sessions WHERE {_FIRST_DAY_SQL})
"""

ARM_OVERLAP_SQL = f"""
SELECT user_id FROM app_sessions WHERE {_FIRST_DAY_SQL}
GROUP BY user_id HAVING bool_or(test_group = 'A') AND bool_or(test_group = 'B')
"""

EXCLUDE_OVERLAP_SQL = """
SELECT * FROM app_sessions
WHERE test_group IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM app_sessions WHERE test_group IS NOT NULL
                      GROUP BY user_id HAVING bool_or(test_group = 'A') AND bool_or(test_group = 'B'))
"""


def _balance_sql(dimension: str) -> str:
    return f"""
SELECT test_group, {dimension}, count(DISTINCT user_id) AS users,
       100.0 * count(DISTINCT user_id) / sum(count(DISTINCT user_id)) OVER (PARTITION BY test_group) AS share_pct
FROM app_sessions WHERE {_FIRST_DAY_SQL}
GROUP BY test_group, {dimension}
"""


DEVICE_BALANCE_SQL = _balance_sql("device")
REGION_BALANCE_SQL = _balance_sql("region")

DAILY_SESSIONS_BY_ARM_SQL = """
SELECT test_group, session_date, count(DISTINCT session_id) AS sessions
FROM app_sessions WHERE test_group IS NOT NULL GROUP BY test_group, session_date
"""

CONVERSION_LIFT_SQL = f"""
SELECT share_a, share_b, round_even(100 * (share_b - share_a) * 100, 0) / 100 AS lift_pp
FROM (SELECT avg({_SUCCESS_SQL}) FILTER (WHERE test_group = 'A') AS share_a,
             avg({_SUCCESS_SQL}) FILTER (WHERE test_group = 'B') AS share_b
      FROM app_sessions WHERE test_group IS NOT NULL)
"""

PROPORTION_PRECHECK_SQL = """
SELECT trials_a, successes_a, trials_b, successes_b,
       least(successes_a, trials_a - successes_a, successes_b, trials_b - successes_b) > 10 AS precheck_ok
FROM (SELECT count(*) FILTER (WHERE test_group = 'A') AS trials_a,
             count(*) FILTER (WHERE test_group = 'A' AND page_counter >= 4) AS successes_a,
             count(*) FILTER (WHERE test_group = 'B') AS trials_b,
             count(*) FILTER (WHERE test_group = 'B' AND page_counter >= 4) AS successes_b
      FROM app_sessions WHERE test_group IS NOT NULL)
"""


# DuckDB has no normal or Student-t distribution function: the SQL below
# integrates the densities with Simpson's rule over 2,000 intervals.
_SIMPSON_WEIGHT = "CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"

STUDENT_T_TEST_SQL = f"""
WITH d AS ({DAILY_SESSIONS_BY_ARM_SQL}),
s AS (
    SELECT count(*) FILTER (WHERE test_group = 'A') AS n_a, count(*) FILTER (WHERE test_group = 'B') AS n_b,
           avg(sessions) FILTER (WHERE test_group = 'A') AS mean_a, avg(sessions) FILTER (WHERE test_group = 'B') AS mean_b,
           var_samp(sessions) FILTER (WHERE test_group = 'A') AS var_a,
           var_samp(sessions) FILTER (WHERE test_group = 'B') AS var_b
    FROM d
),
t AS (
    SELECT n_a, n_b, mean_a, mean_b, n_a + n_b - 2 AS df,
           (mean_a - mean_b) / sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2)
                                    * (1.0 / n_a + 1.0 / n_b)) AS t_stat
    FROM s
),
q AS (SELECT t.*, r.range AS i FROM t, range(2001) r)
SELECT n_a, n_b, mean_a, mean_b, t_stat, df, p_value, p_value <= 0.05 AS significant
FROM (
    SELECT n_a, n_b, mean_a, mean_b, t_stat, df,
           1 - 2 * (abs(t_stat) / 2000) / 3 * sum({_SIMPSON_WEIGHT}
               * exp(lgamma((df + 1) / 2.0) - lgamma(df / 2.0)) / sqrt(df * pi())
               * pow(1 + (i * abs(t_stat) / 2000) * (i * abs(t_stat) / 2000) / df, -(df + 1) / 2.0)) AS p_value
    FROM q GROUP BY n_a, n_b, mean_a, mean_b, t_stat, df
)
"""

_Z_SQL = """
    SELECT p_a, p_b,
           (p_a - p_b) / sqrt(pooled * (1 - pooled) * (1.0 / trials_a + 1.0 / trials_b)) AS z_stat
    FROM (SELECT trials_a, trials_b, successes_a / trials_a AS p_a, successes_b / trials_b AS p_b,
                 (successes_a + successes_b) / (trials_a + trials_b) AS pooled
          FROM ({precheck}))
""".format(precheck=PROPORTION_PRECHECK_SQL)

PROPORTION_Z_TEST_SQL = f"""
WITH z AS ({_Z_SQL}),
q AS (SELECT z.*, r.range AS i FROM z, range(2001) r)
SELECT p_a, p_b, z_stat, p_value, p_value <= 0.05 AS significant
FROM (
    SELECT p_a, p_b, z_stat,
           0.5 + sign(z_stat) * (abs(z_stat) / 2000) / 3
               * sum({_SIMPSON_WEIGHT} * exp(-0.5 * (i * abs(z_stat) / 2000) * (i * abs(z_stat) / 2000)))
               / sqrt(2 * pi()) AS p_value
    FROM q GROUP BY p_a, p_b, z_stat
)
"""

EXPERIMENT_REPORT_SQL = f"""
SELECT s.users_a, s.users_b, s.gap_pct,
       (SELECT count(*) FROM (SELECT user_id FROM app_sessions WHERE test_group IS NOT NULL GROUP BY user_id
                              HAVING bool_or(test_group = 'A') AND bool_or(test_group = 'B'))) AS overlap_users,
       (SELECT count(DISTINCT session_date) FROM app_sessions WHERE test_group IS NOT NULL) AS test_days,
       l.lift_pp, t.p_value AS t_p_value, z.p_value AS z_p_value, pc.precheck_ok,
       CASE WHEN z.p_value <= 0.05 THEN 'B wins' WHEN z.p_value > 0.05 THEN 'no difference' END AS decision
FROM ({SPLIT_BALANCE_SQL}) s, ({CONVERSION_LIFT_SQL}) l, ({STUDENT_T_TEST_SQL}) t,
     ({PROPORTION_Z_TEST_SQL}) z, ({PROPORTION_PRECHECK_SQL}) pc
"""


# -- jobs over a folder of input tables ------------------------------------------------------------


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_sessions")


def sessions_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_per_user(_sessions(spark, data_dir))


def most_active_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_active_user_sessions(_sessions(spark, data_dir))


def daily_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_registration(_sessions(spark, data_dir))


def page_depth_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_depth_distribution(_sessions(spark, data_dir))


def daily_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_success_rate(_sessions(spark, data_dir))


def required_sample_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return required_sample_size(_sessions(spark, data_dir))


def required_sample_size_solved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return required_sample_size_solved(_sessions(spark, data_dir))


def sample_size_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_size_by_segment(_sessions(spark, data_dir))


def experiment_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_duration(_sessions(spark, data_dir))


def split_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_balance(_sessions(spark, data_dir))


def arm_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_overlap(_sessions(spark, data_dir))


def exclude_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_overlap(_sessions(spark, data_dir))


def device_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_balance(_sessions(spark, data_dir))


def region_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_balance(_sessions(spark, data_dir))


def daily_sessions_by_arm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sessions_by_arm(_sessions(spark, data_dir))


def student_t_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_t_test(daily_sessions_by_arm(_sessions(spark, data_dir)))


def conversion_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_lift(_sessions(spark, data_dir))


def proportion_precheck_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proportion_precheck(_sessions(spark, data_dir))


def proportion_z_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proportion_z_test(_sessions(spark, data_dir))


def experiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_report(_sessions(spark, data_dir))


def user_conversion_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_conversion_test(read_table(spark, data_dir, "app_sessions"))


USER_CONVERSION_TEST_SQL = """
WITH sessions AS (
    SELECT DISTINCT user_id, session_id, test_group, coalesce(page_counter >= 4, false) AS ok
    FROM app_sessions WHERE test_group IN ('A', 'B')
), users AS (
    SELECT user_id, min(test_group) AS arm, count(*)::DOUBLE AS n, count(*) FILTER (ok)::DOUBLE AS s
    FROM sessions GROUP BY user_id HAVING min(test_group) = max(test_group)
), arms AS (
    SELECT arm, count(*) AS u, sum(s) / sum(n) AS p FROM users GROUP BY arm
), spread AS (
    SELECT arm, any_value(u) AS u, any_value(p) AS p,
           CASE WHEN any_value(u) > 1
                THEN any_value(u) / (any_value(u) - 1) * sum((s - p * n) ** 2) / sum(n) ** 2 END AS var
    FROM users JOIN arms USING (arm) GROUP BY arm
), both_arms AS (
    SELECT coalesce(max(u) FILTER (arm = 'A'), 0) AS users_a, coalesce(max(u) FILTER (arm = 'B'), 0) AS users_b,
           max(p) FILTER (arm = 'A') AS p_a, max(p) FILTER (arm = 'B') AS p_b,
           max(var) FILTER (arm = 'A') + max(var) FILTER (arm = 'B') AS var
    FROM spread
), z AS (
    SELECT *, CASE WHEN var > 0 THEN (p_a - p_b) / sqrt(var) END AS z_stat FROM both_arms
), tail AS (
    -- the normal distribution function by Simpson's rule over 2,000 steps from 0 to z
    SELECT 0.5 + sum((CASE WHEN k IN (0, 2000) THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END)
                     * exp(-((z_stat * k / 2000) ** 2) / 2)) * z_stat / 2000 / 3 / sqrt(2 * pi()) AS p_value
    FROM z, range(2001) AS steps(k) GROUP BY z_stat
)
SELECT users_a, users_b, p_a, p_b, z_stat, p_value, p_value <= 0.05 AS significant FROM z, tail
"""
