"""Physical plans: JVM-only expressions, pushed filters, pruned columns, checked broadcasts."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from spark_insights.plans import content, experiments, listings, shop, trips, wholesale
from tests.conftest import data_root

MODULES = [trips, content, listings, experiments, shop, wholesale]
#: The one job that runs a small Arrow-batched Python helper, over aggregated rows only.
PYTHON_HELPER_JOBS = {"required_sample_size_solved_job"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def all_jobs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                yield module.__name__.rsplit(".", 1)[-1], name, getattr(module, name)


@pytest.mark.parametrize("module,name,job", list(all_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_no_python_evaluation(spark, module, name, job):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(job(spark, data_dir))
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
    if name in PYTHON_HELPER_JOBS:
        return
    assert not any(n in plan for n in python_nodes), name


def test_trim_filters_reach_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(listings.clean_flats_job(spark, data_dir))
    scan = plan.split("(1) Scan parquet")[1].split("\n\n")[0]
    assert "LessThan(total_area" in scan
    assert "PushedFilters" in scan


def test_payment_summary_reads_only_its_columns(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(trips.payment_summary_job(spark, data_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert schema == "ReadSchema: struct<fare:double,tips:double,trip_total:double,payment_type:string>"


def test_catalogue_join_is_broadcast_after_pre_aggregation(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(content.top_dual_format_titles_job(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    head = plan.split("BroadcastHashJoin")[1]
    assert "HashAggregate" in head  # the log side is aggregated per edition before the join


@pytest.mark.parametrize("job", [content.latest_version_adoption_job, content.latest_version_adoption_numeric_job])
def test_version_adoption_shuffles_users_once(spark, job):
    plan = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(") and "puid" in line]
    assert len(dealt) == 1 and "app_version" not in dealt[0]
    # each task ranks its own rows and passes on the first of every user
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")


def test_slice_filters_reach_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(wholesale.wholesale_slice_metrics_job(spark, data_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "sale_date" in pushed and "client_type" in pushed and "sales_channel" in pushed


@pytest.mark.parametrize("module,name,job", list(all_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_no_pair_joins_or_sorting_aggregates(spark, module, name, job):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_text(job(spark, data_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"):
        assert node not in plan, f"{name}: {node}"
