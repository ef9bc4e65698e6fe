"""Run one analysis from the command line.

    spark-submit spark_insights/cli.py JOB DATA_DIR [--output PATH] [--format parquet|csv] [--show N]
    python -m spark_insights.cli --list

``JOB`` is the name of an analysis (for example ``top_cities_by_hours``);
``DATA_DIR`` holds the input tables as ``<table>.parquet``. The result is
written to ``--output`` (replacing it) or shown on the console.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spark_insights.plans import content, experiments, listings, shop, trips, wholesale

Job = Callable[[SparkSession, str], DataFrame]


MODULES = (trips, content, listings, experiments, shop, wholesale)


def available_jobs() -> dict[str, Job]:
    """Every ``*_job`` function of the analysis modules, by analysis name."""
    jobs: dict[str, Job] = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def describe_job(name: str) -> str:
    """First line of the job's docstring, or of the analysis function it runs."""
    for module in MODULES:
        for candidate in (getattr(module, f"{name}_job", None), getattr(module, name, None)):
            if candidate is not None and candidate.__doc__:
                return candidate.__doc__.strip().splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one analysis over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="analysis name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        width = max(len(name) for name in jobs)
        print("\n".join(f"{name:<{width}}  {describe_job(name)}" for name in jobs))
        return 0
    if not args.job or not args.data_dir or args.job not in jobs:
        parser.error(f"give one of: {', '.join(jobs)} and a data folder")
    spark = SparkSession.builder.appName(f"spark-insights-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
