"""Readers and writers: CSV and Parquet round trips, table replacement, output locations."""

from __future__ import annotations

import os
import tempfile

from spark_insights.sources.io import (
    LOSSLESS_CSV,
    dataset_tag,
    load_csv_tables,
    output_dir,
    replace_table,
    scan_csv,
    scan_parquet,
    shared_dir,
    sink_csv,
)
from spark_insights.sources.tables import SCHEMAS, read_table, schema_of
from tests.conftest import data_root


def test_csv_round_trip_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    schema = schema_of("k bigint, name string, price double")
    df = spark.createDataFrame([(1, "a, with comma", 1.5), (2, None, None)], schema)
    sink_csv(df, os.path.join(folder, "items.csv"))
    sink_csv(df, os.path.join(folder, "items.csv"))  # replaces, does not append
    back = scan_csv(spark, os.path.join(folder, "items.csv"), schema, **LOSSLESS_CSV)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    tables = load_csv_tables(spark, folder, ["items"], {"items": schema}, **LOSSLESS_CSV)
    assert tables["items"].count() == 2
    inferred = scan_csv(spark, os.path.join(folder, "items.csv"))
    assert dict(inferred.dtypes)["k"] in ("int", "bigint")


def test_declared_schemas_match_the_files(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    for name, schema in SCHEMAS.items():
        from_footer = scan_parquet(spark, os.path.join(data_dir, f"{name}.parquet"))
        assert [f.name for f in from_footer.schema] == [f.name for f in schema], name
        assert read_table(spark, data_dir, name).limit(1).count() == 1


def test_replace_table_overwrites(spark):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    assert replace_table(first, "replace_test").count() == 2
    assert [r[0] for r in replace_table(second, "replace_test").collect()] == [3]


def test_output_locations_follow_the_session(spark):
    root = shared_dir(spark)
    assert output_dir(spark, "a", "b").startswith(root)
    assert dataset_tag("/data/sf0.01/").startswith("sf0_01_")
    assert dataset_tag("/data/sf0.01/") == dataset_tag("/data/sf0.01")
    assert dataset_tag("/x/data") != dataset_tag("/y/data")


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from spark_insights import cli

    jobs = cli.available_jobs()
    assert "top_cities_by_hours" in jobs and "experiment_report" in jobs
    assert cli.main(["--list"]) == 0
    assert "liquidity_segments" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "result")
    assert cli.main(["wholesale_metrics", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_scan_table_reads_the_catalog(spark):
    from spark_insights.sources.io import scan_table

    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), "scan_table_test")
    assert scan_table(spark, "scan_table_test").count() == 2


def test_command_line_writes_csv(spark):
    from spark_insights import cli

    out = os.path.join(tempfile.mkdtemp(prefix="cli-csv-test-"), "result")
    assert cli.main(["region_split", os.path.join(data_root(), "sf0.001"), "--output", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["region", "listings", "listing_share"] and back.count() >= 1


def test_csv_keeps_every_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "texts.csv")
    schema = schema_of("k bigint, text string")
    texts = [" paid ", "", None, 'say "hi"', "back\\slash", "two\nlines", "a,b", "\\"]
    sink_csv(spark.createDataFrame(list(enumerate(texts)), schema), path)
    back = scan_csv(spark, path, schema, **LOSSLESS_CSV).orderBy("k").collect()
    assert [r["text"] for r in back] == texts
