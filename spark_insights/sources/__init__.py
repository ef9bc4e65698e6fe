"""Table schemas, readers and writers."""

from spark_insights.sources.io import (
    dataset_tag,
    fresh_dir,
    load_csv_tables,
    output_dir,
    replace_table,
    scan_csv,
    scan_jdbc,
    scan_parquet,
    scan_table,
    shared_dir,
    sink_csv,
    sink_jdbc,
    table_location,
)
from spark_insights.sources.tables import SCHEMAS, read_table, read_tables, table_path

__all__ = [
    "SCHEMAS",
    "dataset_tag",
    "fresh_dir",
    "load_csv_tables",
    "output_dir",
    "read_table",
    "read_tables",
    "replace_table",
    "scan_csv",
    "scan_jdbc",
    "scan_parquet",
    "scan_table",
    "shared_dir",
    "sink_csv",
    "sink_jdbc",
    "table_location",
    "table_path",
]
