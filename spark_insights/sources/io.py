"""Generic readers and writers, and where jobs keep what they write.

Output locations are derived from the session: ``spark.checkpoint.dir`` (the
cluster's shared folder) when it is set, otherwise the SQL warehouse folder.
Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Read headed CSV; infers types only when no schema is declared."""
    reader = spark.read.option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def load_csv_tables(
    spark: SparkSession, folder: str, names: list[str], schemas: dict[str, StructType] | None = None, **options
) -> dict[str, DataFrame]:
    """Read a named set of ``<folder>/<name>.csv`` tables, one lazy scan each."""
    schemas = schemas or {}
    return {n: scan_csv(spark, f"{folder.rstrip('/')}/{n}.csv", schemas.get(n), **options) for n in names}


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, split into parallel range reads when a column is given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def scan_table(spark: SparkSession, table: str, jdbc: dict | None = None) -> DataFrame:
    """Read a table from the session catalog, or from a database when ``jdbc`` is given.

    ``jdbc`` holds ``url`` and optionally ``properties``, ``partition_column``,
    ``lower_bound``, ``upper_bound`` and ``num_partitions`` (see :func:`scan_jdbc`).
    """
    if jdbc is None:
        return spark.table(table)
    options = dict(jdbc)
    return scan_jdbc(spark, options.pop("url"), table, **options)


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    truncate: bool = False,
    create_table_options: str | None = None,
) -> None:
    """Replace a database table with ``df``.

    ``truncate=True`` keeps the table definition and only empties it; the
    default drops and recreates it. Credentials belong in ``properties``,
    which callers fill from their own secret store.
    """
    writer = df.write.mode("overwrite").option("truncate", str(truncate).lower())
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=dict(properties or {}))


#: Options of CSV writers and readers under which every text survives.
LOSSLESS_CSV = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": True,
}


def sink_csv(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as a headed CSV folder, replacing what was there.

    Read with :data:`LOSSLESS_CSV` it gives back the same text: padding, empty
    values, quotes, backslashes and line breaks. NULL is written as ``\\N``.
    """
    writer = df.write.mode("overwrite").options(**LOSSLESS_CSV).option("header", True)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


def replace_table(
    df: DataFrame, table: str, location: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Replace catalog table ``table`` with ``df`` and return the table as stored.

    The table is stored as Parquet at ``location`` (by default a folder named
    after the table below :func:`output_dir`), so a later session or another
    process replaces the same data instead of failing on a leftover folder.
    """
    spark = df.sparkSession
    path = location or output_dir(spark, "tables", table)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state and outputs.

    ``spark.checkpoint.dir`` when the session names one, else the SQL
    warehouse folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", "")
    if not conf_dir:
        conf_dir = spark.conf.get("spark.sql.warehouse.dir")
    return conf_dir.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A location below :func:`shared_dir` for a job's output."""
    return "/".join([shared_dir(spark), "spark_insights", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused location below :func:`output_dir` (unique per call)."""
    return output_dir(spark, *parts, uuid.uuid4().hex)


def table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a job over the tables of ``data_dir`` keeps its output table ``table``."""
    return output_dir(spark, "tables", dataset_tag(data_dir), table)


def dataset_tag(data_dir: str) -> str:
    """Short name for a source folder, unlike that of any other path, to keep marts of different sources apart."""
    path = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_]+", "_", os.path.basename(path)) or "data"
    return f"{base}_{hashlib.sha256(path.encode()).hexdigest()[:10]}"
