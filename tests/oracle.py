"""Run SQL statements of job results in DuckDB over the same Parquet tables the jobs read."""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "taxi_trips",
    "books",
    "listen_log",
    "flats",
    "advertisement",
    "city",
    "settlement_type",
    "app_sessions",
    "shop_orders",
    "shop_products",
    "shop_reviews",
    "wholesale_orders",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchall()
    finally:
        con.close()
