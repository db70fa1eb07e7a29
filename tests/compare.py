"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "valuation_results", "cashflow_projections", "run_metadata_lines", "landing_files", "load_history", "load_starts",
    "warehouse_metering", "pipe_usage", "task_history", "refresh_history", "table_storage", "entitlements",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(root: str, sql: str, columns) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(f'\"{c}\"' for c in columns)} FROM ({sql}) q").fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in rel)


def assert_same_rows(df, root: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duckdb(root, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
