"""Shared helpers: compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = [
    "telemetry_readings",
    "telemetry_raw",
    "telemetry_requests",
    "stream_records",
    "ops_metrics",
    "function_logs",
    "job_events",
    "alert_subscribers",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, root: str, sql: str, ordered_by: list[str] | None = None):
    columns, expected = duckdb_rows(root, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got, want = normalized(actual), normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
    if ordered_by:
        index = [columns.index(c) for c in ordered_by]
        keys_actual = [tuple(_norm(r[i]) for i in index) for r in actual]
        keys_expected = [tuple(_norm(r[i]) for i in index) for r in expected]
        assert keys_actual == keys_expected
