"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "raw_ledger", "sheet_params", "sheet_metrics", "sheet_diagnostics", "sheet_centroids", "sheet_forecast",
    "sheet_goals",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, columns, digits):
    rel = con.sql(sql)
    got = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return sorted((tuple(_norm(v, digits) for v in r) for r in got), key=repr)


def assert_same(df, data_dir: str, sql: str, digits: int = 4, rel_tol: float = 1e-6):
    """Spark and DuckDB give the same multiset of rows (floats rounded to ``digits``)."""
    columns = df.columns
    left = rows_of_spark(df, digits)
    right = rows_of_sql(duck(data_dir), sql, columns, digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    mismatches = []
    for a, b in zip(left, right):
        if a != b and not _close(a, b, rel_tol):
            mismatches.append((a, b))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b, rel_tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-3):
            continue
        return False
    return True
