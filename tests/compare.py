"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "time_log", "categories", "tasks", "sessions", "replica_time_log", "replica_tasks",
    "replica_sessions", "entry_lines", "appointments", "overrides", "timer_events", "timesheet_files",
]


def duckdb_connection(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    con = duckdb_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.select(*columns).collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):+.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel, abs_):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        assert all(_same(x, y, rel, abs_) for x, y in zip(ra, re_)), (ra, re_)


def assert_matches_sql(df, sql: str, folder: str, columns: list[str] | None = None):
    columns = columns or df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(sql, folder, columns))
