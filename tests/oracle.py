"""Comparison of a job's rows with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("bars", "responses", "portfolios", "universe", "documents")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", None)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str) -> int:
    """Assert the DataFrame holds the statement's rows as a multiset; return the count."""
    want_cols, want = duck_rows(tables_dir, sql)
    assert df.columns == want_cols, (df.columns, want_cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: tuple(_norm(v) for v in r))
    want.sort(key=lambda r: tuple(_norm(v) for v in r))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)
    return len(got)
