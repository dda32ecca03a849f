"""Comparing a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flights", "flight_feed", "route_requests", "airport_searches", "column_dictionary"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            if not rows_equal(list(x), list(y), rel):
                return False
        elif _norm(x) != _norm(y):
            return False
    return True


def _sort_key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = True) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    cols = con.execute(sql).description
    assert spark_df.columns == [c[0] for c in cols], (spark_df.columns, [c[0] for c in cols])
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert rows_equal(list(g), list(w)), f"row {i}: {g} != {w}"
