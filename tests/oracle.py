"""Run a DuckDB statement over the Parquet tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["list_placements", "book_catalog", "chart_lists", "overview_responses"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False):
    """The Spark DataFrame has the statement's columns and the same rows (as a multiset)."""
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
    return got
