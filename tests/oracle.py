"""Run a metric's SQL statement in DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from mrrkit.sources import tables

TABLES = [tables.CUSTOMERS_TABLE, tables.SUBSCRIPTIONS_TABLE, tables.REVENUE_TABLE,
          tables.PLAN_CHANGES_TABLE, tables.LANDING_CUSTOMERS_TABLE, tables.LANDING_SUBSCRIPTIONS_TABLE,
          tables.LANDING_REVENUE_TABLE]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Compare as multisets of rows; floats within 1e-9.  Returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (
        cols, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
    return len(got)
