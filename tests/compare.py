"""Comparison helpers: DuckDB statements over the fare tables, and an
order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math
import os

import duckdb

FARE_TABLES = ["fare_rows", "fare_files", "fare_corrections", "fare_requests", "carriers", "cities",
               "delivery_currencies", "exchange_rates"]


def duck(data_dir: str, sql: str):
    """Run DuckDB ``sql`` over the fare tables of ``data_dir``; rows as tuples."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FARE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 2))
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9, abs_tol=1e-6):
    """Order-insensitive comparison of a Spark result with expected rows."""
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
