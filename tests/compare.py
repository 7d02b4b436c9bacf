"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("lab_result_rows", "inventory_rows", "landing_files", "admissions", "test_catalog")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _order(row):
    """Rows that differ by rounding alone sort alike."""
    return repr([(f"{v:.6g}") if isinstance(v, float) else v for v in row])


def _same(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or math.isnan(a) and math.isnan(b)
    return a == b


def compare(spark_df, con, sql):
    """Return (ok, message) comparing rows as multisets, floats to a relative 1e-9."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    ordered = lambda rows: sorted(map(_plain, rows), key=_order)
    for x, y in zip(ordered(got), ordered(want)):
        if not _same(x, y):
            return False, f"first difference: spark={x!r} duckdb={y!r}"
    return True, f"{len(got)} rows match"
