"""Compare a Spark result with rows computed by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = [
    "products", "suppliers", "staff", "store_settings", "invoice_lines", "receipt_lines", "receipt_suppliers",
    "receipt_payloads", "sale_forms", "scan_log", "item_changes", "void_requests",
]


def data_dir(name: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, odd...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, con, sql: str) -> int:
    """Same columns in the same order and the same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
