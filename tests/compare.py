"""Order-insensitive comparison of a Spark result with result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ledger_lines", "operator_registry", "ledger_files", "listing_pages", "api_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent <= -2 else str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), float_digits)
    return v


def rows_of_spark(df, float_digits: int = 6):
    return sorted(
        (tuple(_norm(x, float_digits) for x in r) for r in df.collect()), key=repr
    )


def rows_of_sql(con, sql: str, float_digits: int = 6):
    return sorted(
        (tuple(_norm(x, float_digits) for x in r) for r in con.execute(sql).fetchall()), key=repr
    )


def assert_same(df, con, sql: str, float_digits: int = 6):
    got = rows_of_spark(df, float_digits)
    want = rows_of_sql(con, sql, float_digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
