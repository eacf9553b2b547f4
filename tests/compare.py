"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["ticker_lines", "daily_responses", "intraday_responses", "bar_messages",
          "tick_messages", "landed_lines", "bar_store", "price_predictions",
          "tick_dates", "quote_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        # NaN is a value of its own, not NULL.
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, isinstance(x, str), "" if x is None else (round(x, 6) if isinstance(x, float) else x))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
        return False
    return a == b


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result with timestamps as naive UTC, whatever the session zone."""
    return _table_rows(sdf.toArrow())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    return _table_rows(con.execute(sql).to_arrow_table())


def _table_rows(table) -> tuple[list[str], list[tuple]]:
    columns = [[_norm_value(v) for v in column.to_pylist()] for column in table.columns]
    return table.column_names, list(zip(*columns))


def assert_same(sdf, con, sql: str) -> int:
    s_cols, s_rows = spark_rows(sdf)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
    return len(s_rows)
