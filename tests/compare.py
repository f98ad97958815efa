"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

VIEWS = ["snapshots", "deliveries", "positions", "track_windows"]


def duck(sql: str, tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables}/{v}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(rows, digits: int):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def mismatch(df, sql: str, tables: str, digits: int = 9) -> str | None:
    """None when the Spark frame and the statement agree (columns, row
    multiset, values to ``digits`` significant digits), else a description."""
    cols, expected = duck(sql, tables)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = rows_of(df.collect(), digits)
    want = rows_of(expected, digits)
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            return f"first differing row:\n spark {g}\n sql   {w}"
    return None
