"""Comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLE_NAMES = ("teams", "pods", "auth_users", "profiles", "challenges", "responses",
               "change_requests")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def norm(value):
    """A comparable form of a cell: naive UTC datetimes, rounded floats, tuples for lists."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets of rows."""
    return sorted(a, key=_sort_key) == sorted(b, key=_sort_key)


def diff(a: list[tuple], b: list[tuple], n: int = 5):
    sa, sb = set(a), set(b)
    return list(sa - sb)[:n], list(sb - sa)[:n]
