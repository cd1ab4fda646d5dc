"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table in `folder` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            target = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{target}')")
    return con


def norm(value):
    """A comparable, hashable form of a value from either engine."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in order) for r in rel.fetchall()), key=repr)
