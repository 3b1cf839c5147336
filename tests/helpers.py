"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from agentlend.sources.tables import ALL_TABLES


def norm(v):
    """A comparable form of one value: floats and decimals to 6 places, dates as text, lists as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    """Rows as normalised tuples in a fixed order, for order-insensitive comparison."""
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_over(folder: str):
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalised rows of a DuckDB statement."""
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())
