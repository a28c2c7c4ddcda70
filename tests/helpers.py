"""Comparison helpers: Spark results against DuckDB statements, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

FEEDS = ("match_feed", "ball_feed", "team_renames")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in FEEDS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, con, sql: str) -> None:
    """The Spark frame and the statement return the same columns and rows."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = normalised(result.fetchall())
    got = normalised(tuple(r) for r in df.collect())
    assert list(df.columns) == columns
    assert len(got) == len(expected)
    assert got == expected
