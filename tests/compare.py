"""Helpers comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("movie_metadata", "credits", "keywords", "links", "links_small", "ratings",
                 "ratings_small", "rating_feed")


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table of ``location`` as a view of its name."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
        if v.is_integer():
            return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, context: str = "") -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{context}: {len(a)} spark rows vs {len(b)} duckdb rows; "
                             f"only in spark {only_a}; only in duckdb {only_b}")
