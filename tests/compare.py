"""Multiset comparison of Spark results with expected rows, and DuckDB views to get these from."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "taxi_zones",
    "listing_pages",
    "landed_files",
    "job_requests",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got: list[tuple], expected: list[tuple], places: int = 6) -> None:
    """Equal as multisets, floats compared to ``places`` decimals."""
    g = Counter(tuple(_norm(v, places) for v in r) for r in got)
    e = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"rows differ: got {sum(g.values())}, expected {sum(e.values())}; "
            f"missing {missing}; unexpected {extra}"
        )


def assert_matches_sql(df, con, sql: str, places: int = 6) -> None:
    """A Spark result equals DuckDB's answer to ``sql``, column order included."""
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows_of(df), expected, places)
