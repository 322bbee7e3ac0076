"""Helpers that compare DataFrames with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(df) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> tuple[list, list]:
    """Rows and column names of ``sql`` run by DuckDB over the folder's tables."""
    con = duckdb.connect()
    for name in ("trip_records", "source_files", "load_history", "bronze_trips"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    rows = sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=_key)
    return rows, list(rel.columns)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    expected, columns = sql_rows(folder, sql)
    assert df.columns == columns
    actual = rows_of(df)
    assert len(actual) == len(expected)
    assert actual == expected
