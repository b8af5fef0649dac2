"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ("sessions", "leads", "lead_changes", "vk_ads", "ya_ads")


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(tables_dir, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return sorted((tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()), key=_sort_key)


def frames_to_duckdb(frames: dict) -> duckdb.DuckDBPyConnection:
    """Register pandas frames as DuckDB views named by their keys."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def as_time(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)
