"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(source: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("places", "buildings", "water", "division_areas", "place_changes", "search_areas"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(items) -> list[tuple]:
    """Normalised, sorted tuples of Spark Rows or DuckDB tuples."""
    out = [tuple(_norm(x) for x in tuple(r)) for r in items]
    return sorted(out, key=repr)
