"""Helpers for comparing Spark results with plain SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from rental_analytics.model import TABLE_NAMES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``path`` as a view."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (dt.datetime, dt.date, str, int, bool, bytes)):
        return value
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 8) -> None:
    missing = expected - actual
    extra = actual - expected
    if missing or extra:
        lines = [f"{sum(missing.values())} missing, {sum(extra.values())} unexpected"]
        lines += [f"  missing  {r}" for r in list(missing)[:limit]]
        lines += [f"  extra    {r}" for r in list(extra)[:limit]]
        raise AssertionError("\n".join(lines))
