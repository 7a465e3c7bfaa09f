"""End-to-end jobs.  Each ``*_job(spark, path)`` reads the base tables under
``path`` and returns its result; the other functions take a table bundle and
parameters.  ``reference_sql(name)`` returns the plain SQL statement of a
result, written without the scale rewrites, which the tests run in DuckDB
over the same tables to check the Spark plan."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
