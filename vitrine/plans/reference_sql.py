"""Reference SQL of the queries, for DuckDB over the raw export tables.

Each ``sql/<query>.sql`` continues the common table expressions of
``sql/cleaned_tables.sql``, which clean the raw tables (registered as views
under their own names) the same way the Spark jobs do. Written independently of
the Spark plans, at item grain, they are the tests' second opinion.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Full DuckDB statement computing query ``name``."""
    return _read("cleaned_tables") + _read(name)


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "cleaned_tables")
