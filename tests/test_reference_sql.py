"""Every query that has reference SQL returns the same rows as DuckDB running that SQL.

The SQL cleans the raw tables itself and works at item grain, independently of
the Spark plans (which work at order grain with repeat weights).
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from vitrine.plans import queries
from vitrine.plans.reference_sql import reference_queries, reference_sql
from vitrine.schemas import RAW_TABLES


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, name: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(reference_sql(name))
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


@pytest.mark.parametrize("name", reference_queries())
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_query_matches_reference_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    df = getattr(queries, name)(spark, folder)
    columns, expected = duckdb_rows(folder, name)
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)
