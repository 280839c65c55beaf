"""Read the raw export tables.

Raw tables are Parquet files named ``<table>.parquet`` in one folder. Reading is
lazy: each job selects only the columns it needs, so the Parquet scan prunes the
rest and receives the pushed-down filters.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export table as a lazy DataFrame.

    Known tables are read with their declared raw schema: a file without one of
    its columns is refused here, and one whose columns have other types fails to
    read rather than being silently reinterpreted. A session looks at a table's columns once.
    """
    if name not in RAW_SCHEMAS:
        return spark.read.parquet(table_path(folder, name))
    missing = sorted(set(RAW_SCHEMAS[name].names) - _columns(spark, table_path(folder, name)))
    if missing:
        raise ValueError(f"raw table {name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


@lru_cache(maxsize=1000)
def _columns(spark: SparkSession, path: str) -> frozenset[str]:
    return frozenset(spark.read.parquet(path).columns)


def raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw export tables present in ``folder``, by name."""
    return {name: read_raw(spark, folder, name) for name in names
            if _exists(spark, table_path(folder, name))}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)

