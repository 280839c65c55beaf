"""Helpers that several corpus operators share: row keys, text columns, bounded lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.storage import checkpoint_dir, new_run_dir

# Words are runs of anything but ASCII white space; Python's bytes.split() cuts alike.
ASCII_SPACE = r"[\x20\x09-\x0D]+"

# A row of a documents table is known by its id and a hash of its text, so tables
# whose ids repeat or are missing keep one decision per different row.
ROW_KEY = ["_row_id", "_row_text"]
NO_ID = -(2 ** 63)


def row_key() -> list:
    """The key columns of a documents row, NULL ids and texts included."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias(ROW_KEY[0]),
            F.xxhash64("text").alias(ROW_KEY[1])]


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the key columns added."""
    return docs.select("*", *row_key())


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs``, unchanged, whose key is in ``kept``."""
    return with_key(docs).join(kept.select(*ROW_KEY), ROW_KEY, "left_semi").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a zstd-compressed Parquet table of this run in the shared folder, and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, salts: int = 16) -> DataFrame:
    """``rows`` inner-joined to the saved table ``lookup``, which is unique on ``key``; NULL keys match.

    Every key is spread over ``salts`` tasks, so that one value holding a third of all rows
    doesn't land in one task if the join shuffles.
    """
    lookup = lookup.withColumnRenamed(key, "_lookup_key")
    same = F.col(key).eqNullSafe(F.col("_lookup_key"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*ROW_KEY), F.lit(salts)).cast("int"))
    spread = lookup.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (salted.join(spread, same & (F.col("_salt") == F.col("_lookup_salt")))
            .drop("_lookup_key", "_salt", "_lookup_salt"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
