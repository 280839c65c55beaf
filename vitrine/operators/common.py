"""Small building blocks shared by the star schema, the KPIs and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order statuses that never count as sales.
EXCLUDED_STATUSES = ("canceled", "unavailable")


def is_valid_order(status: Column | str = "order_status",
                   excluded=EXCLUDED_STATUSES) -> Column:
    """True for a known status outside ``excluded``; a NULL status is not valid."""
    c = F.col(status) if isinstance(status, str) else status
    return c.isNotNull() & ~c.isin(*excluded)


def fail_on_repeated(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """``df`` unchanged, except that running it raises if a value of ``keys`` occurs twice.

    The check counts rows per key with a window; on data already partitioned
    by ``keys`` (such as the output of a grouping on them) it adds no shuffle.
    It sits in a filter so that the optimizer cannot prune it away.
    """
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    guard = F.when(F.col("_key_rows") > 1,
                   F.raise_error(F.concat(F.lit(f"{what}: repeated key "), key_text)))
    return counted.where(F.coalesce(guard.cast("boolean"), F.lit(True))).drop("_key_rows")
