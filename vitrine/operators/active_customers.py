"""Active customers over any period, from one stored summary per day.

Counting the different customers of a year again every day would read a year of orders
each time. Instead, every day's customers are kept as a sketch: a summary of fixed size
that tells how many different ones there were, and that can be united with others. A
period's customers follow from the sketches of its days, however many orders there were.

Uniting a sketch with what it already holds changes nothing. So orders may be added late
or twice, and an interrupted run is simply repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOWS = (7, 28, 90, 365)

# 2^17 registers of a byte: a standard error of 0.3 %. Days with few customers take less room.
SKETCH_BITS = 17


def add_daily_customers(star: DataFrame, folder: str) -> None:
    """Append the customers of ``star`` (customer_unique_id, purchase_date) to the summaries in ``folder``.

    Pass only the orders that are new; earlier ones aren't needed again.
    """
    (star.groupBy(F.col("purchase_date").alias("day"))
     .agg(F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_BITS)).alias("customers"))
     .write.mode("append").parquet(os.path.join(folder, "daily_customers")))


def daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One sketch per day with orders."""
    stored = spark.read.schema("day date, customers binary").parquet(os.path.join(folder, "daily_customers"))
    return stored.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))


def customers_between(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """One row: the estimated different customers from day ``first`` to ``last``, both included."""
    days = daily_customers(spark, folder).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("customers_estimate"))


def trailing_active_customers(spark: SparkSession, folder: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """For every day and window: the estimated different customers of the days up to and including it.

    Days run from the first summary to the last, those without orders included. Each window is
    put together from a few of the next shorter one, which may overlap: 28 days are four times 7
    days, and 90 days are four times 28 days.
    """
    daily = daily_customers(spark, folder)
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every_day = bounds.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("as_of_date"))
    spans, covered, estimates = daily, 1, None
    for window in sorted(windows):
        shifts = sorted({*range(0, window - covered, covered), window - covered})
        spans = (spans.select(F.explode(F.array(*[F.date_add("day", s) for s in shifts])).alias("day"), "customers")
                 .groupBy("day").agg(F.hll_union_agg("customers").alias("customers")))
        found = spans.select(F.col("day").alias("as_of_date"), F.lit(window).alias("window_days"),
                             F.hll_sketch_estimate("customers").cast("double").alias("customers_estimate"))
        estimates = found if estimates is None else estimates.unionByName(found)
        covered = window
    rows = every_day.withColumn("window_days", F.explode(F.array(*[F.lit(w) for w in windows])))
    return (rows.join(estimates, ["as_of_date", "window_days"], "left")
            .withColumn("customers_estimate", F.coalesce("customers_estimate", F.lit(0.0))))
