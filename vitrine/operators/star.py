"""Star schema: calendar, customer and product dimensions and the item-grain sales fact.

``fact_order_items`` is the fact exactly as users query it: one row per item
and per matching payment numbered 1, so an order whose payment 1 was recorded
twice shows each item twice.

The KPIs never need those repeated rows themselves, only their sums. They read
``item_sales`` or ``order_sales`` instead, which carry the repeat count as a
weight (``copies``). That keeps a heavily repeated payment from multiplying rows
through the shuffles, and lets ``order_sales`` aggregate items map-side before
they are joined to orders, so the per-order joins move one row per order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.expressions import (
    date_key, day_of_week, padded_name, year_month, year_quarter,
)


@dataclass(frozen=True)
class Calendar:
    """Inclusive date range of the reporting calendar; 2016-01-01 to 2020-12-31 by default."""
    start: dt.date = dt.date(2016, 1, 1)
    end: dt.date = dt.date(2020, 12, 31)

    def contains(self, day: Column) -> Column:
        """True when the date ``day`` lies in the calendar."""
        return day.between(F.lit(self.start), F.lit(self.end))


DEFAULT_CALENDAR = Calendar()


def dim_date(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per calendar day with its keys, parts and English names.

    Weeks are ISO weeks while the year is the calendar year, Sunday is day 0,
    and month and day names are blank-padded to nine characters.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(calendar.start), F.lit(calendar.end),
                             F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    dow = day_of_week(d)
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        padded_name(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        padded_name(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        year_quarter(d).alias("year_quarter"),
        year_month(d).alias("year_month"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Cleaned customers plus 'city, state' (NULL when either part is NULL); one row per customer_id."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
        F.concat(F.col("customer_city"), F.lit(", "), F.col("customer_state")).alias("customer_location"),
    )


DIM_PRODUCT_COLUMNS = (
    "product_id", "product_category_name", "product_category_name_english",
    "product_name_length", "product_description_length", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)


def dim_product(products: DataFrame) -> DataFrame:
    """The cleaned product columns, one row per product."""
    return products.select(*DIM_PRODUCT_COLUMNS)


def first_payments(payments: DataFrame) -> DataFrame:
    """Payment rows numbered exactly 1 (not the lowest number: an order paid only with 2 has none)."""
    return payments.where(F.col("payment_sequential") == 1)


def fact_order_items(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Item-grain fact over all statuses: items joined to their order and to each payment numbered 1.

    Items without an order and orders without items give no row; an item
    whose order has no payment 1 keeps its row with a NULL payment_value. Both
    joins are on order_id, so the first join's partitioning is reused by the
    second and only the payments are shuffled again.
    """
    pay = first_payments(payments).select("order_id", "payment_value")
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
                      "order_delivered_customer_date", "order_estimated_delivery_date",
                      "order_status", "delivery_time_days", "target_delivery_time_days")
    joined = items.join(o, "order_id").join(pay, "order_id", "left")
    return joined.select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
        date_key("order_purchase_timestamp").alias("order_date_key"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
        "order_estimated_delivery_date", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
        "payment_value", "order_status", "delivery_time_days", "target_delivery_time_days",
    )


def first_payment_copies(payments: DataFrame) -> DataFrame:
    """Per order with a payment numbered 1: how many such rows it has (the fact's repeat factor)."""
    return (first_payments(payments).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("first_payments")))


def _copies(col: str = "first_payments") -> Column:
    return F.coalesce(F.col(col), F.lit(1)).cast("long")


ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "delivery_time_days", "target_delivery_time_days", "is_late")


def item_sales(items: DataFrame, orders: DataFrame, payments: DataFrame,
               order_columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Item grain of the fact with ``copies``: the number of fact rows each item stands for.

    Summing ``total_item_value * copies`` or ``copies`` gives exactly the fact's
    sums and row counts.
    """
    o = orders.select(*order_columns)
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                     "freight_value",
                     (F.col("price") + F.col("freight_value")).alias("total_item_value"))
    return (i.join(o, "order_id")
            .join(first_payment_copies(payments), "order_id", "left")
            .withColumn("copies", _copies()).drop("first_payments"))


def order_sales(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order that has items: its fact value (``order_value``) and fact rows.

    Items are summed per order before the join (partial aggregation, so the
    shuffle carries one row per order and input partition); the repeat factor
    of payment 1 then multiplies the order's sums. The result equals
    ``fact_order_items`` grouped by order.
    """
    per_order = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("item_value"),
        F.count(F.lit(1)).alias("items"))
    o = orders.select(*ORDER_COLUMNS)
    joined = (per_order.join(o, "order_id")
              .join(first_payment_copies(payments), "order_id", "left"))
    copies = _copies()
    return joined.select(
        *ORDER_COLUMNS,
        (F.col("item_value") * copies).cast("decimal(21,2)").alias("order_value"),
        (F.col("items") * copies).alias("fact_rows"),
    )


def with_person(sales: DataFrame, dim_cust: DataFrame, *extra: str) -> DataFrame:
    """Attach ``customer_unique_id`` (and ``extra`` customer columns); orders without a customer row drop out."""
    people = dim_cust.select("customer_id", "customer_unique_id", *extra)
    return sales.join(people, "customer_id")


def with_calendar(sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Keep purchases inside the calendar and add its year, quarter and labels.

    Equivalent to the inner join with ``dim_date`` on the purchase date key,
    since the calendar holds every day of its range once, but needs no join.
    """
    day = F.to_date(F.col("order_purchase_timestamp"))
    return (sales.withColumn("purchase_date", day)
            .where(calendar.contains(F.col("purchase_date")))
            .withColumns({
                "year": F.year("purchase_date"),
                "quarter": F.quarter("purchase_date"),
                "year_quarter": year_quarter("purchase_date"),
            }))
