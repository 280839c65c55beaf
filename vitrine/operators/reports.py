"""Operational reports over the cleaned tables: payments, reviews, geography, repeat timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import micros_between, pct_of, rounded_ratio, year_quarter
from vitrine.operators.common import is_valid_order
from vitrine.operators.ordered import previous_in_order
from vitrine.operators.star import with_person


def payment_mix_by_quarter(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase quarter and payment type over valid orders: rows, orders, value, mean instalments.

    Payments are first reduced to one row per (quarter, type, order), so the
    distinct order count needs no separate distinct aggregation.
    """
    valid = orders.where(is_valid_order()).select(
        "order_id", year_quarter("order_purchase_timestamp").alias("year_quarter"))
    joined = payments.join(valid, "order_id")
    per_order = (joined.groupBy("year_quarter", "payment_type", "order_id")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.sum("payment_value").alias("_value"),
                      F.sum("payment_installments").alias("_inst")))
    agg = (per_order.groupBy("year_quarter", "payment_type")
           .agg(F.sum("_rows").alias("payment_rows"),
                F.count(F.lit(1)).alias("orders"),
                F.sum("_value").cast("decimal(22,2)").alias("total_value"),
                F.sum("_inst").alias("_inst")))
    return (agg.select("year_quarter", "payment_type", F.col("payment_rows").cast("long"), "orders",
                       "total_value",
                       rounded_ratio("_inst", "payment_rows").alias("avg_installments"))
            .orderBy("year_quarter", "payment_type"))


def review_score_by_lateness(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews, mean score and share of 1-2 scores by the reviewed order's late flag (NULL is a group)."""
    joined = reviews.select("order_id", "review_score").join(orders.select("order_id", "is_late"),
                                                             "order_id")
    agg = (joined.groupBy("is_late")
           .agg(F.count(F.lit(1)).alias("reviews"),
                F.sum("review_score").alias("_score"),
                F.count_if(F.col("review_score") <= 2).alias("_low")))
    return (agg.select("is_late", "reviews",
                       rounded_ratio("_score", "reviews").alias("avg_score"),
                       pct_of("_low", "reviews").alias("low_score_pct"))
            .orderBy("is_late"))


def review_response_time_by_score(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews answered and the mean and largest hours from creation to answer."""
    hours = micros_between("review_creation_date", "review_answer_timestamp") / F.lit(3_600_000_000.0)
    timed = reviews.where(F.col("review_creation_date").isNotNull()
                          & F.col("review_answer_timestamp").isNotNull())
    return (timed.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(hours).alias("avg_hours"),
                 F.max(hours).alias("max_hours"))
            .orderBy("review_score"))


def customer_geo_enrichment(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every customer with its postcode's cleaned coordinates, city and state (NULL when unknown)."""
    geo = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("geolocation_lat").alias("geo_lat"), F.col("geolocation_lng").alias("geo_lng"),
        F.col("geolocation_city").alias("geo_city"), F.col("geolocation_state").alias("geo_state"))
    cust = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_state")
    joined = cust.join(geo, "customer_zip_code_prefix", "left")
    return joined.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                         "customer_state", "geo_lat", "geo_lng", "geo_city", "geo_state",
                         (F.col("customer_state") == F.col("geo_state")).alias("state_matches"))


def customer_order_gaps(order_sales: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per valid order with a predecessor of the same person: that order and the days between them.

    Orders are ordered per person by purchase time, ties by order id. The
    previous order is found without collecting a person's orders into one task
    (see ``vitrine.operators.ordered``).
    """
    people = with_person(order_sales.where(is_valid_order()), dim_cust)
    orders = people.select("customer_unique_id", "order_purchase_timestamp", "order_id")
    paired = previous_in_order(orders, "customer_unique_id",
                               ["order_purchase_timestamp", "order_id"],
                               ["order_id", "order_purchase_timestamp"])
    return (paired.where(F.col("previous_order_id").isNotNull())
            .select("customer_unique_id", "order_id", "previous_order_id",
                    F.datediff(F.to_date("order_purchase_timestamp"),
                               F.to_date("previous_order_purchase_timestamp")).alias("gap_days")))


def seller_geo_enrichment(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every seller with its postcode's cleaned coordinates, city and state (NULL when unknown)."""
    geo = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("geolocation_lat").alias("geo_lat"), F.col("geolocation_lng").alias("geo_lng"),
        F.col("geolocation_city").alias("geo_city"), F.col("geolocation_state").alias("geo_state"))
    joined = sellers.select("seller_id", "seller_zip_code_prefix", "seller_state").join(
        geo, "seller_zip_code_prefix", "left")
    return joined.select("seller_id", "seller_zip_code_prefix", "seller_state", "geo_lat", "geo_lng",
                         "geo_city", "geo_state",
                         (F.col("seller_state") == F.col("geo_state")).alias("state_matches"))
