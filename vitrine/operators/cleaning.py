"""Cleaning jobs: raw export table in, typed cleaned table out.

Every job except geolocation is a single projection (narrow, no shuffle, one
codegen stage per table). Geolocation collapses many rows per postcode prefix
and is the only cleaning step that shuffles; both of its aggregations combine
map-side first, so a postcode holding a large share of all rows reaches the
shuffle as one partial row per input partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.common import fail_on_repeated
from vitrine.functions.expressions import (
    elapsed_days, parse_timestamp, round_money, zero_pad,
)

# Default texts for missing review titles and messages.
DEFAULT_REVIEW_FILLS = {"review_comment_title": "No title",
                        "review_comment_message": "No comment"}

# Translations added by hand to the category translation table, in this order.
MANUAL_TRANSLATIONS = (
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_food_preparers"),
    ("pc_gamer", "pc_gamer"),
    ("Unknown", "Unknown"),
)

# Category given to products that have none.
UNKNOWN_CATEGORY = "Unknown"

# Raw misspelt column names -> corrected names.
PRODUCT_RENAMES = {"product_name_lenght": "product_name_length",
                   "product_description_lenght": "product_description_length"}

PRODUCT_NUMERIC = ("product_name_length", "product_description_length", "product_photos_qty",
                   "product_weight_g", "product_length_cm", "product_height_cm",
                   "product_width_cm")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers with the postcode prefix zero-padded to five digits; every row kept."""
    return raw.select(
        F.col("customer_id").cast("string"),
        F.col("customer_unique_id").cast("string"),
        zero_pad("CAST(customer_zip_code_prefix AS STRING)").alias("customer_zip_code_prefix"),
        F.col("customer_city").cast("string"),
        F.col("customer_state").cast("string"),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with the postcode prefix zero-padded to five digits; every row kept."""
    return raw.select(
        F.col("seller_id").cast("string"),
        zero_pad("CAST(seller_zip_code_prefix AS STRING)").alias("seller_zip_code_prefix"),
        F.col("seller_city").cast("string"),
        F.col("seller_state").cast("string"),
    )


@dataclass
class GeolocationReport:
    """Row counts observed while collapsing geolocation: filled in once the result runs."""
    raw: Observation
    distinct: Observation

    def counts(self) -> dict[str, int]:
        raw_rows = self.raw.get["rows"]
        distinct_rows = self.distinct.get["rows"]
        return {"raw_rows": raw_rows, "duplicate_rows": raw_rows - distinct_rows}


def geolocation_distinct(raw: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Raw geolocation rows with padded prefixes, exact repeats counted once.

    Rows equal in the five data columns (NULLs equal) collapse to one, keeping
    the smallest ``order_col`` as its position in the export.
    """
    padded = raw.select(
        zero_pad("CAST(geolocation_zip_code_prefix AS STRING)").alias("geolocation_zip_code_prefix"),
        F.col("geolocation_lat").cast("double"),
        F.col("geolocation_lng").cast("double"),
        F.col("geolocation_city").cast("string"),
        F.col("geolocation_state").cast("string"),
        F.col(order_col).alias("_order"),
    )
    return (padded.groupBy("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                           "geolocation_city", "geolocation_state")
            .agg(F.min("_order").alias("_order")))


def clean_geolocation(raw: DataFrame, order_col: str = "line_no",
                      report: bool = False) -> DataFrame | tuple[DataFrame, GeolocationReport]:
    """One row per padded postcode prefix: mean coordinates, first city and first state.

    "First" is the non-NULL value of the earliest deduplicated row by
    ``order_col``, chosen per column. Rows with a NULL prefix are dropped, and
    the result fails to run if a prefix would repeat. With ``report=True`` the
    raw and deduplicated row counts are observed as the result runs and
    returned alongside it.
    """
    raw_obs = Observation("geolocation_raw")
    distinct_obs = Observation("geolocation_distinct")
    source = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows")) if report else raw
    distinct = geolocation_distinct(source, order_col)
    if report:
        distinct = distinct.observe(distinct_obs, F.count(F.lit(1)).alias("rows"))
    city, state = F.col("geolocation_city"), F.col("geolocation_state")
    out = (distinct.where(F.col("geolocation_zip_code_prefix").isNotNull())
           .groupBy("geolocation_zip_code_prefix")
           .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
                F.avg("geolocation_lng").alias("geolocation_lng"),
                F.min_by(city, F.when(city.isNotNull(), F.col("_order"))).alias("geolocation_city"),
                F.min_by(state, F.when(state.isNotNull(), F.col("_order"))).alias("geolocation_state")))
    out = fail_on_repeated(out, ["geolocation_zip_code_prefix"], "geolocation")
    if report:
        return out, GeolocationReport(raw_obs, distinct_obs)
    return out


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Items with a parsed shipping limit and price and freight rounded to cents."""
    return raw.select(
        F.col("order_id").cast("string"),
        F.col("order_item_id").cast("int"),
        F.col("product_id").cast("string"),
        F.col("seller_id").cast("string"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        round_money(F.col("price").cast("double"), 10).alias("price"),
        round_money(F.col("freight_value").cast("double"), 10).alias("freight_value"),
    )


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """Payments typed and rounded to cents; repeated rows are kept."""
    return raw.select(
        F.col("order_id").cast("string"),
        F.col("payment_sequential").cast("int"),
        F.col("payment_type").cast("string"),
        F.col("payment_installments").cast("int"),
        round_money(F.col("payment_value").cast("double"), 12).alias("payment_value"),
    )


def clean_order_reviews(raw: DataFrame, fills: dict[str, str] | None = None) -> DataFrame:
    """Reviews with parsed timestamps; NULL or empty title and message get fixed texts."""
    fills = {**DEFAULT_REVIEW_FILLS, **(fills or {})}

    def filled(name: str):
        c = F.col(name).cast("string")
        return F.when(c.isNull() | (c == ""), F.lit(fills[name])).otherwise(c).alias(name)

    return raw.select(
        F.col("review_id").cast("string"),
        F.col("order_id").cast("string"),
        F.col("review_score").cast("int"),
        filled("review_comment_title"),
        filled("review_comment_message"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date")


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders with five parsed timestamps, actual and promised delivery days and a late flag.

    Day counts are whole elapsed 24-hour periods from purchase, rounded down.
    ``is_late`` compares the two day counts, so a delivery later on the
    estimated day is not late; it is NULL while the order is undelivered.
    """
    typed = raw.select(
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("order_status").cast("string"),
        *[parse_timestamp(name).alias(name) for name in ORDER_TIMESTAMPS],
    )
    delivery = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    target = elapsed_days("order_purchase_timestamp", "order_estimated_delivery_date")
    return (typed.withColumns({"delivery_time_days": delivery,
                               "target_delivery_time_days": target})
            .withColumn("is_late", F.col("delivery_time_days") > F.col("target_delivery_time_days")))


def clean_category_translation(raw: DataFrame, spark: SparkSession | None = None,
                               manual=MANUAL_TRANSLATIONS) -> DataFrame:
    """Translation rows unchanged, plus the manual translations appended unconditionally."""
    spark = spark or raw.sparkSession
    typed = raw.select(F.col("product_category_name").cast("string"),
                       F.col("product_category_name_english").cast("string"))
    extra = spark.createDataFrame(list(manual),
                                  "product_category_name string, product_category_name_english string")
    return typed.unionByName(extra)


def fill_category(raw_products: DataFrame) -> DataFrame:
    """Raw products with the missing category replaced by 'Unknown' and corrected column names."""
    renamed = raw_products.withColumnsRenamed(
        {old: new for old, new in PRODUCT_RENAMES.items() if old in raw_products.columns})
    return renamed.select(
        F.col("product_id").cast("string"),
        F.coalesce(F.col("product_category_name").cast("string"),
                   F.lit(UNKNOWN_CATEGORY)).alias("product_category_name"),
        *[F.col(name).cast("double") for name in PRODUCT_NUMERIC],
    )


def check_lookup(filled_products: DataFrame, lookup: DataFrame) -> int:
    """Raise if joining ``lookup`` on the category name would add product rows; return its row count.

    One aggregation over the small lookup gives its row count and whether any
    name repeats; products are scanned only when some name repeats, since only
    those names can add rows.
    """
    name = "product_category_name"
    per_name = lookup.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    stats = per_name.agg(F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("repeated")).first()
    if stats["repeated"]:
        repeated = per_name.where(F.col("n") > 1).select(name)
        used = filled_products.join(repeated, name, "left_semi").select(name).distinct().collect()
        if used:
            raise ValueError("translation lookup changes product rows; repeated names used by products: "
                             f"{sorted(r[0] for r in used)}")
    return stats["rows"] or 0


def clean_products(raw_products: DataFrame, translation: DataFrame, check: bool = True) -> DataFrame:
    """Products with the filled category and its English name from the cleaned translation.

    The lookup is a left join on the exact category name; the translation
    table is a vocabulary of category names, which Spark broadcasts while it
    is small and otherwise joins by shuffle, splitting hot categories. With ``check`` the job fails when the lookup would change the
    number of product rows (see ``check_lookup``).
    """
    lookup = translation.select("product_category_name", "product_category_name_english")
    if check:
        check_lookup(fill_category(raw_products), lookup)
    return (fill_category(raw_products)
            .join(lookup, "product_category_name", "left")
            .select("product_id", "product_category_name", *PRODUCT_NUMERIC,
                    "product_category_name_english"))
