"""Query jobs over a folder of raw export tables.

Each function takes a SparkSession and the folder holding the raw tables
(``<table>.parquet``) and returns the result as a DataFrame. Most are lazy; jobs that
store tables, print a report or need a checkpoint run those steps when called.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.expressions import parse_timestamp, round_money, zero_pad
from vitrine.operators import (
    active_customers, cleaning, insights, measures, places, purchase_forecast, quality, reports,
)
from vitrine.operators.quality import conform
from vitrine.plans import pipelines
from vitrine.plans.model import Shop
from vitrine.schemas import CLEANED_SCHEMAS, RAW_TABLES, STORED_TABLES
from vitrine.sources.raw import read_raw, raw_tables
from vitrine.sources.storage import checkpoint_dir, new_run_dir, work_dir


# Cleaned tables.
def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers typed, postcode prefixes zero-padded to five digits."""
    return Shop(spark, folder).customers


def clean_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per padded postcode prefix with mean coordinates and first city and state.

    Prints the raw rows, the repeats removed and the prefixes found once the result has run.
    """
    return pipelines.reported_geolocation(*cleaning.clean_geolocation(Shop(spark, folder).raw("geolocation"), report=True))


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with the shipping limit parsed and money rounded to cents."""
    return Shop(spark, folder).order_items


def clean_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments typed and rounded to cents (the order_payment table)."""
    return Shop(spark, folder).order_payment


def clean_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with parsed timestamps and filled titles and messages."""
    return Shop(spark, folder).order_reviews


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with parsed timestamps, delivery day counts and the late flag."""
    return Shop(spark, folder).orders


def clean_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Category translations plus the three manual rows."""
    return Shop(spark, folder).category_name_translation


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with filled category, corrected column names and English category.

    Prints how many have no English category name once the result has run.
    """
    return pipelines.reported_products(Shop(spark, folder).products)


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers typed, postcode prefixes zero-padded to five digits."""
    return Shop(spark, folder).sellers


# Star schema.
def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with the 'city, state' label."""
    return Shop(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: the ten cleaned product columns."""
    return Shop(spark, folder).dim_product


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting calendar, one row per day of 2016-2020."""
    return Shop(spark, folder).dim_date


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item-grain sales fact over all statuses."""
    return Shop(spark, folder).fact_order_items


# Dashboard measures.
def _star(shop: Shop) -> DataFrame:
    return measures.star_orders(shop.order_sales, shop.dim_customer, shop.calendar)


def _star_items(shop: Shop) -> DataFrame:
    return measures.star_items(shop.order_items, shop.orders, shop.order_payment, shop.dim_customer, shop.calendar)


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly dashboard cards with changes over the previous quarter."""
    return measures.kpi_cards(_star(Shop(spark, folder)))


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals of revenue, orders, AOV and customers."""
    return measures.dashboard_totals(_star(Shop(spark, folder)))


def gross_profit_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit per quarter, taking each item's freight as its cost.

    The data carries no purchase costs; freight is the one cost-like amount
    per item. Callers with real costs use ``measures.gross_profit_by_quarter``.
    """
    shop = Shop(spark, folder)
    items = _star_items(shop)
    return measures.gross_profit_by_quarter(items, F.col("freight_value"))


def running_revenue_qtd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue accumulated within each quarter."""
    return measures.running_revenue_qtd(_star(Shop(spark, folder)))


def running_revenue_by_week_of_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue accumulated within each quarter, by week of quarter."""
    return measures.running_revenue_by_week_of_quarter(_star(Shop(spark, folder)))


def _clv(shop: Shop) -> DataFrame:
    return measures.lifetime_value(shop.order_sales, shop.dim_customer)


def avg_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Average customer lifetime value."""
    return measures.avg_clv(_clv(Shop(spark, folder)))


def clv_trend_by_first_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Average lifetime value by first-order quarter."""
    return measures.clv_trend_by_first_quarter(_clv(Shop(spark, folder)))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of persons with more than one valid order."""
    return measures.repeat_customer_rate(_clv(Shop(spark, folder)))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers by customer state, ranked."""
    return measures.revenue_by_state(_star(Shop(spark, folder)))


def quarterly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterly KPIs side by side."""
    shop = Shop(spark, folder)
    checkpoint_dir(spark)
    views = measures.quarterly_kpis(shop.order_sales, shop.dim_customer, shop.calendar)
    return measures.quarterly_scorecard(
        views["kpi_transaction_value_qoq"], views["kpi_customer_acquisition_qoq"],
        views["kpi_customer_retention_qoq"], views["clv_trend_by_first_quarter"])


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders, AOV and customers with month-over-month change."""
    return measures.revenue_by_month(_star(Shop(spark, folder)))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders by day of week."""
    return measures.revenue_by_weekday(_star(Shop(spark, folder)))


def revenue_by_category_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, items and orders per English category and quarter."""
    shop = Shop(spark, folder)
    items = _star_items(shop)
    return measures.revenue_by_category_quarter(items, shop.dim_product)


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: items, orders, revenue and late-delivery rate."""
    return measures.seller_performance(Shop(spark, folder).item_sales)


def delivery_performance_by_state_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Late rate and mean delivery days per customer state and quarter."""
    shop = Shop(spark, folder)
    return measures.delivery_performance_by_state_quarter(shop.orders, shop.customers)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue."""
    shop = Shop(spark, folder)
    return measures.top_products_by_revenue(shop.item_sales, shop.dim_product)


def approx_active_customers_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active customers per quarter."""
    return measures.approx_active_customers_by_quarter(_star(Shop(spark, folder)))


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort members active in each later quarter."""
    shop = Shop(spark, folder)
    return measures.cohort_retention_matrix(shop.order_sales, shop.dim_customer)


def revenue_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and late-delivery rate per seller state and quarter."""
    shop = Shop(spark, folder)
    items = _star_items(shop)
    return measures.revenue_by_seller_state(items, shop.sellers)


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Freight as a share of item value per customer state and quarter."""
    shop = Shop(spark, folder)
    return measures.freight_share_by_state(
        _star_items(shop))


# Operational reports.
def payment_mix_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Payments by type and quarter over valid orders."""
    shop = Shop(spark, folder)
    return reports.payment_mix_by_quarter(shop.order_payment, shop.orders)


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores by late delivery."""
    shop = Shop(spark, folder)
    return reports.review_score_by_lateness(shop.order_reviews, shop.orders)


def review_response_time_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from review creation to answer, per score."""
    return reports.review_response_time_by_score(Shop(spark, folder).order_reviews)


def customer_geo_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their postcode's coordinates, city and state."""
    shop = Shop(spark, folder)
    return reports.customer_geo_enrichment(shop.customers, shop.geolocation)


def seller_geo_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with their postcode's coordinates, city and state."""
    shop = Shop(spark, folder)
    return reports.seller_geo_enrichment(shop.sellers, shop.geolocation)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive valid orders of each person."""
    shop = Shop(spark, folder)
    return reports.customer_order_gaps(shop.order_sales, shop.dim_customer)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each order's items cost against everything paid for it."""
    shop = Shop(spark, folder)
    return insights.payment_reconciliation(shop.order_items, shop.order_payment)


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where each person lived and when, by the postcodes of their orders."""
    shop = Shop(spark, folder)
    return insights.customer_address_history(shop.orders, shop.customers)


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, freight, delivery time and lateness from seller state to customer state."""
    shop = Shop(spark, folder)
    return insights.shipping_lanes(shop.order_items, shop.orders, shop.customers, shop.sellers, shop.geolocation)


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product categories in the same order, and how much more often than by chance."""
    shop = Shop(spark, folder)
    return insights.categories_bought_together(shop.order_items, shop.orders, shop.dim_product)


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each order of 2018 onwards arrives late, learned from earlier deliveries."""
    return insights.late_delivery_risk(Shop(spark, folder).orders)


def gross_margin_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, purchase cost, profit and margin per quarter, at the costs that held when items were bought."""
    costs = read_raw(spark, folder, "product_costs").select(
        "product_id", parse_timestamp("valid_from").alias("valid_from"), round_money("unit_cost").alias("unit_cost"))
    return insights.gross_margin_by_quarter(_star_items(Shop(spark, folder)), costs)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, order value and customers at every grain of state, category and quarter."""
    shop = Shop(spark, folder)
    checkpoint_dir(spark)
    return measures.sales_cube(_star_items(shop), shop.dim_product)


def trailing_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers of the last week, month, quarter and year on every day, from stored daily summaries."""
    target = new_run_dir(spark, "active_customers")
    active_customers.add_daily_customers(_star(Shop(spark, folder)), target)
    return active_customers.trailing_active_customers(spark, target)


def supply_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How far goods travel, and how far the nearest seller of the same category is, per state and category."""
    shop = Shop(spark, folder)
    checkpoint_dir(spark)
    return places.supply_gaps(shop.order_items, shop.orders, shop.customers, shop.sellers, shop.products, shop.geolocation)


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of spellings that probably mean the same city."""
    shop = Shop(spark, folder)
    checkpoint_dir(spark)
    occurrences = [shop.raw(table).select(F.col(f"{prefix}_city").alias("city"), F.col(f"{prefix}_state").alias("state"),
                                          zero_pad(f"{prefix}_zip_code_prefix").alias("postcode"))
                   for table, prefix in (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation"))]
    return places.city_spellings(reduce(DataFrame.unionByName, occurrences))


# Profiling and data quality.
def _raw(shop: Shop) -> dict[str, DataFrame]:
    return {name: shop.raw(name) for name in RAW_TABLES}


def _cleaned(shop: Shop) -> dict[str, DataFrame]:
    return {name: shop.cleaned(name) for name in STORED_TABLES}


def row_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tables present and their row counts."""
    return quality.row_count_report(raw_tables(spark, folder))


def duplicate_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row duplicates per raw table."""
    return quality.duplicate_count_report(_raw(Shop(spark, folder)))


def null_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL values per column of every raw table."""
    return quality.null_count_report(_raw(Shop(spark, folder)))


def table_info_report(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-NULL count per column of the cleaned tables."""
    shop = Shop(spark, folder)
    tables = {name: conform(shop.cleaned(name), CLEANED_SCHEMAS[name]) for name in STORED_TABLES}
    return quality.table_info_report(tables)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with exact quartiles of the cleaned numeric columns."""
    return quality.describe_numeric(_cleaned(Shop(spark, folder)))


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with approximate quartiles of the cleaned numeric columns."""
    return quality.approx_describe_numeric(_cleaned(Shop(spark, folder)))


def value_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of payment type, review score, order status and late flag."""
    return quality.value_counts_report(_cleaned(Shop(spark, folder)))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values of the cleaned tables' intended grains."""
    return quality.check_unique_keys(_cleaned(Shop(spark, folder)))


def translation_join_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated translated names that products use."""
    shop = Shop(spark, folder)
    return quality.translation_join_check(shop.category_name_translation, shop.raw("products"))


def unmatched_category_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products still without an English category."""
    return quality.unmatched_category_count(Shop(spark, folder).products)


def missing_translation_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories absent from the raw translation table."""
    shop = Shop(spark, folder)
    return quality.missing_translation_keys(shop.raw("products"), shop.raw("category_translation"))


def rows_with_null_category(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products without a category."""
    return quality.rows_with_null(Shop(spark, folder).raw("products"), "product_category_name")


def duplicate_first_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with more than one payment numbered 1."""
    return quality.duplicate_first_payments(Shop(spark, folder).order_payment)


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows per relationship of the raw export."""
    return quality.referential_integrity_report(_raw(Shop(spark, folder)))


def calendar_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders before, inside and after the reporting calendar."""
    shop = Shop(spark, folder)
    return quality.calendar_coverage_report(shop.orders, shop.calendar.start, shop.calendar.end)


def preview_head(spark: SparkSession, folder: str) -> DataFrame:
    """First five cleaned geolocation rows by prefix."""
    return quality.head(Shop(spark, folder).geolocation, ["geolocation_zip_code_prefix"])


def preview_head_and_tail(spark: SparkSession, folder: str) -> DataFrame:
    """First and last five cleaned order items by key."""
    return quality.head_and_tail(Shop(spark, folder).order_items, ["order_id", "order_item_id"])


# Whole jobs. Their stored tables live in the session's shared checkpoint
# folder, at a location derived from the input folder, so a rerun on the same
# input replaces the same tables.
def _store(spark: SparkSession, kind: str, folder: str) -> str:
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return work_dir(spark, kind, digest)


def load_cleaned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the nine raw tables and replace the stored cleaned tables; row counts per table."""
    return pipelines.load_cleaned_tables(spark, folder, _store(spark, "cleaned", folder))


def load_and_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned tables and count the rows that break each rule, in the same pass."""
    return pipelines.load_and_check(spark, folder, _store(spark, "cleaned", folder))


def register_star_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned tables, then create or replace the star and KPI views over them."""
    target = _store(spark, "cleaned", folder)
    pipelines.load_cleaned_tables(spark, folder, target, report=False)
    return pipelines.register_star_views(spark, target)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned tables, then rebuild and store every dashboard table."""
    cleaned = _store(spark, "cleaned", folder)
    pipelines.load_cleaned_tables(spark, folder, cleaned, report=False)
    return pipelines.dashboard_refresh(spark, cleaned, _store(spark, "dashboard", folder))


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store every dashboard panel, and return the stored values as one long table.

    As in ``gross_profit_by_quarter``, an item's freight is taken as its cost.
    """
    return pipelines.dashboard_export(Shop(spark, folder), _store(spark, "dashboard_export", folder), F.col("freight_value"))
