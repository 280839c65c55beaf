"""Questions across the cleaned tables: payments owed, moves of customers, routes and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.expressions import pct_of, rounded_ratio
from vitrine.operators.common import is_valid_order

EARTH_RADIUS_KM = 6371.0


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with items or payments: their sums, and what was paid beyond the items' value.

    Payment rows equal in every column are copies made by the export and count once.
    A side that an order lacks is NULL, and counts as 0 in ``difference``. Payments are shuffled
    once, by order, for both steps.
    """
    owed = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(21,2)").alias("item_value"))
    paid = payments.repartition("order_id").distinct().groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(22,2)").alias("paid_value"))
    difference = F.coalesce("paid_value", F.lit(0)) - F.coalesce("item_value", F.lit(0))
    return owed.join(paid, "order_id", "full").select(
        "order_id", "item_value", "paid_value", difference.cast("decimal(23,2)").alias("difference"))


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person, the postcodes they ordered from: one row per run of orders with the same one.

    Orders follow each other by purchase time, then order_id. Returning to an earlier
    postcode starts a new stay. All steps share one shuffle by person.
    """
    dated = (orders.select("customer_id", "order_id", F.col("order_purchase_timestamp").alias("_at"))
             .join(customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix"), "customer_id"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("_at", "order_id")
    postcode = F.col("customer_zip_code_prefix")
    moved = (F.row_number().over(in_order) == 1) | ~postcode.eqNullSafe(F.lag(postcode).over(in_order))
    stays = (dated.withColumn("_moved", moved.cast("int"))
             .withColumn("stay_number", F.sum("_moved").over(
                 in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
             .groupBy("customer_unique_id", "stay_number")
             .agg(F.first("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
                  F.min("_at").alias("valid_from"), F.count(F.lit(1)).alias("orders")))
    next_stay = F.lead("stay_number").over(Window.partitionBy("customer_unique_id").orderBy("stay_number"))
    next_from = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("stay_number"))
    return stays.select("customer_unique_id", "stay_number", "customer_zip_code_prefix", "valid_from",
                        next_from.alias("valid_to"), next_stay.isNull().alias("is_current"), "orders")


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points given in degrees; NULL if a coordinate is."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    chord = (F.pow(F.sin((lat2 - lat1) / 2), 2)
             + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2))
    # Rounding can take opposite points just over 1; `least` alone would turn NULL into 1.
    return F.when(chord.isNotNull(), F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM))


def shipping_lanes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                   geolocation: DataFrame) -> DataFrame:
    """Per seller state and customer state: items, distance, freight, delivery days and late share.

    Counts delivered orders. Items are summed per pair of postcodes first, so that
    coordinates are looked up, and distances computed, once per pair.
    """
    delivered = (orders.where(F.col("is_late").isNotNull())
                 .select("order_id", "customer_id", "is_late", "delivery_time_days")
                 .join(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id"))
    pairs = (items.select("order_id", "seller_id", "freight_value")
             .join(delivered, "order_id")
             .join(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id")
             .groupBy("seller_state", "customer_state", "seller_zip_code_prefix", "customer_zip_code_prefix")
             .agg(F.count(F.lit(1)).alias("_items"), F.sum("freight_value").alias("_freight"),
                  F.sum("delivery_time_days").alias("_days"), F.count_if("is_late").alias("_late")))

    def places(side: str) -> DataFrame:
        return geolocation.select(F.col("geolocation_zip_code_prefix").alias(f"{side}_zip_code_prefix"),
                                  F.col("geolocation_lat").alias(f"_{side}_lat"),
                                  F.col("geolocation_lng").alias(f"_{side}_lng"))

    km = distance_km(*[F.col(c) for c in ("_seller_lat", "_seller_lng", "_customer_lat", "_customer_lng")])
    located = (pairs.join(places("seller"), "seller_zip_code_prefix", "left")
               .join(places("customer"), "customer_zip_code_prefix", "left").withColumn("_km", km))
    lanes = located.groupBy("seller_state", "customer_state").agg(
        F.sum("_items").alias("items"),
        F.coalesce(F.sum(F.when(F.col("_km").isNotNull(), F.col("_items"))), F.lit(0)).alias("located_items"),
        F.sum(F.col("_km") * F.col("_items")).alias("_km"), F.sum("_freight").alias("_freight"),
        F.sum("_days").alias("_days"), F.sum("_late").alias("_late"))
    return lanes.select(
        "seller_state", "customer_state", "items", "located_items",
        F.when(F.col("located_items") > 0, F.col("_km") / F.col("located_items")).alias("avg_distance_km"),
        rounded_ratio("_freight", "items", 2, 0).alias("avg_freight"),
        rounded_ratio("_days", "items").alias("avg_delivery_days"),
        pct_of("_late", "items").alias("late_rate_pct"))


def categories_bought_together(items: DataFrame, orders: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Pairs of categories in the same valid order, and how much more often than by chance (``lift``).

    An order gives at most one row per pair of its categories, of which there are a few
    dozen in all. Windows run over the counted pairs only.
    """
    category = F.col("product_category_name_english")
    baskets = (items.select("order_id", "product_id")
               .join(orders.where(is_valid_order()).select("order_id"), "order_id")
               .join(dim_prod.select("product_id", category), "product_id", "left")
               .groupBy("order_id").agg(F.array_sort(F.collect_set(category)).alias("_found")))
    # Each order also counts once for itself (NULL, NULL) and once for each category (a, a).
    counted = (baskets.select("_found", F.explode(F.concat(F.array(F.lit(None).cast("string")), "_found")).alias("category_a"))
               .select("category_a", F.explode(F.when(F.col("category_a").isNull(), F.array(F.lit(None).cast("string")))
                                               .otherwise(F.filter("_found", lambda c: c >= F.col("category_a")))).alias("category_b"))
               .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders_together")))
    together = F.col("orders_together")
    alone = F.when(F.col("category_a") == F.col("category_b"), together)
    return (counted.withColumns({
                "orders_a": F.max(alone).over(Window.partitionBy("category_a")),
                "orders_b": F.max(alone).over(Window.partitionBy("category_b")),
                "_orders": F.max(F.when(F.col("category_a").isNull(), together)).over(Window.partitionBy())})
            .where(F.col("category_a") < F.col("category_b"))
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b",
                    (together.cast("double") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def late_delivery_risk(orders: DataFrame, since: str = "2018-01-01") -> DataFrame:
    """How likely each order purchased from ``since`` on is to arrive after its promised day.

    Learns how long deliveries take from the orders both purchased and delivered before
    ``since``: an order is as likely to be late as those deliveries were to take longer than
    the days promised for it. Only the purchase time and the promise of a scored order count.
    One is added to the late and to the punctual orders, so nothing is certain. An order without
    a promise can't be late and gets the least risk.
    """
    start = F.lit(since).cast("timestamp_ntz")
    known = orders.where((F.col("order_purchase_timestamp") < start) & (F.col("order_delivered_customer_date") < start))
    new = orders.where(F.col("order_purchase_timestamp") >= start).select("order_id", F.col("target_delivery_time_days").alias("days"))
    # One row per number of days, however many orders there are.
    days = (known.groupBy(F.col("delivery_time_days").alias("days")).agg(F.count("*").alias("n"))
            .unionByName(new.select("days", F.lit(0).cast("long").alias("n")).distinct())
            .groupBy("days").agg(F.sum("n").alias("n")))
    longer = F.sum("n").over(Window.orderBy("days").rangeBetween(1, Window.unboundedFollowing))
    risk = days.select("days", (
        (F.coalesce(F.when(F.col("days").isNotNull(), longer), F.lit(0)) + 1) / (F.sum("n").over(Window.partitionBy()) + 2)).alias("late_probability"))
    return new.join(risk, new["days"].eqNullSafe(risk["days"])).select("order_id", "late_probability")


def gross_margin_by_quarter(items: DataFrame, costs: DataFrame) -> DataFrame:
    """Per purchase quarter: item revenue, what the items cost when they were bought, profit and margin.

    A row of ``costs`` (product_id, valid_from, unit_cost) holds until the product's next one.
    Items bought before their product's first cost, or whose product has none, are counted
    apart and are in no sum. ``items`` are rows of the item star; freight isn't counted.
    """
    periods = costs.select("product_id", "valid_from", "unit_cost", F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")).alias("valid_until"))
    bought = F.col("order_purchase_timestamp")
    holds = ((items["product_id"] == periods["product_id"]) & (bought >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (bought < F.col("valid_until"))))
    known = F.col("unit_cost").isNotNull()
    return (items.join(periods, holds, "left").groupBy("year", "quarter", "year_quarter")
            .agg(F.count("*").alias("items"), F.count_if(~known).alias("items_without_cost"),
                 F.sum(F.when(known, F.col("price"))).cast("decimal(21,2)").alias("revenue"),
                 F.sum("unit_cost").cast("decimal(21,2)").alias("cost"))
            .withColumn("gross_profit", (F.col("revenue") - F.col("cost")).cast("decimal(22,2)"))
            .withColumn("gross_margin_pct", pct_of("gross_profit", "revenue", 2, 2))
            .orderBy("year", "quarter"))


def unusual_sales_days(daily: DataFrame, weeks: int = 8) -> DataFrame:
    """``daily`` (customer_state, order_date, orders) with ``is_unusual``: far more orders than usual that day.

    Usual is the median of the same state and weekday in the ``weeks`` weeks before and after, so
    that neither seasons nor weekends stand out, and one odd day doesn't move it. A day is
    unusual at over three times that, if chance doesn't explain it: counts of orders vary by
    about the root of their mean, so their roots vary by half an order wherever they are.
    """
    day = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    same_weekday = Window.partitionBy("customer_state", F.dayofweek("order_date")).orderBy(day).rangeBetween(-7 * weeks, 7 * weeks)
    # A window holds at most one day for each week.
    return (daily.withColumn("_near", F.sort_array(F.collect_list("orders").over(same_weekday)))
            .withColumn("_usual", F.element_at("_near", F.ceil(F.size("_near") / 2).cast("int")))
            .select("customer_state", "order_date", "orders",
                    ((F.col("orders") > 3 * F.col("_usual")) & (F.sqrt("orders") - F.sqrt("_usual") > 2.5)).alias("is_unusual")))
