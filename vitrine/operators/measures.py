"""Dashboard measures: the tables behind the report's cards, trend lines and panels.

The star is the sales fact restricted to valid orders, joined to the customer
dimension (orders without a customer row drop out) and to the calendar.
Measures at order or person level read the order-grain star, where each row
is one order and carries its fact value; measures by product or seller read the
item grain with each item's repeat weight. Every measure aggregates with
partial aggregation before its shuffle; windows run only over aggregated rows
(days of a quarter, weeks, months, quarters, states).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.expressions import (
    day_of_week, padded_name, pct_change, pct_of, quarter_index, rounded_ratio, year_month,
    year_quarter,
)
from vitrine.operators.common import is_valid_order
from vitrine.operators import kpis
from vitrine.operators.kpis import kpi_customer_lifetime_value
from vitrine.operators.star import (
    DEFAULT_CALENDAR, ORDER_COLUMNS, Calendar, item_sales as sold_items, with_calendar, with_person,
)


def star_orders(order_sales: DataFrame, dim_cust: DataFrame,
                calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Order-grain star: valid orders with a customer row, purchased inside the calendar."""
    valid = order_sales.where(is_valid_order())
    return with_calendar(with_person(valid, dim_cust, "customer_state"), calendar)


def star_items(items: DataFrame, orders: DataFrame, payments: DataFrame, dim_cust: DataFrame,
               calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Item-grain star with ``copies`` (fact rows per item), same filters as ``star_orders``.

    Customers join the orders, one row each, before the items come in. So items are
    shuffled by order_id alone, and groupings that contain it need no further shuffle.
    """
    dated = with_calendar(with_person(orders.where(is_valid_order()), dim_cust, "customer_state"), calendar)
    return sold_items(items, dated, payments, (*ORDER_COLUMNS, "customer_unique_id", "customer_state", "purchase_date",
                                               "year", "quarter", "year_quarter"))


def _order_measures() -> list[Column]:
    return [F.sum("order_value").cast("decimal(21,2)").alias("total_revenue"),
            F.count(F.lit(1)).alias("total_orders")]


def _aov() -> Column:
    return rounded_ratio("total_revenue", "total_orders", 2, 0).alias("aov")


def kpi_cards(star: DataFrame) -> DataFrame:
    """Per quarter: revenue, orders, AOV and customers, each with its change over the previous row."""
    quarterly = (star.groupBy("year", "quarter", "year_quarter")
                 .agg(*_order_measures(),
                      F.count_distinct("customer_unique_id").alias("customers"))
                 .withColumn("aov", _aov()))
    w = Window.orderBy("year", "quarter")
    measured = ("total_revenue", "total_orders", "aov", "customers")
    quarterly = quarterly.withColumns({f"_prev_{m}": F.lag(m).over(w) for m in measured})

    def change(name: str, scale: int) -> Column:
        return pct_change(name, f"_prev_{name}", scale).alias(f"{name.split('_')[-1]}_qoq_pct")

    return quarterly.select(
        "year", "quarter", "year_quarter", "total_revenue", "total_orders", "aov", "customers",
        change("total_revenue", 2), change("total_orders", 0), change("aov", 2),
        change("customers", 0),
    ).orderBy("year", "quarter")


def kpi_cards_with_profit(star: DataFrame, star_item_rows: DataFrame, cost: Column) -> DataFrame:
    """``kpi_cards`` with a gross profit card: profit, margin and the profit's change over the previous row.

    ``cost`` is what one item costs, see ``gross_profit_by_quarter``.
    """
    profit = gross_profit_by_quarter(star_item_rows, cost).select(
        "year_quarter", "gross_profit", "gross_profit_margin_pct", "gross_profit_qoq_pct")
    return kpi_cards(star).join(profit, "year_quarter").orderBy("year", "quarter")


def dashboard_totals(star: DataFrame) -> DataFrame:
    """One row of grand totals: revenue, orders, AOV recomputed at this grain, customers."""
    return (star.agg(*_order_measures(),
                     F.count_distinct("customer_unique_id").alias("customers"))
            .select("total_revenue", "total_orders", _aov(), "customers"))


def gross_profit_by_quarter(star_item_rows: DataFrame, cost: Column) -> DataFrame:
    """Per quarter: revenue, the caller's item cost, gross profit and margin %.

    ``cost`` is a decimal expression over item-star columns giving one item's
    cost; the data holds no costs, so there is no default.
    """
    weight = F.col("copies")
    quarterly = (star_item_rows
                 .groupBy("year", "quarter", "year_quarter")
                 .agg(F.sum(F.col("total_item_value") * weight).cast("decimal(21,2)").alias("total_revenue"),
                      F.sum(cost * weight).cast("decimal(21,2)").alias("total_cost")))
    profit = (F.col("total_revenue") - F.col("total_cost")).cast("decimal(22,2)")
    w = Window.orderBy("year", "quarter")
    return (quarterly.withColumn("gross_profit", profit)
            .withColumn("_prev", F.lag("gross_profit").over(w))
            .select("year", "quarter", "year_quarter", "total_revenue", "total_cost", "gross_profit",
                    pct_of("gross_profit", "total_revenue", 2, 2)
                    .alias("gross_profit_margin_pct"),
                    pct_change("gross_profit", "_prev", 2)
                    .alias("gross_profit_qoq_pct"))
            .orderBy("year", "quarter"))


def running_revenue_qtd(star: DataFrame) -> DataFrame:
    """Daily revenue and its running total within the quarter; days without sales have no row."""
    daily = (star.groupBy(F.col("purchase_date").alias("full_date"), "year_quarter")
             .agg(F.sum("order_value").cast("decimal(21,2)").alias("daily_revenue")))
    w = (Window.partitionBy("year_quarter").orderBy("full_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("revenue_qtd", F.sum("daily_revenue").over(w).cast("decimal(21,2)"))
            .orderBy("full_date"))


def week_of_quarter(day: Column) -> Column:
    """1 for the first seven days of the quarter, up to 14."""
    return (F.floor(F.datediff(day, F.trunc(day, "quarter")) / 7) + 1).cast("int")


def running_revenue_by_week_of_quarter(star: DataFrame) -> DataFrame:
    """Weekly revenue by week of quarter and its running total within the quarter."""
    weekly = (star.groupBy("year_quarter", week_of_quarter(F.col("purchase_date")).alias("week_of_quarter"))
              .agg(F.sum("order_value").cast("decimal(21,2)").alias("weekly_revenue")))
    w = (Window.partitionBy("year_quarter").orderBy("week_of_quarter")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (weekly.withColumn("revenue_to_date", F.sum("weekly_revenue").over(w).cast("decimal(21,2)"))
            .orderBy("year_quarter", "week_of_quarter"))


def avg_clv(clv: DataFrame) -> DataFrame:
    """One row: persons, total lifetime value and its mean."""
    return (clv.agg(F.count(F.lit(1)).alias("customers"),
                    F.sum("customer_lifetime_value").cast("decimal(21,2)").alias("total_clv"))
            .select("customers", "total_clv",
                    rounded_ratio("total_clv", "customers", 2, 0).alias("avg_clv")))


def clv_trend_by_first_quarter(clv: DataFrame) -> DataFrame:
    """Mean lifetime value and repeat persons by the quarter of each person's first order."""
    return (clv.groupBy(year_quarter("first_order_date").alias("year_quarter"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("customer_lifetime_value").alias("_total"),
                 F.count_if("is_repeat_customer").alias("repeat_customers"))
            .select("year_quarter", "customers",
                    rounded_ratio("_total", "customers", 2, 0).alias("avg_clv"),
                    "repeat_customers")
            .orderBy("year_quarter"))


def repeat_customer_rate(clv: DataFrame) -> DataFrame:
    """One row: persons, repeat persons and their share in percent."""
    return (clv.agg(F.count(F.lit(1)).alias("customers"),
                    F.count_if("is_repeat_customer").alias("repeat_customers"))
            .select("customers", "repeat_customers",
                    pct_of("repeat_customers", "customers").alias("repeat_customer_rate_pct")))


def revenue_by_state(star: DataFrame, top: int | None = None) -> DataFrame:
    """Revenue, orders and customers per customer state, ranked by revenue (ties share a rank)."""
    per_state = (star.groupBy("customer_state")
                 .agg(*_order_measures(),
                      F.count_distinct("customer_unique_id").alias("customers")))
    ranked = per_state.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("revenue_rank") <= top)
    return ranked.orderBy("revenue_rank", "customer_state")


def quarterly_kpis(order_sales: DataFrame, dim_cust: DataFrame,
                   calendar: Calendar = DEFAULT_CALENDAR) -> dict[str, DataFrame]:
    """The four KPI views, the lifetime value trend and the order-grain star, sharing one pass.

    The valid order-grain sales, with their person where there is a customer row, are
    checkpointed once (in the shared checkpoint folder); every KPI then reads those
    instead of repeating the item aggregation and the joins. The returned ``star``
    (persons' valid orders inside the calendar) feeds the dashboard measures.
    """
    person = dim_cust.select("customer_id", "customer_unique_id", "customer_state")
    sales = kpis.valid_sales(order_sales).join(person, "customer_id", "left").select(
        "order_status", "order_purchase_timestamp", "order_value", "customer_unique_id",
        "customer_state").checkpoint(eager=True)
    people = sales.where(F.col("customer_unique_id").isNotNull())
    clv = kpis.lifetime_value_of(people, ordered=False)
    return {
        "kpi_transaction_value_qoq": kpis.kpi_transaction_value_qoq(sales, calendar),
        "kpi_customer_acquisition_qoq": kpis.new_customers_growth(
            kpis.quarterly_new_customers(kpis.first_orders_of(people), calendar)),
        "kpi_customer_retention_qoq": kpis.retention_of(people, calendar),
        "kpi_customer_lifetime_value": clv,
        "clv_trend_by_first_quarter": clv_trend_by_first_quarter(clv),
        "star": with_calendar(people, calendar),
    }


def quarterly_scorecard(value_qoq: DataFrame, acquisition: DataFrame, retention: DataFrame,
                        clv_trend: DataFrame) -> DataFrame:
    """The quarterly KPI tables side by side, one row per quarter of the transaction value KPI."""
    return (value_qoq.select("year_quarter", "total_transaction_value", "total_orders", "aov",
                             "transaction_value_growth_pct")
            .join(acquisition.select("year_quarter", "new_customers", "acquisition_growth_pct"),
                  "year_quarter", "left")
            .join(retention.select("year_quarter", "active_customers", "retained_customers",
                                   "retention_rate_pct"), "year_quarter", "left")
            .join(clv_trend.select("year_quarter", "avg_clv"), "year_quarter", "left")
            .orderBy("year_quarter"))


def revenue_by_month(star: DataFrame) -> DataFrame:
    """Per month with sales: revenue, orders, AOV, customers and change over the previous month row."""
    monthly = (star.groupBy(year_month("purchase_date").alias("year_month"))
               .agg(*_order_measures(), F.count_distinct("customer_unique_id").alias("customers")))
    monthly = monthly.withColumn("_prev", F.lag("total_revenue").over(Window.orderBy("year_month")))
    return (monthly.select("year_month", "total_revenue", "total_orders", _aov(), "customers",
                           pct_change("total_revenue", "_prev", 2).alias("revenue_mom_pct"))
            .orderBy("year_month"))


def revenue_by_weekday(star: DataFrame) -> DataFrame:
    """Revenue, orders and AOV per day of week (Sunday 0), with name and weekend flag."""
    dow = day_of_week("purchase_date")
    per_day = (star.groupBy(dow.alias("day_of_week"))
               .agg(*_order_measures(), F.min("purchase_date").alias("_a_day")))
    return (per_day.select("day_of_week", padded_name("_a_day", "EEEE").alias("day_name"),
                           F.col("day_of_week").isin(0, 6).alias("is_weekend"),
                           "total_revenue", "total_orders", _aov())
            .orderBy("day_of_week"))


def revenue_by_category_quarter(star_item_rows: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Revenue, fact rows and orders per English category and quarter; unknown products keep their rows.

    Items are first reduced to one row per (quarter, order, product), so the
    product lookup joins at most one row per product of an order.
    """
    per_order_product = (star_item_rows
                         .groupBy("year_quarter", "order_id", "product_id")
                         .agg(F.sum(F.col("total_item_value") * F.col("copies")).alias("_value"),
                              F.sum("copies").alias("_rows")))
    categories = dim_prod.select("product_id", "product_category_name_english")
    with_cat = per_order_product.join(categories, "product_id", "left")
    return (with_cat.groupBy("year_quarter", "product_category_name_english")
            .agg(F.sum("_value").cast("decimal(21,2)").alias("total_revenue"),
                 F.sum("_rows").cast("long").alias("item_rows"),
                 F.count_distinct("order_id").alias("total_orders"))
            .orderBy("year_quarter", "product_category_name_english"))


def seller_performance(item_sales: DataFrame) -> DataFrame:
    """Per seller over valid orders: fact rows, orders, revenue, delivered and late orders, late rate."""
    valid = item_sales.where(is_valid_order())
    per_seller_order = (valid.groupBy("seller_id", "order_id")
                        .agg(F.sum("copies").alias("_rows"),
                             F.sum(F.col("total_item_value") * F.col("copies")).alias("_value"),
                             F.max("is_late").alias("is_late")))
    return (per_seller_order.groupBy("seller_id")
            .agg(F.sum("_rows").cast("long").alias("item_rows"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("_value").cast("decimal(21,2)").alias("total_revenue"),
                 F.count("is_late").alias("delivered_orders"),
                 F.count_if("is_late").alias("late_orders"))
            .withColumn("late_rate_pct", pct_of("late_orders", "delivered_orders"))
            .orderBy("seller_id"))


def top_products_by_revenue(item_sales: DataFrame, dim_prod: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue over valid orders (ties by product_id)."""
    valid = item_sales.where(is_valid_order())
    per_product = (valid.groupBy("product_id")
                   .agg(F.sum(F.col("total_item_value") * F.col("copies")).cast("decimal(21,2)")
                        .alias("total_revenue"),
                        F.sum("copies").cast("long").alias("item_rows")))
    top = per_product.orderBy(F.desc("total_revenue"), "product_id").limit(n)
    # ``top`` holds at most n rows, so it is broadcast to the products. Those without a product
    # row find no name there and keep their own row.
    name = "product_category_name_english"
    found = dim_prod.select("product_id", name).join(F.broadcast(top), "product_id")
    named = (top.withColumn(name, F.lit(None).cast("string")).unionByName(found)
             .groupBy("product_id", "total_revenue", "item_rows").agg(F.max(name).alias(name)))
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), "product_id"))
    return (named.select(rank.cast("int").alias("product_rank"), "product_id",
                         "product_category_name_english", "total_revenue", "item_rows")
            .orderBy("product_rank"))


def delivery_performance_by_state_quarter(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and purchase quarter: delivered and late orders, late rate, mean day counts."""
    delivered = orders.where(F.col("is_late").isNotNull()).select(
        "customer_id", "is_late", "delivery_time_days", "target_delivery_time_days",
        year_quarter("order_purchase_timestamp").alias("year_quarter"))
    joined = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    agg = (joined.groupBy("customer_state", "year_quarter")
           .agg(F.count(F.lit(1)).alias("delivered_orders"),
                F.count_if("is_late").alias("late_orders"),
                F.sum("delivery_time_days").alias("_days"),
                F.sum("target_delivery_time_days").alias("_target")))
    return (agg.select("customer_state", "year_quarter", "delivered_orders", "late_orders",
                       pct_of("late_orders", "delivered_orders").alias("late_rate_pct"),
                       rounded_ratio("_days", "delivered_orders").alias("avg_delivery_days"),
                       rounded_ratio("_target", "delivered_orders").alias("avg_target_days"))
            .orderBy("customer_state", "year_quarter"))


def approx_active_customers_by_quarter(star: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per quarter: a HyperLogLog++ estimate of distinct active persons (standard error ``relative_sd``).

    Each task keeps one fixed-size sketch per quarter, so the cost does not
    grow with the number of persons.
    """
    return (star.groupBy("year", "quarter", "year_quarter")
            .agg(F.approx_count_distinct("customer_unique_id", rsd=relative_sd)
                 .cast("double").alias("active_customers_estimate"))
            .orderBy("year", "quarter"))


def cohort_retention_matrix(order_sales: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per first-order quarter and quarter offset: cohort members active then, and cohort size.

    One shuffle by person collects each person's set of active quarters (its
    size is bounded by the quarters the data spans); cohorts and offsets come
    from the set, and a final aggregation counts them.
    """
    people = with_person(order_sales.where(is_valid_order()), dim_cust)
    sets = (people.groupBy("customer_unique_id")
            .agg(F.collect_set(quarter_index("order_purchase_timestamp")).alias("quarters")))
    cohort = F.array_min("quarters")
    rows = sets.select(cohort.alias("cohort"), F.explode("quarters").alias("q"))
    counts = (rows.groupBy("cohort", (F.col("q") - F.col("cohort")).cast("int").alias("quarter_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("quarter_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    year = F.floor((F.col("cohort") - 1) / 4).cast("int")
    label = F.format_string("%04d-Q%d", year, (F.col("cohort") - year * 4).cast("int"))
    return (counts.select(label.alias("cohort_quarter"), "quarter_offset", "active_customers",
                          size.alias("cohort_size"))
            .orderBy("cohort_quarter", "quarter_offset"))


def lifetime_value(order_sales: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """The lifetime value view without its presentation sort, for further aggregation."""
    return kpi_customer_lifetime_value(order_sales, dim_cust, ordered=False)


def revenue_by_seller_state(star_item_rows: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and quarter: revenue, fact rows, orders, delivered and late orders, late rate.

    Items are first reduced to one row per (quarter, seller, order); the seller
    lookup then joins one row per seller of an order.
    """
    per_seller_order = (star_item_rows
                        .groupBy("year_quarter", "seller_id", "order_id")
                        .agg(F.sum(F.col("total_item_value") * F.col("copies")).alias("_value"),
                             F.sum("copies").alias("_rows"), F.max("is_late").alias("is_late")))
    with_state = per_seller_order.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    per_state_order = (with_state.groupBy("seller_state", "year_quarter", "order_id")
                       .agg(F.sum("_value").alias("_value"), F.sum("_rows").alias("_rows"),
                            F.max("is_late").alias("is_late")))
    return (per_state_order.groupBy("seller_state", "year_quarter")
            .agg(F.sum("_value").cast("decimal(21,2)").alias("total_revenue"),
                 F.sum("_rows").cast("long").alias("item_rows"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.count("is_late").alias("delivered_orders"),
                 F.count_if("is_late").alias("late_orders"))
            .withColumn("late_rate_pct", pct_of("late_orders", "delivered_orders"))
            .orderBy("seller_state", "year_quarter"))


def freight_share_by_state(star_item_rows: DataFrame) -> DataFrame:
    """Per customer state and quarter: item value, freight, and freight as a share of item value."""
    agg = (star_item_rows.groupBy("customer_state", "year_quarter")
           .agg(F.sum(F.col("total_item_value") * F.col("copies")).cast("decimal(21,2)").alias("total_value"),
                F.sum(F.col("freight_value") * F.col("copies")).cast("decimal(21,2)").alias("total_freight")))
    return (agg.withColumn("freight_share_pct",
                           pct_of("total_freight", "total_value", 2, 2))
            .orderBy("customer_state", "year_quarter"))


def daily_orders_by_state(star: DataFrame) -> DataFrame:
    """Orders per customer state and purchase date; days without orders have no row."""
    return (star.groupBy("customer_state", F.col("purchase_date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders")))


def sales_measures(star_item_rows: DataFrame, by: list[str] | tuple = (), cost: Column | None = None) -> DataFrame:
    """Revenue, orders, AOV and customers at any grain; with ``cost``, gross profit and margin too.

    ``by`` is any list of item-star columns (such as ``["customer_state"]``,
    ``["year_quarter", "seller_id"]``); an empty list gives the grand total.
    AOV and margin are recomputed at the chosen grain, never averaged.
    ``cost`` is a decimal expression of one item's cost.
    """
    weight = F.col("copies")
    aggs = [F.sum(F.col("total_item_value") * weight).cast("decimal(21,2)").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_unique_id").alias("customers")]
    if cost is not None:
        aggs.append(F.sum(cost * weight).cast("decimal(21,2)").alias("total_cost"))
    grouped = star_item_rows.groupBy(*by).agg(*aggs) if by else star_item_rows.agg(*aggs)
    out = grouped.withColumn("aov", _aov())
    columns = [*by, "total_revenue", "total_orders", "aov", "customers"]
    if cost is not None:
        out = (out.withColumn("gross_profit", (F.col("total_revenue") - F.col("total_cost")).cast("decimal(22,2)"))
               .withColumn("gross_profit_margin_pct", pct_of("gross_profit", "total_revenue", 2, 2)))
        columns += ["total_cost", "gross_profit", "gross_profit_margin_pct"]
    return out.select(*columns)


CUBE_COLUMNS = ("customer_state", "product_category_name_english", "year_quarter")


def sales_cube(star_item_rows: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Revenue, orders, AOV and customers for every subset of state, category and quarter.

    ``grain`` names the columns grouped by ('total' for none); the others are NULL. Items without
    an English category form a group of their own. An order or person that occurs in several groups
    counts once in each, and once in the coarser groups.

    Items are reduced to one row per order and category, saved once. Revenue adds up over these
    rows. So do orders, if each order is marked once for the grains without a category. Only
    customers have to be told apart at every grain: each person's few different combinations
    are collected, and every grain then counts a person once per group.
    """
    state, category, quarter = CUBE_COLUMNS
    per_product = (star_item_rows.groupBy("order_id", "product_id", "customer_unique_id", state, quarter)
                   .agg(F.sum(F.col("total_item_value") * F.col("copies")).alias("_value")))
    first_product = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id")) == 1
    rows = (per_product.withColumn("_first", first_product.cast("int"))
            .join(dim_prod.select("product_id", category), "product_id", "left")
            .groupBy("order_id", category, "customer_unique_id", state, quarter)
            .agg(F.sum("_value").alias("_value"), F.max("_first").alias("_first"))
            .checkpoint(eager=True))

    sums = (rows.groupBy(*CUBE_COLUMNS)
            .agg(F.sum("_value").alias("_value"), F.count("*").alias("_in_category"), F.sum("_first").alias("_orders"))
            .cube(*CUBE_COLUMNS)
            .agg(F.sum("_value").cast("decimal(21,2)").alias("total_revenue"),
                 F.when(F.grouping(category) == 0, F.sum("_in_category")).otherwise(F.sum("_orders")).alias("total_orders"),
                 _grain([F.grouping(c) == 0 for c in CUBE_COLUMNS]).alias("grain"))
            .withColumn("customers", F.lit(0).cast("long")))

    def at_grain(used: tuple[bool, ...]) -> Column:
        def masked(combination: Column) -> Column:
            kept = [F.when(F.lit(u), combination[c]).alias(c) for c, u in zip(CUBE_COLUMNS, used)]
            return F.struct(_grain([F.lit(u) for u in used]).alias("grain"), *kept)
        return F.array_distinct(F.transform("_found", masked))

    grains = [at_grain(used) for used in product((True, False), repeat=len(CUBE_COLUMNS))]
    people = (rows.groupBy("customer_unique_id").agg(F.collect_set(F.struct(*CUBE_COLUMNS)).alias("_found"))
              .select(F.explode(F.flatten(F.array(*grains))).alias("g")).select("g.*")
              .groupBy("grain", *CUBE_COLUMNS).agg(F.count("*").alias("customers")))
    nothing = {"total_revenue": F.lit(None).cast("decimal(21,2)"), "total_orders": F.lit(None).cast("long")}
    return (sums.unionByName(people.withColumns(nothing)).groupBy("grain", *CUBE_COLUMNS)
            .agg(F.max("total_revenue").alias("total_revenue"), F.max("total_orders").alias("total_orders"),
                 F.max("customers").alias("customers"))
            .select("grain", *CUBE_COLUMNS, "total_revenue", "total_orders", _aov(), "customers"))


def _grain(used: list[Column]) -> Column:
    names = F.concat_ws("+", *[F.when(u, F.lit(c)) for c, u in zip(CUBE_COLUMNS, used)])
    return F.when(names == "", F.lit("total")).otherwise(names)
