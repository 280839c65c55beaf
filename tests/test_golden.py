"""A ten-order shop with hand-derived results for the fact, the four KPIs and their edge cases.

The orders, people and amounts are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from vitrine.operators import measures
from vitrine.plans.model import Shop

ORDERS = [
    # order, person, status, purchased, delivered, estimated
    ("o1", "u1", "delivered", "2016-12-31 23:00:00", "2017-01-02 01:00:00", "2017-01-10 00:00:00"),
    ("o2", "u1", "delivered", "2017-01-01 10:00:00", "2017-01-12 09:00:00", "2017-01-11 00:00:00"),
    ("o3", "u2", "delivered", "2017-02-10 12:00:00", "2017-02-20 08:00:00", "2017-02-20 00:00:00"),
    ("o4", "u2", "shipped", "2017-02-11 09:00:00", None, "2017-03-01 00:00:00"),
    ("o5", "u3", "delivered", "2017-08-15 12:00:00", "2017-08-15 11:00:00", "2017-08-25 00:00:00"),
    ("o6", "u1", "delivered", "2017-09-30 08:00:00", "2017-10-05 08:00:00", "2017-10-20 00:00:00"),
    ("o7", "u3", "canceled", "2017-05-05 10:00:00", None, "2017-05-20 00:00:00"),
    ("o8", "u4", "created", "2017-05-06 10:00:00", None, "2017-05-20 00:00:00"),
    ("o9", "u5", "delivered", "2021-01-05 10:00:00", "2021-01-08 10:00:00", "2021-01-15 00:00:00"),
    ("o10", "u6", "delivered", "2017-07-01 00:00:00", "2017-07-03 00:00:00", "2017-07-10 00:00:00"),
]
ITEMS = [("o1", 90.0, 10.0), ("o1", 45.0, 5.0), ("o2", 90.0, 10.0), ("o3", 20.0, 0.29),
         ("o4", 15.0, 5.0), ("o5", 70.0, 10.0), ("o6", 100.0, 20.0), ("o7", 500.0, 50.0),
         ("o9", 30.0, 3.0), ("o10", 45.0, 5.0)]
PAYMENTS = [("o1", 1, 100.0), ("o1", 2, 50.0), ("o2", 1, 100.0), ("o3", 2, 20.29)]

EXPECTED_DAYS = {"o1": (1, 9, False), "o2": (10, 9, True), "o3": (9, 9, False), "o4": (None, 17, None),
                 "o5": (-1, 9, False), "o6": (5, 19, False), "o7": (None, 14, None),
                 "o8": (None, 13, None), "o9": (3, 9, False), "o10": (2, 9, False)}


@pytest.fixture(scope="module")
def shop(spark):
    orders = spark.createDataFrame(
        [(o, "c" + o[1:], s, p, None, None, d, e) for o, _, s, p, d, e in ORDERS],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string")
    customers = spark.createDataFrame(
        [("c" + o[1:], u, "1037", "sao paulo", "SP") for o, u, *_ in ORDERS],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string")
    counters: dict[str, int] = {}
    item_rows = []
    for o, price, freight in ITEMS:
        counters[o] = counters.get(o, 0) + 1
        item_rows.append((o, counters[o], "p" + o, "s1", "2017-01-01 00:00:00", price, freight))
    items = spark.createDataFrame(
        item_rows, "order_id string, order_item_id int, product_id string, seller_id string, "
                   "shipping_limit_date string, price double, freight_value double")
    payments = spark.createDataFrame(
        [(o, s, "credit_card", 1, v) for o, s, v in PAYMENTS],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value double")
    return Shop.from_tables(spark, {"shop_orders": orders, "customers": customers,
                                    "order_items": items, "order_payments": payments})


def test_delivery_days_and_late_flag(shop):
    got = {r.order_id: (r.delivery_time_days, r.target_delivery_time_days, r.is_late)
           for r in shop.orders.collect()}
    assert got == EXPECTED_DAYS


def test_fact_keeps_all_statuses_and_only_payment_one(shop):
    fact = shop.fact_order_items.collect()
    assert len(fact) == 10
    pay = {(r.order_id, r.order_item_id): r.payment_value for r in fact}
    assert pay[("o1", 1)] == pay[("o1", 2)] == pay[("o2", 1)] == D("100.00")
    assert pay[("o3", 1)] is None
    assert {r.order_date_key for r in fact if r.order_id == "o1"} == {20161231}


def test_measures_reconcile(shop):
    star = measures.star_orders(shop.order_sales, shop.dim_customer)
    totals = measures.dashboard_totals(star).first()
    cards = measures.kpi_cards(star).collect()
    assert totals.total_revenue == sum(r.total_revenue for r in cards) == D("540.29")
    qtd = measures.running_revenue_qtd(star).collect()
    last = {}
    for r in qtd:
        last[r.year_quarter] = r.revenue_qtd
    assert last == {r.year_quarter: r.total_revenue for r in cards}
    clv = measures.lifetime_value(shop.order_sales, shop.dim_customer)
    assert measures.repeat_customer_rate(clv).first().repeat_customer_rate_pct == D("40.00")


def test_sales_measures_at_any_grain(shop):
    from pyspark.sql import functions as F
    items = measures.star_items(shop.order_items, shop.orders, shop.order_payment, shop.dim_customer)
    star = measures.star_orders(shop.order_sales, shop.dim_customer)
    by_quarter = {r.year_quarter: (r.total_revenue, r.total_orders, r.aov, r.customers)
                  for r in measures.sales_measures(items, ["year_quarter"]).collect()}
    cards = {r.year_quarter: (r.total_revenue, r.total_orders, r.aov, r.customers)
             for r in measures.kpi_cards(star).collect()}
    assert by_quarter == cards
    total = measures.sales_measures(items, [], F.col("freight_value")).first()
    totals = measures.dashboard_totals(star).first()
    assert (total.total_revenue, total.total_orders, total.aov, total.customers) == \
        (totals.total_revenue, totals.total_orders, totals.aov, totals.customers)
    # Freight of the star's items: o1 10 + 5, o2 10, o3 0.29, o4 5, o5 10, o6 20, o10 5.
    assert total.total_cost == D("65.29")
    assert total.gross_profit == D("475.00")
    assert total.gross_profit_margin_pct == D("87.92")
