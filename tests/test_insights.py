"""Payments owed, moves, routes and baskets, against results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from vitrine.operators import insights, quality
from vitrine.plans.model import Shop


def test_payments_are_reconciled_per_order(spark):
    items = spark.createDataFrame([("a", D("10.00"), D("1.50")), ("a", D("5.00"), D("0.00")), ("b", D("7.00"), D("1.00"))],
                                  "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    # The first two rows are copies; c has no items.
    payments = spark.createDataFrame([("a", 1, D("10.00")), ("a", 1, D("10.00")), ("a", 2, D("8.00")), ("c", 2, D("3.00"))],
                                     "order_id string, payment_sequential int, payment_value decimal(12,2)")
    got = {r.order_id: tuple(r)[1:] for r in insights.payment_reconciliation(items, payments).collect()}
    assert got == {"a": (D("16.50"), D("18.00"), D("1.50")), "b": (D("8.00"), None, D("-8.00")), "c": (None, D("3.00"), D("3.00"))}


def test_returning_to_a_postcode_starts_a_new_stay(spark):
    day = lambda n: dt.datetime(2017, 1, n)
    orders = spark.createDataFrame([("o1", "c1", day(1)), ("o3", "c3", day(2)), ("o2", "c2", day(2)), ("o4", "c4", day(5)), ("o5", "none", day(6))],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", "u", "01046"), ("c2", "u", "01046"), ("c3", "u", "22000"), ("c4", "u", "01046")],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string")
    rows = insights.customer_address_history(orders, customers).orderBy("stay_number").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "01046", day(1), day(2), False, 2), (2, "22000", day(2), day(5), False, 1),
                                            (3, "01046", day(5), None, True, 1)]


def test_shipping_lanes(spark):
    orders = spark.createDataFrame([("o1", "c1", True, 10), ("o2", "c2", False, -1), ("o3", "c1", None, None)],
                                   "order_id string, customer_id string, is_late boolean, delivery_time_days int")
    customers = spark.createDataFrame([("c1", "RJ", "2"), ("c2", "RJ", "9")], "customer_id string, customer_state string, customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("s", "SP", "1")], "seller_id string, seller_state string, seller_zip_code_prefix string")
    items = spark.createDataFrame([("o1", "s", D("1.00")), ("o1", "s", D("2.00")), ("o2", "s", D("2.00")), ("o3", "s", D("9.00"))],
                                  "order_id string, seller_id string, freight_value decimal(10,2)")
    places = spark.createDataFrame([("1", 0.0, 0.0), ("2", 0.0, 90.0)],
                                   "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    row = insights.shipping_lanes(items, orders, customers, sellers, places).collect()
    assert len(row) == 1 and row[0][:4] == ("SP", "RJ", 3, 2)
    assert row[0].avg_distance_km == pytest.approx(6371 * 3.141592653589793 / 2)  # a quarter of the way round
    assert row[0][5:] == (D("1.67"), D("6.33"), D("66.67"))


def test_categories_bought_together(spark):
    orders = spark.createDataFrame([(o, "canceled" if o == "x" else "delivered") for o in "abcdx"], "order_id string, order_status string")
    items = spark.createDataFrame([("a", "p1"), ("a", "p1"), ("a", "p2"), ("b", "p1"), ("b", "p2"), ("c", "p2"), ("d", "none"), ("x", "p1")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "art"), ("p3", "art")], "product_id string, product_category_name_english string")
    rows = insights.categories_bought_together(items, orders, products).collect()
    assert [tuple(r) for r in rows] == [("art", "toys", 2, 3, 2, pytest.approx(2 * 4 / 6))]


def test_columns_of_empty_tables_are_described(spark):
    empty = spark.createDataFrame([], "price double")
    for describe in (quality.describe_numeric, quality.approx_describe_numeric):
        (row,) = describe({"t": empty}, {"t": ("price",)}).collect()
        assert row[:3] == ("t", "price", 0) and set(row[3:]) == {None}


def test_late_orders_get_higher_risks(spark):
    orders = Shop(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).orders
    risk = insights.late_delivery_risk(orders)
    new = orders.where("order_purchase_timestamp >= '2018-01-01'")
    assert risk.count() == new.count()
    assert risk.where("late_probability > 0 AND late_probability < 1").count() == new.count()
    scored = new.join(risk, "order_id").where("is_late IS NOT NULL").toPandas()
    ranks, late = scored.late_probability.rank(), scored.is_late.astype(bool)
    n = late.sum()
    pairs_in_order = (ranks[late].sum() - n * (n + 1) / 2) / (n * (~late).sum())
    assert n >= 50 and pairs_in_order >= 0.85


def test_late_risk_is_the_share_of_longer_deliveries(spark):
    # Made-up orders: deliveries of 5, 10 and 20 days, then promises of 10, 30 and unknown days.
    rows = [(f"k{d}", "2017-03-01", f"2017-03-{1 + d:02d}", d, 15) for d in (5, 10, 20)]
    rows += [("n10", "2018-02-01", None, None, 10), ("n30", "2018-02-01", None, None, 30), ("n", "2018-02-01", None, None, None)]
    orders = spark.createDataFrame(rows, "order_id string, p string, d string, delivery_time_days int, target_delivery_time_days int")
    orders = orders.selectExpr("*", "CAST(p AS timestamp_ntz) order_purchase_timestamp", "CAST(d AS timestamp_ntz) order_delivered_customer_date")
    got = {r.order_id: r.late_probability for r in insights.late_delivery_risk(orders).collect()}
    assert got["n10"] == 2 / 5 and got["n30"] == got["n"] == 1 / 5


def test_margins_use_the_cost_of_the_day(spark):
    # Product p costs 4 from January and 6 from February; q has no cost.
    items = spark.createDataFrame(
        [("p", "2018-01-10", D("10.00")), ("p", "2018-02-01", D("10.00")), ("p", "2017-12-31", D("10.00")), ("q", "2018-03-01", D("5.00"))],
        "product_id string, day string, price decimal(10,2)").selectExpr(
        "*", "CAST(day AS timestamp_ntz) order_purchase_timestamp", "year(day) year", "quarter(day) quarter", "'' year_quarter")
    costs = spark.createDataFrame([("p", "2018-02-01", D("6.00")), ("p", "2018-01-01", D("4.00"))],
                                  "product_id string, day string, unit_cost decimal(10,2)").selectExpr(
        "product_id", "CAST(day AS timestamp_ntz) valid_from", "unit_cost")
    got = [tuple(r)[3:] for r in insights.gross_margin_by_quarter(items, costs).collect()]
    assert got == [(1, 1, None, None, None, None), (3, 1, D("20.00"), D("10.00"), D("10.00"), D("50.00"))]
