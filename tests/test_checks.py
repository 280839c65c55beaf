"""Rules counted while tables are written, and reports printed once results have run."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from vitrine.operators import measures
from vitrine.operators.checks import RULES, check_report, watched
from vitrine.plans import queries
from vitrine.plans.model import Shop


def test_unknown_values_break_rules(spark):
    rules = {"t": {"positive": "n > 0", "known": "n IS NOT NULL"}}
    df, seen = watched(spark.createDataFrame([(1,), (0,), (None,)], "n int"), rules["t"])
    df.collect()
    assert [tuple(r) for r in check_report(spark, {"t": seen}, rules).collect()] == [("t", "positive", 3, 2), ("t", "known", 3, 1)]


def test_reports_are_printed_after_the_result_ran(spark, small, capsys):
    products = queries.clean_products(spark, small)
    prefixes = queries.clean_geolocation(spark, small)
    n, unmatched = products.count(), sum(r.product_category_name_english is None for r in products.collect())
    rows = len(prefixes.collect())
    printed = ""
    for _ in range(50):
        printed += capsys.readouterr().out
        if printed.count("\n") >= 2:
            break
        time.sleep(0.1)
    assert f"products: {unmatched} of {n} without" in printed and f"removed, {rows} prefixes" in printed


def test_profit_card(spark, small):
    shop = Shop(spark, small)
    star = measures.star_orders(shop.order_sales, shop.dim_customer)
    items = measures.star_items(shop.order_items, shop.orders, shop.order_payment, shop.dim_customer)
    cards = measures.kpi_cards_with_profit(star, items, F.col("price") * F.lit(0)).collect()
    # Items that cost nothing leave all revenue as profit.
    assert cards and all(r.gross_profit == r.total_revenue and r.gross_profit_margin_pct == 100 for r in cards)
    assert [r.gross_profit_qoq_pct for r in cards] == [r.revenue_qoq_pct for r in cards]
