"""A shop of four orders, small enough to work out every report by hand. All rows are made up.

Order o1 has two items, o2 is late, o3 repeats its payment (so its item counts twice) and sells an
unknown product, and o4 is cancelled. Person u1 placed o1 and o2, u2 placed o3, and u3 placed o4.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from vitrine.plans import queries
from vitrine.schemas import RAW_SCHEMAS

RAW = {
    "customers": [("c1", "u1", "1046", "sao x", "SP"), ("c2", "u1", "1046", "sao x", "SP"), ("c3", "u2", "20000", "rio y", "RJ"),
                  ("c4", "u3", "20000", None, "RJ")],
    "shop_orders": [
        ("o1", "c1", "delivered", "2017-01-10 10:00:00", None, None, "2017-01-15 12:00:00", "2017-01-20 00:00:00"),
        ("o2", "c2", "delivered", "2017-04-05 10:00:00", None, None, "2017-04-25 12:00:00", "2017-04-20 00:00:00"),
        ("o3", "c3", "delivered", "2017-01-20 10:00:00", None, None, "2017-01-25 12:00:00", "2017-02-01 00:00:00"),
        ("o4", "c4", "canceled", "2017-02-01 10:00:00", None, None, None, "2017-02-20 00:00:00")],
    "order_items": [("o1", 1, "p1", "s1", "2017-01-12 00:00:00", 100.0, 10.0), ("o1", 2, "p2", "s1", "2017-01-12 00:00:00", 50.0, 0.0),
                    ("o2", 1, "p1", "s2", "2017-04-07 00:00:00", 30.0, 5.0), ("o3", 1, "gone", "s2", "2017-01-22 00:00:00", 20.0, 5.0),
                    ("o4", 1, "p1", "s1", "2017-02-03 00:00:00", 500.0, 0.0)],
    "order_payments": [("o1", 1, "credit_card", 2, 160.0), ("o2", 1, "boleto", 1, 35.0), ("o3", 1, "voucher", 1, 25.0), ("o3", 1, "voucher", 1, 25.0),
                       ("o4", 1, "boleto", 1, 500.0)],
    "order_reviews": [("r1", "o1", 5, "", "Bom\r\nproduto", "2017-01-16 00:00:00", "2017-01-17 12:00:00"),
                      ("r2", "o2", 1, "Atraso", None, "2017-04-26 00:00:00", "2017-04-26 06:00:00"),
                      ("r3", "o4", 4, None, "", "2017-02-21 00:00:00", "2017-02-22 00:00:00")],
    "products": [("p1", "brinquedos", 10.0, 20.0, 1.0, 100.0, 1.0, 2.0, 3.0), ("p2", None, None, None, None, 5.0, 1.0, 1.0, 1.0)],
    "category_translation": [("brinquedos", "toys")],
    "sellers": [("s1", "1046", "sao x", "SP"), ("s2", "20000", "rio y", "RJ")],
    "geolocation": [("1046", 0.0, 10.0, "sao x", "SP", 1), ("01046", 2.0, 10.0, "SAO X", "SP", 2), ("20000", 0.0, 20.0, "rio y", "RJ", 3)],
}

EXPECTED = {
    "clean_customers": [("c1", "u1", "01046", "sao x", "SP"), ("c2", "u1", "01046", "sao x", "SP"), ("c3", "u2", "20000", "rio y", "RJ"),
                        ("c4", "u3", "20000", None, "RJ")],
    "clean_sellers": [("s1", "01046", "sao x", "SP"), ("s2", "20000", "rio y", "RJ")],
    "clean_order_reviews": [
        ("r1", "o1", 5, "No title", "Bom\r\nproduto", "2017-01-16 00:00:00", "2017-01-17 12:00:00"),
        ("r2", "o2", 1, "Atraso", "No comment", "2017-04-26 00:00:00", "2017-04-26 06:00:00"),
        ("r3", "o4", 4, "No title", "No comment", "2017-02-21 00:00:00", "2017-02-22 00:00:00")],
    "clean_geolocation": [("01046", 1.0, 10.0, "sao x", "SP"), ("20000", 0.0, 20.0, "rio y", "RJ")],
    "dim_product": [("p1", "brinquedos", "toys", 10.0, 20.0, 1.0, 100.0, 1.0, 2.0, 3.0),
                    ("p2", "Unknown", "Unknown", None, None, None, 5.0, 1.0, 1.0, 1.0)],
    # Lifetime values: u1 160 + 35, u2 2 x 25.
    "avg_clv": [(2, "245.00", "122.50")],
    "clv_trend_by_first_quarter": [("2017-Q1", 2, "122.50", 1)],
    "revenue_by_month": [("2017-01", "210.00", 2, "105.00", 2, None), ("2017-04", "35.00", 1, "35.00", 1, "-83.33")],
    "revenue_by_weekday": [(2, "Tuesday  ", False, "160.00", 1, "160.00"), (3, "Wednesday", False, "35.00", 1, "35.00"),
                           (5, "Friday   ", False, "50.00", 1, "50.00")],
    "revenue_by_state": [("SP", "195.00", 2, 1, 1), ("RJ", "50.00", 1, 1, 2)],
    "revenue_by_category_quarter": [("2017-Q1", None, "50.00", 2, 1), ("2017-Q1", "Unknown", "50.00", 1, 1), ("2017-Q1", "toys", "110.00", 1, 1),
                                    ("2017-Q2", "toys", "35.00", 1, 1)],
    "quarterly_scorecard": [("2017-Q1", "210.00", 2, "105.00", None, 2, None, 2, 0, None, "122.50"),
                            ("2017-Q2", "35.00", 1, "35.00", "-83.33", None, None, 1, 1, "50.00", None)],
    "seller_performance": [("s1", 2, 1, "160.00", 1, 0, "0.00"), ("s2", 3, 2, "85.00", 2, 1, "50.00")],
    "cohort_retention_matrix": [("2017-Q1", 0, 2, 2), ("2017-Q1", 1, 1, 2)],
    "top_products_by_revenue": [(1, "p1", "toys", "145.00", 2), (2, "gone", None, "50.00", 2), (3, "p2", "Unknown", "50.00", 1)],
    "payment_mix_by_quarter": [("2017-Q1", "credit_card", 1, 1, "160.00", "2.00"), ("2017-Q1", "voucher", 2, 1, "50.00", "1.00"),
                               ("2017-Q2", "boleto", 1, 1, "35.00", "1.00")],
    "review_score_by_lateness": [(None, 1, "4.00", "0.00"), (False, 1, "5.00", "0.00"), (True, 1, "1.00", "100.00")],
    "review_response_time_by_score": [(1, 1, 6.0, 6.0), (4, 1, 24.0, 24.0), (5, 1, 36.0, 36.0)],
    "row_count_report": [(name, len(rows)) for name, rows in RAW.items()],
    # Products without a category are filed under Unknown, which the export does not translate.
    "missing_translation_keys": [("Unknown",)],
    "preview_head": [(1, "01046", 1.0, 10.0, "sao x", "SP"), (2, "20000", 0.0, 20.0, "rio y", "RJ")],
}


@pytest.fixture(scope="module")
def shop_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in RAW.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def shown(value):
    return str(value) if isinstance(value, (Decimal, dt.datetime)) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_report_by_hand(spark, shop_folder, name):
    rows = [tuple(map(shown, r)) for r in getattr(queries, name)(spark, shop_folder).collect()]
    assert sorted(rows, key=repr) == sorted(EXPECTED[name], key=repr)


def test_nulls_and_repeats_by_hand(spark, shop_folder):
    nulls = {(r.table_name, r.column_name): r.null_count for r in queries.null_count_report(spark, shop_folder).collect() if r.null_count}
    assert nulls == {("customers", "customer_city"): 1, ("shop_orders", "order_approved_at"): 4, ("shop_orders", "order_delivered_carrier_date"): 4,
                     ("shop_orders", "order_delivered_customer_date"): 1, ("order_reviews", "review_comment_title"): 1,
                     ("order_reviews", "review_comment_message"): 1, ("products", "product_category_name"): 1, ("products", "product_name_lenght"): 1,
                     ("products", "product_description_lenght"): 1, ("products", "product_photos_qty"): 1}
    repeated = {r.table_name: r.duplicate_rows for r in queries.duplicate_count_report(spark, shop_folder).collect() if r.duplicate_rows}
    assert repeated == {"order_payments": 1}
    keys = [(r.table_name, r.occurrences) for r in queries.check_unique_keys(spark, shop_folder).collect()]
    assert keys == [("order_payment", 2)]
