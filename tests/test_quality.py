"""Cleaning and data-quality edge cases, on small made-up rows."""

from __future__ import annotations

import pytest

from vitrine.operators import cleaning, quality
from vitrine.operators.star import dim_customer, fact_order_items

GEO_SCHEMA = ("geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
              "geolocation_city string, geolocation_state string, line_no long")


def test_geolocation_dedupes_then_takes_first_non_null(spark):
    raw = spark.createDataFrame([
        ("1037", -10.0, -40.0, None, "SP", 1),
        ("1037", -10.0, -40.0, None, "SP", 2),
        ("1037", -20.0, -50.0, "b", "RJ", 3),
        ("01037", -30.0, -60.0, "a", "MG", 4),
        (None, 0.0, 0.0, "c", "PR", 5),
    ], GEO_SCHEMA)
    out, report = cleaning.clean_geolocation(raw, report=True)
    rows = out.collect()
    assert [tuple(r) for r in rows] == [("01037", -20.0, -50.0, "b", "SP")]
    assert report.counts() == {"raw_rows": 5, "duplicate_rows": 1}
    dup = quality.duplicate_count_report({"geolocation": raw}).first()
    assert (dup.rows, dup.duplicate_rows) == (5, 1)


PRODUCT_SCHEMA = ("product_id string, product_category_name string, product_name_lenght double, "
                  "product_description_lenght double, product_photos_qty double, product_weight_g double, "
                  "product_length_cm double, product_height_cm double, product_width_cm double")


def _products(spark, categories):
    return spark.createDataFrame([(f"p{i}", c, 1.0, 2.0, 1.0, 0.0, 1.0, 1.0, 1.0)
                                  for i, c in enumerate(categories)], PRODUCT_SCHEMA)


def test_translation_gaps_and_manual_rows(spark):
    products = _products(spark, [None, "pc_gamer", "zzz", "casa"])
    raw_translation = spark.createDataFrame([("casa", "home")], "product_category_name string, "
                                            "product_category_name_english string")
    missing = [r[0] for r in quality.missing_translation_keys(products, raw_translation).collect()]
    assert missing == ["Unknown", "pc_gamer", "zzz"]
    translation = cleaning.clean_category_translation(raw_translation)
    assert translation.count() == 4
    cleaned = cleaning.clean_products(products, translation)
    names = {r.product_id: (r.product_category_name, r.product_category_name_english)
             for r in cleaned.collect()}
    assert names == {"p0": ("Unknown", "Unknown"), "p1": ("pc_gamer", "pc_gamer"),
                     "p2": ("zzz", None), "p3": ("casa", "home")}
    assert "product_name_length" in cleaned.columns
    assert quality.unmatched_category_count(cleaned).first().unmatched_products == 1


def test_lookup_check_fails_when_manual_row_repeats_a_used_name(spark):
    products = _products(spark, ["pc_gamer"])
    raw_translation = spark.createDataFrame([("pc_gamer", "pc_gamer")], "product_category_name string, "
                                            "product_category_name_english string")
    translation = cleaning.clean_category_translation(raw_translation)
    bad = quality.translation_join_check(translation, products).collect()
    assert [(r.product_category_name, r.translation_rows, r.product_rows) for r in bad] == [("pc_gamer", 2, 1)]
    with pytest.raises(ValueError, match="pc_gamer"):
        quality.assert_row_preserving(translation, products)


def test_describe_quartiles_interpolate(spark):
    items = spark.createDataFrame([(float(x), 1.0) for x in (1, 2, 3, 10)], "price double, freight_value double")
    row = quality.describe_numeric({"order_items": items}, {"order_items": ("price",)}).first()
    assert (row["count"], row.mean, row.p25, row.p50, row.p75, row["min"], row["max"]) == \
        (4, 4.0, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_location_is_null_when_a_part_is(spark):
    customers = spark.createDataFrame([("c1", "u1", "01037", None, "MG"), ("c2", "u2", "01037", "x", "SP")],
                                      "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix string, customer_city string, customer_state string")
    got = {r.customer_id: r.customer_location for r in dim_customer(customers).collect()}
    assert got == {"c1": None, "c2": "x, SP"}


def test_repeated_first_payment_repeats_items(spark):
    items = spark.createDataFrame([("o1", 1, "p", "s", None, 1.0, 1.0), ("o1", 2, "p", "s", None, 2.0, 1.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "shipping_limit_date string, price double, freight_value double")
    orders = spark.createDataFrame([("o1", "c1", None, "2017-01-01 00:00:00", None, None, None,
                                     "2017-01-05 00:00:00")],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp string, order_approved_at string, "
                                   "order_delivered_carrier_date string, order_delivered_customer_date string, "
                                   "order_estimated_delivery_date string")
    payments = spark.createDataFrame([("o1", 1, "boleto", 1, 5.0), ("o1", 1, "boleto", 1, 5.0)],
                                     "order_id string, payment_sequential int, payment_type string, "
                                     "payment_installments int, payment_value double")
    fact = fact_order_items(cleaning.clean_order_items(items), cleaning.clean_orders(orders),
                            cleaning.clean_order_payments(payments))
    assert fact.count() == 4
    dup = quality.duplicate_first_payments(cleaning.clean_order_payments(payments)).first()
    assert (dup.first_payment_rows, dup.identical) == (2, True)


def test_value_counts_skip_nulls_and_keep_repeats(spark):
    orders = spark.createDataFrame([("a", True), ("b", None), ("a", False), (None, True)],
                                   "order_status string, is_late boolean")
    payments = spark.createDataFrame([("x",)], "payment_type string")
    reviews = spark.createDataFrame([(5,)], "review_score int")
    report = quality.value_counts_report({"orders": orders, "order_payment": payments,
                                          "order_reviews": reviews})
    got = {(r.column_name, r.value): r.frequency for r in report.collect()}
    assert got == {("order_status", "a"): 2, ("order_status", "b"): 1, ("is_late", "true"): 2,
                   ("is_late", "false"): 1, ("payment_type", "x"): 1, ("review_score", "5"): 1}


def test_clean_products_fails_when_lookup_adds_rows(spark):
    products = _products(spark, ["pc_gamer", "casa"])
    raw_translation = spark.createDataFrame([("pc_gamer", "pc_gamer")], "product_category_name string, "
                                            "product_category_name_english string")
    with pytest.raises(ValueError, match="pc_gamer"):
        cleaning.clean_products(products, cleaning.clean_category_translation(raw_translation))


def test_repeated_key_guard_raises_when_run(spark):
    from vitrine.operators.common import fail_on_repeated
    ok = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert fail_on_repeated(ok, ["k"], "t").count() == 2
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(Exception, match="repeated key a"):
        fail_on_repeated(bad, ["k"], "t").collect()
