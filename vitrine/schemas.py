"""Table names and the typed schema of every cleaned table.

The raw exports arrive with text timestamps and postcodes and double money;
cleaning turns each into the schema below. These declared schemas are what the
load step checks before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export tables, as the cleaning jobs receive them.
RAW_TABLES = (
    "shop_orders", "customers", "order_items", "order_payments", "order_reviews",
    "products", "category_translation", "sellers", "geolocation",
)

# Raw table -> name of its cleaned, stored table.
STORED_NAME = {
    "customers": "customers",
    "geolocation": "geolocation",
    "order_items": "order_items",
    "order_payments": "order_payment",
    "order_reviews": "order_reviews",
    "shop_orders": "orders",
    "category_translation": "category_name_translation",
    "products": "products",
    "sellers": "sellers",
}

_S, _I, _D, _B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()
_ITEM_MONEY = T.DecimalType(10, 2)
_PAYMENT_MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_BIG = T.LongType()

# Raw export tables as delivered: timestamps and postcodes as text, money as double.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _S),
        ("order_approved_at", _S), ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S), ("order_estimated_delivery_date", _S)),
    "customers": _struct(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "order_items": _struct(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _S), ("price", _D), ("freight_value", _D)),
    "order_payments": _struct(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _D)),
    "order_reviews": _struct(
        ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _S), ("review_answer_timestamp", _S)),
    "products": _struct(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _D),
        ("product_description_lenght", _D), ("product_photos_qty", _D), ("product_weight_g", _D),
        ("product_length_cm", _D), ("product_height_cm", _D), ("product_width_cm", _D)),
    "category_translation": _struct(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "sellers": _struct(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S)),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S), ("line_no", _BIG)),
}

CLEANED_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S)),
    "order_items": _struct(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _ITEM_MONEY), ("freight_value", _ITEM_MONEY)),
    "order_payment": _struct(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _PAYMENT_MONEY)),
    "order_reviews": _struct(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "orders": _struct(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS), ("delivery_time_days", _I),
        ("target_delivery_time_days", _I), ("is_late", _B)),
    "category_name_translation": _struct(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "products": _struct(
        ("product_id", _S), ("product_category_name", _S), ("product_name_length", _D),
        ("product_description_length", _D), ("product_photos_qty", _D),
        ("product_weight_g", _D), ("product_length_cm", _D), ("product_height_cm", _D),
        ("product_width_cm", _D), ("product_category_name_english", _S)),
    "sellers": _struct(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
}

# Stored cleaned tables in load order.
STORED_TABLES = tuple(STORED_NAME[name] for name in (
    "customers", "geolocation", "order_items", "order_payments", "order_reviews",
    "shop_orders", "category_translation", "products", "sellers"))
