"""Rules that the rows of cleaned tables should meet, counted while the tables are written.

All rules of a table become one aggregation that runs along with the write, so checking
costs no further scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Table -> rule -> condition of a sound row, in SQL. A row whose condition is NULL breaks the rule.
RULES: dict[str, dict[str, str]] = {
    "customers": {
        "has a person": "customer_unique_id IS NOT NULL",
        "postcode has five digits": "customer_zip_code_prefix RLIKE '^[0-9]{5}$'",
        "has a city": "trim(customer_city) != ''",
    },
    "geolocation": {
        "has coordinates": "geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180",
        "has a city and state": "geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL",
    },
    "order_items": {
        "has a price": "price > 0",
        "freight isn't negative": "freight_value >= 0",
    },
    "order_payment": {
        "has a type": "payment_type != 'not_defined'",
        "value isn't negative": "payment_value >= 0",
    },
    "order_reviews": {
        "score is 1 to 5": "review_score BETWEEN 1 AND 5",
        "answered after it was written": "review_answer_timestamp >= review_creation_date",
    },
    "orders": {
        "has a status": "order_status IS NOT NULL",
        "delivered after purchase": "order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp",
        "delivered orders have a delivery date": "order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL",
    },
    "products": {
        "has an English category": "product_category_name_english IS NOT NULL",
        "weighs something": "product_weight_g > 0",
    },
    "sellers": {"postcode has five digits": "seller_zip_code_prefix RLIKE '^[0-9]{5}$'"},
}


def watched(df: DataFrame, rules: dict[str, str]) -> tuple[DataFrame, Observation]:
    """``df``, and an observation that holds its rows and those that break each rule once it has run."""
    seen = Observation()
    broken = [F.count_if(~F.coalesce(F.expr(condition), F.lit(False))).alias(f"rule_{i}") for i, condition in enumerate(rules.values())]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *broken), seen


def check_report(spark: SparkSession, seen: dict[str, Observation], rules: dict[str, dict[str, str]]) -> DataFrame:
    """Per table and rule: the table's rows and how many of them break the rule. Waits for the tables to be written."""
    rows = [(table, rule, counts["rows"], counts[f"rule_{i}"])
            for table, counts in ((table, observation.get) for table, observation in seen.items())
            for i, rule in enumerate(rules[table])]
    return spark.createDataFrame(rows, "table_name string, rule string, rows long, broken long")
