"""Profiling and data-quality reports.

Each report is a small DataFrame computed by distributed aggregation: one
aggregation per table, combined with ``unionByName``. Nothing is collected to
the driver; the checks that must stop a load (``assert_*``) collect only the
bounded number of offending rows they report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.expressions import zero_pad
from vitrine.operators.cleaning import fill_category
from vitrine.operators.ordered import quantiles_of_counts, value_counts_in_order


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``duplicate_rows``, the rows beyond the first of each identical group.

    Rows are grouped on all columns, so NULLs compare equal and rows holding
    NULLs are counted too.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("duplicate_rows"))


def geolocation_comparable(raw_geo: DataFrame) -> DataFrame:
    """Raw geolocation rows as duplicates are judged: padded prefix, without the line number."""
    return raw_geo.select(
        zero_pad("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")


def duplicate_count_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows and whole-row duplicates (geolocation compared on padded data columns)."""
    frames = []
    for name, df in raw.items():
        compared = geolocation_comparable(df) if name == "geolocation" else df
        frames.append(duplicate_rows(compared).select(F.lit(name).alias("table_name"), "rows",
                                                      "duplicate_rows"))
    return _union(frames)


def _per_column(df: DataFrame, name: str, measure) -> DataFrame:
    """One aggregation computing ``measure(column)`` for every column, unpivoted to rows."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[measure(F.col(c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"_m{i}").cast("long").alias("value"))
        for i, c in enumerate(df.columns)]))
    return agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                      stacked.alias("_c")).select("table_name", "_c.*", "rows")


def null_count_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: NULL values (empty strings are not NULL) and the table's rows."""
    frames = [_per_column(df, name, lambda c: F.count_if(c.isNull()))
              .select("table_name", "column_name", F.col("value").alias("null_count"), "rows")
              for name, df in raw.items()]
    return _union(frames)


def table_info_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, simple type name, non-NULL values and the table's rows."""
    frames = []
    for name, df in tables.items():
        types = F.create_map(*[x for f in df.schema.fields
                               for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        frames.append(_per_column(df, name, lambda c: F.count(c))
                      .select("table_name", "column_name", F.col("position").cast("int"),
                              types[F.col("column_name")].alias("data_type"),
                              F.col("value").alias("non_null"), "rows"))
    return _union(frames)


# Numeric columns described per cleaned table.
DESCRIBED_COLUMNS = {
    "order_items": ("price", "freight_value"),
    "order_payment": ("payment_sequential", "payment_installments", "payment_value"),
    "order_reviews": ("review_score",),
    "orders": ("delivery_time_days", "target_delivery_time_days"),
    "products": ("product_name_length", "product_description_length", "product_photos_qty",
                 "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
}

QUARTILES = (0.25, 0.5, 0.75)


def numeric_values(tables: dict[str, DataFrame], columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Long form (table_name, column_name, value double) of the described columns, NULLs included.

    Every column also has one NULL of its own, so that it appears when its table is empty.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = [spark.createDataFrame([(table, c, None) for table, cols in columns.items() for c in cols],
                                    "table_name string, column_name string, value double")]
    for table, cols in columns.items():
        df = tables[table]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in cols]))
        frames.append(df.select(F.lit(table).alias("table_name"), stacked.alias("_c"))
                      .select("table_name", "_c.*"))
    return _union(frames)


def describe_numeric(tables: dict[str, DataFrame], columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Per described column: count, mean, sample deviation, min, interpolated quartiles, max.

    The tables are read once, into saved counts of their distinct values; everything else comes
    from those. No column is ever gathered in one task.
    """
    group = ["table_name", "column_name"]
    values = value_counts_in_order(numeric_values(tables, columns), group, "value")
    n, value = F.col("_n"), F.col("value")
    stats = values.groupBy(*group).agg(
        F.sum(n).alias("count"), (F.sum(value * n) / F.sum(n)).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"))
    # One row per described column.
    spread = (values.join(F.broadcast(stats.select(*group, "mean")), group).groupBy(*group)
              .agg(F.sqrt(F.try_divide(F.sum(n * (value - F.col("mean")) ** 2), F.sum(n) - 1)).alias("std")))
    q = (quantiles_of_counts(values, group, "value", list(QUARTILES))
         .groupBy(*group).pivot("prob", list(QUARTILES)).agg(F.first("quantile")))
    q = q.toDF(*group, "p25", "p50", "p75")
    described = values.sparkSession.createDataFrame(
        [(table, c) for table, cols in columns.items() for c in cols], "table_name string, column_name string")
    return (described.join(stats, group, "left").join(spread, group, "left").join(q, group, "left")
            .select(*group, F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std",
                    "min", "p25", "p50", "p75", "max")
            .orderBy(*group))


def approx_describe_numeric(tables: dict[str, DataFrame], columns=DESCRIBED_COLUMNS,
                            accuracy: int = 10_000) -> DataFrame:
    """Per described column: exact count, min and max, and approximate quartiles.

    ``percentile_approx`` keeps a fixed-size summary per task; its rank error
    is at most count / ``accuracy``.
    """
    long = numeric_values(tables, columns)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return (long.groupBy("table_name", "column_name")
            .agg(F.count("value").alias("count"), F.min("value").alias("min"),
                 q.alias("_q"), F.max("value").alias("max"))
            .select("table_name", "column_name", "count", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max")
            .orderBy("table_name", "column_name"))


# Columns whose value frequencies are reported: (table, column).
COUNTED_VALUES = (("order_payment", "payment_type"), ("order_reviews", "review_score"),
                  ("orders", "order_status"), ("orders", "is_late"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequencies of the non-NULL values of ``column``, most frequent first."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.desc("frequency")))


def value_counts_report(tables: dict[str, DataFrame], counted=COUNTED_VALUES) -> DataFrame:
    """Per counted column and non-NULL value (as text): its frequency."""
    frames = [value_counts(tables[t], c).select(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("string").alias("value"), "frequency")
              for t, c in counted]
    return _union(frames).orderBy("column_name", F.desc("frequency"), "value")


# Intended grain of each cleaned table.
TABLE_KEYS = {
    "customers": ("customer_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payment": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_name_translation": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix",),
}


def repeated_keys(df: DataFrame, keys) -> DataFrame:
    """Key values occurring in more than one row: ``key_value`` (text joined by '|') and ``occurrences``."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(key_text.alias("key_value"), "occurrences"))


def check_unique_keys(tables: dict[str, DataFrame], keys=TABLE_KEYS) -> DataFrame:
    """Per table, every key value of its intended grain that occurs more than once."""
    return _union([repeated_keys(tables[t], k).select(F.lit(t).alias("table_name"), "key_value",
                                                      "occurrences")
                   for t, k in keys.items() if t in tables])


def assert_unique(df: DataFrame, keys, what: str) -> None:
    """Raise when a key of ``df`` repeats, naming up to ten repeated values."""
    bad = repeated_keys(df, keys).limit(10).collect()
    if bad:
        raise ValueError(f"{what}: repeated keys {[(r.key_value, r.occurrences) for r in bad]}")


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Raise when a declared column is missing from ``df``; extra columns are allowed."""
    missing = [n for n in schema.names if n not in df.columns]
    if missing:
        raise ValueError(f"{what}: declared columns missing: {missing}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of ``df``, in declared order and cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def translation_join_check(translation: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Translated names occurring more than once that products use: these would add product rows."""
    repeated = (translation.groupBy("product_category_name")
                .agg(F.count(F.lit(1)).alias("translation_rows"))
                .where(F.col("translation_rows") > 1))
    used = (fill_category(raw_products).groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("product_rows")))
    return repeated.join(used, "product_category_name").orderBy("product_category_name")


def assert_row_preserving(translation: DataFrame, raw_products: DataFrame) -> None:
    """Raise when the category lookup would change the number of product rows."""
    bad = translation_join_check(translation, raw_products).limit(10).collect()
    if bad:
        raise ValueError("translation lookup changes product rows; repeated names: "
                         f"{[r.product_category_name for r in bad]}")


def unmatched_category_count(products: DataFrame) -> DataFrame:
    """One row: cleaned products and those still without an English category."""
    return products.agg(F.count(F.lit(1)).alias("products"),
                        F.count_if(F.col("product_category_name_english").isNull())
                        .alias("unmatched_products"))


def missing_translation_keys(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Filled product categories absent from the raw translation table (before the manual rows)."""
    used = fill_category(raw_products).select("product_category_name").distinct()
    known = raw_translation.select(F.col("product_category_name").cast("string"))
    return (used.join(known, used["product_category_name"].eqNullSafe(known["product_category_name"]),
                      "left_anti")
            .orderBy("product_category_name"))


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL, all columns unchanged."""
    return df.where(F.col(column).isNull())


def duplicate_first_payments(payments: DataFrame) -> DataFrame:
    """Orders with more than one payment numbered 1, and whether those rows are all identical."""
    first = payments.where(F.col("payment_sequential") == 1)
    row = F.struct(*[F.col(c) for c in payments.columns])
    return (first.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("first_payment_rows"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("first_payment_rows") > 1)
            .select("order_id", "first_payment_rows",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows, rows whose ``column`` is NULL or has no parent, and distinct such values.

    The child is first reduced to one row per value (partial aggregation
    absorbs hot values), then matched against the parent's distinct keys.
    """
    per_value = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    matched = per_value.join(keys.withColumn("_found", F.lit(True)), "_k", "left")
    orphan = F.col("_found").isNull()
    return matched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
                       F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long")
                       .alias("orphan_rows"),
                       F.count_if(orphan & F.col("_k").isNotNull()).alias("orphan_keys"))


# Relationships checked between raw tables: child table, column -> parent table, column.
RELATIONSHIPS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "order_id", "order_items", "order_id"),
    ("shop_orders", "order_id", "order_payments", "order_id"),
)


def referential_integrity_report(raw: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Per relationship ``child.column->parent.column``: child rows, orphan rows and orphan keys."""
    frames = [orphans(raw[c], cc, raw[p], pc)
              .select(F.lit(f"{c}.{cc}->{p}.{pc}").alias("relationship"), "child_rows",
                      "orphan_rows", "orphan_keys")
              for c, cc, p, pc in relationships]
    return _union(frames)


def calendar_coverage_report(orders: DataFrame, start, end) -> DataFrame:
    """Orders purchased before, inside and after the calendar, with their first and last purchase.

    All three positions appear, with 0 orders and NULL timestamps when empty.
    """
    day = F.to_date("order_purchase_timestamp")
    position = (F.when(day < F.lit(start), "before").when(day > F.lit(end), "after")
                .otherwise("inside"))
    agg = (orders.groupBy(position.alias("position"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.min("order_purchase_timestamp").alias("first_purchase"),
                F.max("order_purchase_timestamp").alias("last_purchase")))
    positions = orders.sparkSession.createDataFrame(
        [("before", 1), ("inside", 2), ("after", 3)], "position string, _o int")
    return (positions.join(agg, "position", "left")
            .select("position", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    "first_purchase", "last_purchase")
            .orderBy(F.when(F.col("position") == "before", 1)
                     .when(F.col("position") == "inside", 2).otherwise(3)))


def head(df: DataFrame, order: list[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` with their ``position`` 1..n (planned as a top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "*")


def head_and_tail(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first and last ``n`` rows in key order, labelled 'head'/'tail' with positions from 1.

    With fewer than 2n rows the same row can appear in both ends.
    """
    first = df.orderBy(*keys).limit(n)
    last = df.orderBy(*[F.desc(k) for k in keys]).limit(n)
    w = Window.orderBy(*keys)
    return (first.select(F.lit("head").alias("end"), F.row_number().over(w).cast("int").alias("position"), "*")
            .unionByName(last.select(F.lit("tail").alias("end"),
                                     F.row_number().over(w).cast("int").alias("position"), "*")))


# How dates, whole numbers and numbers with decimals are written in raw text tables.
VALUE_PATTERNS = {
    T.TimestampNTZType: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    T.IntegerType: r"^[+-]?\d+$",
    T.DecimalType: r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
}


def malformed_values(raw: DataFrame, schema: T.StructType) -> Column:
    """The fields (column_name, value) of a raw text row that can't be read as their type in ``schema``.

    NULL is never malformed, nor is a text column's value.
    """
    found = []
    for field in schema.fields:
        if field.name in raw.columns and type(field.dataType) in VALUE_PATTERNS:
            text = F.col(field.name)
            readable = text.rlike(VALUE_PATTERNS[type(field.dataType)]) & text.try_cast(field.dataType).isNotNull()
            found.append(F.when(text.isNotNull() & ~readable, F.struct(F.lit(field.name).alias("column_name"), text.alias("value"))))
    return F.array_compact(F.array(*found))
