"""Whole jobs: load the cleaned tables, register the star views, refresh the dashboard
tables, merge an incremental batch and ingest an archive of exports.

Every run writes each stored table as a new complete version, so rerunning a job
after an interrupted run leaves the same tables, and views over earlier versions
go on working. The returned DataFrames read the stored
tables back, so their row counts are the counts actually stored.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import checks, cleaning, kpis, measures, quality
from vitrine.operators.star import DEFAULT_CALENDAR, Calendar
from vitrine.plans.model import Shop, StoredShop
from vitrine.schemas import CLEANED_SCHEMAS, RAW_SCHEMAS, RAW_TABLES, STORED_NAME, STORED_TABLES
from vitrine.sources import files, keyed
from vitrine.sources.sinks import ensure_namespace, has_table, read_table, write_table
from vitrine.sources.storage import checkpoint_dir


def _counts(frames: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def _print_table(title: str, df: DataFrame) -> None:
    """Print every row of a report, one partition at a time."""
    print(title)
    for r in df.toLocalIterator():
        print("  ", ", ".join(f"{k}={v}" for k, v in r.asDict().items()))


def reported_geolocation(geo: DataFrame, report: cleaning.GeolocationReport) -> DataFrame:
    """``geo``, which prints what collapsing geolocation did once it has run."""
    prefixes = Observation()
    watched = geo.observe(prefixes, F.count(F.lit(1)).alias("rows"))

    def line() -> str:
        counts = report.counts()
        return (f"geolocation: {counts['raw_rows']} raw rows, {counts['duplicate_rows']} duplicate rows "
                f"removed, {prefixes.get['rows']} prefixes")

    _print_later(line)
    return watched


def reported_products(products: DataFrame) -> DataFrame:
    """``products``, which print how many have no English category once they have run."""
    counts = Observation()
    watched = products.observe(counts, F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.col("product_category_name_english").isNull()).alias("unmatched"))
    _print_later(lambda: "products: {unmatched} of {rows} without an English category name".format(**counts.get))
    return watched


def _print_later(line: Callable[[], str]) -> None:
    """Print a line that waits for counts already being observed, without holding up the caller."""
    threading.Thread(target=lambda: print(line()), daemon=True).start()


def cleaned_tables(shop: Shop, report: bool = True) -> dict[str, DataFrame]:
    """The nine cleaned tables under their stored names, conformed to their declared schemas.

    Fails before anything is written when a declared column is missing or the
    category lookup would add product rows (checked while cleaning products).
    With ``report`` it prints the duplicate counts, value counts and missing
    translations of the input.
    """
    if report:
        raw = {name: shop.raw(name) for name in RAW_TABLES}
        _print_table("duplicate rows per raw table:", quality.duplicate_count_report(raw))
        _print_table("missing translations:", quality.missing_translation_keys(
            shop.raw("products"), shop.raw("category_translation")))
    out = {}
    for name in STORED_TABLES:
        df = shop.cleaned(name)
        quality.check_schema(df, CLEANED_SCHEMAS[name], name)
        out[name] = quality.conform(df, CLEANED_SCHEMAS[name])
    if report:
        _print_table("value counts:", quality.value_counts_report(out))
    return out


# Bucketing columns of the stored tables that the star schema joins on.
BUCKET_COLUMNS = {
    "orders": ["order_id"],
    "order_items": ["order_id"],
    "order_payment": ["order_id"],
    "order_reviews": ["order_id"],
    "customers": ["customer_id"],
}


def load_cleaned_tables(spark: SparkSession, folder: str, target: str,
                        report: bool = True, buckets: int | None = None) -> DataFrame:
    """Clean the nine raw tables in ``folder`` and replace the stored cleaned tables in ``target``.

    ``target`` is a folder or 'catalog:<namespace>'. With a catalog target and
    ``buckets``, the order-grained tables are stored bucketed by order_id and
    customers by customer_id, so the fact's joins and per-order aggregations
    over the stored tables run without a shuffle. Returns one row per stored
    table with the number of rows stored.
    """
    return _counts(_store_cleaned(Shop(spark, folder), target, report, buckets))


def load_and_check(spark: SparkSession, folder: str, target: str,
                   rules: dict[str, dict[str, str]] = checks.RULES) -> DataFrame:
    """Load the cleaned tables like ``load_cleaned_tables`` and count the rows that break each rule.

    The rules are checked while the tables are written, so each is read and cleaned once. Returns one
    row per rule: its table, name, the table's rows and the rows that break it.
    """
    shop, seen = Shop(spark, folder), {}
    for name, table_rules in rules.items():
        shop.__dict__[name], seen[name] = checks.watched(shop.cleaned(name), table_rules)
    _store_cleaned(shop, target, report=False)
    return checks.check_report(spark, seen, rules)


def _store_cleaned(shop: Shop, target: str, report: bool, buckets: int | None = None) -> dict[str, DataFrame]:
    """Clean and replace all nine tables; returns them as stored."""
    spark = shop.spark
    if report:
        shop.__dict__["geolocation"] = reported_geolocation(*cleaning.clean_geolocation(shop.raw("geolocation"), report=True))
        shop.__dict__["products"] = reported_products(shop.products)
    tables = cleaned_tables(shop, report)
    ensure_namespace(spark, target)
    for name, df in tables.items():
        bucket = (buckets, BUCKET_COLUMNS[name]) if buckets and name in BUCKET_COLUMNS else None
        write_table(df, target, name, bucket_by=bucket)
    stored = {name: read_table(spark, target, name) for name in STORED_TABLES}
    quality.assert_unique(stored["geolocation"], ["geolocation_zip_code_prefix"], "geolocation")
    return stored


# Raw tables with free text, whose fields may hold line breaks.
MULTI_LINE_EXPORTS = ("order_reviews",)


def load_csv_exports(spark: SparkSession, folder: str, target: str, report: bool = False) -> DataFrame:
    """Clean nine CSV exports and replace the stored cleaned tables in ``target``.

    ``folder`` holds each raw table as ``<table>.csv``, a file or a folder of files. The order of
    the geolocation rows in their files decides which city and state come first, so the export
    needs no line numbers. Fails before anything is written when an export lacks a declared
    column. Returns each stored column with its table's rows and its own non-NULL values.
    """
    raw = {name: files.read_export(spark, os.path.join(folder, f"{name}.csv"), RAW_SCHEMAS[name],
                                   order_column="line_no" if name == "geolocation" else None,
                                   multi_line=name in MULTI_LINE_EXPORTS)
           for name in RAW_TABLES}
    stored = _store_cleaned(Shop.from_tables(spark, raw), target, report)
    return quality.table_info_report(stored).select("table_name", "column_name", F.col("rows").alias("row_count"), "non_null")


def load_with_quarantine(raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Clean raw text tables and store their sound rows; rows with a malformed value are set aside.

    A raw table's sound rows replace its cleaned table in ``target``. The others are stored whole,
    as received, in ``<table>_set_aside``, with a list of their malformed values. Returns one row
    per malformed value: its table, row key, column and text.
    """
    found = []
    for name, df in raw.items():
        stored = STORED_NAME[name]
        judged = df.withColumn("malformed", quality.malformed_values(df, CLEANED_SCHEMAS[stored]))
        sound = Shop.from_tables(df.sparkSession, {name: judged.where(F.size("malformed") == 0)}).cleaned(stored)
        write_table(quality.conform(sound, CLEANED_SCHEMAS[stored]), target, stored)
        write_table(judged.where(F.size("malformed") > 0), target, f"{stored}_set_aside")
        found.append(read_table(df.sparkSession, target, f"{stored}_set_aside")
                     .select(F.lit(name).alias("table_name"), F.concat_ws("|", *MERGE_KEYS[stored]).alias("row_key"),
                             F.explode("malformed").alias("m")).select("table_name", "row_key", "m.*"))
    return reduce(DataFrame.unionByName, found)


def stored_shop(spark: SparkSession, target: str, calendar: Calendar = DEFAULT_CALENDAR) -> StoredShop:
    """The data model over the cleaned tables stored in ``target``."""
    return StoredShop(spark, {name: read_table(spark, target, name) for name in STORED_TABLES}, calendar)


# Views in dependency order: each reads only views registered before it.
STAR_VIEWS = ("dim_date", "dim_customer", "dim_product", "fact_order_items",
              "kpi_transaction_value_qoq", "kpi_customer_acquisition_qoq",
              "kpi_customer_retention_qoq", "kpi_customer_lifetime_value")


def star_views(shop: Shop) -> dict[str, DataFrame]:
    """The calendar, dimensions, fact and four KPI views over ``shop``, in dependency order."""
    return {
        "dim_date": shop.dim_date,
        "dim_customer": shop.dim_customer,
        "dim_product": shop.dim_product,
        "fact_order_items": shop.fact_order_items,
        "kpi_transaction_value_qoq": kpis.kpi_transaction_value_qoq(shop.order_sales, shop.calendar),
        "kpi_customer_acquisition_qoq": kpis.kpi_customer_acquisition_qoq(
            shop.order_sales, shop.dim_customer, shop.calendar),
        "kpi_customer_retention_qoq": kpis.kpi_customer_retention_qoq(
            shop.order_sales, shop.dim_customer, shop.calendar),
        "kpi_customer_lifetime_value": kpis.kpi_customer_lifetime_value(
            shop.order_sales, shop.dim_customer),
    }


def register_star_views(spark: SparkSession, target: str) -> DataFrame:
    """Create or replace the star and KPI views over the cleaned tables stored in ``target``.

    Registering again replaces each view. Until then the views show the tables as they were
    stored at the last registration, also after another load. Returns one row per view with the
    rows a query of it returns.
    """
    views = star_views(stored_shop(spark, target))
    for name in STAR_VIEWS:
        views[name].createOrReplaceTempView(name)
    return _counts({name: spark.table(name) for name in STAR_VIEWS}, "view_name")


DASHBOARD_TABLES = (
    "fact_order_items", "dim_date", "dim_customer", "dim_product", "kpi_transaction_value_qoq",
    "kpi_customer_acquisition_qoq", "kpi_customer_retention_qoq", "kpi_customer_lifetime_value",
    "kpi_cards", "running_revenue_by_week_of_quarter", "revenue_by_state",
    "clv_trend_by_first_quarter", "quarterly_scorecard",
)


def dashboard_refresh(spark: SparkSession, cleaned: str, target: str) -> DataFrame:
    """Rebuild and replace every dashboard table in ``target`` from the cleaned tables in ``cleaned``.

    The valid order-grain sales and their join to persons, which all KPIs
    share, are checkpointed once (in the shared checkpoint folder) so the
    thirteen tables do not repeat the item aggregation and the joins. Returns
    one row per stored table with its row count.
    """
    shop = stored_shop(spark, cleaned)
    checkpoint_dir(spark)
    shared = measures.quarterly_kpis(shop.order_sales, shop.dim_customer, shop.calendar)
    star = shared["star"]
    tables = {
        "fact_order_items": shop.fact_order_items,
        "dim_date": shop.dim_date,
        "dim_customer": shop.dim_customer,
        "dim_product": shop.dim_product,
        **{name: shared[name] for name in (
            "kpi_transaction_value_qoq", "kpi_customer_acquisition_qoq", "kpi_customer_retention_qoq",
            "kpi_customer_lifetime_value", "clv_trend_by_first_quarter")},
        "kpi_cards": measures.kpi_cards(star),
        "running_revenue_by_week_of_quarter": measures.running_revenue_by_week_of_quarter(star),
        "revenue_by_state": measures.revenue_by_state(star),
        "quarterly_scorecard": measures.quarterly_scorecard(
            shared["kpi_transaction_value_qoq"], shared["kpi_customer_acquisition_qoq"],
            shared["kpi_customer_retention_qoq"], shared["clv_trend_by_first_quarter"]),
    }
    ensure_namespace(spark, target)
    for name in DASHBOARD_TABLES:
        write_table(tables[name], target, name)
    return _counts({name: read_table(spark, target, name) for name in DASHBOARD_TABLES})


# Merge key of each stored cleaned table.
MERGE_KEYS = {
    "customers": ("customer_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payment": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
    "category_name_translation": ("product_category_name",),
}


def merge_cleaned_tables(spark: SparkSession, raw_batch: dict[str, DataFrame], target: str,
                         parts: int = keyed.DEFAULT_PARTS) -> DataFrame:
    """Clean one batch of raw tables and merge it by key into the tables stored in ``target``.

    Each table is kept in ``parts`` parts by key, and only those that the batch changes are
    written anew (see ``vitrine.sources.keyed``). A stopped merge leaves the last complete version
    of each table in place, rerunning it resumes without loss or duplication, and merging a
    batch again writes nothing. Returns one row per table with its row count after the merge.
    """
    shop = Shop.from_tables(spark, raw_batch)
    present = {STORED_NAME[raw_name] for raw_name in raw_batch}
    if "products" in present and "category_name_translation" not in present:
        raise ValueError("a batch with products needs the category translation table")
    ensure_namespace(spark, target)
    for name in STORED_TABLES:
        if name in present:
            batch = quality.conform(shop.cleaned(name), CLEANED_SCHEMAS[name])
            keyed.merge_table(batch, target, name, MERGE_KEYS[name], parts)
    return _counts({name: read_table(spark, target, name) for name in STORED_TABLES if has_table(spark, target, name)})


def store_load(raw: dict[str, DataFrame], target: str, names, parts: int = keyed.DEFAULT_PARTS) -> None:
    """Clean raw tables and store the cleaned tables ``names`` in the folder ``target``, ready to be compared."""
    shop = Shop.from_tables(next(iter(raw.values())).sparkSession, raw)
    for name in names:
        keyed.store_table(quality.conform(shop.cleaned(name), CLEANED_SCHEMAS[name]), target, name, MERGE_KEYS[name], parts)


def compare_loads(spark: SparkSession, earlier: str, later: str, names) -> DataFrame:
    """Rows that were inserted, deleted or updated between two loads stored by ``store_load``.

    Returns a row per key: its table, the key's values joined by '|', the change, and for updates the
    names of the columns that differ. Checksums of the tables' parts tell which parts are equal;
    only the others are joined. Rows that repeat in full count once; apart from these, each
    table's merge key is taken to be unique.
    """
    found = []
    for name in names:
        keys = MERGE_KEYS[name]
        old, new = (df.withColumn("_there", F.lit(True)) for df in keyed.differing_rows(spark, earlier, later, name))
        old, new = old.alias("old"), new.alias("new")
        columns = sorted(c for c in CLEANED_SCHEMAS[name].names if c not in keys)
        both = old.join(new, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys], "full")
        differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
        change = (F.when(F.col("old._there").isNull(), "inserted").when(F.col("new._there").isNull(), "deleted")
                  .when(F.size(differing) > 0, "updated"))
        key = F.concat_ws("|", *[F.coalesce(F.col(f"old.{k}"), F.col(f"new.{k}")).cast("string") for k in keys])
        found.append(both.select(F.lit(name).alias("table_name"), key.alias("row_key"), change.alias("change"),
                                 F.when(change == "updated", F.concat_ws(",", differing)).alias("changed_columns")).where("change IS NOT NULL"))
    return reduce(DataFrame.unionByName, found)


# Dashboard panels and what labels a row of each.
PANELS = {
    "kpi_cards": "year_quarter",
    "gross_profit_by_quarter": "year_quarter",
    "quarterly_scorecard": "year_quarter",
    "running_revenue_by_week_of_quarter": "concat(year_quarter, '-W', lpad(CAST(week_of_quarter AS STRING), 2, '0'))",
    "revenue_by_state": "customer_state",
    "clv_trend_by_first_quarter": "year_quarter",
}


def dashboard_export(shop: Shop, target: str, cost: Column) -> DataFrame:
    """Build and replace every dashboard panel in ``target``; returns all stored values as one long table.

    A row holds the panel, the label of the panel's row (a quarter, week or state), the measure and its
    value. ``cost`` is what one item costs, an expression over columns of the item star.
    """
    spark = shop.spark
    checkpoint_dir(spark)
    shared = measures.quarterly_kpis(shop.order_sales, shop.dim_customer, shop.calendar)
    star, trend = shared["star"], shared["clv_trend_by_first_quarter"]
    items = measures.star_items(shop.order_items, shop.orders, shop.order_payment, shop.dim_customer, shop.calendar)
    panels = {
        "kpi_cards": measures.kpi_cards(star),
        "gross_profit_by_quarter": measures.gross_profit_by_quarter(items, cost),
        "quarterly_scorecard": measures.quarterly_scorecard(
            shared["kpi_transaction_value_qoq"], shared["kpi_customer_acquisition_qoq"], shared["kpi_customer_retention_qoq"], trend),
        "running_revenue_by_week_of_quarter": measures.running_revenue_by_week_of_quarter(star),
        "revenue_by_state": measures.revenue_by_state(star),
        "clv_trend_by_first_quarter": trend,
    }
    ensure_namespace(spark, target)
    values = []
    for name, label in PANELS.items():
        write_table(panels[name], target, name)
        stored = read_table(spark, target, name)
        shown = [c for c in stored.columns if c not in ("year", "quarter", "year_quarter", "week_of_quarter", "customer_state")]
        values.append(stored.select(F.expr(label).alias("label"), *[F.col(c).cast("decimal(38,2)").alias(c) for c in shown])
                      .unpivot("label", shown, "measure", "value").select(F.lit(name).alias("panel"), "label", "measure", "value"))
    return reduce(DataFrame.unionByName, values)


def ingest_archive(spark: SparkSession, path: str) -> DataFrame:
    """Load every '.csv' member of the zip archives at ``path`` as a text table.

    Each member becomes a temporary view named after the member without its
    extension. Returns one row per member: its name, data rows and header
    columns.
    """
    tables = files.read_archive(spark, path)
    parts = []
    for member, df in tables.items():
        df.createOrReplaceTempView(os.path.splitext(os.path.basename(member))[0])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(member).alias("member_name"), "row_count",
                             F.lit(len(df.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
