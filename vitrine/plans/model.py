"""The shop's data model built from one folder of raw export tables.

``Shop`` cleans each raw table on first use and derives the star schema from
the cleaned tables. Everything stays lazy: a job that reads two tables scans
only those two, and only the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import cleaning, star
from vitrine.sources.raw import read_raw


class Shop:
    """Cleaned tables and star schema over the raw export tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, calendar: star.Calendar = star.DEFAULT_CALENDAR,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.calendar = calendar
        self._raw = raw

    @classmethod
    def from_tables(cls, spark: SparkSession, raw: dict[str, DataFrame],
                    calendar: star.Calendar = star.DEFAULT_CALENDAR) -> "Shop":
        """The model over raw tables given as DataFrames (such as one batch of an incremental load)."""
        return cls(spark, "", calendar, raw)

    def raw(self, name: str) -> DataFrame:
        if self._raw is not None:
            return self._raw[name]
        return read_raw(self.spark, self.folder, name)

    # Cleaned tables, under their stored names.
    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("customers"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return cleaning.clean_geolocation(self.raw("geolocation"))

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_items"))

    @cached_property
    def order_payment(self) -> DataFrame:
        return cleaning.clean_order_payments(self.raw("order_payments"))

    @cached_property
    def order_reviews(self) -> DataFrame:
        return cleaning.clean_order_reviews(self.raw("order_reviews"))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def category_name_translation(self) -> DataFrame:
        return cleaning.clean_category_translation(self.raw("category_translation"), self.spark)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"), self.category_name_translation)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw("sellers"))

    def cleaned(self, stored_name: str) -> DataFrame:
        return getattr(self, stored_name)

    # Star schema.
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, self.calendar)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.order_items, self.orders, self.order_payment)

    @cached_property
    def order_sales(self) -> DataFrame:
        return star.order_sales(self.order_items, self.orders, self.order_payment)

    @cached_property
    def item_sales(self) -> DataFrame:
        return star.item_sales(self.order_items, self.orders, self.order_payment)


class StoredShop(Shop):
    """The same model over cleaned tables already stored by the load job."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 calendar: star.Calendar = star.DEFAULT_CALENDAR):
        super().__init__(spark, "", calendar)
        for name, df in tables.items():
            self.__dict__[name] = df
