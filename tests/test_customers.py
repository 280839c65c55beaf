"""Active and future customers, against exact counts and later orders."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import measures
from vitrine.operators.active_customers import add_daily_customers, customers_between, trailing_active_customers
from vitrine.operators.purchase_forecast import LEAVING, RATES, expected_orders, fit, predicted_customer_value
from vitrine.plans import queries
from vitrine.plans.model import Shop


def exact(rows: list[tuple], windows) -> dict:
    days = [d for _, d in rows]
    first, last = min(days), max(days)
    return {(day, w): len({p for p, d in rows if day - dt.timedelta(w) < d <= day})
            for day in (first + dt.timedelta(k) for k in range((last - first).days + 1)) for w in windows}


def test_active_customers_are_close_to_exact_counts(spark, small, scratch):
    shop = Shop(spark, small)
    star = measures.star_orders(shop.order_sales, shop.dim_customer).select("customer_unique_id", "purchase_date").cache()
    add_daily_customers(star.where("purchase_date < '2018-03-01'"), scratch)
    before = {tuple(r)[:2]: r[2] for r in trailing_active_customers(spark, scratch).collect()}
    # Later days, and some orders that were summarised before.
    add_daily_customers(star.where("purchase_date >= '2018-02-01'"), scratch)
    after = {tuple(r)[:2]: r[2] for r in trailing_active_customers(spark, scratch).collect()}
    expected = exact([tuple(r) for r in star.collect()], (7, 28, 90, 365))
    assert after.keys() == expected.keys() and before.keys() < after.keys()
    assert all(abs(after[k] - n) <= 0.02 * n for k, n in expected.items())
    assert all(after[k] == n for k, n in before.items())
    (year,) = customers_between(spark, scratch, "2017-01-01", "2017-12-31").first()
    n = star.where("year(purchase_date) = 2017").select("customer_unique_id").distinct().count()
    assert year == pytest.approx(n, rel=0.02)
    assert customers_between(spark, scratch, "1999-01-01", "1999-12-31").first()[0] == 0


def test_many_customers_are_estimated_within_two_percent(spark, scratch):
    # Made-up customers: 40,000 new ones a day, a quarter of whom come again the next day.
    rows = spark.range(400_000).select((F.col("id") - F.when(F.col("id") % 4 == 0, 40_000).otherwise(0)).cast("string").alias("customer_unique_id"),
                                       F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / 40_000).cast("int")).alias("purchase_date"))
    add_daily_customers(rows, scratch)
    got = {r.as_of_date: r.customers_estimate for r in trailing_active_customers(spark, scratch, (3, 7)).where("window_days = 7").collect()}
    for day in (dt.date(2020, 1, 7), dt.date(2020, 1, 10)):
        n = rows.where(F.col("purchase_date").between(F.lit(day - dt.timedelta(6)), F.lit(day))).agg(F.count_distinct("customer_unique_id")).first()[0]
        assert got[day] == pytest.approx(n, rel=0.02)


def test_forecast_learns_rates_and_leaving():
    # Simulated customers: half order every 20 days and never leave, half leave after their first order.
    rng = np.random.default_rng(3)
    repeats, last, age = [], [], []
    for k in range(3000):
        times = np.cumsum(rng.exponential(20, 60)) if k % 2 else np.array([1e9])
        seen = times[times < 365]
        repeats.append(len(seen)), last.append(seen.max(initial=0)), age.append(365)
    weights = fit(*(np.array(c, float) for c in (repeats, last, age)), np.ones(3000))
    assert len(weights) == len(RATES) * len(LEAVING) and weights.sum() == pytest.approx(1)
    got = expected_orders(weights, np.array(repeats), np.array(last), np.array(age), 100)
    assert got[1::2].mean() == pytest.approx(5, rel=0.1) and got[::2].max() < 0.1
    # Eighteen orders long ago: this customer has left.
    assert expected_orders(weights, [18], [100], [365], 100)[0] < 1


def test_forecast_without_earlier_orders(spark):
    none = spark.createDataFrame([], "customer_unique_id string, order_purchase_timestamp timestamp_ntz, order_value decimal(21,2)")
    assert predicted_customer_value(none, dt.date(2018, 1, 1), dt.date(2018, 6, 30)).count() == 0


@pytest.mark.parametrize("grain, job, on", [("total", "dashboard_totals", []), ("year_quarter", "kpi_cards", ["year_quarter"]),
                                            ("customer_state", "revenue_by_state", ["customer_state"])])
def test_the_sales_cube_holds_the_coarser_reports(spark, small, grain, job, on):
    cube = queries.sales_cube(spark, small).where(F.col("grain") == grain)
    report = getattr(queries, job)(spark, small)
    shared = [*on, *[c for c in ("total_revenue", "total_orders", "aov", "customers") if c in report.columns]]
    assert sorted(map(tuple, cube.select(*shared).collect())) == sorted(map(tuple, report.select(*shared).collect()))
