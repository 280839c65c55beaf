"""How many orders, and how much revenue, each known customer will bring.

Every customer is taken to order at a rate of their own, and to leave for good after an
order with a probability of their own. What is known of a customer are the orders after the
first, when the last of them was, and how long ago the first was. How rates and
probabilities are spread over customers isn't assumed to follow a formula: a grid of pairs
gets the weights under which the orders seen are most likely.

Time is told by a clock that runs as fast as orders come in overall, so that a growing
shop or a busy season doesn't pass for customers who order more often. The days ahead are
taken to be as busy as the latest ones.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders per day, from one in 30 years to 30 a day, and chances to leave after an order.
RATES = np.geomspace(1e-4, 30, 60)
LEAVING = np.array([0.001, 0.02, 0.1, 0.3, 0.6, 0.9])
ROUNDS = 300


def _log_likelihoods(repeats: np.ndarray, last: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihoods of each customer (rows) for each pair: of having stayed, and of having left.

    ``last`` is the day of the last order and ``age`` today, both counted from the first order.
    """
    rate, leaving = (grid.ravel()[None, :] for grid in np.meshgrid(RATES, LEAVING, indexing="ij"))
    x, last, age = (np.asarray(c, float)[:, None] for c in (repeats, last, age))
    orders = x * np.log(rate) + x * np.log1p(-leaving)
    # A customer may leave after every order, the first included.
    return orders + np.log1p(-leaving) - rate * age, orders + np.log(leaving) - rate * last


def fit(repeats: np.ndarray, last: np.ndarray, age: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Weights of the pairs of rate and probability that make ``customers`` of each kind most likely."""
    stayed, left = _log_likelihoods(repeats, last, age)
    both = np.logaddexp(stayed, left)
    likelihood = np.exp(both - both.max(axis=1, keepdims=True))
    weights = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        weights = weights * ((customers / (likelihood @ weights)) @ likelihood) / customers.sum()
    return weights


def expected_orders(weights: np.ndarray, repeats, last, age, days: float) -> np.ndarray:
    """Orders that each customer is expected to place in the next ``days`` days."""
    stayed, left = _log_likelihoods(repeats, last, age)
    top = np.maximum(stayed, left).max(axis=1, keepdims=True)
    stayed, left = np.exp(stayed - top) * weights, np.exp(left - top) * weights
    rate, leaving = (grid.ravel() for grid in np.meshgrid(RATES, LEAVING, indexing="ij"))
    # While a customer stays, orders come at the rate; each is the last with the probability.
    coming = -np.expm1(-rate * leaving * days) / leaving
    return (stayed @ coming) / (stayed + left).sum(axis=1)


def _clock(daily: pd.DataFrame, today: dt.date, days: int) -> tuple[list[tuple], float]:
    """The time of every day with orders, and how much of it the next ``days`` days will take.

    As much time as there are such days passes in all, and each order takes an equal share of it.
    """
    daily = daily.sort_values("day")
    share = len(daily) / max(daily.orders.sum(), 1)
    latest = daily.orders[pd.to_datetime(daily.day) >= pd.Timestamp(today) - pd.Timedelta(days=days)].sum()
    return list(zip(daily.day, (daily.orders.cumsum() * share).astype(float))), float(latest * share)


def predicted_customer_value(people: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per person with an order before ``start``: expected orders and revenue from ``start`` to ``end``, both included.

    ``people`` are valid orders with their person; those from ``start`` on are not used. The
    model is fitted to the numbers of customers with equal counts, in whole weeks, so the driver
    gets one row per kind of customer, of which there are about as many as pairs of weeks times
    order counts. A customer's mean order value is drawn towards that of all the more, the fewer
    orders it rests on.
    """
    value = F.col("order_value").cast("double")
    before = (people.where(F.col("order_purchase_timestamp") < F.lit(start).cast("timestamp_ntz"))
              .withColumn("day", F.to_date("order_purchase_timestamp")))
    days = (end - start).days + 1
    clock, ahead = _clock(before.groupBy("day").agg(F.count("*").alias("orders")).toPandas(), start, days)
    # One row per day.
    times = F.broadcast(people.sparkSession.createDataFrame(clock, "day date, time double"))
    known = (before.join(times, "day").groupBy("customer_unique_id").agg(
        F.count("*").alias("orders"), F.sum(value).alias("total"), F.sum(value * value).alias("squares"),
        (F.max("time") - F.min("time")).alias("last"), (F.lit(float(len(clock))) - F.min("time")).alias("age"))
        .checkpoint(eager=True))
    week = {c: (F.floor(F.col(c) / 7) * 7).alias(c) for c in ("last", "age")}
    kinds = known.groupBy((F.col("orders") - 1).alias("repeats"), *week.values()).agg(F.count("*").alias("customers")).toPandas()
    if kinds.empty:
        return known.select("customer_unique_id", F.lit(0.0).alias("expected_orders"), F.lit(0.0).alias("expected_revenue"))
    weights = fit(*(kinds[c].to_numpy(float) for c in ("repeats", "last", "age", "customers")))

    @F.pandas_udf("double")
    def forecast(orders: pd.Series, last: pd.Series, age: pd.Series) -> pd.Series:
        parts = [expected_orders(weights, *(c[k:k + 2000].to_numpy(float) for c in (orders - 1, last, age)), ahead)
                 for k in range(0, len(orders), 2000)]
        return pd.Series(np.concatenate(parts) if parts else [])

    mean, steadiness = _order_values(known)
    order_value = (F.col("total") + mean * steadiness) / (F.col("orders") + steadiness)
    return (known.withColumn("expected_orders", forecast("orders", "last", "age"))
            .select("customer_unique_id", "expected_orders", (F.col("expected_orders") * order_value).alias("expected_revenue")))


def _order_values(known: DataFrame) -> tuple[float, float]:
    """The mean order value, and how many orders at that value a customer's own mean is weighed against.

    That number is the variance of one customer's orders over the variance between customers.
    """
    n, total, own = F.col("orders"), F.col("total"), F.col("total") / F.col("orders")
    row = known.agg(F.sum(n).alias("orders"), F.sum(total).alias("total"), F.count("*").alias("people"),
                    F.sum(F.when(n > 1, F.col("squares") - total * own)).alias("within"), F.sum(F.when(n > 1, n - 1)).alias("free"),
                    F.sum("squares").alias("squares")).first()
    mean = row.total / row.orders
    within = row.within / row.free if row.free else 0.0
    between = max(row.squares / row.orders - mean ** 2 - within, 0.0)
    return mean, (within / between if between else 1.0)
