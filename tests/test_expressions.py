"""Column expressions: padding, parsing, elapsed days, money rounding, exact ratios, calendar names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions import expressions as X
from vitrine.operators.star import Calendar, dim_date


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([("1037",), ("20040",), ("123456",), (None,)], "z string")
    got = [r[0] for r in df.select(X.zero_pad("z")).collect()]
    assert got == ["01037", "20040", "123456", None]


def test_round_money_uses_float_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (19.999,), (10.125,), (0.0,)], "x double")
    got = [r[0] for r in df.select(X.round_money("x")).collect()]
    assert got == [Decimal("0.12"), Decimal("1.01"), Decimal("20.00"), Decimal("10.12"), Decimal("0.00")]


def test_elapsed_days_floors_24_hour_periods(spark):
    rows = [("2016-12-31 23:00:00", "2017-01-02 01:00:00", 1),
            ("2017-08-15 12:00:00", "2017-08-15 11:00:00", -1),
            ("2017-10-14 23:00:00", "2017-10-15 01:00:00", 0),  # across a DST change in Sao Paulo
            ("2017-10-15 00:00:00", "2017-10-16 00:30:00", 1),  # starts in the skipped hour
            ("2017-02-10 12:00:00", "2017-02-20 08:00:00", 9),
            (None, "2017-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "a string, b string, want int")
    got = df.select(X.elapsed_days(X.parse_timestamp("a"), X.parse_timestamp("b")).alias("d"), "want")
    assert all(r.d == r.want for r in got.collect())


def test_parse_timestamp_keeps_wall_clock_and_rejects_garbage(spark):
    df = spark.createDataFrame([("2017-10-15 00:30:00",)], "s string")
    (value,) = df.select(X.parse_timestamp("s")).first()
    assert value == dt.datetime(2017, 10, 15, 0, 30)
    bad = spark.createDataFrame([("15/10/2017",)], "s string")
    with pytest.raises(Exception):
        bad.select(X.parse_timestamp("s")).collect()


def _half_up(fr: Fraction) -> Decimal:
    """Round a fraction to cents, half away from zero."""
    sign = -1 if fr < 0 else 1
    n = abs(fr) * 100
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) / 100).quantize(Decimal("0.01"))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=20))
def test_rounded_ratio_is_exact(spark, pairs):
    rows = [(Decimal(n) / 100, d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(21,2), d long")
    got = df.select(X.rounded_ratio(F.col("n"), F.col("d"), 2, 0).alias("r"),
                    X.rounded_ratio("n", "d", 2, 0).alias("s")).collect()
    for (n, d), r in zip(pairs, got):
        want = None if d == 0 else _half_up(Fraction(n, 100) / d)
        assert r.r == want and r.s == want


def test_percent_change_and_share(spark):
    df = spark.createDataFrame([(Decimal("140.29"), Decimal("150.00"), 1, 2),
                                (Decimal("1.00"), Decimal("0.00"), 0, 0),
                                (Decimal("1.00"), None, 3, 7)],
                               "x decimal(21,2), p decimal(21,2), part long, whole long")
    got = df.select(X.pct_change(F.col("x"), F.col("p"), 2).alias("g"),
                    X.pct_of(F.col("part"), F.col("whole")).alias("s")).collect()
    assert [r.g for r in got] == [Decimal("-6.47"), None, None]
    assert [r.s for r in got] == [Decimal("50.00"), None, Decimal("42.86")]


def test_calendar_first_day(spark):
    cal = dim_date(spark, Calendar(dt.date(2016, 1, 1), dt.date(2016, 1, 3)))
    first = cal.orderBy("full_date").first()
    assert first.date_key == 20160101
    assert first.week_of_year == 53
    assert first.day_of_week == 5
    assert first.month_name == "January  "
    assert first.day_name == "Friday   "
    assert first.is_weekend is False
    assert (first.year_quarter, first.year_month) == ("2016-Q1", "2016-01")
    assert dim_date(spark).count() == 1827
