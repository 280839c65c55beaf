"""Differences between loads, unusual days and the exported dashboard."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import insights
from vitrine.plans import pipelines, queries
from vitrine.plans.model import Shop
from vitrine.sources.raw import read_raw

TABLES = ("customers", "order_payments", "sellers")
STORED = ("customers", "order_payment", "sellers")


def test_every_change_between_loads_is_found(spark, odd, scratch):
    raw = {t: read_raw(spark, odd, t) for t in TABLES}
    # Made-up changes: some rows leave, some come, some lose or gain a value.
    starts = lambda df, text: F.coalesce(F.col(df.columns[0]), F.lit("")).startswith(text)
    earlier = {t: df.where(~starts(df, "f")) for t, df in raw.items()}
    later = {t: df.where(~starts(df, "0")) for t, df in raw.items()}
    later["customers"] = later["customers"].withColumns({
        "customer_city": F.when(F.col("customer_id").startswith("1"), None).otherwise(F.col("customer_city")),
        "customer_state": F.when(F.col("customer_id").startswith("12"), "XX").otherwise(F.col("customer_state"))})
    for content, folder in ((earlier, "a"), (later, "b")):
        pipelines.store_load(content, os.path.join(scratch, folder), STORED)
    a, b = (os.path.join(scratch, folder) for folder in "ab")
    got = sorted(tuple(r) for r in pipelines.compare_loads(spark, a, b, STORED).collect())

    expected = []
    for name in STORED:
        keys = pipelines.MERGE_KEYS[name]
        old, new = ({tuple(str(r[k]) for k in keys): r.asDict() for r in Shop.from_tables(spark, raw).cleaned(name).collect()}
                    for raw in (earlier, later))
        for key in old.keys() | new.keys():
            row = name, "|".join(key)
            if key not in old or key not in new:
                expected.append((*row, "deleted" if key in old else "inserted", None))
            elif differing := sorted(c for c in old[key] if old[key][c] != new[key][c]):
                expected.append((*row, "updated", ",".join(differing)))
    assert got == sorted(expected) and {r[2] for r in got} == {"inserted", "deleted", "updated"}
    assert pipelines.compare_loads(spark, a, a, STORED).count() == 0


def test_unusual_days(spark):
    # Made-up state: 40 orders on weekdays and 10 on weekends, rising to three times as many within a year.
    days = [dt.date(2017, 1, 2) + dt.timedelta(k) for k in range(364)]
    usual = {d: round((10 if d.weekday() >= 5 else 40) * (1 + 2 * k / 364)) for k, d in enumerate(days)}
    odd = {dt.date(2017, 5, 20): 100, dt.date(2017, 9, 6): 900, dt.date(2017, 9, 13): 900}
    rows = [("SP", d, (usual | odd)[d]) for d in days] + [("AC", d, 1 + k % 3) for k, d in enumerate(days[::9])] + [("RR", days[5], 30)]
    found = insights.unusual_sales_days(spark.createDataFrame(rows, "customer_state string, order_date date, orders long")).collect()
    assert len(found) == len(rows)
    assert {(r.customer_state, r.order_date) for r in found if r.is_unusual} == {("SP", d) for d in odd}


@pytest.mark.parametrize("again", [False, True])
def test_exported_panels_equal_their_reports(spark, small, again):
    exported = {(r.panel, r.label, r.measure): r.value for r in queries.dashboard_export(spark, small).collect()}
    assert {k[0] for k in exported} == set(pipelines.PANELS)
    expected = {}
    for name, label in pipelines.PANELS.items():
        report = getattr(queries, name)(spark, small)
        for row in report.withColumn("_label", F.expr(label)).collect():
            for column, value in row.asDict().items():
                if column not in ("year", "quarter", "year_quarter", "week_of_quarter", "customer_state", "_label"):
                    expected[name, row["_label"], column] = value
    assert exported == expected
    assert any(k[1] == "2017-Q2-W03" for k in exported)
