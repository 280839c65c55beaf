"""Physical plans: built-in expressions only, no cartesian products, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from vitrine.plans import queries
from vitrine.plans.model import Shop

SQL_ONLY = [
            "fact_order_items", "kpi_cards", "revenue_by_state",
            "revenue_by_category_quarter", "seller_performance", "payment_mix_by_quarter",
            "clean_geolocation", "referential_integrity_report", "top_products_by_revenue"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SQL_ONLY)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = plan_text(getattr(queries, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


SINGLE_PARTITION_USERS = [
                          "kpi_cards", "revenue_by_month",
                          "revenue_by_state", "gross_profit_by_quarter", "dashboard_totals", "avg_clv"]


@pytest.mark.parametrize("name", SINGLE_PARTITION_USERS)
def test_single_partition_only_above_aggregation(spark, small, name):
    """An un-partitioned window or total only ever receives already aggregated rows."""
    lines = plan_text(getattr(queries, name)(spark, small)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = next(text for text in lines[i + 1:] if "Aggregate" in text or "Scan" in text)
        assert "Aggregate" in below, f"{name}: single-partition exchange over unaggregated rows"


def test_items_are_shuffled_by_order_only(spark, small):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = plan_text(queries.freight_share_by_state(spark, small))
        top = plan_text(queries.top_products_by_revenue(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Orders and customers meet by customer_id, below the only join with the items.
    assert items.count("Exchange hashpartitioning(customer_id") == 2
    assert items.count("Exchange hashpartitioning(order_id") == 3
    assert "BroadcastHashJoin" in top


def test_geolocation_guard_adds_no_shuffle(spark, small):
    plan = plan_text(Shop(spark, small).geolocation)
    # One exchange for the exact-duplicate collapse, one for the per-prefix collapse.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" in plan
