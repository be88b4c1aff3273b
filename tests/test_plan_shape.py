"""Plan checks: no Python evaluation, filters and column pruning reach the
scans, order de-duplication is a hash aggregation, and no window runs over
a whole fact table in one partition."""

from __future__ import annotations

import importlib

import pytest

from marketlens.plans import analyses, bi, checks, clean, quality

JOBS = [
    (bi, "daily_sales"), (bi, "kpi_summary"), (bi, "orders_core"), (bi, "order_items_enriched"), (bi, "payment_mix"),
    (bi, "category_sales_monthly"), (bi, "state_lead_time"), (bi, "repeat_customers"), (quality, "time_violations"),
    (analyses, "weekly_late_rate_alerts"), (analyses, "weekly_extreme_late_orders"), (checks, "payment_item_gaps"),
    (clean, "clean_geolocation"), (clean, "customers_by_city"), (clean, "dedupe_reviews"),
    (analyses, "seller_performance"), (analyses, "review_score_by_lateness"), (analyses, "state_monthly_late_rate"),
    (quality, "quality_snapshot"), (bi, "payments_per_order"), (analyses, "approx_buyers_by_month"),
    (analyses, "installment_mix"), (analyses, "review_response_time"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_and_no_sort_dedupe(spark, data_dir, module, name):
    df = getattr(module, name)(spark, f"{data_dir}/sf0.01")
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text
    assert "SortAggregate" not in plan_text(df)


def test_scans_are_pruned_and_filtered(spark, data_dir):
    df = bi.daily_sales(spark, f"{data_dir}/sf0.01")
    text = plan_text(df)
    assert "ReadSchema: struct<order_id:string,price:decimal(12,2),freight_value:decimal(12,2)>" in text.replace("\n", " ") or (
        "order_item_id" not in text
    )
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_only_aggregate_sized_windows_are_unpartitioned(spark, data_dir):
    df = bi.payment_mix(spark, f"{data_dir}/sf0.01")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = optimized.find("Window")
    aggregate_at = optimized.find("Aggregate", window_at)
    assert window_at >= 0 and aggregate_at > window_at, "the grand-total window must sit above the per-type aggregate"


def test_modules_import_without_spark_session():
    for name in ("functions.text", "functions.timeline", "functions.numeric", "operators.bi", "streaming.orders"):
        importlib.import_module(f"marketlens.{name}")
