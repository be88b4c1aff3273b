"""Publishing named views so analysts and dashboards can query them in SQL.

Views are lazy: a view is a stored plan over its inputs, re-planned by
Catalyst on every query, and publishing again replaces the definition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import bi, quality
from marketlens.operators.checks import union_all

# Quality views and the frame each one publishes.
QUALITY_VIEWS = (
    "invalid_orders_time_logic",
    "invalid_orders_ids",
    "invalid_orders_summary",
    "valid_orders",
    "order_items_valid",
    "payments_valid",
    "orders_repaired",
    "orders_quality_snapshot",
)

BI_VIEWS = (
    "v_orders_core",
    "v_order_items_enriched",
    "v_payments_per_order",
    "v_daily_sales",
    "v_delivery_lead_time",
    "v_late_orders",
    "v_payment_mix",
    "v_kpi_summary",
    "v_category_sales_monthly",
    "v_state_lead_time",
    "v_repeat_customers",
)


def publish_views(frames: Mapping[str, DataFrame]) -> list[str]:
    """Create or replace one temporary view per frame; returns the names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One ``(view_name, rows)`` row per view, counted in one job."""
    return union_all([spark.table(n).agg(F.lit(n).alias("view_name"), F.count(F.lit(1)).alias("rows")) for n in names])


def quality_frames(orders: DataFrame, items: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """The eight quality views over the clean orders, items and payments."""
    violations = quality.invalid_orders_time_logic(orders)
    return {
        "invalid_orders_time_logic": violations,
        "invalid_orders_ids": quality.invalid_orders_ids(orders),
        "invalid_orders_summary": quality.invalid_orders_summary(violations),
        "valid_orders": quality.valid_orders(orders),
        "order_items_valid": quality.order_items_valid(items, orders),
        "payments_valid": quality.payments_valid(payments, orders),
        "orders_repaired": quality.orders_repaired(orders),
        "orders_quality_snapshot": quality.orders_quality_snapshot(orders),
    }


def bi_frames(spark: SparkSession, orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame) -> dict:
    """The eleven BI views, built on the published quality views."""
    valid = spark.table("valid_orders")
    items_valid = spark.table("order_items_valid")
    payments_valid = spark.table("payments_valid")
    delivered = bi.delivered_orders(valid)
    core = bi.orders_core(valid, customers)
    frames = {"v_orders_core": core}
    publish_views(frames)
    core_view = spark.table("v_orders_core")
    known = core_view.filter((F.col("is_delivered") == 1) & F.col("actual_delivery_date").isNotNull())
    frames.update(
        {
            "v_order_items_enriched": bi.order_items_enriched(items_valid, products, sellers),
            "v_payments_per_order": bi.payments_per_order(payments_valid),
            "v_daily_sales": bi.daily_sales(delivered, items_valid),
            "v_delivery_lead_time": bi.delivery_lead_time(core_view),
            "v_late_orders": bi.late_orders(core_view),
            "v_payment_mix": bi.payment_mix(payments_valid),
            "v_kpi_summary": bi.kpi_summary(orders),
            "v_category_sales_monthly": bi.category_sales_monthly(delivered, items_valid, products),
            "v_state_lead_time": bi.state_lead_time(known.select("order_id", "lead_time_days", "customer_state")),
            "v_repeat_customers": bi.repeat_customers(delivered, items_valid, customers),
        }
    )
    return frames

