"""BI jobs: the order core, enriched items, sales, delivery and payment views,
the KPI card and the customer views, each read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions import timeline as tl
from marketlens.operators import bi
from marketlens.operators import quality as q
from marketlens.sources.tables import SourceTables


# Order columns a job reads: the id, status and milestones decide validity
# and delivery; the customer and the promised day only where a job uses them.
ORDER_RULE_COLUMNS = ["order_id", "order_status", *tl.MILESTONES]


def valid_orders(t: SourceTables, columns=None) -> DataFrame:
    """Valid orders once per id, projected to ``columns`` (all by default)
    before the de-duplication so the scan reads only those columns."""
    return q.valid_orders(q.orders_once(t.orders(), columns))


def _delivered(t: SourceTables, columns=None) -> DataFrame:
    return bi.delivered_orders(valid_orders(t, columns))


def lead_time_rows(t: SourceTables) -> DataFrame:
    """Delivered valid orders with known delivery and their lead time."""
    return bi.delivery_lead_time(bi.delivery_facts(_delivered(t, ORDER_RULE_COLUMNS)))


def delivered_facts(t: SourceTables, customer: bool = False) -> DataFrame:
    """Delivered valid orders with their delivery measures, and with their
    customer where a job needs it."""
    return bi.delivery_facts(_delivered(t, [*ORDER_RULE_COLUMNS, tl.PROMISED, *(["customer_id"] if customer else [])]))


def state_rows(t: SourceTables) -> DataFrame:
    """Lead-time rows with the state of the order's customer (NULL when the
    customer is missing)."""
    return bi.lead_time_with_state(bi.delivery_facts(_delivered(t, [*ORDER_RULE_COLUMNS, "customer_id"])), t.customers())


def orders_core(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid order with customer place, repaired times, delivered
    flag, lead time and late flag."""
    t = SourceTables(spark, folder)
    return bi.orders_core(valid_orders(t), t.customers())


def order_items_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Items of valid orders with category and seller place."""
    t = SourceTables(spark, folder)
    return bi.order_items_enriched(q.order_items_valid(t.items(), t.orders()), t.products(), t.sellers())


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid per valid order."""
    t = SourceTables(spark, folder)
    return bi.payments_per_order(q.payments_valid(t.payments(), t.orders()))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sales per purchase date from valid orders."""
    t = SourceTables(spark, folder)
    return bi.daily_sales(_delivered(t, ORDER_RULE_COLUMNS), t.items())


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Lead time of each delivered valid order with known delivery."""
    return lead_time_rows(SourceTables(spark, folder))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered valid orders that arrived after the promised day."""
    return bi.late_orders(delivered_facts(SourceTables(spark, folder)))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment volume, amount and shares per payment type over valid orders."""
    t = SourceTables(spark, folder)
    return bi.payment_mix(q.payments_valid(t.payments(), t.orders()))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row KPI card."""
    columns = ["order_id", "order_status", *tl.MILESTONES, tl.PROMISED]
    return bi.kpi_summary(q.orders_once(SourceTables(spark, folder).orders(), columns))


def category_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sales per purchase month and product category."""
    t = SourceTables(spark, folder)
    return bi.category_sales_monthly(_delivered(t, ORDER_RULE_COLUMNS), t.items(), t.products())


def state_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and lead-time mean, median and p90 per customer state."""
    return bi.state_lead_time(state_rows(SourceTables(spark, folder)))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: delivered valid orders, repeater flag and gross sales."""
    t = SourceTables(spark, folder)
    return bi.repeat_customers(_delivered(t, [*ORDER_RULE_COLUMNS, "customer_id"]), t.items(), t.customers())


def bi_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of BI smoke counts."""
    return bi.bi_key_counts(
        orders_core(spark, folder), daily_sales(spark, folder), late_orders(spark, folder), payment_mix(spark, folder)
    )


def null_category_probe(spark: SparkSession, folder: str) -> DataFrame:
    """At most one enriched item with a NULL category; always empty."""
    return bi.probe_null_category(order_items_enriched(spark, folder))
