"""Quality jobs: milestone-order violations, valid and invalid orders, the
repair and the closing checks, each read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality as q
from marketlens.sources.tables import SourceTables


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders, one per order, with lead-time days, promised days and an
    on-time flag."""
    return q.clean_orders(SourceTables(spark, folder).orders())


def time_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken milestone-order rule, one row per order and rule."""
    return q.invalid_orders_time_logic(SourceTables(spark, folder).orders())


def invalid_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders breaking at least one milestone-order rule."""
    return q.invalid_orders_ids(SourceTables(spark, folder).orders())


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders breaking each rule, largest first."""
    return q.invalid_orders_summary(time_violations(spark, folder))


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders that break no milestone-order rule."""
    return q.valid_orders(clean_orders(spark, folder))


def valid_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items of valid orders."""
    t = SourceTables(spark, folder)
    return q.order_items_valid(t.items(), t.orders())


def valid_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of valid orders, whatever the order status."""
    t = SourceTables(spark, folder)
    return q.payments_valid(t.payments(), t.orders())


def orders_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with monotonic repaired milestone times."""
    return q.orders_repaired(SourceTables(spark, folder).orders())


def repair_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose repair moved a milestone, with what moved."""
    return q.repair_changes(SourceTables(spark, folder).orders())


def quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total, invalid and valid orders and the invalid ratio."""
    return q.orders_quality_snapshot(SourceTables(spark, folder).orders())


def time_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: orders breaking each rule, plus the earlier-than-purchase
    diagnostic."""
    return q.time_rule_counts(SourceTables(spark, folder).orders())


def invalid_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of invalid orders."""
    return q.count_invalid_orders(SourceTables(spark, folder).orders())


def valid_invalid_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling total, invalid and valid orders."""
    return q.reconcile_valid_invalid(SourceTables(spark, folder).orders())


def repair_residual(spark: SparkSession, folder: str) -> DataFrame:
    """One row: orders still breaking a rule after the repair (always 0)."""
    return q.check_repair_residual(SourceTables(spark, folder).orders())


def quality_sanity_run(spark: SparkSession, folder: str) -> DataFrame:
    """The closing sanity checks in one row; fails when an invariant is not 0."""
    return q.sanity_run(SourceTables(spark, folder).orders())
