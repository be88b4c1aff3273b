"""Quality views over orders: milestone-order violations, the valid/invalid
split, repaired times and the closing invariants.

All rules are row-local, so each view is one scan of the orders plus, where an
order must count once, one aggregation on ``order_id``.  Repeated order rows
are exact copies, which makes validity the same for every copy: semi-joins
against valid order ids therefore need no de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.numeric import ratio_half_up
from marketlens.operators.combine import side_by_side
from marketlens.operators.constraints import ConstraintViolation

ORDER_ID = "order_id"


def orders_once(orders: DataFrame, columns=None) -> DataFrame:
    """One row per ``order_id``.

    Repeated order rows are exact copies, so removing duplicate rows leaves
    one row per order.  ``distinct`` plans as a hash aggregation with map-side
    combining (a ``dropDuplicates`` on the id alone keeps string values in
    ``first`` buffers, which forces a sort-based aggregation).  Copies agree
    on every column, so projecting ``columns`` (which must include the id)
    first keeps the result one row per order and lets the scan read less.
    """
    return (orders.select(*columns) if columns else orders).distinct()


TIMELINE = (ORDER_ID, *tl.MILESTONES)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders once per id with the stored delivery measures.

    ``delivered_delay_days`` counts calendar days from purchase to delivery
    (the lead time, not the lateness), ``estimated_delay_days`` from purchase
    to the promised day, and ``delivered_on_time`` is 1 when delivery is by
    midnight ending the promised day.  Each is NULL when an input is NULL.
    """
    return orders_once(orders).select(
        ORDER_ID,
        "customer_id",
        "order_status",
        tl.PURCHASE,
        tl.APPROVED,
        tl.CARRIER,
        tl.DELIVERED,
        tl.PROMISED,
        tl.calendar_days(tl.PURCHASE, tl.DELIVERED).alias("delivered_delay_days"),
        F.datediff(F.col(tl.PROMISED), F.to_date(tl.PURCHASE)).alias("estimated_delay_days"),
        tl.on_time_flag(tl.DELIVERED).alias("delivered_on_time"),
    )


def invalid_orders_time_logic(orders: DataFrame) -> DataFrame:
    """One row per order and broken milestone-order rule, with the order's
    four milestone times.  Only orders breaking a rule reach the explode."""
    return invalid_orders_time_logic_rows(orders_once(orders, TIMELINE))


def invalid_orders_time_logic_rows(orders: DataFrame) -> DataFrame:
    """Violation rows of each input row, without de-duplicating orders (for
    inputs already holding each order once, or streams)."""
    violations = F.array_compact(
        F.array(
            *[
                F.when(tl.before(later, earlier), F.struct(F.lit(code).alias("violation_code"), F.lit(desc).alias("violation_desc")))
                for code, desc, later, earlier in tl.TIME_RULES
            ]
        )
    )
    return (
        orders.select(ORDER_ID, *tl.MILESTONES)
        .filter(tl.any_rule_broken())
        .select(ORDER_ID, F.explode(violations).alias("v"), *tl.MILESTONES)
        .select(ORDER_ID, "v.violation_code", "v.violation_desc", *tl.MILESTONES)
    )


def invalid_orders_ids(orders: DataFrame) -> DataFrame:
    """Distinct orders breaking at least one milestone-order rule."""
    return orders.filter(tl.any_rule_broken()).select(ORDER_ID).distinct()


def invalid_orders_summary(violations: DataFrame) -> DataFrame:
    """Broken rules per code, largest first (ties by code)."""
    return (
        violations.groupBy("violation_code", "violation_desc")
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .orderBy(F.desc("violation_count"), F.asc("violation_code"))
    )


def valid_orders(clean: DataFrame) -> DataFrame:
    """Clean orders breaking no milestone-order rule, all columns kept.
    Orders with missing milestones stay valid (a NULL breaks no rule)."""
    return clean.filter(~tl.any_rule_broken())


def valid_order_ids(orders: DataFrame) -> DataFrame:
    """Ids of orders breaking no rule; may repeat when order rows repeat."""
    return orders.filter(~tl.any_rule_broken()).select(ORDER_ID)


def order_items_valid(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items whose order exists and is valid, each item row once."""
    return items.join(valid_order_ids(orders), ORDER_ID, "left_semi")


def payments_valid(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order exists and is valid, whatever the order status."""
    return payments.join(valid_order_ids(orders), ORDER_ID, "left_semi")


def orders_repaired(orders: DataFrame) -> DataFrame:
    """Every order once, with its original milestones and monotonic repaired
    times ``approved_fixed``, ``carrier_fixed`` and ``customer_fixed``."""
    return orders_once(orders, TIMELINE).select(ORDER_ID, *tl.MILESTONES, *[c.alias(n) for n, c in tl.repaired_columns().items()])


def repair_changes(orders: DataFrame) -> DataFrame:
    """Orders whose repair moved at least one milestone, with what moved and
    whether the order is valid.  A valid order appears only when a NULL
    milestone hides an inversion."""
    moved = {
        f"{name.split('_')[0]}_moved": F.when(
            F.col(name).eqNullSafe(F.col(original)), 0
        ).otherwise(1)
        for name, original in tl.REPAIRED
    }
    return (
        orders_once(orders, TIMELINE)
        .select(ORDER_ID, *tl.MILESTONES, *[c.alias(n) for n, c in tl.repaired_columns().items()])
        .select(ORDER_ID, *[c.alias(n) for n, c in moved.items()], F.when(tl.any_rule_broken(), 0).otherwise(1).alias("is_valid"))
        .filter((F.col("approved_moved") + F.col("carrier_moved") + F.col("customer_moved")) > 0)
    )


def order_rule_flags(orders: DataFrame) -> DataFrame:
    """Orders once per id with one boolean per rule, the diagnostic and the
    residual of the repair; the input of every count below."""
    repaired = tl.repaired_columns()
    still_bad = (
        tl.before(repaired["approved_fixed"], tl.PURCHASE)
        | tl.before(repaired["carrier_fixed"], repaired["approved_fixed"])
        | tl.before(repaired["customer_fixed"], repaired["carrier_fixed"])
        | tl.before(repaired["customer_fixed"], tl.PURCHASE)
    )
    return orders_once(orders, TIMELINE).select(
        ORDER_ID,
        *[tl.rule_broken(code).alias(code.lower()) for code, *_ in tl.TIME_RULES],
        tl.any_rule_broken().alias("invalid"),
        tl.earlier_than_purchase().alias("earlier_than_purchase"),
        still_bad.alias("still_bad"),
    )


def time_rule_counts(orders: DataFrame) -> DataFrame:
    """One row: orders breaking each rule, and orders with a milestone
    strictly before purchase (a diagnostic that excludes no order)."""
    return order_rule_flags(orders).agg(
        *[F.count_if(F.col(code.lower())).alias(code.lower()) for code, *_ in tl.TIME_RULES],
        F.count_if("earlier_than_purchase").alias("earlier_than_purchase"),
    )


def count_invalid_orders(orders: DataFrame) -> DataFrame:
    """One row: ``invalid_orders``."""
    return order_rule_flags(orders).agg(F.count_if("invalid").alias("invalid_orders"))


def reconcile_valid_invalid(orders: DataFrame, valid: DataFrame | None = None, invalid: DataFrame | None = None) -> DataFrame:
    """One row: total, invalid and valid orders and their difference, which must
    be 0. The three are counted apart, the last two from the views ``valid`` and
    ``invalid`` if given, so a wrong view shows."""
    valid = valid_orders(orders_once(orders, TIMELINE)) if valid is None else valid
    invalid = invalid_orders_ids(orders) if invalid is None else invalid
    counts = side_by_side(
        orders.select(ORDER_ID).distinct().agg(F.count(F.lit(1)).alias("total_orders")),
        invalid.agg(F.count(F.lit(1)).alias("invalid_orders")),
        valid.agg(F.count(F.lit(1)).alias("valid_orders")),
    )
    return counts.withColumn(
        "diff_should_be_zero", F.col("total_orders") - F.col("invalid_orders") - F.col("valid_orders")
    )


def check_repair_residual(orders: DataFrame) -> DataFrame:
    """One row: orders whose repaired times still break a rule (always 0)."""
    return order_rule_flags(orders).agg(F.count_if("still_bad").alias("still_bad_after_fix"))


def orders_quality_snapshot(orders: DataFrame) -> DataFrame:
    """One row: total, invalid and valid orders and ``invalid_ratio``, the
    invalid share rounded half up to 4 places (0 when there are no orders)."""
    counts = order_rule_flags(orders).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if("invalid").alias("invalid_orders")
    )
    return counts.select(
        "total_orders",
        "invalid_orders",
        (F.col("total_orders") - F.col("invalid_orders")).alias("valid_orders"),
        ratio_half_up("invalid_orders", "total_orders", 4, 6, zero_value=F.lit(0)).alias("invalid_ratio"),
    )


def sanity_run(orders: DataFrame, valid: DataFrame | None = None, invalid: DataFrame | None = None) -> DataFrame:
    """The closing checks in one row. They run at once, whatever columns are read
    later, and raise unless valid and invalid orders (the views, if given) add up
    to all orders and the repair leaves no broken rule."""
    flags = order_rule_flags(orders).agg(
        F.count_if("still_bad").alias("still_bad_after_fix"),
        *[F.count_if(F.col(code.lower())).alias(code.lower()) for code, *_ in tl.TIME_RULES],
    )
    found = side_by_side(reconcile_valid_invalid(orders, valid, invalid), flags).first().asDict()
    failed = [f"{name}={found[name]}" for name in ("diff_should_be_zero", "still_bad_after_fix") if found[name]]
    if failed:
        raise ConstraintViolation("sanity check failed: " + ", ".join(failed))
    return orders.sparkSession.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in found.items()])
