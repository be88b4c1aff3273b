"""Order milestones: the time-order rules, the repair and the delivery measures.

An order passes four milestones: purchase, approval, carrier hand-off and
delivery to the customer, plus a promised delivery day.  Every expression here
is row-local, so the quality views, the repair and the delivery measures are
computed in one scan of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import same_text

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"

MILESTONES = (PURCHASE, APPROVED, CARRIER, DELIVERED)

# Milestone-order rules: code, description, later milestone, earlier milestone.
# A rule is broken when the later milestone is strictly before the earlier one.
TIME_RULES = (
    ("T1", "approved_at < purchase_timestamp", APPROVED, PURCHASE),
    ("T2", "carrier_date < approved_at", CARRIER, APPROVED),
    ("T3", "customer_date < carrier_date", DELIVERED, CARRIER),
    ("T4", "customer_date < purchase_timestamp", DELIVERED, PURCHASE),
)

# Repaired columns and the milestone each one repairs.
REPAIRED = (("approved_fixed", APPROVED), ("carrier_fixed", CARRIER), ("customer_fixed", DELIVERED))

DELIVERED_STATUS = "delivered"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def before(later: Column | str, earlier: Column | str) -> Column:
    """Strict ``later < earlier``; false (not NULL) when either side is NULL."""
    return F.coalesce(_c(later) < _c(earlier), F.lit(False))


def rule_broken(code: str) -> Column:
    """Whether the order breaks the named milestone-order rule."""
    for rule_code, _, later, earlier in TIME_RULES:
        if rule_code == code:
            return before(later, earlier)
    raise KeyError(code)


def any_rule_broken() -> Column:
    """Whether the order breaks at least one milestone-order rule."""
    out = F.lit(False)
    for _, _, later, earlier in TIME_RULES:
        out = out | before(later, earlier)
    return out


def earlier_than_purchase() -> Column:
    """Diagnostic: approval, hand-off or delivery strictly before purchase."""
    return before(APPROVED, PURCHASE) | before(CARRIER, PURCHASE) | before(DELIVERED, PURCHASE)


def repaired_time(milestone: str) -> Column:
    """The repaired time of ``milestone``.

    NULL stays NULL; any other time becomes the latest of itself and every
    earlier non-NULL milestone, so repaired times never go backwards and a
    repair of repaired times changes nothing.
    """
    position = MILESTONES.index(milestone)
    latest = F.greatest(*[F.col(m) for m in MILESTONES[: position + 1]])
    return F.when(F.col(milestone).isNotNull(), latest)


def repaired_columns() -> dict[str, Column]:
    """``approved_fixed``, ``carrier_fixed`` and ``customer_fixed``."""
    return {name: repaired_time(milestone) for name, milestone in REPAIRED}


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days between the dates of two times (23:59 to 00:01 the
    next day is 1); NULL when either is NULL; may be negative."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds between two zoneless times, by calendar and clock alone, so the
    session time zone has no part in it; NULL when either is NULL."""

    def clock(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return calendar_days(start, end).cast("bigint") * 86400 + clock(_c(end)) - clock(_c(start))


def deadline(promised: Column | str = PROMISED) -> Column:
    """Midnight at the end of the promised day, as a zoneless timestamp."""
    return F.date_add(_c(promised), 1).cast("timestamp_ntz")


def delivered_after_deadline(delivery: Column | str, promised: Column | str = PROMISED) -> Column:
    """1 when delivery is after midnight ending the promised day (midnight
    itself is on time); 0 otherwise, including when either side is unknown."""
    return F.when(_c(delivery) > deadline(promised), 1).otherwise(0)


def on_time_flag(delivery: Column | str, promised: Column | str = PROMISED) -> Column:
    """1 when delivered by midnight ending the promised day, 0 when later, NULL
    when the delivery time or the promised day is unknown."""
    return F.when(_c(delivery).isNull() | _c(promised).isNull(), F.lit(None).cast("int")).otherwise(
        F.when(_c(delivery) <= deadline(promised), 1).otherwise(0)
    )


def is_delivered(status: Column | str = "order_status") -> Column:
    """Status ``delivered`` ignoring case, accents and trailing blanks."""
    return same_text(status, DELIVERED_STATUS)


def week_start(ts: Column | str) -> Column:
    """The Monday of the week holding the date of ``ts``."""
    return F.trunc(F.to_date(_c(ts)), "week")


def month_start(ts: Column | str) -> Column:
    """The first day of the month holding the date of ``ts``."""
    return F.trunc(F.to_date(_c(ts)), "month")
