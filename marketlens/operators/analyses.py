"""Analyses over the BI views: lead-time distribution and percentiles,
monthly and weekly late rates with alerts, repeat buying and top-k reports.

Per-period figures are grouped aggregates; a period's neighbour is found by a
join of the (small) per-period table with itself, never by a window over the
orders.  Top-k reports keep their limit because the limit is the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.numeric import exceeds_fraction, ratio_half_up
from marketlens.functions.text import fold_text, spelling_label
from marketlens.operators.quality import ORDER_ID, orders_once


def lead_time_percentiles(lead_time: DataFrame, fractions=(0.5, 0.75, 0.9)) -> DataFrame:
    """One row: orders, mean lead time, and exact interpolated percentiles
    (``p50``, ``p75``, ``p90`` by default).  All but ``orders`` are NULL when
    there are no rows."""
    lead = F.col("lead_time_days")
    stats = lead_time.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(lead.cast("double")).alias("avg_lead_time_days"),
        F.percentile(lead, F.array(*[F.lit(float(f)) for f in fractions])).alias("pcts"),
    )
    names = [f"p{int(round(f * 100))}_lead_time_days" for f in fractions]
    return stats.select("orders", "avg_lead_time_days", *[F.col("pcts")[i].alias(n) for i, n in enumerate(names)])


def lead_time_distribution(lead_time: DataFrame, width: int = 1) -> DataFrame:
    """Orders per lead-time bucket of ``width`` days; empty buckets absent."""
    if int(width) != width or width < 1:
        raise ValueError("width must be a positive whole number of days")
    bucket = (F.floor(F.col("lead_time_days") / F.lit(int(width))) * F.lit(int(width))).cast("int")
    return lead_time.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("orders"))


def _late_rows(delivered_facts: DataFrame, period) -> DataFrame:
    return delivered_facts.select(period.alias("period"), F.col("late_flag"))


def late_rate_by(delivered_facts: DataFrame, period, name: str) -> DataFrame:
    """Delivered orders, late orders and late percentage per period."""
    return (
        _late_rows(delivered_facts, period)
        .groupBy(F.col("period").alias(name))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("late_flag") == 1).alias("late_orders"))
        .withColumn("late_rate_pct", ratio_half_up("late_orders", "delivered_orders", 2, 6, factor=100))
    )


def monthly_late_rate(delivered_facts: DataFrame) -> DataFrame:
    """Late rate per purchase month of delivered valid orders; an unknown
    delivery counts as delivered and on time."""
    return late_rate_by(delivered_facts, tl.month_start("purchase_ts"), "month_start")


def weekly_late_rate_alerts(delivered_facts: DataFrame, alert_pct: int = 10, critical_pct: int = 15) -> DataFrame:
    """Weekly late rate (weeks start on Monday) with an alert level.

    ``critical`` when this week exceeds ``critical_pct`` and the week before
    exceeds ``alert_pct``; ``alert`` when both exceed ``alert_pct``; else
    ``none``.  A week without delivered orders has no row and never triggers.
    """
    weekly = late_rate_by(delivered_facts, tl.week_start("purchase_ts"), "week_start")
    previous = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        exceeds_fraction("late_orders", "delivered_orders", alert_pct).alias("prev_over_alert"),
    )
    joined = weekly.join(previous, "week_start", "left")
    prev_alert = F.coalesce(F.col("prev_over_alert"), F.lit(False))
    level = (
        F.when(exceeds_fraction("late_orders", "delivered_orders", critical_pct) & prev_alert, "critical")
        .when(exceeds_fraction("late_orders", "delivered_orders", alert_pct) & prev_alert, "alert")
        .otherwise("none")
    )
    return joined.select("week_start", "delivered_orders", "late_orders", "late_rate_pct", level.alias("alert_level"))


def weekly_extreme_late_orders(lead_time: DataFrame, late: DataFrame, fraction: float = 0.95) -> DataFrame:
    """Late orders at or above their purchase week's exact 95th-percentile
    lead time.  The weekly percentile is a grouped aggregate whose state holds
    one counter per distinct lead time, then a small table joined back."""
    weekly = lead_time.groupBy(tl.week_start("purchase_date").alias("week_start")).agg(
        F.percentile("lead_time_days", F.lit(float(fraction))).alias("p95_lead_time_days")
    )
    return (
        late.select(ORDER_ID, "lead_time_days", tl.week_start("purchase_ts").alias("week_start"))
        .join(weekly, "week_start", "inner")
        .filter(F.col("lead_time_days") >= F.col("p95_lead_time_days"))
        .select("week_start", ORDER_ID, "lead_time_days", "p95_lead_time_days")
    )


def weekly_invalid_ratio_alerts(orders: DataFrame, alert_pct: int = 2) -> DataFrame:
    """Per purchase week: orders, invalid orders, the invalid ratio rounded
    half up to 4 places, and ``alert`` 1 when the exact ratio exceeds
    ``alert_pct`` percent."""
    weekly = (
        orders_once(orders, [ORDER_ID, *tl.MILESTONES])
        .select(tl.week_start(tl.PURCHASE).alias("week_start"), tl.any_rule_broken().alias("invalid"))
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if("invalid").alias("invalid_orders"))
    )
    return weekly.select(
        "week_start",
        "total_orders",
        "invalid_orders",
        ratio_half_up("invalid_orders", "total_orders", 4, 6).alias("invalid_ratio"),
        F.when(exceeds_fraction("invalid_orders", "total_orders", alert_pct), 1).otherwise(0).alias("alert"),
    )


def repeat_rate(repeat_customers: DataFrame) -> DataFrame:
    """One row: buyers, repeat buyers, repeat share and orders per buyer;
    the ratios are NULL without buyers.  The NULL buyer is left out."""
    stats = repeat_customers.filter(F.col("customer_unique_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders_count") >= 2).alias("repeat_buyers"),
        F.sum("orders_count").alias("orders"),
    )
    return stats.select(
        "buyers",
        "repeat_buyers",
        ratio_half_up("repeat_buyers", "buyers", 2, 6, factor=100).alias("repeat_rate_pct"),
        ratio_half_up("orders", "buyers", 2, 10).alias("orders_per_buyer"),
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited top-k result."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def slowest_states(state_stats: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` states with the highest exact mean lead time, ties by state;
    the NULL state is left out."""
    order = [F.desc("exact_mean"), F.asc("customer_state")]
    top = state_stats.filter(F.col("customer_state").isNotNull()).orderBy(*order).limit(n)
    return _ranked(top, order).select(
        F.col("rank").cast("int"), "customer_state", "delivered_orders", "avg_lead_time_days"
    )


def first_sales_days(daily_sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest days of daily sales."""
    return daily_sales.orderBy("purchase_date").limit(n)


def longest_lead_times(lead_time: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slowest deliveries, ties by ``order_id``."""
    return lead_time.orderBy(F.desc("lead_time_days"), F.asc(ORDER_ID)).limit(n)


def seller_performance(delivered_facts: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: delivered valid orders holding the seller's items, item
    rows, gross sales, late orders and late percentage, and the mean lead
    time of those orders with a known delivery.

    Items are first reduced to one row per seller and order with map-side
    combining, so a seller holding a large share of all items sends one row
    per order, not per item, through the join.
    """
    per_order = items.groupBy("seller_id", ORDER_ID).agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum(F.col("price") + F.col("freight_value")).alias("gross")
    )
    facts = delivered_facts.select(ORDER_ID, "late_flag", "lead_time_days")
    rows = per_order.join(facts, ORDER_ID, "inner")
    stats = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("item_rows").alias("items"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(23,2)").alias("gross_sales"),
        F.count_if(F.col("late_flag") == 1).alias("late_orders"),
        F.sum(F.col("lead_time_days").cast("bigint")).alias("lead_sum"),
        F.count("lead_time_days").alias("lead_count"),
    )
    return stats.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "delivered_orders",
        "items",
        "gross_sales",
        "late_orders",
        ratio_half_up("late_orders", "delivered_orders", 2, 6, factor=100).alias("late_rate_pct"),
        ratio_half_up("lead_sum", "lead_count", 2, 10).alias("avg_lead_time_days"),
    )


def review_score_by_lateness(delivered_facts: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Review scores of delivered valid orders, late against on time: the
    reviews, their mean score and the share of low scores (1 or 2), each
    review the latest version of its review id."""
    scored = latest_reviews.select(ORDER_ID, "review_score").join(
        delivered_facts.select(ORDER_ID, "late_flag"), ORDER_ID, "inner"
    )
    stats = scored.groupBy(F.when(F.col("late_flag") == 1, "late").otherwise("on_time").alias("delivery")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.count_if(F.col("review_score") <= 2).alias("low_scores"),
    )
    return stats.select(
        "delivery",
        "reviews",
        ratio_half_up("score_sum", "scored", 2, 4).alias("avg_review_score"),
        ratio_half_up("low_scores", "scored", 2, 6, factor=100).alias("low_score_pct"),
    )


def state_monthly_late_rate(delivered_with_state: DataFrame) -> DataFrame:
    """Delivered orders, late orders and late percentage per customer state
    and purchase month, states merged ignoring case, accents and trailing
    blanks.  A state keeps one label across months: its most frequent
    spelling over all its delivered orders (ties to the smallest), taken from
    a per-state aggregate joined back to the per-month rows."""
    rows = delivered_with_state.select(
        fold_text("customer_state").alias("state_key"),
        "customer_state",
        tl.month_start("purchase_ts").alias("month_start"),
        "late_flag",
    )
    monthly = rows.groupBy("state_key", "month_start").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("late_flag") == 1).alias("late_orders")
    )
    labels = rows.groupBy("state_key").agg(spelling_label("customer_state").alias("customer_state"))
    return monthly.join(labels, monthly["state_key"].eqNullSafe(labels["state_key"]), "inner").select(
        "customer_state",
        "month_start",
        "delivered_orders",
        "late_orders",
        ratio_half_up("late_orders", "delivered_orders", 2, 6, factor=100).alias("late_rate_pct"),
    )


def installment_mix(payments_valid: DataFrame) -> DataFrame:
    """Payments and amount per payment type and installment count, with the
    row's percentage of its type's payments.

    Types merge ignoring case, accents and trailing blanks (NULL is
    ``unknown``) and keep one label across installment counts: the type's
    most frequent spelling (ties to the smallest), chosen by a window over
    the aggregated rows, a handful per type.
    """
    kind = F.coalesce(F.col("payment_type"), F.lit("unknown"))
    per_spelling = payments_valid.groupBy(
        fold_text(kind).alias("type_key"), F.rtrim(kind).alias("spelling"), "payment_installments"
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("amount"))
    by_type = Window.partitionBy("type_key")
    spelling_rows = F.sum("payments").over(Window.partitionBy("type_key", "spelling"))
    labelled = per_spelling.withColumn("spelling_rows", spelling_rows).withColumn(
        "payment_type",
        F.first("spelling").over(
            by_type.orderBy(F.desc("spelling_rows"), F.asc("spelling")).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )
    rows = labelled.groupBy("type_key", "payment_type", "payment_installments").agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount")
    )
    type_payments = F.sum("payments").over(by_type)
    return rows.select(
        "payment_type",
        "payment_installments",
        "payments",
        "amount",
        ratio_half_up(F.col("payments"), type_payments, 2, 6, factor=100).alias("pct_of_type_payments"),
    )


def review_response_time(latest_reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, reviews never answered, and the
    mean (rounded half up to 2 places), median and 90th percentile of the
    calendar days from creation to answer over answered reviews.  Each
    review counts once, in its latest version; the percentile state holds
    one counter per distinct day count."""
    days = tl.calendar_days("review_creation_date", "review_answer_timestamp")
    rows = latest_reviews.select(tl.month_start("review_creation_date").alias("month_start"), days.alias("days"))
    stats = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("days").isNull()).alias("unanswered"),
        F.sum(F.col("days").cast("bigint")).alias("day_sum"),
        F.count("days").alias("answered"),
        F.percentile("days", F.array(F.lit(0.5), F.lit(0.9))).alias("pcts"),
    )
    return stats.select(
        "month_start",
        "reviews",
        "unanswered",
        ratio_half_up("day_sum", "answered", 2, 10).alias("avg_response_days"),
        F.col("pcts")[0].alias("p50_response_days"),
        F.col("pcts")[1].alias("p90_response_days"),
    )
