"""Analysis jobs: lead-time summaries, late rates and alerts, repeat buying,
top-k reports and approximate summaries, each read from a folder of source
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import analyses as a
from marketlens.operators import approx
from marketlens.operators import bi
from marketlens.operators.clean import dedupe_reviews
from marketlens.operators.quality import payments_valid
from marketlens.plans import bi as bi_plans
from marketlens.sources.tables import SourceTables


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, 75th and 90th percentile lead time."""
    return a.lead_time_percentiles(bi_plans.lead_time_rows(SourceTables(spark, folder)))


def lead_time_distribution(spark: SparkSession, folder: str, width: int = 1) -> DataFrame:
    """Delivered valid orders per lead-time bucket."""
    return a.lead_time_distribution(bi_plans.lead_time_rows(SourceTables(spark, folder)), width)


def monthly_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, late and late percentage per purchase month."""
    return a.monthly_late_rate(bi_plans.delivered_facts(SourceTables(spark, folder)))


def weekly_late_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly late rate with alert levels."""
    return a.weekly_late_rate_alerts(bi_plans.delivered_facts(SourceTables(spark, folder)))


def weekly_extreme_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Late orders at or above their week's 95th-percentile lead time."""
    facts = bi_plans.delivered_facts(SourceTables(spark, folder))
    return a.weekly_extreme_late_orders(bi.delivery_lead_time(facts), bi.late_orders(facts))


def weekly_invalid_ratio_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of invalid orders with an alert above 2%."""
    return a.weekly_invalid_ratio_alerts(SourceTables(spark, folder).orders())


def repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of repeat buyers and orders per buyer."""
    return a.repeat_rate(bi_plans.repeat_customers(spark, folder))


def slowest_states(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The states with the highest mean lead time."""
    return a.slowest_states(bi.state_lead_time_stats(bi_plans.state_rows(SourceTables(spark, folder))), n)


def first_sales_days(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The earliest days of daily sales."""
    return a.first_sales_days(bi_plans.daily_sales(spark, folder), n)


def longest_lead_times(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The slowest deliveries."""
    return a.longest_lead_times(bi_plans.lead_time_rows(SourceTables(spark, folder)), n)


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p95 lead time."""
    return approx.approx_lead_time_quantiles(bi_plans.lead_time_rows(SourceTables(spark, folder)))


def approx_state_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p90 lead time per customer state."""
    return approx.approx_state_lead_time(bi_plans.state_rows(SourceTables(spark, folder)))


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    t = SourceTables(spark, folder)
    columns = [*bi_plans.ORDER_RULE_COLUMNS, "customer_id"]
    return approx.approx_buyers_by_month(bi.delivered_orders(bi_plans.valid_orders(t, columns)), t.customers())


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, sales, late rate and lead time per seller."""
    t = SourceTables(spark, folder)
    return a.seller_performance(bi_plans.delivered_facts(t), t.items(), t.sellers())


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores of late against on-time delivered orders."""
    t = SourceTables(spark, folder)
    return a.review_score_by_lateness(bi_plans.delivered_facts(t), dedupe_reviews(t.reviews()))


def state_monthly_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late rate per customer state and purchase month."""
    t = SourceTables(spark, folder)
    facts = bi_plans.delivered_facts(t, customer=True).join(t.customers().select("customer_id", "customer_state"), "customer_id", "left")
    return a.state_monthly_late_rate(facts)


def installment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and amount per payment type and installment count."""
    t = SourceTables(spark, folder)
    return a.installment_mix(payments_valid(t.payments(), t.orders()))


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from review creation to answer per creation month."""
    return a.review_response_time(dedupe_reviews(SourceTables(spark, folder).reviews()))
