"""Approximate summaries for very large inputs.

Percentiles use Spark's ``percentile_approx`` with a stated accuracy, whose
rank error is at most ``1 / accuracy`` of the rows and whose answer is always
a value present in the data; distinct buyers use HyperLogLog++ with a stated
relative standard deviation.  Both keep a fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.text import fold_text, spelling_label
from marketlens.operators.quality import ORDER_ID

# Rank accuracy of percentile_approx: error at most 1/ACCURACY of the rows.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_lead_time_quantiles(lead_time: DataFrame) -> DataFrame:
    """One row: exact row count and approximate p50, p90 and p95 lead time."""
    q = F.percentile_approx("lead_time_days", [0.5, 0.9, 0.95], ACCURACY)
    return lead_time.agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "orders", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p95"])]
    )


def approx_state_lead_time(rows: DataFrame) -> DataFrame:
    """Per customer state (merged ignoring case, accents and trailing
    blanks): exact delivered orders and approximate p50 and p90 lead time."""
    q = F.percentile_approx("lead_time_days", [0.5, 0.9], ACCURACY)
    return (
        rows.groupBy(fold_text("customer_state").alias("state_key"))
        .agg(spelling_label("customer_state").alias("customer_state"), F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
        .select("customer_state", "delivered_orders", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_buyers_by_month(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: exact delivered valid orders and the approximate
    number of distinct buyers (NULL or missing buyers not counted)."""
    rows = delivered.select(ORDER_ID, "customer_id", tl.month_start(tl.PURCHASE).alias("month_start")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    return rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"),
    )
