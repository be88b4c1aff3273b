"""The risk that an order arrives late, known when its payment is approved.

Two things are learned from finished deliveries: how many days each customer
state's deliveries take, and how the share of late orders falls with the slack,
the promised days less these and less the days that approval took.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.text import fold_text
from marketlens.operators import store
from marketlens.operators.quality import ORDER_ID

#: A state with so many deliveries is judged half by them, half by all states.
PRIOR = 20
STATES, CURVE = ("model", "state_days"), ("model", "late_curve")


def approved_orders(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """What is known of each order once it is approved, with its outcome."""
    states = customers.select("customer_id", fold_text("customer_state").alias("state_key"))
    promised = F.datediff("estimated_delivery_date", F.to_date("purchase_ts")) - F.coalesce(tl.elapsed_seconds("purchase_ts", "approved_fixed"), F.lit(0)) / 86400
    columns = [ORDER_ID, "purchase_ts", "actual_delivery_date", "lead_time_days", "late_flag"]
    return facts.select("customer_id", *columns, promised.alias("promised")).join(states, "customer_id", "left").select(*columns, "promised", F.coalesce("state_key", F.lit("")).alias("state_key"))


def with_slack(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Orders with ``slack``; a state that wasn't learned counts as the average,
    which ``states`` holds under a NULL key."""
    average = states.where("state_key is null").select("days")
    known = orders.join(states.where("state_key is not null"), "state_key", "left")
    return known.withColumn("slack", F.col("promised") - F.coalesce("days", average.scalar(), F.lit(0.0)))


def learn(spark: SparkSession, orders: DataFrame, store_dir: str) -> None:
    """Learn from delivered orders and store the model's two small tables.

    The curve is fitted to counts per day of slack in a fixed order, so the same
    deliveries always give the same model. Without both late and on-time orders
    every order gets the same risk.
    """
    sums = orders.groupBy("state_key").agg(F.sum("lead_time_days").alias("total"), F.count("lead_time_days").alias("n"))
    every = sums.agg((F.sum("total") / F.sum("n")).alias("days"))
    states = sums.select("state_key", ((F.col("total") + PRIOR * every.scalar()) / (F.col("n") + PRIOR)).alias("days"))
    states = states.unionByName(every.select(F.lit(None).cast("string").alias("state_key"), "days"))
    store.replace_tables(spark, store_dir, {STATES: states})
    states = store.read_table(spark, store_dir, *STATES)
    counts = with_slack(orders, states).groupBy(F.round("slack").alias("slack"), F.col("late_flag").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("orders"))
    rows = sorted(tuple(r) for r in counts.where("slack is not null").collect())  # two for each day of slack
    late, n = sum(c for _, label, c in rows if label), sum(c for *_, c in rows)
    curve = (0.0, math.log((late + 1) / (n - late + 1)))
    if 0 < late < n:
        table = spark.createDataFrame(rows, "slack double, label double, orders double").coalesce(1)
        fitted = LogisticRegression(weightCol="orders", regParam=1e-6).fit(table.withColumn("features", array_to_vector(F.array("slack"))))
        curve = (float(fitted.coefficients[0]), float(fitted.intercept))
    store.replace_tables(spark, store_dir, {CURVE: spark.createDataFrame([curve], "slope double, level double")})


def late_risk(spark: SparkSession, orders: DataFrame, store_dir: str) -> DataFrame:
    """The risk of each order, from 0 to 1, under the stored model."""
    slope, level = store.read_table(spark, store_dir, *CURVE).first()
    risk = 1 / (1 + F.exp(-(F.coalesce("slack", F.lit(0.0)) * slope + level)))
    return with_slack(orders, store.read_table(spark, store_dir, *STATES)).select(ORDER_ID, risk.alias("risk"), "late_flag")
