"""Streams over arriving orders: rule violations as they arrive, the monthly
late rate, and delivered daily sales as orders and items arrive.

Repeated order rows are removed by a de-duplication on ``order_id`` held in
the state store, so a copy arriving months later counts once.  No watermark
is used, so no late row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.numeric import ratio_half_up
from marketlens.operators import quality, store
from marketlens.sources.tables import SourceTables
from marketlens.streaming.common import run_until_caught_up, start, stream_files, table_glob


def _checkpoint(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/checkpoints/{name}"


def violation_stream(orders: DataFrame) -> DataFrame:
    """Violations of arriving orders, each (order, rule) once."""
    violations = quality.invalid_orders_time_logic_rows(orders)
    return violations.dropDuplicates(["order_id", "violation_code"])


def start_invalid_orders(spark, orders_location, schema, store_dir, available_now=True, processing_time=None, max_files_per_trigger=None):
    """Start the violation stream, appending to ``<store_dir>/streams/
    time_violations`` through the exactly-once file sink."""
    orders = stream_files(spark, orders_location, schema, max_files_per_trigger)
    writer = (
        violation_stream(orders)
        .writeStream.format("parquet")
        .option("path", f"{store_dir.rstrip('/')}/streams/time_violations")
        .option("checkpointLocation", _checkpoint(store_dir, "time_violations"))
        .outputMode("append")
    )
    return start(writer, available_now, processing_time)


def streaming_invalid_orders(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Stream the orders of ``folder`` and return every violation emitted."""
    store_dir = store_dir or store.new_store(spark, "violation-stream")
    schema = SourceTables(spark, folder).orders().schema
    run_until_caught_up(start_invalid_orders(spark, table_glob(folder, "shop_orders"), schema, store_dir))
    return spark.read.parquet(f"{store_dir.rstrip('/')}/streams/time_violations")


def late_rate_stream(orders: DataFrame) -> DataFrame:
    """Delivered and late valid orders per purchase month, each order once."""
    fixed = tl.repaired_time(tl.DELIVERED)
    rows = orders.filter(~tl.any_rule_broken() & tl.is_delivered()).select(
        "order_id", tl.month_start(tl.PURCHASE).alias("month_start"), tl.delivered_after_deadline(fixed).alias("late_flag")
    )
    return (
        rows.dropDuplicates(["order_id"])
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("late_flag") == 1).alias("late_orders"))
    )


def start_monthly_late_rate(spark, orders_location, schema, store_dir, available_now=True, processing_time=None, max_files_per_trigger=None):
    """Start the monthly late-rate stream; after each micro-batch the whole
    (small, one row per month) result replaces the stored table
    ``monthly_late_rate``, which can be read at any time."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace_tables(spark, store_dir, {("streams", "monthly_late_rate"): batch})

    orders = stream_files(spark, orders_location, schema, max_files_per_trigger)
    writer = (
        late_rate_stream(orders)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", _checkpoint(store_dir, "monthly_late_rate"))
    )
    return start(writer, available_now, processing_time)


def monthly_late_rate_result(spark: SparkSession, store_dir: str) -> DataFrame:
    counts = store.read_table(spark, store_dir, "streams", "monthly_late_rate")
    return counts.withColumn("late_rate_pct", ratio_half_up("late_orders", "delivered_orders", 2, 6, factor=100))


def streaming_monthly_late_rate(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Stream the orders of ``folder`` and return the maintained monthly late
    rate."""
    store_dir = store_dir or store.new_store(spark, "late-rate-stream")
    schema = SourceTables(spark, folder).orders().schema
    run_until_caught_up(start_monthly_late_rate(spark, table_glob(folder, "shop_orders"), schema, store_dir))
    return monthly_late_rate_result(spark, store_dir)


def sales_pair_stream(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(delivered valid order, item) pairs, each emitted once.

    Orders are de-duplicated on ``order_id`` before the stream-stream join;
    the join keeps both sides in state, so an item may arrive before its
    order and an order months after its purchase.
    """
    delivered = orders.filter(~tl.any_rule_broken() & tl.is_delivered()).select(
        "order_id", F.to_date(tl.PURCHASE).alias("purchase_date")
    )
    return delivered.dropDuplicates(["order_id"]).join(
        items.select("order_id", "order_item_id", "price", "freight_value"), "order_id", "inner"
    )


def start_daily_sales(
    spark, orders_location, orders_schema, items_location, items_schema, store_dir,
    available_now=True, processing_time=None, max_files_per_trigger=None,
):
    """Start the sales stream, appending matched pairs to ``<store_dir>/
    streams/sales_pairs`` through the exactly-once file sink."""
    orders = stream_files(spark, orders_location, orders_schema, max_files_per_trigger)
    items = stream_files(spark, items_location, items_schema, max_files_per_trigger)
    writer = (
        sales_pair_stream(orders, items)
        .writeStream.format("parquet")
        .option("path", f"{store_dir.rstrip('/')}/streams/sales_pairs")
        .option("checkpointLocation", _checkpoint(store_dir, "sales_pairs"))
        .outputMode("append")
    )
    return start(writer, available_now, processing_time)


def daily_sales_result(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily sales from the pairs emitted so far (each pair exactly once)."""
    pairs = spark.read.parquet(f"{store_dir.rstrip('/')}/streams/sales_pairs")
    return pairs.groupBy("purchase_date").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.sum("price").alias("revenue_without_freight"),
        F.sum("freight_value").alias("freight_total"),
        F.sum(F.col("price") + F.col("freight_value")).alias("gross_sales"),
    )


def streaming_daily_sales(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Stream the orders and items of ``folder`` and return daily sales."""
    store_dir = store_dir or store.new_store(spark, "sales-stream")
    t = SourceTables(spark, folder)
    query = start_daily_sales(
        spark, table_glob(folder, "shop_orders"), t.orders().schema, table_glob(folder, "order_items"), t.items().schema, store_dir
    )
    run_until_caught_up(query)
    return daily_sales_result(spark, store_dir)

