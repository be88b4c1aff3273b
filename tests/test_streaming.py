"""Streaming jobs: across several micro-batches and a stop and restart, the
final result equals the batch job's result."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.plans import analyses, bi, quality, warehouse
from marketlens.sources.tables import SourceTables
from marketlens.streaming import orders as order_streams
from marketlens.streaming import payments as payment_streams
from marketlens.streaming.common import run_until_caught_up


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def land_in_parts(df, landing: str, parts: int, start: int, stop: int, order_col: str):
    """Write rows of ``df`` into numbered files ``start..stop-1`` of a landing
    folder, each file one slice of the rows in ``order_col`` order."""
    sliced = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(start, stop):
        sliced.filter(F.col("_part") == p + 1).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def test_order_streams_survive_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    t = SourceTables(spark, folder)
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    orders_landing, items_landing = f"{base}/orders_in", f"{base}/items_in"
    store_dir = f"{base}/store"
    orders, items = t.orders(), t.items()
    # items land first, orders later: a join side must wait for the other
    land_in_parts(items, items_landing, 4, 0, 2, "order_id")
    land_in_parts(orders, orders_landing, 4, 0, 2, "order_purchase_timestamp")

    def run_all():
        run_until_caught_up(order_streams.start_invalid_orders(spark, orders_landing, t.orders().schema, store_dir, max_files_per_trigger=1))
        run_until_caught_up(order_streams.start_monthly_late_rate(spark, orders_landing, t.orders().schema, store_dir, max_files_per_trigger=1))
        run_until_caught_up(
            order_streams.start_daily_sales(
                spark, orders_landing, t.orders().schema, items_landing, t.items().schema, store_dir, max_files_per_trigger=1
            )
        )

    run_all()
    land_in_parts(items, items_landing, 4, 2, 4, "order_id")
    land_in_parts(orders, orders_landing, 4, 2, 4, "order_purchase_timestamp")
    # repeated order rows arrive after everything else
    t.orders().limit(200).coalesce(1).write.mode("append").parquet(orders_landing)
    run_all()
    violations = spark.read.parquet(f"{store_dir}/streams/time_violations")
    assert rows(violations) == rows(quality.time_violations(spark, folder))
    assert rows(order_streams.monthly_late_rate_result(spark, store_dir)) == rows(analyses.monthly_late_rate(spark, folder))
    assert rows(order_streams.daily_sales_result(spark, store_dir)) == rows(bi.daily_sales(spark, folder))


def test_payment_stream_matches_batch_load(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    t = SourceTables(spark, folder)
    base = tempfile.mkdtemp(prefix="paystream-", dir=scratch)
    landing, store_dir = f"{base}/in", f"{base}/store"
    payment_streams.initial_payments(spark, t.payments(), store_dir)
    staged = t.staged_payments()
    halves = staged.randomSplit([0.5, 0.5], seed=7)
    halves[0].coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(payment_streams.start_payment_ingest(spark, landing, staged.schema, store_dir, max_files_per_trigger=1))
    halves[1].coalesce(1).write.mode("append").parquet(landing)
    run_until_caught_up(payment_streams.start_payment_ingest(spark, landing, staged.schema, store_dir, max_files_per_trigger=1))
    stored = spark.read.parquet(f"{store_dir}/raw/payments")
    batch = warehouse.incremental_payment_load(spark, folder, tempfile.mkdtemp(prefix="paybatch-", dir=scratch))
    keys = ["order_id", "payment_sequential"]
    assert stored.count() == stored.select(*keys).distinct().count()
    assert rows(stored.select(*keys)) == rows(batch.select(*keys))
