"""Continuous ingestion of staged payment files into the raw payments.

Every micro-batch is parsed and conformed like the batch load, rows that
cannot be stored are set aside once, and rows with a key not yet stored
are appended.  Because a stored key is never written again, replaying a
micro-batch after a failure appends nothing twice; a key repeated across
files keeps its first arrival, since files are processed in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import ingest, loading, store
from marketlens.sources import schemas as s
from marketlens.sources.staged import with_arrival_order
from marketlens.sources.tables import SourceTables
from marketlens.streaming.common import run_until_caught_up, start, stream_files, table_glob


def start_payment_ingest(
    spark: SparkSession,
    staged_location: str,
    staged_schema,
    store_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the ingestion stream of staged payment files into
    ``<store_dir>/raw/payments``; the raw table must already exist."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # The table may have been replaced since the last batch.
        stored = store.read_table(spark, store_dir, "raw", "payments")
        loading.set_aside(spark, ingest.rejected_payment_rows(batch), store_dir, "payments_staged")
        ingest.new_payment_rows(batch, stored).write.mode("append").parquet(store.table_path(spark, store_dir, "raw", "payments"))

    stream = with_arrival_order(stream_files(spark, staged_location, staged_schema, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{store_dir.rstrip('/')}/checkpoints/payment_ingest"
    )
    return start(writer, available_now, processing_time)


def initial_payments(spark: SparkSession, payments: DataFrame, store_dir: str) -> None:
    """Store those of ``payments`` whose keys the raw payments lack."""
    spec = s.RAW["payments"]
    accepted, _ = loading.prepare_raw(payments, spec)
    new = loading.new_rows(accepted, store.find_table(spark, store_dir, "raw", spec.name), spec)
    new.write.mode("append").parquet(store.table_path(spark, store_dir, "raw", spec.name))


def streaming_payment_ingest(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the staged payments of ``folder`` as a stream into raw payments
    that start as the stored order payments; returns the stored payments once
    the stream has caught up."""
    store_dir = store_dir or store.new_store(spark, "payment-stream")
    t = SourceTables(spark, folder)
    initial_payments(spark, t.payments(), store_dir)
    query = start_payment_ingest(spark, table_glob(folder, "payments_staged"), t.staged_payments().schema, store_dir)
    run_until_caught_up(query)
    return store.read_table(spark, store_dir, "raw", "payments")
