"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_glob(folder: str, table: str) -> str:
    """A glob naming exactly ``<folder>/<table>.parquet``, whether that is a
    single file or a folder of part files (the file stream source accepts a
    folder or a glob, not a single file)."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def stream_files(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``location`` (folder or glob) with a fixed
    schema; new files are picked up in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input present at its
    start, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "1 minute").start()
