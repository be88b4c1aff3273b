"""Session settings the jobs are designed for.

Timestamps are zoneless and the jobs use zoneless arithmetic, so results
do not depend on the session time zone; UTC keeps displayed zoned values
unsurprising.  Adaptive execution
chooses broadcast joins from measured sizes and splits skewed partitions of
hot keys; the RocksDB state store keeps large streaming state off the heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_recommended_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED` to a session builder; settings already made
    on the builder by the caller are overridden, so call this first."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder
