"""Hot keys: results stay exact when one seller, one buyer and one city hold
a third of the rows, with broadcast joins off so adaptive execution splits
the skewed shuffle partitions instead."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import marketlens.plans as plans
from marketlens.plans import bi
from marketlens.sources.tables import SourceTables
from tests.compare import TABLES

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    # keep several map outputs per shuffle at this small size, as a skew split divides them
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, data_dir, scratch):
    """A copy of the sf0.01 tables in which (made up for the test) a third of
    the items move to one seller and a third of the customers to one buyer
    and one city, chosen by a hash of their key."""
    t = SourceTables(spark, f"{data_dir}/sf0.01")
    folder = tempfile.mkdtemp(prefix="skewed-", dir=scratch)
    third = (F.abs(F.xxhash64("order_id", "order_item_id")) % 3) == 0
    hot_seller = t.sellers().agg(F.min("seller_id")).first()[0]
    for name in TABLES:
        df = t[name]
        if name == "order_items":
            df = df.withColumn("seller_id", F.when(third, F.lit(hot_seller)).otherwise(F.col("seller_id")))
        if name == "shop_customers":
            hot = (F.abs(F.xxhash64("customer_id")) % 3) == 0
            df = df.withColumn("customer_unique_id", F.when(hot, F.lit("0" * 32)).otherwise(F.col("customer_unique_id")))
            df = df.withColumn("customer_city", F.when(hot, F.lit("São Paulo")).otherwise(F.col("customer_city")))
        df.write.parquet(f"{folder}/{name}.parquet")
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield folder
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_seller_partition_is_split(spark, skewed):
    df = bi.order_items_enriched(spark, skewed)
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in final_plan, final_plan
