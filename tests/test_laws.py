"""Laws that tie the views together, and results that must not depend on
how Spark partitions the work."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.plans import analyses, bi, checks, clean, quality


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_category_sales_add_up_to_daily_sales(spark, folder):
    by_category = bi.category_sales_monthly(spark, folder).groupBy("month_start").agg(
        F.sum("revenue_without_freight").alias("r"), F.sum("freight_total").alias("f"), F.sum("gross_sales").alias("g")
    )
    by_day = bi.daily_sales(spark, folder).groupBy(tl.month_start("purchase_date").alias("month_start")).agg(
        F.sum("revenue_without_freight").alias("r"), F.sum("freight_total").alias("f"), F.sum("gross_sales").alias("g")
    )
    assert rows(by_category) == rows(by_day)


def test_distribution_adds_up_to_lead_time_rows(spark, folder):
    for width in (1, 7):
        total = analyses.lead_time_distribution(spark, folder, width).agg(F.sum("orders")).first()[0]
        assert total == bi.delivery_lead_time(spark, folder).count()


def test_payment_shares_add_up(spark, folder):
    mix = bi.payment_mix(spark, folder).collect()
    assert abs(sum(r.pct_txn for r in mix) - Decimal(100)) <= Decimal("0.01") * len(mix)
    assert abs(sum(r.pct_amount for r in mix) - Decimal(100)) <= Decimal("0.01") * len(mix)


def test_orders_split_into_valid_and_invalid(spark, folder):
    total = spark.read.parquet(f"{folder}/shop_orders.parquet").select("order_id").distinct().count()
    valid = quality.valid_orders(spark, folder).count()
    invalid = quality.invalid_order_ids(spark, folder).count()
    assert valid + invalid == total
    assert quality.valid_invalid_reconciliation(spark, folder).first().diff_should_be_zero == 0
    changes = quality.repair_changes(spark, folder)
    assert changes.filter(F.col("is_valid") == 0).count() == invalid


def test_deep_checks_have_fixed_shape(spark, folder):
    found = checks.deep_quality_checks(spark, folder).groupBy("family").count().collect()
    assert {r.family: r["count"] for r in found} == {"keys": 8, "nulls": 27, "domains": 6, "orphans": 6, "time": 5, "economics": 3}


@pytest.mark.parametrize(
    "job",
    [bi.daily_sales, bi.state_lead_time, bi.repeat_customers, clean.customers_by_city, bi.category_sales_monthly, clean.dedupe_reviews],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partition_count(spark, data_dir, job):
    folder = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_sales_columns_keep_their_money_types(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    money = {"revenue_without_freight": "decimal(22,2)", "freight_total": "decimal(22,2)", "gross_sales": "decimal(23,2)"}
    for job in (bi.daily_sales, bi.category_sales_monthly, analyses.first_sales_days):
        types = {f.name: f.dataType.simpleString() for f in job(spark, folder).schema.fields}
        assert {k: types[k] for k in money} == money, job.__name__
        assert types["delivered_orders"] == "bigint"
