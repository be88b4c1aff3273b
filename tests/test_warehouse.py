"""Warehouse runs: loads are insert-only and repeatable, the clean rebuild
validates before writing, and the full refresh is idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import store, views
from marketlens.operators.constraints import ConstraintViolation
from marketlens.plans import bi, clean, quality, warehouse


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store_dir(scratch):
    return tempfile.mkdtemp(prefix="store-", dir=scratch)


def test_raw_load_twice_adds_nothing(spark, data_dir, store_dir):
    folder = f"{data_dir}/sf0.01"
    first = {r.tbl: r.rows for r in warehouse.load_raw_layer(spark, folder, store_dir).collect()}
    second = {r.tbl: r.rows for r in warehouse.load_raw_layer(spark, folder, store_dir).collect()}
    assert first == second
    assert set(first) == {
        "orders", "order_items", "payments", "reviews", "customers", "sellers", "products",
        "product_category_name_translation", "geolocation",
    }
    assert first["orders"] == spark.read.parquet(f"{folder}/shop_orders.parquet").select("order_id").distinct().count()
    assert first["product_category_name_translation"] == 71
    reviews = store.read_table(spark, store_dir, "raw", "reviews")
    assert reviews.count() == reviews.select("review_id").distinct().count()
    rejects = store.read_table(spark, store_dir, "raw_rejects", "reviews")
    assert rejects.filter(F.col("reject_reason") == "width:review_comment_title").count() >= 1


def test_reviews_reload_matches_clean_reviews(spark, data_dir, store_dir):
    folder = f"{data_dir}/sf0.01"
    a = rows(warehouse.reload_reviews_only(spark, folder, store_dir))
    b = rows(warehouse.reload_reviews_only(spark, folder, store_dir))
    assert a == b == rows(clean.clean_reviews(spark, folder))
    assert store.read_stored(spark, store.table_path(spark, store_dir, "raw", "orders")) is None


def test_incremental_payment_load_is_repeatable(spark, data_dir, store_dir):
    folder = f"{data_dir}/sf0.01"
    first = rows(warehouse.incremental_payment_load(spark, folder, store_dir))
    again = rows(warehouse.incremental_payment_load(spark, folder, store_dir))
    assert first == again
    stored = store.read_table(spark, store_dir, "raw", "payments")
    assert stored.count() == stored.select("order_id", "payment_sequential").distinct().count()
    from marketlens.plans import ingest

    expected = spark.read.parquet(f"{folder}/order_payments.parquet").count() + ingest.new_payment_keys(spark, folder).count()
    assert len(first) == expected


def test_rebuild_refuses_broken_data_without_writing(spark, data_dir, store_dir):
    # the irregular tables hold geolocation rows with NULL city or state, a NULL part of a clean key
    with pytest.raises(ConstraintViolation, match="geolocation"):
        warehouse.rebuild_clean_layer(spark, f"{data_dir}/odd", store_dir)
    assert store.read_stored(spark, store.table_path(spark, store_dir, "clean", "orders")) is None


def test_full_refresh_is_idempotent_and_matches_queries(spark, data_dir, store_dir):
    folder = f"{data_dir}/sf0.01"
    first = rows(warehouse.full_refresh_run(spark, folder, store_dir))
    clean_orders = rows(store.read_table(spark, store_dir, "clean", "orders"))
    second = rows(warehouse.full_refresh_run(spark, folder, store_dir))
    assert first == second == rows(bi.kpi_summary(spark, folder))
    assert clean_orders == rows(store.read_table(spark, store_dir, "clean", "orders"))
    assert rows(spark.table("v_daily_sales")) == rows(bi.daily_sales(spark, folder))
    assert rows(spark.table("invalid_orders_time_logic")) == rows(quality.time_violations(spark, folder))


def test_published_views_replace_earlier_ones(spark, data_dir):
    a = {r.view_name: r.rows for r in warehouse.publish_bi_views(spark, f"{data_dir}/sf0.001").collect()}
    b = {r.view_name: r.rows for r in warehouse.publish_bi_views(spark, f"{data_dir}/sf0.01").collect()}
    assert len(a) == len(b) == 11
    assert list(b) == list(views.BI_VIEWS)
    assert b["v_orders_core"] == spark.table("v_orders_core").count() != a["v_orders_core"]
    q = {r.view_name: r.rows for r in warehouse.publish_quality_views(spark, f"{data_dir}/sf0.01").collect()}
    assert list(q) == list(views.QUALITY_VIEWS)
    assert q["valid_orders"] + q["invalid_orders_ids"] == q["orders_repaired"]


def test_layer_counts_reconcile(spark, data_dir):
    for r in warehouse.layer_count_reconciliation(spark, f"{data_dir}/sf0.01").collect():
        assert r.diff == 0, r


def test_reset_and_reload_replaces_only_the_named_tables(spark, data_dir, store_dir):
    first = rows(warehouse.load_raw_layer(spark, f"{data_dir}/sf0.001", store_dir))
    reloaded = {r.tbl: r.rows for r in warehouse.reset_and_reload(spark, f"{data_dir}/sf0.01", store_dir, ("reviews", "orders")).collect()}
    small = {r[0]: r[1] for r in first}
    sf001 = {r.tbl: r.rows for r in warehouse.load_raw_layer(spark, f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="store-", dir=os.path.dirname(store_dir))).collect()}
    assert reloaded["reviews"] == sf001["reviews"] and reloaded["orders"] == sf001["orders"]
    # insert-only tables keep the earlier rows and add the new keys
    assert small["payments"] <= reloaded["payments"] <= small["payments"] + sf001["payments"]
    with pytest.raises(ValueError):
        warehouse.reset_and_reload(spark, f"{data_dir}/sf0.01", store_dir, ("nope",))
