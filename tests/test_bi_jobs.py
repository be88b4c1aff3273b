"""BI jobs over a folder of small tables, whose rows are made up for the test."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from marketlens.plans import bi
from marketlens.sources.schemas import SOURCE_SCHEMAS
from tests.rows import ITEMS, ORDERS, PAYMENTS, item, order, payment


@pytest.fixture(scope="module")
def shop(spark, scratch):
    """One valid order, one delivered before its purchase, and rows of an
    order that does not exist."""
    folder = tempfile.mkdtemp(prefix="shop-", dir=scratch)
    orders = [
        order("good", "2018-03-01 10:00:00", delivered="2018-03-05 10:00:00"),
        order("bad", "2018-03-01 10:00:00", delivered="2018-02-01 10:00:00"),
    ]
    items = [item(oid, 1, "10.00", "1.00", product="unlisted") for oid in ("good", "bad", "gone")]
    payments = [payment(oid, n, kind, "5.50") for oid, kind in (("good", "voucher"), ("bad", "boleto"), ("gone", "debit_card")) for n in (1, 2)]
    tables = {"shop_orders": (orders, ORDERS), "order_items": (items, ITEMS), "order_payments": (payments, PAYMENTS)}
    tables |= {name: ([], SOURCE_SCHEMAS[name]) for name in ("products", "shop_sellers", "shop_customers")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_items_of_valid_orders_only(spark, shop):
    assert [(r.order_id, r.product_category) for r in bi.order_items_enriched(spark, shop).collect()] == [("good", "unknown")]


def test_payments_of_valid_orders_only(spark, shop):
    assert [tuple(r) for r in bi.payments_per_order(spark, shop).collect()] == [("good", Decimal("11.00"))]


def test_payment_types_of_valid_orders_only(spark, shop):
    assert [(r.payment_type, r.txn_count) for r in bi.payment_mix(spark, shop).collect()] == [("voucher", 2)]


def test_key_counts(spark, shop):
    assert [tuple(r) for r in bi.bi_key_counts(spark, shop).collect()] == [(1, 1, 0, 1)]


def test_no_item_lacks_a_category(spark, shop):
    assert bi.null_category_probe(spark, shop).collect() == []
