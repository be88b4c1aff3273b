"""Checks and gates report defects that are planted in small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import checks, clean, quality
from marketlens.operators.constraints import ConstraintViolation
from marketlens.sources.schemas import RELATIONSHIPS
from tests.rows import ITEMS, ORDERS, PAYMENTS, item, order, payment

DAY = "2018-03-01 10:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    reviews = [(f"r{i}", o, score, "x" * width, None, None, None) for i, (o, score, width) in enumerate([("o1", 5, 3), ("o1", 6, 3), ("o1", 0, 3), ("gone", None, 3)])]
    return {
        "shop_orders": spark.createDataFrame([order("o1", DAY), order("o2", DAY, status="lost", customer="c9"), order("o3", DAY, status="SHIPPED ", customer=None)], ORDERS),
        "order_items": spark.createDataFrame([item("o1", 1, "-1", "1"), item("o1", 2, "1", "-2", product="p9"), item("gone", 1, None, "-3", seller="s9"), item("gone", 2, "0", "0")], ITEMS),
        "order_payments": spark.createDataFrame([payment("o1", 1, "boleto", "-5"), payment("gone", 1, "boleto", "5", -1), payment("lost", 1, "boleto", "0", 0)], PAYMENTS),
        "order_reviews": spark.createDataFrame(reviews, "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"),
        "products": spark.createDataFrame([("p1",)], "product_id string"),
        "shop_sellers": spark.createDataFrame([("s1", 1, "x", "SPX"), ("s2", 1, "x", "RJ ")], "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"),
        "shop_customers": spark.createDataFrame([("c1", "u", 1, "x", "SP"), ("c1", "u", 1, "x", "ABC")], "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string"),
    }


def test_value_rules_count_each_failure(tables):
    found = {r.rule: r.failures for r in checks.check_domains(tables).collect()}
    assert found == {"price_non_negative": 1, "freight_non_negative": 2, "payment_value_non_negative": 1, "installments_non_negative": 1, "review_score_1_to_5": 2, "order_status_allowed": 1}


def test_orphans_are_listed_and_counted(tables):
    listed = {(r.relationship, r.missing_id): r.child_rows for r in checks.orphan_rows(tables, RELATIONSHIPS).collect()}
    assert listed == {
        ("order_items.order_id", "gone"): 2,
        ("order_items.product_id", "p9"): 1,
        ("order_items.seller_id", "s9"): 1,
        ("order_payments.order_id", "gone"): 1,
        ("order_payments.order_id", "lost"): 1,
        ("order_reviews.order_id", "gone"): 1,
        ("shop_orders.customer_id", "c9"): 1,
    }
    status = {r.relationship: (r.orphan_rows, r.is_not_trusted) for r in checks.foreign_key_status(tables, RELATIONSHIPS).collect()}
    assert status["order_payments.order_id"] == (2, 1) and sum(n for n, _ in status.values()) == sum(listed.values())


@pytest.mark.parametrize(
    "build,table,message",
    [
        (clean.clean_customers, "shop_customers", "customers.unique_key: 1, customers.customer_state_width: 1"),
        (clean.clean_sellers, "shop_sellers", "sellers.seller_state_width: 1"),
        (clean.clean_payments, "order_payments", "payments.payment_value_non_negative: 1, payments.installments_non_negative: 1"),
        (clean.clean_reviews, "order_reviews", "reviews.review_score_1_to_5: 2"),
        (clean.clean_order_items, "order_items", "order_items.price_non_negative: 1, order_items.freight_non_negative: 2"),
    ],
)
def test_gates_name_what_failed(tables, build, table, message):
    with pytest.raises(ConstraintViolation, match=message):
        build(tables[table])


def test_sanity_run_stops_on_a_wrong_view(tables):
    orders = tables["shop_orders"]
    assert quality.sanity_run(orders).select("total_orders").first()[0] == 3
    with pytest.raises(ConstraintViolation, match="diff_should_be_zero=1"):
        quality.sanity_run(orders, valid=orders.where(F.col("order_id") != "o1")).select("total_orders")
