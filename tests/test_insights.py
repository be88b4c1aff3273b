"""Analyses on small made-up tables, and the late-delivery risk on later orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import bi, buyers
from tests.rows import ORDERS, order

CUSTOMERS = "customer_id string, customer_unique_id string, customer_state string"


def facts(spark, rows):
    return bi.delivery_facts(spark.createDataFrame(rows, ORDERS))


def test_second_purchases_count_once_a_buyer(spark):
    rows = [
        order("b", "2018-03-01 10:00:00", delivered="2018-03-10 01:00:00", customer="c1"),
        order("a", "2018-03-01 10:00:00", delivered="2018-03-05 01:00:00", customer="c2"),
        order("z", "2018-04-20 10:00:00", delivered="2018-04-25 01:00:00", customer="c3"),
        order("lost", "2018-03-01 10:00:00", customer="nobody"),
        order("once", "2018-03-31 23:59:59", customer="c4"),
    ]
    people = spark.createDataFrame([("c1", "u", "SP"), ("c2", "u", "SP"), ("c3", "u", "SP"), ("c4", "v", "SP"), ("nobody", None, "SP")], CUSTOMERS)
    assert [tuple(r)[1:] for r in buyers.second_purchase_timing(facts(spark, rows), people).collect()] == [(2, 1, 0.0, 1, 0, 0, 0)]


def test_words_fold_case_accents_and_marks(spark):
    text = "Não NAO não nãos, ok! İstanbul ПЛОХО плохо́ 商品が届かない a1bcd2e \U0001f600"
    found = spark.createDataFrame([(text,)], "t string").select(buyers.words_of(F.col("t"))).first()[0]
    assert found == ["nao", "naos", "istanbul", "плохо", "商品か届かない", "bcd"]
