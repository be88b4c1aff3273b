"""The daily batch on small made-up tables: loads are all or nothing, runs can be
stopped anywhere, and only days that a batch touches are computed again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.operators import store
from marketlens.operators.constraints import ConstraintViolation
from marketlens.plans import batch
from marketlens.sources.schemas import SOURCE_SCHEMAS
from tests.rows import ITEMS, ORDERS, PAYMENTS, item, order, payment

COLUMNS = {t: SOURCE_SCHEMAS[t] for t in ("shop_customers", "shop_sellers", "products", "customers_staged", "orders_staged", "items_staged", "payments_staged")}


def write(spark, folder, items_staged):
    day1, day2 = "2018-03-01 10:00:00", "2018-03-02 10:00:00"
    tables = {
        "shop_orders": ([order("o1", day1), order("o2", day2)], ORDERS),
        "order_items": ([item("o1", 1, "10.00", "1.00"), item("o2", 1, "20.00", "2.00")], ITEMS),
        "order_payments": ([payment("o1", 1, "boleto", "11.00")], PAYMENTS),
        "shop_customers": [("c1", "u1", 1, "x", "SP")],
        "shop_sellers": [("s1", 1, "x", "SP")],
        "products": [("p1", "toys", 1, 1, 1, 1, 1, 1, 1)],
        "customers_staged": [("customer_id", None, None, None, None), ("c2", "u2", "007", " y ", "RJ"), ("c1", "changed", "1", "x", "SP")],
        "orders_staged": [("o3", "c2", "delivered", day1, "", "0000-00-00 00:00:00", None, "2018-03-30 00:00:00"), ("o4", "c2", "delivered", "02/03/2018", "", "", "", "2018-03-30 00:00:00")],
        "items_staged": items_staged,
        "payments_staged": [("o3", "1", "voucher ", "1", "5,50"), ("o3", "1", "boleto", "1", "9"), ("o3", "2", "voucher", "1", "1.234,50"), ("o3", "2", "voucher", "1", "1.234,50")],
    }
    for name, rows in tables.items():
        rows, schema = rows if isinstance(rows, tuple) else (rows, COLUMNS[name])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


GOOD = [("o3", "01", "p1", "s1", "", "30,00", "3"), ("o2", "1", "p1", "s1", "", "99", "9"), ("o2", "2", "p1", "s1", None, "n/a", "1")]


def state(spark, folder):
    tables = [("raw", n) for n in batch.CLEAN] + [("clean", n) for n in (*batch.CLEAN, "daily_sales")] + [("quarantine", n) for n in ("orders", "order_items", "payments")]
    return {t: sorted(map(str, store.read_table(spark, folder, *t).collect())) for t in tables}


def test_stopped_runs_end_like_one_that_was_not(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "source")
    write(spark, source, GOOD)
    changed = [(dt.date(2018, 3, 1), 1, 2, Decimal("11.00"), Decimal("44.00"))]
    whole = str(tmp_path / "whole")
    assert list(map(tuple, batch.daily_batch_run(spark, source, whole).collect())) == changed
    end = state(spark, whole)
    assert [len(end["quarantine", n]) for n in ("orders", "order_items", "payments")] == [1, 1, 2]
    assert "1.234,50" in end["quarantine", "payments"][0] and len(end["raw", "payments"]) == 2

    stopped, commit = str(tmp_path / "stopped"), store.commit_tables
    for good in (1, 1):  # stops before the load and before the update

        def some(*args, left=[good], **kwargs):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
            commit(*args, **kwargs)

        monkeypatch.setattr(store, "commit_tables", some)
        with pytest.raises(InterruptedError):
            batch.daily_batch_run(spark, source, stopped)
    monkeypatch.setattr(store, "commit_tables", commit)
    for _ in range(2):
        assert list(map(tuple, batch.daily_batch_run(spark, source, stopped).collect())) == changed
        assert state(spark, stopped) == end


def test_failed_check_keeps_published_figures(spark, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "store")
    write(spark, source, [("o3", "1", "p1", "s1", "", "-1", "3"), ("o3", "2", "p1", "nobody", "", "1", "3")])
    with pytest.raises(ConstraintViolation, match=r"order_items.price_non_negative=1.*seller_id->sellers=1"):
        batch.daily_batch_run(spark, source, folder)
    found = {n: store.read_table(spark, folder, "clean", n).count() for n in (*batch.CLEAN, "daily_sales")}
    assert found == {"customers": 1, "orders": 2, "order_items": 2, "payments": 1, "daily_sales": 2}
