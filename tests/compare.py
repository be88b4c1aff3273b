"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_customers",
    "shop_sellers",
    "products",
    "category_translation",
    "geolocation",
    "payments_staged",
    "customers_staged",
    "orders_staged",
    "items_staged",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, Decimal)):
        return (1, Decimal(value).normalize() if not isinstance(value, bool) else value)
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, Decimal(repr(round(value, 6))).normalize())
    if isinstance(value, (dt.datetime, dt.date)):
        return (3, value.isoformat())
    return (4, str(value))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = expected.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    g, w = normalized(got), normalized(want)
    if g != w:
        extra = [r for r in g if r not in w][:5]
        missing = [r for r in w if r not in g][:5]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; unexpected {extra}; missing {missing}")
