"""Small hand-made tables for rule tests.  All ids and values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_status", StringType()),
        StructField("order_purchase_timestamp", TimestampNTZType()),
        StructField("order_approved_at", TimestampNTZType()),
        StructField("order_delivered_carrier_date", TimestampNTZType()),
        StructField("order_delivered_customer_date", TimestampNTZType()),
        StructField("order_estimated_delivery_date", DateType()),
    ]
)
ITEMS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_item_id", IntegerType()),
        StructField("product_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("shipping_limit_date", TimestampNTZType()),
        StructField("price", DecimalType(12, 2)),
        StructField("freight_value", DecimalType(12, 2)),
    ]
)
PAYMENTS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("payment_sequential", IntegerType()),
        StructField("payment_type", StringType()),
        StructField("payment_installments", IntegerType()),
        StructField("payment_value", DecimalType(12, 2)),
    ]
)
GEO = StructType(
    [
        StructField("geolocation_zip_code_prefix", IntegerType()),
        StructField("geolocation_lat", DoubleType()),
        StructField("geolocation_lng", DoubleType()),
        StructField("geolocation_city", StringType()),
        StructField("geolocation_state", StringType()),
    ]
)


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def order(oid, purchase, approved=None, carrier=None, delivered=None, promised="2018-03-30", status="delivered", customer="c1"):
    return (oid, customer, status, ts(purchase), ts(approved), ts(carrier), ts(delivered), day(promised))


def item(oid, n, price, freight, product="p1", seller="s1"):
    return (oid, n, product, seller, None, Decimal(price) if price is not None else None, Decimal(freight) if freight is not None else None)


def payment(oid, seq, kind, value, installments=1):
    return (oid, seq, kind, installments, Decimal(value))
