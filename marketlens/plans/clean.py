"""Clean-layer jobs, each read from a folder of source tables.  A job whose
table breaks its key or value rules raises instead of returning rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import clean as c
from marketlens.sources.staged import name_translation_columns
from marketlens.sources.tables import SourceTables


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items at item grain with non-negative price and freight."""
    return c.clean_order_items(SourceTables(spark, folder).items())


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments at payment grain with non-negative value and installments."""
    return c.clean_payments(SourceTables(spark, folder).payments())


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each review, scores 1 to 5."""
    return c.clean_reviews(SourceTables(spark, folder).reviews())


def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each review, every review id once."""
    return c.dedupe_reviews(SourceTables(spark, folder).reviews())


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers copied unchanged, state at most two characters."""
    return c.clean_customers(SourceTables(spark, folder).customers())


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers copied unchanged, state at most two characters."""
    return c.clean_sellers(SourceTables(spark, folder).sellers())


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with the English category name and narrow measures."""
    t = SourceTables(spark, folder)
    return c.clean_products(t.products(), name_translation_columns(t.translation()))


def clean_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zip prefix, city and state with mean coordinates."""
    return c.clean_geolocation(SourceTables(spark, folder).geolocation())


def customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and buyers per city and state, spelling variants merged."""
    return c.customers_by_city(SourceTables(spark, folder).customers())
