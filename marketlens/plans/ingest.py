"""Staged-input jobs: reading, naming, parsing and conforming staged rows,
and finding the rows an insert-only load would append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import ingest
from marketlens.sources import staged
from marketlens.sources.tables import SourceTables


def read_staged_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The staged payment batch as trimmed text, header row dropped."""
    return staged.read_staged_payments(SourceTables(spark, folder).staged_payments())


def name_translation_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The category translation with real column names, header row dropped."""
    return staged.name_translation_columns(SourceTables(spark, folder).translation())


def parse_staged_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments converted to declared types; bad text becomes NULL."""
    return staged.parse_staged_payments(read_staged_payments(spark, folder))


def conform_staged_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed staged payments flagged with the first broken rule."""
    return staged.conform_staged_payments(parse_staged_payments(spark, folder))


def new_payment_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments whose key is not yet stored, first arrival per key."""
    t = SourceTables(spark, folder)
    batch = staged.with_arrival_order(t.staged_payments())
    return ingest.new_payment_rows(batch, t.payments())
