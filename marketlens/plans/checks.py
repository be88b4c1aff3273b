"""Data-quality check jobs over a folder of source tables.  Findings are
reported as counts; no check stops a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import checks as k
from marketlens.operators import quality as q
from marketlens.sources import schemas as s
from marketlens.sources.tables import SourceTables


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values in each keyed source table."""
    return k.check_unique_keys(SourceTables(spark, folder).__getitem__, s.SOURCE_KEYS)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in every key and required column of the source tables."""
    return k.check_not_null(SourceTables(spark, folder).__getitem__, s.SOURCE_REQUIRED)


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of the money, installment, score and status rules."""
    return k.check_domains(SourceTables(spark, folder).__getitem__)


def overwide_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text values too long for their declared width."""
    return k.check_string_widths(SourceTables(spark, folder).__getitem__, s.SOURCE_WIDTHS)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child references whose parent row does not exist."""
    return k.orphan_rows(SourceTables(spark, folder).__getitem__, s.RELATIONSHIPS)


def foreign_key_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned child rows and trust per relationship."""
    return k.foreign_key_status(SourceTables(spark, folder).__getitem__, s.RELATIONSHIPS)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every source table as given."""
    return k.table_row_counts(SourceTables(spark, folder).__getitem__, s.SOURCE_TABLES)


def payment_item_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose items and payments disagree or have one side only."""
    t = SourceTables(spark, folder)
    return k.check_economic_consistency(t.items(), t.payments())


def deep_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every deep check as a counted flag: keys, NULLs, domains, orphans,
    time rules and payment gaps (55 rows, zeros included).

    NULL and value-rule findings of a table come from one aggregation over
    it, so each table is scanned once for both families."""
    t = SourceTables(spark, folder)
    get = t.__getitem__
    keys = k.check_unique_keys(get, s.SOURCE_KEYS).select(
        F.lit("keys").alias("family"), F.col("tbl").alias("item"), F.col("duplicated_keys").alias("findings")
    )
    domains = k.domain_conditions()
    per_table = []
    for table, cols in s.SOURCE_REQUIRED:
        per_table.append(k.counted_findings(get(table), k.null_conditions(table, cols) + domains.pop(table, [])))
    per_table += [k.counted_findings(get(table), conds) for table, conds in domains.items()]
    nulls_and_domains = k.union_all(per_table)
    orphans = k.foreign_key_status(get, s.RELATIONSHIPS).select(
        F.lit("orphans").alias("family"), F.col("relationship").alias("item"), F.col("orphan_rows").alias("findings")
    )
    flags = q.order_rule_flags(t.orders())
    time = k.counted_findings(
        flags, [("time", c, F.col(c)) for c in ("t1", "t2", "t3", "t4", "earlier_than_purchase")]
    )
    gaps = k.check_economic_consistency(t.items(), t.payments())
    economics = k.counted_findings(gaps, [("economics", i, F.col("issue") == i) for i in ("gap", "no_items", "no_payments")])
    return k.union_all([keys, nulls_and_domains, orphans, time, economics])
