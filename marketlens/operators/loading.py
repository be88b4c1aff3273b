"""Loading staged tables into the raw layer.

A staged table is shaped to its raw declaration, reduced to one row per key
(reviews keep their latest version), split into rows the raw table can hold
and rows set aside with a reason, and appended insert-only: a key already
stored is never rewritten, so loading the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import clean, store
from marketlens.operators.ingest import append_new_keys
from marketlens.sources.schemas import TableSpec
from marketlens.sources.staged import name_translation_columns, reject_reason, safe_cast


def conform_raw_schema(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared columns in declared order and types (text converts with
    a safe cast, so a bad value becomes NULL), plus ``reject_reason``."""
    if spec.name == "product_category_name_translation":
        staged = name_translation_columns(staged)
    given = dict(staged.dtypes)
    typed = staged.select(
        *[
            (
                safe_cast(F.col(c), spec.schema[c].dataType)
                if given.get(c) == "string" and t != "string"
                else F.col(c).cast(spec.schema[c].dataType)
            ).alias(c)
            for c, t in spec.columns
        ]
    )
    return typed.withColumn("reject_reason", reject_reason(tuple(spec.column_names), spec.required, spec.widths))


def one_row_per_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reviews keep their latest version.  Where repeated keys are exact
    copies, removing duplicate rows leaves one row per key with a hash
    aggregation; other keyed tables keep any one row per key.  Keyless tables
    keep every row."""
    if not spec.key:
        return df
    if spec.name == "reviews":
        return clean.dedupe_keep_latest(df, list(spec.key), clean.latest_review_order())
    if spec.repeats_are_copies:
        return df.distinct()
    return df.dropDuplicates(list(spec.key))


def prepare_raw(staged: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows to store, rows set aside) for one staged table.

    Reviews choose their latest version first, so a chosen version that
    breaks a rule is set aside and its review is not stored.  For the other
    tables, rows sharing a key are copies (or the key is unique), so rows are
    set aside before de-duplication: the set-aside rows are then a filtered
    scan, and only the rows to store go through the de-duplicating shuffle.
    """
    conformed = conform_raw_schema(staged, spec)
    is_rejected = F.col("reject_reason").isNotNull()
    if spec.name == "reviews":
        shaped = one_row_per_key(conformed, spec)
        return shaped.filter(~is_rejected).drop("reject_reason"), shaped.filter(is_rejected)
    accepted = one_row_per_key(conformed.filter(~is_rejected).drop("reject_reason"), spec)
    return accepted, conformed.filter(is_rejected)


def new_rows(accepted: DataFrame, stored: DataFrame | None, spec: TableSpec) -> DataFrame:
    """Rows not yet stored: by key for keyed tables; for keyless tables, rows
    equal to no stored row (NULL matching NULL), batch repeats kept."""
    if stored is None:
        return accepted
    if spec.key:
        return append_new_keys(accepted, stored, list(spec.key))
    return unseen_rows(accepted, stored, spec.column_names)


def unseen_rows(batch: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``batch`` that equal no stored row, NULL matching NULL."""
    cond = None
    for c in columns:
        term = batch[c].eqNullSafe(stored[c])
        cond = term if cond is None else cond & term
    return batch.join(stored, cond, "left_anti")


def set_aside(spark: SparkSession, rejected: DataFrame, store_dir: str, table: str) -> None:
    """Add rejected rows to those of earlier loads. Rows that are already set
    aside are not added again, so a load can be repeated."""
    earlier = store.find_table(spark, store_dir, "raw_rejects", table, rejected.schema)
    fresh = rejected if earlier is None else unseen_rows(rejected, earlier, rejected.columns)
    fresh.write.mode("append").parquet(store.table_path(spark, store_dir, "raw_rejects", table))
