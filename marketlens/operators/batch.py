"""A staged batch of text rows: read by column name, typed, and split into rows
to store and rows to set aside.

Rows that are set aside keep their text as it came, with the reason, so that they
can be read again under other rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import parse_decimal_comma, parse_int
from marketlens.operators.ingest import append_new_keys, first_arrival_per_key
from marketlens.sources.schemas import TableSpec
from marketlens.sources.staged import reject_reason

TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time(text: Column) -> Column:
    """A time written ``YYYY-MM-DD HH:MM:SS``, else NULL."""
    return F.when(text.rlike(TIME), text.try_cast("timestamp_ntz"))


def parse_text(text: Column, kind: str) -> Column:
    """One value of a staged batch in its column's type; unreadable ones are NULL.
    A date is the date part of a time."""
    if kind == "string":
        return text
    if kind == "int":
        return parse_int(text)
    if kind == "date":
        return parse_time(text).cast("date")
    return parse_time(text) if kind == "timestamp_ntz" else parse_decimal_comma(text)


def read_batch(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """All rows of a staged table but headers: its typed columns, ``reject_reason``
    (NULL where the raw table can hold the row), ``_text``, the trimmed text that
    they were read from, and ``_arrival`` where the input has it."""
    extra = [c for c in staged.columns if c == "_arrival"]
    text = staged.select(*[F.when(F.trim(F.col(c)) != "", F.trim(F.col(c))).alias(c) for c in spec.column_names], *extra)
    first = spec.column_names[0]
    text = text.where(F.coalesce(F.lower(first) != first, F.lit(True)))
    typed = text.select(*[parse_text(F.col(c), t).alias(c) for c, t in spec.columns], F.struct(*spec.column_names).alias("_text"), *extra)
    return typed.withColumn("reject_reason", reject_reason(tuple(spec.column_names), spec.required, spec.widths))


def new_batch_rows(batch: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``read_batch`` to store: those that break no rule and whose key
    is new; of rows with one key the first that arrived."""
    accepted = batch.where("reject_reason is null")
    return append_new_keys(first_arrival_per_key(accepted, list(spec.key), spec.column_names), stored, list(spec.key)).select(*spec.column_names)


def batch_summary(batch: DataFrame) -> DataFrame:
    """One row: ``staged_rows``, ``rejected_rows``, and ``batch``, a name that is
    the same whenever the same rows arrive, in whatever order."""
    total = F.coalesce(F.sum(F.xxhash64("_text").cast("decimal(38,0)")), F.lit(0)).cast("string")
    return batch.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count("reject_reason").alias("rejected_rows"),
        F.concat_ws("/", F.count(F.lit(1)).cast("string"), total).alias("batch"),
    )
