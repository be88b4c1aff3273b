"""Insert-only loading: keep the first arrival of each new key and skip keys
the target already holds.

Existing rows never change, so a load can be re-run, or resumed after a stop,
and the stored table ends the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources import staged

PAYMENT_KEY = ["order_id", "payment_sequential"]


def first_arrival_per_key(batch: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the one that arrived first (``_arrival`` order).

    ``min_by`` is an ordinary aggregate, so repeats of a key are combined in
    each map task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return batch.groupBy(*keys).agg(F.min_by(row, F.col("_arrival")).alias("_row")).select("_row.*")


def append_new_keys(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key ``target`` does not hold.

    The keys already stored are first found with a semi-join of the target
    against the batch's keys (which Spark broadcasts when the batch is
    small), so a large target is scanned once and never shuffled for a
    small batch; the batch is then filtered against that short list.
    """
    batch_keys = batch.select(*keys)
    stored = target.select(*keys).join(batch_keys, keys, "left_semi")
    return batch.join(stored, keys, "left_anti")


def new_payment_rows(staged_batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Conformed staged payments with a new key: rows flagged by
    ``conform_staged_payments`` are left out, and a key repeated in the
    batch keeps its first arrival."""
    conformed = staged.conform_staged_payments(staged.parse_staged_payments(staged.read_staged_payments(staged_batch)))
    accepted = conformed.filter(F.col("reject_reason").isNull())
    first = first_arrival_per_key(accepted, PAYMENT_KEY, list(staged.PAYMENT_COLUMNS))
    return append_new_keys(first, stored, PAYMENT_KEY).select(*staged.PAYMENT_COLUMNS)


def rejected_payment_rows(staged_batch: DataFrame) -> DataFrame:
    """Staged payment rows that cannot be stored, with the reason."""
    conformed = staged.conform_staged_payments(staged.parse_staged_payments(staged.read_staged_payments(staged_batch)))
    return conformed.filter(F.col("reject_reason").isNotNull()).drop("_arrival")
