"""Constraint gates: validate a table before it is returned or written.

Parquet tables accept any row, so the keys and value rules that a database
would enforce on write are checked here.  One gate is one Spark job: a hash
aggregation on the key (map-side combined, so a hot key costs no more than a
cold one) that counts repeated keys, NULL keys and rule failures together.
Only the one-row report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table breaks a declared key or value rule."""


def constraint_counts(
    df: DataFrame, table: str, key: tuple[str, ...] = (), rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per check of ``table``: ``(tbl, check, failures)``.

    ``rules`` maps a rule name to a condition that must hold; a NULL
    condition passes.  With a key, repeated and NULL key values are counted.
    """
    rules = dict(rules or {})
    fails = {name: F.count_if(~F.coalesce(cond, F.lit(True))).alias(name) for name, cond in rules.items()}
    if key:
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *fails.values())
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        summary = per_key.agg(
            F.count_if(F.col("_rows") > 1).alias("unique_key"),
            F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).alias("not_null_key"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rules],
        )
        names = ["unique_key", "not_null_key", *rules]
    else:
        summary = df.agg(*fails.values()) if fails else df.agg(F.lit(0).alias("_none"))
        names = list(rules) or ["_none"]
    return summary.select(
        F.lit(table).alias("tbl"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("failures")) for n in names])).alias("c"),
    ).select("tbl", "c.check", "c.failures").filter(F.col("check") != "_none")


def raise_on_failures(report_rows) -> None:
    """Raise :class:`ConstraintViolation` naming every failed check."""
    failed = [f"{r['tbl']}.{r['check']}: {r['failures']}" for r in report_rows if r["failures"]]
    if failed:
        raise ConstraintViolation("constraint check failed: " + ", ".join(failed))


def gate(df: DataFrame, table: str, key: tuple[str, ...] = (), rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Return ``df`` unchanged once its key and rules hold; raise otherwise."""
    raise_on_failures(constraint_counts(df, table, key, rules).collect())
    return df
