"""Data-quality checks that report findings as counts.

Each check is a set of aggregations over the tables it names, combined with
``unionByName`` into one report, so a whole family runs as a single Spark job
whose branches are planned independently.  Keys and relationships compare
exact binary text, which keeps every join and aggregation hash-based.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import in_texts, trimmed_width
from marketlens.sources.schemas import ORDER_STATUSES

Tables = Callable[[str], DataFrame] | Mapping[str, DataFrame]


def _get(tables: Tables, name: str) -> DataFrame:
    return tables[name] if isinstance(tables, Mapping) else tables(name)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def counted_findings(df: DataFrame, conditions: list[tuple[str, str, object]]) -> DataFrame:
    """One aggregation over ``df`` counting the rows meeting each condition,
    returned as ``(family, item, findings)`` rows.  ``conditions`` holds
    ``(family, item, condition)``; a NULL condition counts as not met."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(conditions)])
    rows = F.array(
        *[
            F.struct(F.lit(family).alias("family"), F.lit(item).alias("item"), F.col(f"c{i}").cast("bigint").alias("findings"))
            for i, (family, item, _) in enumerate(conditions)
        ]
    )
    return counts.select(F.inline(rows))


def _header_free(df: DataFrame, table: str) -> DataFrame:
    """The translation table without its header-text row."""
    if table == "category_translation":
        header = F.coalesce(F.lower(F.trim("column1")) == "product_category_name", F.lit(False)) & F.coalesce(
            F.lower(F.trim("column2")) == "product_category_name_english", F.lit(False)
        )
        return df.filter(~header)
    return df


def check_unique_keys(tables: Tables, keys) -> DataFrame:
    """Per table: key values held by two or more rows and surplus rows.
    Rows with a NULL key column are left out of both counts."""
    parts = []
    for table, key in keys:
        df = _header_free(_get(tables, table), table)
        not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        per_key = df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.lit(table).alias("tbl"),
                F.lit(", ".join(key)).alias("key_columns"),
                F.count_if(F.col("n") > 1).alias("duplicated_keys"),
                F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
            )
        )
    return union_all(parts)


def null_conditions(table: str, cols) -> list:
    return [("nulls", f"{table}.{c}", F.col(c).isNull()) for c in cols]


def check_not_null(tables: Tables, columns) -> DataFrame:
    """Per checked column: rows where it is NULL (repeats count)."""
    parts = [counted_findings(_get(tables, table), null_conditions(table, cols)) for table, cols in columns]
    return union_all(parts).select(
        F.split("item", r"\.", 2)[0].alias("tbl"), F.split("item", r"\.", 2)[1].alias("column_name"), F.col("findings").alias("null_count")
    )


def domain_rules(statuses=ORDER_STATUSES) -> list[tuple[str, str, object]]:
    """Value rules as (table, rule, condition); a NULL condition passes."""
    return [
        ("order_items", "price_non_negative", F.col("price") >= 0),
        ("order_items", "freight_non_negative", F.col("freight_value") >= 0),
        ("order_payments", "payment_value_non_negative", F.col("payment_value") >= 0),
        ("order_payments", "installments_non_negative", F.col("payment_installments") >= 0),
        ("order_reviews", "review_score_1_to_5", F.col("review_score").between(1, 5)),
        ("shop_orders", "order_status_allowed", in_texts("order_status", list(statuses))),
    ]


def domain_conditions(rules=None) -> dict[str, list]:
    """Failure conditions of the value rules, per table."""
    rules = rules if rules is not None else domain_rules()
    by_table: dict[str, list] = {}
    for table, name, cond in rules:
        by_table.setdefault(table, []).append(("domains", name, ~F.coalesce(cond, F.lit(True))))
    return by_table


def check_domains(tables: Tables, rules=None) -> DataFrame:
    """Per rule: rows breaking it (all rows count; NULL never fails)."""
    parts = [counted_findings(_get(tables, table), conds) for table, conds in domain_conditions(rules).items()]
    return union_all(parts).select(F.col("item").alias("rule"), F.col("findings").alias("failures"))


def check_string_widths(tables: Tables, widths) -> DataFrame:
    """Per checked column: values longer than the width once trailing
    blanks are removed (NULL is never too long)."""
    by_table: dict[str, list] = {}
    for table, column, width in widths:
        by_table.setdefault(table, []).append((column, width))
    parts = []
    for table, cols in by_table.items():
        counts = _get(tables, table).agg(
            *[F.count_if(F.coalesce(trimmed_width(c) > w, F.lit(False))).alias(c) for c, w in cols]
        )
        width_of = F.create_map(*[x for c, w in cols for x in (F.lit(c), F.lit(w))])
        parts.append(
            counts.unpivot([], [c for c, _ in cols], "column_name", "too_long").select(
                F.lit(table).alias("tbl"), "column_name", width_of[F.col("column_name")].alias("max_width"), F.col("too_long").cast("bigint")
            )
        )
    return union_all(parts)


def find_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child values (non-NULL) matching no parent value, with the number of
    child rows holding each.  The child is reduced to one row per value
    before the anti-join, so the join's child side is already partitioned
    by the key and only the parent is shuffled."""
    per_value = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(parent_col).alias("missing_id"))
    return per_value.join(parents, "missing_id", "left_anti")


def orphan_rows(tables: Tables, relationships) -> DataFrame:
    """Per relationship and missing value: the child rows holding it."""
    parts = []
    for child, ccol, parent, pcol in relationships:
        orphans = find_orphans(_get(tables, child), ccol, _get(tables, parent), pcol)
        parts.append(orphans.select(F.lit(f"{child}.{ccol}").alias("relationship"), "missing_id", "child_rows"))
    return union_all(parts)


def foreign_key_status(tables: Tables, relationships) -> DataFrame:
    """Per relationship: child rows without a parent and whether the
    relationship can be trusted (no orphan)."""
    parts = []
    for child, ccol, parent, pcol in relationships:
        orphans = find_orphans(_get(tables, child), ccol, _get(tables, parent), pcol)
        total = F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint")
        parts.append(
            orphans.agg(
                F.lit(f"{child}.{ccol}").alias("relationship"),
                total.alias("orphan_rows"),
                F.when(total > 0, 1).otherwise(0).alias("is_not_trusted"),
            )
        )
    return union_all(parts)


def table_row_counts(tables: Tables, names) -> DataFrame:
    """One ``(tbl, rows)`` row per table, rows as given."""
    return union_all([_get(tables, n).agg(F.lit(n).alias("tbl"), F.count(F.lit(1)).alias("rows")) for n in names])


def check_economic_consistency(items: DataFrame, payments: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders whose items (price plus freight) and payments disagree by more
    than ``tolerance``, or that have only one side.  A monitor, never an
    error.  Each side is reduced to order grain first; both reductions are
    partitioned on ``order_id``, so the full outer join needs no further
    shuffle."""
    item_side = items.groupBy("order_id").agg(
        F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0)).cast("decimal(23,2)").alias("items_total")
    )
    pay_side = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    both = item_side.join(pay_side, "order_id", "full")
    gap = F.col("payments_total") - F.col("items_total")
    has_items = F.col("items_total").isNotNull()
    has_pay = F.col("payments_total").isNotNull()
    issue = (
        F.when(has_items & has_pay & (F.abs(gap) > F.lit(tolerance).cast("decimal(4,2)")), "gap")
        .when(has_items & ~has_pay, "no_payments")
        .when(~has_items & has_pay, "no_items")
    )
    return both.select(
        "order_id",
        "items_total",
        "payments_total",
        F.when(has_items & has_pay, gap).cast("decimal(24,2)").alias("gap"),
        issue.alias("issue"),
    ).filter(F.col("issue").isNotNull())
