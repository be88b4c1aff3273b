"""Loading a daily batch of customers, orders, items and payments, and keeping
the clean tables and daily sales up to date with it.

Each step adds its rows to all its tables at one moment, or to none. A run that
was stopped anywhere is completed by running it again.
"""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.operators import batch as b
from marketlens.operators import bi, quality, store
from marketlens.operators.checks import union_all
from marketlens.operators.ingest import append_new_keys
from marketlens.plans import warehouse
from marketlens.sources import schemas as s
from marketlens.sources.staged import with_arrival_order
from marketlens.sources.tables import SourceTables

MONEY = {"order_items": ("price", "freight_value"), "payments": ("payment_value",)}
CHANGES = ("orders_before", "orders_after", "gross_before", "gross_after")


def read_staged(staged: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, dict]]:
    """The typed rows and the counts of a batch, given as scans of staged text by
    raw table."""
    batches = {name: b.read_batch(with_arrival_order(scan), s.RAW[name]) for name, scan in staged.items()}
    return batches, {name: b.batch_summary(batch).first().asDict() for name, batch in batches.items()}


def batch_name(report: dict[str, dict]) -> str:
    return " ".join(counts["batch"] for counts in report.values())


def load_batch(spark: SparkSession, batches: dict[str, DataFrame], report: dict[str, dict], store_dir: str) -> None:
    """Add the new rows of a batch (see ``read_staged``) to the raw tables it is
    for, and the rejected ones, as text, to ``quarantine``, all at one moment.
    Puts ``inserted_rows`` into the report. A batch that comes again adds nothing.
    """
    added = {}
    for name, batch in batches.items():
        spec, counts = s.RAW[name], report[name]
        held = store.find_table(spark, store_dir, "quarantine", name)
        if counts["rejected_rows"] and (held is None or held.where(F.col("batch") == counts["batch"]).isEmpty()):
            rejected = batch.where("reject_reason is not null").select("_text.*", "reject_reason", F.lit(counts["batch"]).alias("batch"))
            added["quarantine", name] = rejected
        added["raw", name] = b.new_batch_rows(batch, store.read_table(spark, store_dir, "raw", name), spec)
    before = {name: store.read_table(spark, store_dir, "raw", name).count() for name in batches}
    added["reports", "loaded_batches"] = spark.createDataFrame([(batch_name(report),)], "batch string")
    store.commit_tables(spark, store_dir, added=added)
    for name, counts in report.items():
        counts["inserted_rows"] = store.read_table(spark, store_dir, "raw", name).count() - before[name]


def was_loaded(spark: SparkSession, batch: str, store_dir: str) -> bool:
    loaded = store.find_table(spark, store_dir, "reports", "loaded_batches")
    return loaded is not None and not loaded.where(F.col("batch") == batch).isEmpty()


def staged_batch(t: SourceTables) -> dict[str, DataFrame]:
    return {name: t[table] for name, table in s.STAGED_BATCH.items()}


def incremental_batch_load(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Load the staged batch of customers, orders, items and payments into the raw
    tables; returns what was staged, rejected, inserted and stored per table.

    Rows that lack a required value or are too wide are set aside; stored rows
    never change. The four tables get their rows together, so a stopped load
    leaves none of them ahead of the others."""
    store_dir = store_dir or store.new_store(spark, "batch")
    t = SourceTables(spark, folder)
    for name in s.STAGED_BATCH:
        warehouse.load_table(spark, t[s.RAW[name].source], s.RAW[name], store_dir)
    batches, report = read_staged(staged_batch(t))
    load_batch(spark, batches, report, store_dir)
    parts = []
    for name, counts in report.items():
        money = [F.sum(c).cast("decimal(23,2)") for c in MONEY.get(name, ())]
        total = sum(money[1:], money[0]) if money else F.lit(None)
        parts.append(
            store.read_table(spark, store_dir, "raw", name)
            .agg(F.count(F.lit(1)).alias("stored_rows"), total.cast("decimal(23,2)").alias("money_total"))
            .select(F.lit(name).alias("tbl"), *[F.lit(counts[c]).cast("bigint").alias(c) for c in ("staged_rows", "rejected_rows", "inserted_rows")], "stored_rows", "money_total")
        )
    return union_all(parts)


CLEAN = ("customers", "orders", "order_items", "payments")
BUILDERS = {
    "customers": lambda df: warehouse.c.clean_customers(df, checked=False),
    "orders": quality.clean_orders,
    "order_items": lambda df: warehouse.c.clean_order_items(df, checked=False),
    "payments": lambda df: warehouse.c.clean_payments(df, checked=False),
}


def files_of(df: DataFrame) -> set[str]:
    return set(df.inputFiles())


def present(parent: DataFrame, column: str, children: list[DataFrame]) -> DataFrame:
    """The values of ``column`` that some child names; the children are few, so a
    large parent table is read once and not shuffled."""
    wanted = union_all([c.select(column) for c in children]).distinct()
    return parent.select(column).join(wanted, column, "left_semi")


def sales_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily sales of these clean orders, reading only their items."""
    delivered = bi.delivered_orders(quality.valid_orders(orders))
    return bi.daily_sales(delivered, items.join(delivered.select("order_id"), "order_id", "left_semi"))


def start_daily(spark: SparkSession, store_dir: str, raw: dict[str, DataFrame]) -> None:
    """Build the four clean tables and daily sales from the whole raw layer."""
    frames = {name: BUILDERS[name](raw[name]) for name in CLEAN}
    warehouse.require_clean(frames, {**raw, **frames})
    sales = sales_of(frames["orders"], frames["order_items"])
    included = {("included", name): spark.createDataFrame([(f,) for f in sorted(files_of(raw[name]))], "file string") for name in CLEAN}
    store.commit_tables(spark, store_dir, replaced={**{("clean", n): f for n, f in frames.items()}, ("clean", "daily_sales"): sales, **included})


def update_daily(spark: SparkSession, store_dir: str, batch: str) -> None:
    """Bring the clean tables and daily sales up to date with the raw layer.

    Only raw files that the last update didn't include are read for new rows, and
    only dates of their orders are computed again. New rows pass the checks of a
    rebuild first; if one fails, nothing changes. Where raw tables were replaced
    or nothing was built yet, all is built anew. What each date's figures were
    and became is stored under the batch's name. The driver lists files, as Spark
    itself does to read them.
    """
    raw = {n: store.read_table(spark, store_dir, "raw", n) for n in (*CLEAN, "sellers", "products")}
    files = {n: files_of(raw[n]) for n in CLEAN}
    included = {n: store.find_table(spark, store_dir, "included", n) for n in CLEAN}
    seen = {n: {r["file"] for r in df.collect()} if df is not None else None for n, df in included.items()}
    if any(seen[n] is None or seen[n] - files[n] for n in CLEAN):
        return start_daily(spark, store_dir, raw)
    fresh = {n: sorted(files[n] - seen[n]) for n in CLEAN}
    if not any(fresh.values()):
        return None
    clean = {n: store.read_table(spark, store_dir, "clean", n) for n in CLEAN}
    arrived = {n: spark.read.schema(raw[n].schema).parquet(*map(unquote, fresh[n])) if fresh[n] else raw[n].limit(0) for n in CLEAN}
    new = {n: append_new_keys(BUILDERS[n](arrived[n]), clean[n], list(s.CLEAN_KEYS[n])).select(*clean[n].columns) for n in CLEAN}
    now = {n: clean[n].unionByName(new[n]) for n in CLEAN}
    parents = {
        "orders": present(now["orders"], "order_id", [new["order_items"], new["payments"]]),
        "customers": present(now["customers"], "customer_id", [new["orders"]]),
        "products": present(raw["products"], "product_id", [new["order_items"]]),
        "sellers": present(raw["sellers"], "seller_id", [new["order_items"]]),
    }
    warehouse.require_clean(new, parents)

    day = F.to_date(tl.PURCHASE).alias("purchase_date")
    touched = arrived["orders"].select("order_id").union(arrived["order_items"].select("order_id")).distinct()
    dates = [r[0] for r in now["orders"].join(touched, "order_id", "left_semi").select(day).distinct().collect()]  # one a day
    on_dates = F.col("purchase_date").isin(dates) if dates else F.lit(False)
    sales = sales_of(now["orders"].withColumn("purchase_date", day).where(on_dates).drop("purchase_date"), now["order_items"])
    before = store.read_table(spark, store_dir, "clean", "daily_sales")
    changes = (
        before.where(on_dates).select("purchase_date", F.col("delivered_orders").alias("orders_before"), F.col("gross_sales").alias("gross_before"))
        .join(sales.select("purchase_date", F.col("delivered_orders").alias("orders_after"), F.col("gross_sales").alias("gross_after")), "purchase_date", "full")
        .fillna(0, list(CHANGES))
        .select("purchase_date", *[F.coalesce(c, F.lit(0)).cast("bigint" if "orders" in c else "decimal(23,2)").alias(c) for c in CHANGES])
        .select("*", F.lit(batch).alias("batch"), F.lit(time.time_ns()).alias("run"))
    )
    store.commit_tables(
        spark,
        store_dir,
        replaced={("clean", "daily_sales"): before.where(~on_dates).unionByName(sales)},
        added={
            **{("clean", n): df for n, df in new.items()},
            **{("included", n): spark.createDataFrame([(f,) for f in fresh[n]], "file string") for n in CLEAN if fresh[n]},
            ("reports", "changed_days"): changes,
        },
    )


def changed_days(spark: SparkSession, store_dir: str, batch: str) -> DataFrame:
    """The sales days whose orders or gross sales a batch changed."""
    schema = "purchase_date date, orders_before bigint, orders_after bigint, gross_before decimal(23,2), gross_after decimal(23,2), batch string, run bigint"
    found = store.find_table(spark, store_dir, "reports", "changed_days", schema)
    if found is None:
        found = spark.createDataFrame([], schema)
    first, last = (lambda c: F.min_by(c, "run").alias(c)), (lambda c: F.max_by(c, "run").alias(c))
    days = found.where(F.col("batch") == batch).groupBy("purchase_date").agg(*[(first if "before" in c else last)(c) for c in CHANGES])
    return days.where("orders_before <> orders_after or gross_before <> gross_after")


def run_daily(spark: SparkSession, staged: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Load a staged batch into a store whose raw tables exist, bring the clean
    tables and daily sales up to date, and return the sales days it changed."""
    batches, report = read_staged(staged)
    name = batch_name(report)
    if not was_loaded(spark, name, store_dir):
        update_daily(spark, store_dir, "")  # what came before this batch isn't its doing
        load_batch(spark, batches, report, store_dir)
    update_daily(spark, store_dir, name)
    return changed_days(spark, store_dir, name)


def daily_batch_run(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """The daily refresh: load the staged batch, update four clean tables and the
    stored daily sales, and return every sales day whose figures changed. A
    failed check stops the run by name and leaves published figures as they were."""
    store_dir = store_dir or store.new_store(spark, "daily")
    t = SourceTables(spark, folder)
    for name in (*CLEAN, "sellers", "products"):
        warehouse.load_table(spark, t[s.RAW[name].source], s.RAW[name], store_dir)
    return run_daily(spark, staged_batch(t), store_dir)
