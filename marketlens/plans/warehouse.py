"""Warehouse runs: loading the raw layer, rebuilding the clean layer,
publishing the quality and BI views, and the full refresh in fixed order.

Each run takes an optional ``store`` folder; without one it writes to a new
folder under the cluster-shared ``spark.checkpoint.dir``.  Writes are
Parquet; validation always runs before the write it guards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import checks as k
from marketlens.operators import clean as c
from marketlens.operators import ingest, loading, quality, store, views
from marketlens.operators.constraints import ConstraintViolation, constraint_counts
from marketlens.sources import schemas as s
from marketlens.sources.staged import name_translation_columns, read_staged_csv, with_arrival_order
from marketlens.sources.tables import SourceTables

CLEAN_TABLES = ("orders", "order_items", "payments", "reviews", "customers", "sellers", "products", "geolocation")


def load_table(spark: SparkSession, staged: DataFrame, spec: s.TableSpec, store_dir: str, mode: str = "append") -> None:
    accepted, rejected = loading.prepare_raw(staged, spec)
    if mode == "overwrite":
        store.replace_tables(spark, store_dir, {("raw", spec.name): accepted, ("raw_rejects", spec.name): rejected})
        return
    new = loading.new_rows(accepted, store.find_table(spark, store_dir, "raw", spec.name), spec)
    new.write.mode("append").parquet(store.table_path(spark, store_dir, "raw", spec.name))
    loading.set_aside(spark, rejected, store_dir, spec.name)


def raw_counts(spark: SparkSession, store_dir: str, tables=s.RAW_TABLES) -> DataFrame:
    """One ``(tbl, rows)`` row per stored raw table."""
    return k.union_all(
        [
            store.read_table(spark, store_dir, "raw", spec.name)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(spec.name).alias("tbl"), "rows")
            for spec in tables
        ]
    )


def load_raw(spark: SparkSession, folder: str, store_dir: str) -> None:
    """Load the nine staged tables into the raw layer of ``store_dir``."""
    t = SourceTables(spark, folder)
    for spec in s.RAW_TABLES:
        load_table(spark, t[spec.source], spec, store_dir)


def staged_csv_tables(spark: SparkSession, csv_folder: str) -> dict[str, DataFrame]:
    """The nine staged tables as CSV text files under ``csv_folder``, one
    sub-folder per source table, read with their declared column names (the
    translation with its positional names).  Only reviews, whose messages
    hold line breaks, are read as multi-line records."""
    frames = {}
    for spec in s.RAW_TABLES:
        names = s.TRANSLATION_POSITIONAL if spec.name == "product_category_name_translation" else tuple(spec.column_names)
        frames[spec.source] = read_staged_csv(spark, f"{csv_folder.rstrip('/')}/{spec.source}", names, multiline=spec.name == "reviews")
    return frames


def load_raw_from_csv(spark: SparkSession, folder: str, store_dir: str) -> DataFrame:
    """Load staged CSV files (see ``staged_csv_tables``) into the raw layer
    with the same rules as the Parquet load; returns raw row counts."""
    frames = staged_csv_tables(spark, folder)
    for spec in s.RAW_TABLES:
        load_table(spark, frames[spec.source], spec, store_dir)
    return raw_counts(spark, store_dir)


def load_raw_layer(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Load all staged tables into typed, keyed raw tables, inserting only
    new keys and setting aside rows that break a required column or width;
    returns the stored row count per raw table.  A second run adds nothing."""
    store_dir = store_dir or store.new_store(spark, "raw")
    load_raw(spark, folder, store_dir)
    return raw_counts(spark, store_dir)


def reset_and_reload(
    spark: SparkSession, folder: str, store_dir: str, reset: tuple[str, ...] = ("reviews",)
) -> DataFrame:
    """Reload the raw tables named in ``reset`` from scratch (their stored
    rows are replaced) and load the other staged tables insert-only; returns
    the stored row count per raw table."""
    unknown = set(reset) - set(s.RAW)
    if unknown:
        raise ValueError(f"unknown raw tables: {sorted(unknown)}")
    t = SourceTables(spark, folder)
    for spec in s.RAW_TABLES:
        load_table(spark, t[spec.source], spec, store_dir, mode="overwrite" if spec.name in reset else "append")
    return raw_counts(spark, store_dir)


def reload_reviews_only(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored raw reviews with a fresh load of the staged reviews
    (latest version per review; over-wide titles set aside) and return them.
    No other raw table is read or written."""
    store_dir = store_dir or store.new_store(spark, "reviews")
    spec = s.RAW["reviews"]
    load_table(spark, SourceTables(spark, folder).reviews(), spec, store_dir, mode="overwrite")
    return store.read_table(spark, store_dir, "raw", spec.name)


def incremental_payment_load(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Append the staged text batch of payments to the raw payments, storing
    only rows with a new key and a value for every required column; returns
    the stored payments.  Re-running, or resuming after a stop, ends with the
    same table because stored keys are never written again."""
    store_dir = store_dir or store.new_store(spark, "payments")
    t = SourceTables(spark, folder)
    spec = s.RAW["payments"]
    # Adds only missing keys, so a first copy that was stopped is completed.
    load_table(spark, t.payments(), spec, store_dir)
    stored = store.read_table(spark, store_dir, "raw", spec.name)
    batch = with_arrival_order(t.staged_payments())
    fresh = ingest.new_payment_rows(batch, stored)
    loading.set_aside(spark, ingest.rejected_payment_rows(batch), store_dir, "payments_staged")
    fresh.write.mode("append").parquet(store.table_path(spark, store_dir, "raw", spec.name))
    return store.read_table(spark, store_dir, "raw", spec.name)


def clean_frames(raw) -> dict[str, DataFrame]:
    """The eight clean tables built from raw tables (``raw(name)``), before
    validation."""
    return {
        "orders": quality.clean_orders(raw("orders")),
        "order_items": c.clean_order_items(raw("order_items"), checked=False),
        "payments": c.clean_payments(raw("payments"), checked=False),
        "reviews": c.clean_reviews(raw("reviews"), checked=False),
        "customers": c.clean_customers(raw("customers"), checked=False),
        "sellers": c.clean_sellers(raw("sellers"), checked=False),
        "products": c.clean_products(raw("products"), raw("product_category_name_translation")),
        "geolocation": c.clean_geolocation(raw("geolocation")),
    }


# Parent checks of the clean layer: (child, column, parent, column).
CLEAN_PARENTS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def clean_layer_report(frames: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every gate of the given clean tables as ``(tbl, check, failures)`` rows.
    ``parents`` names the tables that hold their parents, by default the same."""
    parents = parents or frames
    rules = {
        "order_items": c.order_item_rules(),
        "payments": c.payment_rules(),
        "reviews": c.review_rules(),
        "customers": c.state_rule("customer_state"),
        "sellers": c.state_rule("seller_state"),
        "geolocation": c.state_rule("geolocation_state"),
    }
    parts = [constraint_counts(frames[n], n, s.CLEAN_KEYS[n], rules.get(n)) for n in CLEAN_TABLES if n in frames]
    for child, ccol, parent, pcol in CLEAN_PARENTS:
        if child not in frames:
            continue
        orphans = k.find_orphans(frames[child], ccol, parents[parent], pcol)
        parts.append(
            orphans.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("failures")).select(
                F.lit(child).alias("tbl"), F.lit(f"parent:{ccol}->{parent}").alias("check"), "failures"
            )
        )
    return k.union_all(parts)


def require_clean(frames: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> None:
    """Raise, naming the failed checks, unless every gate of these tables holds."""
    failed = [r for r in clean_layer_report(frames, parents).collect() if r["failures"]]
    if failed:
        raise ConstraintViolation(
            "clean layer not written; failed checks: " + ", ".join(f"{r['tbl']}.{r['check']}={r['failures']}" for r in failed)
        )


def rebuild_clean(spark: SparkSession, store_dir: str) -> DataFrame:
    """Validate the eight clean tables built from the raw layer, then replace
    them together."""
    def raw(name: str) -> DataFrame:
        return store.read_table(spark, store_dir, "raw", name)

    frames = clean_frames(raw)
    require_clean(frames)
    store.replace_tables(spark, store_dir, {("clean", name): frames[name] for name in CLEAN_TABLES})
    return k.union_all(
        [
            store.read_table(spark, store_dir, "clean", n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("tbl"), "rows")
            for n in CLEAN_TABLES
        ]
    )


def rebuild_clean_layer(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Load the raw layer, then rebuild all eight clean tables, checking keys,
    parents and value rules before anything is written; returns the row
    count per clean table.  Fails, naming the checks, without writing."""
    store_dir = store_dir or store.new_store(spark, "clean")
    load_raw(spark, folder, store_dir)
    return rebuild_clean(spark, store_dir)


def layer_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean row counts per table and their difference (geolocation
    is left out, as cleaning reduces it).  Raw counts follow the load rules
    without writing anything."""
    t = SourceTables(spark, folder)
    pairs = {
        "orders": quality.clean_orders(t.orders()),
        "order_items": c.clean_order_items(t.items()),
        "payments": c.clean_payments(t.payments()),
        "reviews": c.clean_reviews(t.reviews()),
        "customers": c.clean_customers(t.customers()),
        "sellers": c.clean_sellers(t.sellers()),
        "products": c.clean_products(t.products(), name_translation_columns(t.translation())),
    }
    parts = []
    for name, clean_df in pairs.items():
        spec = s.RAW[name]
        accepted, _ = loading.prepare_raw(t[spec.source], spec)
        raw_n = accepted.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("tbl"), F.lit("raw").alias("side"), "n")
        clean_n = clean_df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("tbl"), F.lit("clean").alias("side"), "n")
        parts += [raw_n, clean_n]
    counts = k.union_all(parts).groupBy("tbl").agg(
        F.sum(F.when(F.col("side") == "raw", F.col("n"))).alias("raw_rows"),
        F.sum(F.when(F.col("side") == "clean", F.col("n"))).alias("clean_rows"),
    )
    return counts.select("tbl", "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("diff"))


def _source_layer(t: SourceTables) -> dict[str, DataFrame]:
    return {
        "orders": quality.clean_orders(t.orders()),
        "order_items": t.items(),
        "payments": t.payments(),
        "customers": t.customers(),
        "sellers": t.sellers(),
        "products": t.products(),
    }


def _stored_layer(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    return {n: store.read_table(spark, store_dir, "clean", n) for n in CLEAN_TABLES}


def publish_quality(spark: SparkSession, layer: dict[str, DataFrame]) -> list[str]:
    return views.publish_views(views.quality_frames(layer["orders"], layer["order_items"], layer["payments"]))


def publish_bi(spark: SparkSession, layer: dict[str, DataFrame]) -> list[str]:
    publish_quality(spark, layer)
    frames = views.bi_frames(spark, layer["orders"], layer["customers"], layer["sellers"], layer["products"])
    return views.publish_views(frames)


def publish_quality_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight quality views by name; returns each view's rows."""
    names = publish_quality(spark, _source_layer(SourceTables(spark, folder)))
    return views.view_row_counts(spark, names)


def publish_bi_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eleven ``v_`` BI views over the quality views; returns
    each view's rows."""
    names = publish_bi(spark, _source_layer(SourceTables(spark, folder)))
    return views.view_row_counts(spark, names)


def full_refresh_run(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Run the warehouse in order: load raw, rebuild clean, publish quality
    views, sanity-check, publish BI views; return the KPI card.  Any failing
    step stops the run.  Re-running on the same input and store returns the
    same card and leaves every stored table the same."""
    store_dir = store_dir or store.new_store(spark, "refresh")
    load_raw(spark, folder, store_dir)
    rebuild_clean(spark, store_dir).collect()
    layer = _stored_layer(spark, store_dir)
    publish_quality(spark, layer)
    quality.sanity_run(layer["orders"], spark.table("valid_orders"), spark.table("invalid_orders_ids"))
    publish_bi(spark, layer)
    return spark.table("v_kpi_summary")
