"""BI views over valid orders: the order core, enriched items, sales, delivery
times, late orders, payment mix, the KPI card and customer views.

The views take narrow inputs and join only the dimensions they read.  Facts
are reduced to order grain before they meet another fact table, so a join on
``order_id`` meets at most one row per order on each side, and text groups are
formed on a folded binary key so every aggregation stays hash-based with
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.numeric import mean_half_up, ratio_half_up
from marketlens.functions.text import fold_text, spelling_label
from marketlens.operators.combine import side_by_side
from marketlens.operators.quality import ORDER_ID

UNKNOWN = "unknown"


def delivery_facts(valid: DataFrame) -> DataFrame:
    """Valid orders with repaired times and delivery measures, row-local.

    ``actual_delivery_date`` is the repaired delivery time, ``lead_time_days``
    the calendar days from purchase to it, and ``late_flag`` 1 when it falls
    after midnight ending the promised day (0 when unknown). The customer, and
    what follows from the promised day, are there where ``valid`` has them.
    """
    fixed = tl.repaired_columns()
    actual = fixed["customer_fixed"]
    return valid.select(
        ORDER_ID,
        *(["customer_id"] if "customer_id" in valid.columns else []),
        "order_status",
        F.col(tl.PURCHASE).alias("purchase_ts"),
        *[c.alias(n) for n, c in fixed.items()],
        *([F.col(tl.PROMISED).alias("estimated_delivery_date"), tl.delivered_after_deadline(actual).alias("late_flag")] if tl.PROMISED in valid.columns else []),
        actual.alias("actual_delivery_date"),
        F.when(tl.is_delivered(), 1).otherwise(0).alias("is_delivered"),
        tl.calendar_days(tl.PURCHASE, actual).alias("lead_time_days"),
    )


def orders_core(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per valid order with the customer's city and state."""
    facts = delivery_facts(valid)
    place = customers.select("customer_id", "customer_city", "customer_state")
    return facts.join(place, "customer_id", "left").select(
        ORDER_ID,
        "customer_id",
        "customer_city",
        "customer_state",
        "order_status",
        "purchase_ts",
        "approved_fixed",
        "carrier_fixed",
        "customer_fixed",
        "estimated_delivery_date",
        "actual_delivery_date",
        "is_delivered",
        "lead_time_days",
        "late_flag",
    )


def product_category(category: str = "product_category_name", blank_as_unknown: bool = False):
    """The untranslated category, ``unknown`` when NULL (and, if asked, when
    blank)."""
    c = F.col(category)
    if blank_as_unknown:
        c = F.when(F.trim(c) == "", None).otherwise(c)
    return F.coalesce(c, F.lit(UNKNOWN))


def order_items_enriched(items_valid: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items of valid orders with the product's category (``unknown`` when
    NULL or missing; an empty string stays) and the seller's place."""
    categories = products.select("product_id", "product_category_name")
    places = sellers.select("seller_id", "seller_city", "seller_state")
    return (
        items_valid.select(ORDER_ID, "order_item_id", "product_id", "price", "freight_value", "seller_id")
        .join(categories, "product_id", "left")
        .join(places, "seller_id", "left")
        .select(
            ORDER_ID,
            "order_item_id",
            "product_id",
            product_category().alias("product_category"),
            "price",
            "freight_value",
            "seller_id",
            "seller_city",
            "seller_state",
        )
    )


def payments_per_order(payments_valid: DataFrame) -> DataFrame:
    """Total paid per valid order having payments."""
    return payments_valid.groupBy(ORDER_ID).agg(F.sum("payment_value").alias("order_payment_total"))


# Types of summed money: a sum of decimal(12,2) values, and of their pairwise
# sums, as a single flat sum over the item rows would type them.
SUM_TYPES = {"revenue_without_freight": "decimal(22,2)", "freight_total": "decimal(22,2)", "gross_sales": "decimal(23,2)"}


def _sum_again(column: str):
    """Sum of per-order sums, typed as the flat sum over item rows."""
    return F.sum(column).cast(SUM_TYPES[column]).alias(column)


def _item_totals(items: DataFrame, keys: list) -> DataFrame:
    """Item measures reduced to ``keys`` (order grain and finer)."""
    return items.groupBy(*keys).agg(
        F.sum("price").alias("revenue_without_freight"),
        F.sum("freight_value").alias("freight_total"),
        F.sum(F.col("price") + F.col("freight_value")).alias("gross_sales"),
    )


def delivered_orders(valid: DataFrame) -> DataFrame:
    """Valid orders with status delivered, one row per order."""
    return valid.filter(tl.is_delivered())


def daily_sales(delivered: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered sales per purchase date; orders without items drop out.

    Items are summed per order first, so the join meets one row per order on
    each side and ``delivered_orders`` is a plain count.
    """
    per_order = _item_totals(items, [ORDER_ID])
    dated = delivered.select(ORDER_ID, F.to_date(tl.PURCHASE).alias("purchase_date"))
    return (
        dated.join(per_order, ORDER_ID, "inner")
        .groupBy("purchase_date")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            _sum_again("revenue_without_freight"),
            _sum_again("freight_total"),
            _sum_again("gross_sales"),
        )
    )


def delivery_lead_time(facts: DataFrame) -> DataFrame:
    """Lead time of each delivered valid order with a known delivery time."""
    return facts.filter((F.col("is_delivered") == 1) & F.col("actual_delivery_date").isNotNull()).select(
        ORDER_ID, F.to_date("purchase_ts").alias("purchase_date"), "lead_time_days"
    )


def late_orders(facts: DataFrame) -> DataFrame:
    """Delivered valid orders that arrived after midnight ending the promised
    day."""
    return facts.filter((F.col("is_delivered") == 1) & (F.col("late_flag") == 1)).select(
        ORDER_ID, "purchase_ts", "actual_delivery_date", "estimated_delivery_date", "lead_time_days", "late_flag"
    )


def payment_mix(payments_valid: DataFrame) -> DataFrame:
    """Transactions and amount per payment type with their percentage shares.

    Types merge ignoring case, accents and trailing blanks (NULL is
    ``unknown``).  The grand totals are a window over the aggregate, at one
    row per type, never over the payments themselves.
    """
    kind = F.coalesce(F.col("payment_type"), F.lit(UNKNOWN))
    per_type = (
        payments_valid.groupBy(fold_text(kind).alias("type_key"))
        .agg(
            spelling_label(kind).alias("payment_type"),
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("payment_value").alias("amount"),
        )
    )
    everything = Window.partitionBy()
    total_txn = F.sum("txn_count").over(everything)
    total_amount = F.sum("amount").over(everything)
    return per_type.select(
        "payment_type",
        "txn_count",
        "amount",
        ratio_half_up(F.col("txn_count"), total_txn, 2, 6, factor=100).alias("pct_txn"),
        ratio_half_up(F.col("amount"), total_amount, 2, 6, factor=100).alias("pct_amount"),
    )


def kpi_summary(clean: DataFrame) -> DataFrame:
    """The one-row KPI card from one pass over the clean orders.

    Totals count every order once; the delivery measures cover delivered valid
    orders, where an unknown delivery counts as on time but is left out of the
    mean lead time.
    """
    fixed = tl.repaired_columns()["customer_fixed"]
    invalid = tl.any_rule_broken()
    delivered = ~invalid & tl.is_delivered()
    flags = clean.select(
        invalid.alias("invalid"),
        delivered.alias("delivered"),
        (delivered & (tl.delivered_after_deadline(fixed) == 1)).alias("late"),
        F.when(delivered, tl.calendar_days(tl.PURCHASE, fixed)).cast("bigint").alias("lead"),
    )
    counts = flags.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if("invalid").alias("invalid_orders"),
        F.count_if("delivered").alias("delivered_orders_valid"),
        F.count_if("late").alias("late_orders"),
        F.sum("lead").alias("lead_sum"),
        F.count("lead").alias("lead_count"),
    )
    return counts.select(
        F.col("total_orders").alias("total_orders_raw"),
        F.col("total_orders").alias("total_orders_clean"),
        "invalid_orders",
        ratio_half_up("invalid_orders", "total_orders", 4, 6, zero_value=F.lit(0)).alias("invalid_ratio_vs_raw"),
        "delivered_orders_valid",
        (F.col("delivered_orders_valid") - F.col("late_orders")).alias("on_time_orders"),
        mean_half_up("lead_sum", "lead_count", 2, 10).alias("avg_lead_time_days"),
        ratio_half_up("late_orders", "delivered_orders_valid", 2, 6, factor=100).alias("late_rate_pct"),
    )


def category_sales_monthly(delivered: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered sales per purchase month and product category.

    Categories merge ignoring case, accents and trailing blanks; each group
    is labelled with its most frequent spelling over all item rows used, so a
    category carries the same label in every month.

    The order-item-product join runs once, in one lineage:

    1. rows are clustered by month, category and order, then summed per
       spelling within that cluster (no further shuffle);
    2. one spelling per order and category is marked, so the count of marks
       is the exact number of distinct orders (a window over one order's
       spellings of one category, a handful of rows);
    3. the marks and sums roll up to month, category and spelling;
    4. the label is chosen over that small table with a window per category
       (one row per month and spelling), then the rows roll up to month and
       category.
    """
    category = product_category()
    item_rows = items.select(ORDER_ID, "product_id", "price", "freight_value").join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    rows = (
        delivered.select(ORDER_ID, tl.month_start(tl.PURCHASE).alias("month_start"))
        .join(item_rows, ORDER_ID, "inner")
        .select(
            "month_start",
            fold_text(category).alias("category_key"),
            ORDER_ID,
            F.rtrim(category).alias("spelling"),
            "price",
            "freight_value",
        )
    )
    measures = ["revenue_without_freight", "freight_total", "gross_sales"]
    per_order = (
        rows.repartition("month_start", "category_key", ORDER_ID)
        .groupBy("month_start", "category_key", ORDER_ID, "spelling")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price").alias("revenue_without_freight"),
            F.sum("freight_value").alias("freight_total"),
            F.sum(F.col("price") + F.col("freight_value")).alias("gross_sales"),
        )
    )
    one_order = Window.partitionBy("month_start", "category_key", ORDER_ID).orderBy("spelling")
    marked = per_order.withColumn("first_of_order", F.when(F.row_number().over(one_order) == 1, 1).otherwise(0))
    per_spelling = marked.groupBy("month_start", "category_key", "spelling").agg(
        F.sum("item_rows").alias("item_rows"),
        F.sum("first_of_order").alias("delivered_orders"),
        *[F.sum(m).alias(m) for m in measures],
    )
    spelling_total = F.sum("item_rows").over(Window.partitionBy("category_key", "spelling"))
    labelled = per_spelling.withColumn("spelling_rows", spelling_total).withColumn(
        "product_category",
        F.first("spelling").over(
            Window.partitionBy("category_key")
            .orderBy(F.desc("spelling_rows"), F.asc("spelling"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
    return labelled.groupBy("month_start", "category_key", "product_category").agg(
        F.sum("delivered_orders").cast("bigint").alias("delivered_orders"), *[_sum_again(m) for m in measures]
    ).select("month_start", "product_category", "delivered_orders", *measures)


def lead_time_with_state(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """The lead-time rows of delivered valid orders with the customer state of
    each order (NULL when the customer is missing)."""
    known = facts.filter((F.col("is_delivered") == 1) & F.col("actual_delivery_date").isNotNull())
    return known.select(ORDER_ID, "customer_id", "lead_time_days").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).select(ORDER_ID, "lead_time_days", "customer_state")


def state_lead_time_stats(rows: DataFrame) -> DataFrame:
    """Per customer state (merged ignoring case, accents and trailing blanks):
    delivered orders, exact mean (``exact_mean``, unrounded), rounded mean,
    and exact interpolated median and 90th percentile of the lead time.

    The percentile state holds one counter per distinct lead time, so it
    stays small however many orders a state has, and it combines map-side.
    """
    lead = F.col("lead_time_days")
    return rows.groupBy(fold_text("customer_state").alias("state_key")).agg(
        spelling_label("customer_state").alias("customer_state"),
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(lead.cast("bigint")).alias("lead_sum"),
        F.count(lead).alias("lead_count"),
        F.percentile(lead, F.array(F.lit(0.5), F.lit(0.9))).alias("pcts"),
    ).select(
        "customer_state",
        "delivered_orders",
        mean_half_up("lead_sum", "lead_count", 2, 10).alias("avg_lead_time_days"),
        F.col("pcts")[0].alias("p50_lead_time_days"),
        F.col("pcts")[1].alias("p90_lead_time_days"),
        # A correctly rounded quotient of two whole numbers: equal means compare
        # equal, and distinct means stay distinct far beyond any decimal scale.
        (F.col("lead_sum").cast("double") / F.col("lead_count").cast("double")).alias("exact_mean"),
    )


def state_lead_time(rows: DataFrame) -> DataFrame:
    """Delivered orders and mean, median and 90th-percentile lead time per
    customer state."""
    return state_lead_time_stats(rows).drop("exact_mean")


def repeat_customers(delivered: DataFrame, items: DataFrame, customers: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Per buyer: delivered valid orders, repeater flag and gross sales.

    Items are summed per order before the join, so a buyer's gross sales add
    one value per order; an order without items adds 0.
    """
    per_order = items.groupBy(ORDER_ID).agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_gross"))
    buyer_of = customers.select("customer_id", F.col(key).alias("buyer"))
    rows = (
        delivered.select(ORDER_ID, "customer_id")
        .join(per_order, ORDER_ID, "left")
        .join(buyer_of, "customer_id", "left")
    )
    return rows.groupBy(F.col("buyer").alias(key)).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.when(F.count(F.lit(1)) >= 2, 1).otherwise(0).alias("is_repeater"),
        F.coalesce(F.sum("order_gross"), F.lit(0)).cast("decimal(23,2)").alias("gross_sales"),
    )


def bi_key_counts(core: DataFrame, sales: DataFrame, late: DataFrame, mix: DataFrame) -> DataFrame:
    """One row of BI smoke counts, gathered as tagged one-row aggregates."""
    return side_by_side(
        core.agg(F.count(F.lit(1)).alias("orders_core")),
        sales.agg(F.count(F.lit(1)).alias("daily_sales_days")),
        late.agg(F.count(F.lit(1)).alias("late_orders")),
        mix.agg(F.count(F.lit(1)).alias("payment_types")),
    )


def probe_null_category(enriched: DataFrame) -> DataFrame:
    """At most one enriched item whose category is NULL; always empty."""
    return enriched.filter(F.col("product_category").isNull()).select(ORDER_ID, "order_item_id", "product_category").limit(1)
