"""The clean layer: typed, keyed, validated tables built from the raw ones.

Each builder returns the clean table lazily after its gate has run; the gate
is one aggregation on the table's key (see ``constraints``).  Text is stored
as given; merging of spelling variants happens only inside expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import fold_text, spelling_label, trimmed_width
from marketlens.operators import quality
from marketlens.operators.constraints import gate
from marketlens.sources.schemas import CLEAN_KEYS

SMALLINT = (-32768, 32767)
TINY_UNSIGNED = (0, 255)


def order_item_rules() -> dict:
    return {
        "price_non_negative": F.col("price") >= 0,
        "freight_non_negative": F.col("freight_value") >= 0,
    }


def payment_rules() -> dict:
    return {
        "payment_value_non_negative": F.col("payment_value") >= 0,
        "installments_non_negative": F.col("payment_installments") >= 0,
    }


def review_rules() -> dict:
    return {"review_score_1_to_5": F.col("review_score").between(1, 5)}


def state_rule(column: str) -> dict:
    return {f"{column}_width": trimmed_width(column) <= 2}


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders once per id with the stored delivery measures."""
    return quality.clean_orders(orders)


def clean_order_items(items: DataFrame, checked: bool = True) -> DataFrame:
    """Items with their seven columns; fails on a repeated key or a negative
    price or freight (NULL passes)."""
    out = items.select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    return gate(out, "order_items", CLEAN_KEYS["order_items"], order_item_rules()) if checked else out


def clean_payments(payments: DataFrame, checked: bool = True) -> DataFrame:
    """Payments with their five columns; fails on a repeated key or a
    negative value or installment count (NULL passes; zero is kept)."""
    out = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    return gate(out, "payments", CLEAN_KEYS["payments"], payment_rules()) if checked else out


def latest_review_order() -> list:
    """Ordering that puts the version of a review to keep first: latest
    answer, then latest creation (NULL oldest), higher score, smaller order
    id, then smaller title and message (NULL first)."""
    return [
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("review_score").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("review_comment_title").asc_nulls_first(),
        F.col("review_comment_message").asc_nulls_first(),
    ]


def dedupe_keep_latest(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """The first row per key under ``order_by``.

    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so each map task sends at most one row per key and a key with
    many versions costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: its latest version, values unchanged."""
    return dedupe_keep_latest(reviews.select(*REVIEW_COLUMNS), ["review_id"], latest_review_order())


def clean_reviews(reviews: DataFrame, checked: bool = True, title_width: int = 200) -> DataFrame:
    """Latest version of each review; a review whose kept title is too wide
    is dropped, as the raw load rejects it.  Fails on a score outside 1-5."""
    latest = dedupe_reviews(reviews)
    out = latest.filter(F.coalesce(trimmed_width("review_comment_title") <= title_width, F.lit(True)))
    return gate(out, "reviews", CLEAN_KEYS["reviews"], review_rules()) if checked else out


def clean_customers(customers: DataFrame, checked: bool = True) -> DataFrame:
    """Customers copied unchanged; fails on a repeated id or a state wider
    than two characters."""
    out = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    return gate(out, "customers", CLEAN_KEYS["customers"], state_rule("customer_state")) if checked else out


def clean_sellers(sellers: DataFrame, checked: bool = True) -> DataFrame:
    """Sellers copied unchanged; fails on a repeated id or a state wider than
    two characters."""
    out = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    return gate(out, "sellers", CLEAN_KEYS["sellers"], state_rule("seller_state")) if checked else out


def _in_range(column: str, bounds: tuple[int, int]):
    lo, hi = bounds
    c = F.col(column)
    return F.when(c.between(lo, hi), c).cast("smallint")


def english_names(translation: DataFrame) -> DataFrame:
    """One English name per folded category name: among entries matching
    the same category ignoring case, accents and trailing blanks, the one
    with the smallest name in binary order."""
    return translation.groupBy(fold_text("product_category_name").alias("category_key")).agg(
        F.min_by("product_category_name_english", "product_category_name").alias("product_category_name_english")
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category name and narrow measures.

    The translation is reduced to one row per folded name before the join,
    so the join key is a plain string and Spark may broadcast the (small)
    translation side when its size allows.
    """
    names = english_names(translation)
    joined = products.join(names, fold_text(products["product_category_name"]) == names["category_key"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        _in_range("product_name_lenght", SMALLINT).alias("product_name_lenght"),
        _in_range("product_description_lenght", SMALLINT).alias("product_description_lenght"),
        _in_range("product_photos_qty", TINY_UNSIGNED).alias("product_photos_qty"),
        F.col("product_weight_g").cast("int").alias("product_weight_g"),
        _in_range("product_length_cm", SMALLINT).alias("product_length_cm"),
        _in_range("product_height_cm", SMALLINT).alias("product_height_cm"),
        _in_range("product_width_cm", SMALLINT).alias("product_width_cm"),
    )


def group_ignoring_case_accents(df: DataFrame, text_keys: list[str], plain_keys: list[str], aggs: list) -> DataFrame:
    """Group on ``plain_keys`` and on ``text_keys`` compared ignoring case,
    accents and trailing blanks; each text key is labelled with its group's
    most frequent spelling (trailing blanks removed, ties to the smallest).

    The grouping key is a folded binary string, so the aggregation is a hash
    aggregation with partial combining; a NULL text value is its own group.
    """
    keys = [F.col(k) for k in plain_keys] + [fold_text(k).alias(f"_{k}_key") for k in text_keys]
    labels = [spelling_label(k).alias(k) for k in text_keys]
    grouped = df.groupBy(*keys).agg(*labels, *aggs)
    return grouped.drop(*[f"_{k}_key" for k in text_keys])


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """One row per zip prefix, city and state (spellings merged) with the
    mean of the non-NULL coordinates; every row counts, repeats included."""
    out = group_ignoring_case_accents(
        geo,
        ["geolocation_city", "geolocation_state"],
        ["geolocation_zip_code_prefix"],
        [F.avg("geolocation_lat").alias("geolocation_lat"), F.avg("geolocation_lng").alias("geolocation_lng")],
    )
    return out.select(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "geolocation_lat", "geolocation_lng"
    )


def customers_by_city(customers: DataFrame) -> DataFrame:
    """Customers and distinct buyers per city and state, spellings merged."""
    out = group_ignoring_case_accents(
        customers,
        ["customer_city", "customer_state"],
        [],
        [F.count(F.lit(1)).alias("customers"), F.count_distinct("customer_unique_id").alias("buyers")],
    )
    return out.select("customer_city", "customer_state", "customers", "buyers")
