"""What buyers do next and what they complain about."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import timeline as tl
from marketlens.functions.numeric import ratio_half_up
from marketlens.functions.text import fold_text, spelling_label
from marketlens.operators.bi import product_category
from marketlens.operators.quality import ORDER_ID

#: Days after the first delivery in which a second purchase is counted.
RETURN_DAYS = (7, 14, 30)


def with_buyer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with ``buyer``; those whose buyer is unknown are left out."""
    buyers = customers.select("customer_id", F.col("customer_unique_id").alias("buyer")).where("buyer is not null")
    return facts.join(buyers, "customer_id")


def second_purchase_timing(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase: buyers, those who bought again, and how soon.

    facts: delivered valid orders. Each map task sends at most two orders of a
    buyer, so a buyer with many orders costs no more than any other.
    """
    turn = F.row_number().over(Window.partitionBy("buyer").orderBy("purchase_ts", ORDER_ID))
    two = with_buyer(facts, customers).select("buyer", ORDER_ID, "purchase_ts", "actual_delivery_date").withColumn("turn", turn).where("turn <= 2")
    first, second = F.col("turn") == 1, F.col("turn") == 2
    pairs = two.groupBy("buyer").agg(
        F.min(F.when(first, F.to_date("purchase_ts"))).alias("first_day"),
        F.min(F.when(second, F.to_date("purchase_ts"))).alias("second_day"),
        F.min(F.when(first, F.to_date("actual_delivery_date"))).alias("delivery_day"),
    )
    since = F.datediff("second_day", "delivery_day")
    return pairs.groupBy(F.trunc("first_day", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("second_day").alias("second_buyers"),
        F.percentile(F.datediff("second_day", "first_day"), F.lit(0.5)).alias("p50_days"),
        F.count_if(since < 0).alias("before_delivery"),
        *[F.count_if(since.between(0, n)).alias(f"within_{n}_days") for n in RETURN_DAYS],
    )


def category_cross_sell(facts: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """For each product category, the categories that its buyers bought later.

    A buyer's purchases are reduced to the first and last time per category: one
    category follows another when its last time is after the other's first. A
    buyer has at most as many of these as there are categories, however often they
    bought.
    """
    category = product_category()
    rows = (
        items.select(ORDER_ID, "product_id")
        .join(facts.select(ORDER_ID, "customer_id", "purchase_ts"), ORDER_ID)
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .select("customer_id", "purchase_ts", fold_text(category).alias("key"), F.rtrim(category).alias("spelling"))
    )
    labels = rows.groupBy("key").agg(spelling_label("spelling").alias("label"))
    times = with_buyer(rows, customers).groupBy("buyer", "key").agg(F.min("purchase_ts").alias("first"), F.max("purchase_ts").alias("last"))
    buyers = times.groupBy("buyer").agg(F.max("last").alias("last"), F.collect_list(F.struct("key", "first", "last")).alias("bought")).where(F.exists("bought", lambda x: x["first"] < F.col("last")))
    starts = buyers.select("bought", "last", F.explode("bought").alias("start")).where("start.first < last")
    returning = starts.groupBy("start.key").agg(F.count(F.lit(1)).alias("returning_buyers"))
    followed = starts.select(F.col("start.key").alias("key"), F.explode(F.filter("bought", lambda x: x["last"] > F.col("start.first"))).alias("next"))
    pairs = followed.groupBy("key", F.col("next.key").alias("next_key")).agg(F.count(F.lit(1)).alias("buyers"))
    named = pairs.join(returning, "key").join(labels.select("key", F.col("label").alias("product_category")), "key")
    named = named.join(labels.select(F.col("key").alias("next_key"), F.col("label").alias("next_category")), "next_key")
    return named.select("product_category", "next_category", "buyers", "returning_buyers", ratio_half_up("buyers", "returning_buyers", 2, 6, factor=100).alias("next_pct"))


@lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """All letters that Unicode takes apart into one letter and accents, and that
    letter for each."""
    pairs = []
    for code in range(0xC0, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code)) if not 0xD800 <= code < 0xE000 else ""
        if len(parts) > 1 and all(map(unicodedata.combining, parts[1:])):
            pairs.append((chr(code), parts[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def words_of(text: Column) -> Column:
    """The distinct words of a text: runs of three or more letters of any script,
    lower-case, without accents."""
    plain = F.translate(F.lower(text), *accented_letters())
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(plain, r"\p{M}+", ""), F.lit(r"(\p{L}{3,})")))


def complaint_words(reviews: DataFrame, late_orders: DataFrame) -> DataFrame:
    """Words in review messages, with how many of their reviews are bad (score 1
    or 2) and how many of these belong to late orders.

    reviews: the latest version of each. Words are counted in each task before
    they are shuffled, so common ones cost no more than others.
    """
    late = late_orders.select(ORDER_ID, F.lit(True).alias("late"))
    rows = reviews.where("review_comment_message is not null").select(ORDER_ID, (F.col("review_score") <= 2).alias("bad"), words_of(F.col("review_comment_message")).alias("words"))
    words = rows.join(late, ORDER_ID, "left").select("bad", "late", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("bad").alias("bad_reviews"), F.count_if(F.col("bad") & F.col("late")).alias("late_bad_reviews"))
    return counts.select("word", "reviews", "bad_reviews", ratio_half_up("bad_reviews", "reviews", 2, 6, factor=100).alias("bad_pct"), "late_bad_reviews")
