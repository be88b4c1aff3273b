"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import NO_ID, keep_documents, stored, with_ids
from marketlens.llm.exact_dedup import exact_groups
from marketlens.llm.jaccard_join import similar_groups
from marketlens.llm.packing import pack
from marketlens.llm.perplexity import good_documents
from marketlens.llm.personal_data import mask


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and their language's perplexity band."""
    return good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_documents(docs, exact_groups(with_ids(docs)).where("kept"), once=True)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % common five-word shingles."""
    return keep_documents(docs, similar_groups(with_ids(docs)).where("leads"), once=True)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` brought up to date."""
    masked = mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack(with_ids(docs)).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("PII", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
