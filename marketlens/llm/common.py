"""Helpers that the corpus operators share: reading tables, bounded batches,
and tables stored between steps in the folder that all executors share."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import powers

#: Words are runs of anything but these blanks.
BLANKS = "\x20\x09-\x0d"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def identified(docs: DataFrame, text: str = "text") -> DataFrame:
    """Only the id and the text, so that further columns can't clash with an
    operator's own; a row without an id can't be referred to and is left out."""
    return docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", f"cast(`{text}` as string) text")


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors share."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet to a new folder under the session's
    ``spark.checkpoint.dir`` and read back: later steps don't compute them
    again, and the loss of an executor doesn't lose them."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Stands for a missing ``doc_id``, so that such rows can be followed too.
NO_ID = (1 << 63) - 1


def with_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))


def keep_documents(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """The documents that ``kept`` names, columns unchanged.

    kept: ``doc_id`` and ``mark``, a hash of the text, of the chosen rows of
    ``with_ids(docs)``; the two tell rows apart whose ids repeat or are missing.
    once: of equal rows keep one. Only rows that repeat pay for that. Spark
    broadcasts the names only where their size allows."""
    names = stored(kept.groupBy("doc_id", "mark").agg(F.count("*").alias("times")), "kept")
    rows = with_ids(docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("mark")))
    found = rows.join(names, ["doc_id", "mark"])
    if once:
        found = found.where("times = 1").unionByName(found.where("times > 1").dropDuplicates(["doc_id", "mark"]))
    return found.select("row.*")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(sizes):
            yield batch.slice(start)
    release_memory()


def release_memory() -> None:
    """Give memory back to the system: the worker goes on to other tasks, and what
    it keeps counts against its executor. The table behind word hashes (up to 64 MB)
    is made anew when needed. Only glibc needs the last call."""
    powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """Texts of a batch, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def vocabulary_text(path: str | None = None) -> str:
    """Content of the tokenizer file, by default the word vocabulary in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
