"""Encoding whole texts to token ids and decoding them again."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import identified, read_table, text_slices, vocabulary_text
from marketlens.llm.word_bpe import WordEncoder
from marketlens.llm.word_ids import WordIds


@lru_cache(maxsize=1)
def trie_ids(vocabulary: str) -> tuple[WordIds, np.ndarray]:
    """Known words and the tokens' names, kept by a Python worker over its tasks."""
    encoder = WordEncoder(vocabulary)
    kind = np.uint16 if len(encoder.tokens) <= 1 << 16 else np.uint32
    return WordIds(encoder.encode_chunks, kind), np.array(encoder.tokens, object)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Bounded batches with the ids of all their texts and where each begins."""
    known, _ = trie_ids(vocabulary)
    for batch in text_slices(batches):
        yield batch, *known.ids(pc.fill_null(batch.column("text"), ""))


def id_lists(flat: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat.astype(np.int32)))


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row ``doc_id`` and ``ids``: the text's token ids, nothing added.

    Null and empty texts have no ids, rows without an id are left out, repeated
    rows are all encoded, and an empty table gives no rows. Further columns are
    not read. Each distinct word of a batch goes through the prefix trie once
    (see ``word_bpe``); nothing is shuffled, and memory is bounded by a batch or
    by the longest text.
    vocabulary: content of a ``tokenizers`` JSON file, by default the one under
    TOKENIZER_DIR.
    """
    content = vocabulary or vocabulary_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, starts in encoded(batches, content):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(flat, starts)], ["doc_id", "ids"])

    return identified(docs).mapInArrow(run, "doc_id long, ids array<int>")


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encode`` with ``decoded``: the tokens' texts joined by spaces, as the
    vocabulary declares no decoder of its own. Both happen in one pass."""
    content = vocabulary or vocabulary_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, names = trie_ids(content)
        for batch, flat, starts in encoded(batches, content):
            shown = names[flat].tolist()
            decoded = [" ".join(shown[a:b]) for a, b in zip(starts.tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(flat, starts), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return identified(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text
    decoded from them, to compare tokenizer versions over a whole corpus."""
    return encode_and_decode(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
