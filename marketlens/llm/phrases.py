"""Finding phrases: words that stand together more often than by chance.

Counts of words, pairs and triples are kept as tables. A triple needs the counts
of its parts, so the triples are put in order of their first words and merged
with the pairs in that order, then in order of their last words and merged again.
The same merges tell each pair how often it is part of a longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored, text_slices
from marketlens.llm.frequent import byte_table, frequent_bits, joined_keys, may_be_frequent, text_keys, with_bytes
from marketlens.llm.words import Words, window_hashes

#: Occurrences that a phrase needs.
LEAST = 10
#: A phrase is dropped where a longer one makes up this percentage of it.
COVERED = 50
#: Phrases reported per language.
TOP = 2000
#: Characters that end a piece of text; no phrase reaches over them.
BREAKS = byte_table(line=".,;:!?\x0b\x0c\r", blank="\t")
COUNTS = "lang string, phrase string, n long"


def phrase_keys(words: np.ndarray, size: int, langs: np.ndarray) -> np.ndarray:
    """A 64-bit number for each run of ``size`` words, given the words' hashes
    and the number of their language."""
    runs = window_hashes(words, size)
    return joined_keys(runs, langs[: len(runs)])


class Pieces:
    """The words of a batch of texts, joined by single blanks, and which of them
    follow each other inside a piece."""

    def __init__(self, batch: pa.RecordBatch):
        langs = batch.column("lang").dictionary_encode()
        self.names = langs.dictionary
        words = Words(with_bytes(batch.column("text"), BREAKS))
        self.lang = langs.indices.to_numpy()[words.doc]
        self.hashes = words.hashes()
        self.lang_keys = text_keys(self.names)[self.lang] if len(self.lang) else np.empty(0, np.uint64)
        breaks = np.cumsum(words.data == 10)[words.begin] if len(words.begin) else words.begin
        self.follows = (words.doc[1:] == words.doc[:-1]) & (breaks[1:] == breaks[:-1])
        sizes = words.end - words.begin
        self.end = np.cumsum(sizes + 1) - 1
        self.begin = self.end - sizes
        marks = np.zeros(len(words.data) + 1, np.int8)
        marks[words.begin] += 1
        marks[words.end] -= 1
        text = np.full(int(self.end[-1]) + 1 if len(self.end) else 0, 32, np.uint8)
        inside = np.ones(len(text), bool)
        inside[self.end] = False
        text[inside] = words.data[np.cumsum(marks[:-1], dtype=np.int8) > 0]
        self.text = text.tobytes()

    def counts(self, size: int, at: np.ndarray) -> pa.RecordBatch:
        """The distinct phrases of ``size`` words among those that begin at the
        words ``at``, and how often each occurs."""
        _, first, n = np.unique(phrase_keys(self.hashes, size, self.lang_keys)[at], return_index=True, return_counts=True)
        first = at[first]
        shown = [self.text[a:b] for a, b in zip(self.begin[first].tolist(), self.end[first + size - 1].tolist())]
        return counted(self.names.take(pa.array(self.lang[first])), pa.array(shown, pa.binary()).cast(pa.string()), n)


def counted(lang: pa.Array, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(n.astype(np.int64))], ["lang", "phrase", "n"])


def words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of pairs, and of all words of a language under ''."""
    for batch in text_slices(batches, most=1_500_000):
        pieces = Pieces(batch)
        every = np.bincount(pieces.lang, minlength=len(pieces.names))
        yield counted(pieces.names, pa.array([""] * len(pieces.names), pa.string()), every)
        yield pieces.counts(1, np.arange(len(pieces.hashes)))
        yield pieces.counts(2, np.flatnonzero(pieces.follows))


def pair_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of given pairs, as ``phrase_keys`` makes them."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        keys = text_keys(langs.dictionary)[langs.indices.to_numpy()]
        hashes = Words(batch.column("phrase")).hashes()
        pairs = phrase_keys(hashes, 2, np.repeat(keys, 2))[::2]
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64))], ["key"])


def merged(left: DataFrame, right: DataFrame, part: str, count: str, how: str = "inner") -> DataFrame:
    """``left`` with the count of its column ``part``, from two sorted streams."""
    named = right.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
    return left.join(named.hint("merge"), ["lang", part], how)


def cut_score(left: Column, right: Column) -> Column:
    """floor(1000000 * n * n / (left * right)), exact beyond 64 bits."""
    wide = "decimal(38,0)"
    n = F.col("n").cast("decimal(19,0)")
    top = (F.lit(1_000_000).cast("decimal(7,0)") * n).cast("decimal(19,0)") * n
    return F.call_function("div", top.cast(wide), (left.cast("decimal(19,0)") * right.cast("decimal(19,0)")).cast(wide))


def phrase_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of at least ``LEAST``: one table of words and pairs (with all words
    of a language under the phrase ''), one of triples."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= LEAST) | (F.col("phrase") == ""))

    short = stored(summed(texts.mapInArrow(words_and_pairs, COUNTS)), "short-phrases")
    bits = frequent_bits(short.where("phrase like '% %'").select("lang", "phrase").mapInArrow(pair_numbers, "key long"))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=1_500_000):
            pieces = Pieces(batch)
            pairs = phrase_keys(pieces.hashes, 2, pieces.lang_keys)
            good = pieces.follows & may_be_frequent(bits, pairs)
            yield pieces.counts(3, np.flatnonzero(good[:-1] & good[1:]))

    return short, stored(summed(texts.mapInArrow(triples, COUNTS)), "triples")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The phrases of two or three words that hold together best, per language.

    Letters A-Z count as lower-case; a missing language is ``und``. A phrase
    occurs at least ten times and lies inside a piece of text between marks such
    as commas, full stops and line ends. Cut in two, its count ``a`` is compared
    with those of the parts (``l``, ``r``); the cut with the lowest score counts.
    A pair is left out where one triple makes up half of its occurrences. ``n``
    are all words of the language.

    Null and empty texts have no words, repeated rows count again, an empty table
    gives no rows, very long texts are counted whole, and only ``text`` and
    ``lang`` are read. Phrases are told apart by 64-bit hashes inside a batch and
    by their text between batches. Common phrases are summed in each task before
    they are shuffled.
    """
    short, triples = phrase_counts(docs)
    words = short.where("phrase <> '' and phrase not like '% %'")
    pairs = short.where("phrase like '% %'")
    total = short.where("phrase = ''").select("lang", F.col("n").alias("total"))
    split = F.split("phrase", " ")

    threes = triples.where("phrase <> ''").select("*", split[0].alias("first"), F.concat_ws(" ", split[0], split[1]).alias("head"), F.concat_ws(" ", split[1], split[2]).alias("tail"), split[2].alias("last"))
    threes = merged(merged(threes, pairs, "head", "head_n"), pairs, "tail", "tail_n")
    threes = merged(merged(threes, words, "first", "first_n"), words, "last", "last_n")
    threes = threes.select("lang", "phrase", "n", "head", "tail", "head_n", "tail_n", "first_n", "last_n")
    one, two = cut_score(F.col("first_n"), F.col("tail_n")), cut_score(F.col("head_n"), F.col("last_n"))
    long = threes.select("lang", "phrase", "n", F.when(one <= two, F.struct(one.alias("score"), F.col("first_n").alias("l"), F.col("tail_n").alias("r"))).otherwise(F.struct(two.alias("score"), F.col("head_n").alias("l"), F.col("last_n").alias("r"))).alias("cut"))

    longest = triples.where("phrase <> ''").select("lang", "n", F.explode(F.array(F.concat_ws(" ", split[0], split[1]), F.concat_ws(" ", split[1], split[2]))).alias("phrase"))
    longest = longest.groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    free = merged(pairs, longest, "phrase", "longer", "left").where(f"longer is null or 100 * longer < {COVERED} * n")
    free = merged(merged(free.select("*", split[0].alias("first"), split[1].alias("last")), words, "first", "l"), words, "last", "r")
    free = free.select("lang", "phrase", "n", F.struct(cut_score(F.col("l"), F.col("r")).alias("score"), "l", "r").alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = long.unionByName(free).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language, for search suggestions and to
    spot templated text."""
    return collocations(read_table(spark, folder, "documents"))
