"""How the sources of each language differ in the words they use.

Only words of enough documents count, and these are found by their beginnings:
documents are counted for the first bytes of words, then for longer beginnings of
those that were frequent enough, and at last for whole words. Rare words, most of
any vocabulary, drop out before they are ever sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored, text_slices
from marketlens.llm.frequent import byte_table, frequent_bits, joined_keys, may_be_frequent, text_keys, with_bytes
from marketlens.llm.words import Words

#: Documents of a language that a word must occur in.
LEAST = 10
#: Lengths in bytes of the beginnings that are counted in turn; None: whole words.
PREFIXES = (6, None)
#: Words reported per source.
TOP = 10
#: Shares are whole parts of this.
UNIT = 1_000_000_000
#: Words are runs of ASCII letters and of all other characters beyond ASCII.
LETTERS = byte_table(blank="".join(chr(c) for c in range(128) if not chr(c).isalpha()))
FOUND = "lang string, source string, part string, item string, value long"


class Terms:
    """The words of a batch that may still be frequent."""

    def __init__(self, batch: pa.RecordBatch, levels: list[tuple[int | None, np.ndarray]]):
        self.words = Words(with_bytes(batch.column("text"), LETTERS))
        self.doc, self.begin, self.end = self.words.doc, self.words.begin, self.words.end
        langs = batch.column("lang").dictionary_encode()
        self.lang = text_keys(langs.dictionary)[langs.indices.to_numpy()]
        for size, bits in levels:
            good = may_be_frequent(bits, self.keys(size))
            self.doc, self.begin, self.end = self.doc[good], self.begin[good], self.end[good]

    def keys(self, size: int | None = None) -> np.ndarray:
        """A number for each word's language and first bytes (all by default)."""
        end = self.end if size is None else np.minimum(self.end, self.begin + size)
        return joined_keys(self.words.hashes(self.begin, end), self.lang[self.doc])


def document_counts(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the number of documents that each occurs in."""
    order = np.argsort(keys, kind="stable")  # documents stay in order
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return np.unique(keys[new], return_counts=True)


def frequent_terms(docs: DataFrame, prefixes: tuple[int | None, ...] = PREFIXES) -> DataFrame:
    """Per language and word of at least ``LEAST`` documents: ``total``, its
    occurrences, and ``uses``, these by source.

    docs: ``text``, ``lang`` and ``source`` without nulls.
    """
    levels: list[tuple[int | None, np.ndarray]] = []
    for size in prefixes:

        def beginnings(batches: Iterator[pa.RecordBatch], size: int | None = size, levels: list = list(levels)) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, most=2_000_000):
                terms = Terms(batch, levels)
                keys, n = document_counts(terms.keys(size), terms.doc)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "docs"])

        counts = docs.select("text", "lang").mapInArrow(beginnings, "key long, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))
        levels.append((size, frequent_bits(counts.where(F.col("docs") >= LEAST))))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=2_000_000):
            terms = Terms(batch, levels)
            sources = batch.column("source").dictionary_encode()
            source = sources.indices.to_numpy()[terms.doc]
            keys = joined_keys(terms.keys(), text_keys(sources.dictionary)[source])
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            _, in_docs = document_counts(keys, terms.doc)
            data = terms.words.data.tobytes()
            shown = [data[a:b] for a, b in zip(terms.begin[first].tolist(), terms.end[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(terms.doc[first])), sources.dictionary.take(pa.array(source[first])), pa.array(shown, pa.binary()).cast(pa.string()), pa.array(in_docs), pa.array(n)],
                ["lang", "source", "term", "docs", "n"],
            )

    uses = docs.mapInArrow(whole, "lang string, source string, term string, docs long, n long")
    uses = uses.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = uses.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("docs") >= LEAST).drop("docs")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), digit by digit, so that
    no product passes 64 bits."""
    size = total + 2 * terms
    whole, rest = np.divmod(counts + 2, size)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digit
    return whole + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compared(rows: pa.Table, top: int) -> Iterator[pa.RecordBatch]:
    """Sums over these words of one language for each pair of its sources, and
    for each source the words that stand out most among these."""
    lang, sources, totals, terms = (rows.column(c)[0].as_py() for c in ("lang", "sources", "totals", "terms"))
    size = len(sources)
    sums = np.zeros((size, size), np.int64)
    rows = rows.filter(pc.is_valid(rows["term"])).combine_chunks()
    if len(rows):
        uses = rows["uses"].combine_chunks()
        counts = np.zeros((len(rows), size), np.int64)
        flat = uses.flatten()
        counts[pc.list_parent_indices(uses).to_numpy(), pc.index_in(flat.field("source"), pa.array(sources, pa.string())).to_numpy()] = flat.field("n").to_numpy()
        p = shares(counts, np.array(totals), terms)
        q = shares(rows["total"].to_numpy(), np.array(sum(totals)), terms)
        for i in range(size):
            sums[i] = gap(p[:, i : i + 1], p).sum(axis=0)
        value = gap(p, q[:, None])
        names = rows["term"].combine_chunks()
        order = np.empty(len(rows), np.int64)
        order[pc.sort_indices(names.cast(pa.binary())).to_numpy()] = np.arange(len(rows))
        for i in range(size):
            above = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
            best = above[np.lexsort((order[above], -value[above, i]))[:top]]
            yield found(lang, [sources[i]] * len(best), "term", names.take(pa.array(best)), value[best, i])
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    names = pa.array(sources, pa.string())
    yield found(lang, names.take(pa.array(one)), "pair", names.take(pa.array(other)), sums[one, other])


def found(lang: str, source: list | pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    n = len(item)
    columns = [pa.array([lang] * n, pa.string()), pa.array(source, pa.string()), pa.array([part] * n, pa.string()), item, pa.array(value)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, top: int = TOP) -> DataFrame:
    """How far the sources of each language lie apart, and by which words.

    Words are runs of letters and of characters beyond ASCII, A-Z lower-cased;
    those of at least ten documents of the language count. For each source, part
    ``pair`` ranks the others of the language by their distance, and part ``term``
    names up to ten words that it uses more than the language as a whole.

    A null text, language or source counts as empty; repeated rows count again; an
    empty table gives no rows; very long texts and words are counted whole; only
    ``text``, ``lang`` and ``source`` are read. Words are told apart by 64-bit
    hashes inside a batch. One row lists the sources of a language, as the result
    has a row for each pair of them.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(frequent_terms(docs), "frequent-terms")
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("all"))
    langs = langs.join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    langs = langs.select("lang", F.col("all.source").alias("sources"), F.col("all.n").alias("totals"), F.coalesce("terms", F.lit(0)).alias("terms"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                rows = pa.Table.from_batches([batch]).filter(pc.equal(batch.column("lang"), lang))
                step = max(1, 2_000_000 // len(rows["sources"][0]))
                for start in range(0, len(rows), step):
                    yield from compared(rows.slice(start, step), top)

    parts = langs.join(terms, "lang", "left").mapInArrow(run, FOUND)
    merged = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return merged.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of the documents differ, and by which words, to find feeds
    that bring templates, spam or a wrong language."""
    return source_divergence(read_table(spark, folder, "documents"))
