"""Removing passages that a document shares with an earlier one.

The minimiser of a window is its smallest group of ``PART`` words, by hash.
Neighbouring windows mostly share theirs and travel as one run of words. Equal
windows have equal minimisers, so first the minimisers alone are compared, and
only runs whose minimiser stands in several documents travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, text_slices, texts
from marketlens.llm.words import Words, mixed, window_hashes

#: Words in a window and in a minimiser.
WINDOW, PART = 13, 5
RUNS = "minimiser long, doc_id long, mark long, start long, words string"


def sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours, by doubling."""
    out, width = x, 1
    while width < size:
        step = min(width, size - width)
        out, width = np.minimum(out[:-step], out[step:]), width + step
    return out


def runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with one minimiser: it, and their first and last word."""
    if len(words.doc) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = sliding_least(window_hashes(words.hashes(), PART), WINDOW - PART + 1)
    whole = words.doc[: len(least)] == words.doc[WINDOW - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (words.doc[1 : len(least)] != words.doc[: len(least) - 1])
    ends = whole.copy()
    ends[:-1] &= ~whole[1:] | new[1:]
    first = np.flatnonzero(new)
    return least[first].view(np.int64), first, np.flatnonzero(ends) + WINDOW - 1


def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct minimisers of each document."""
    for batch in text_slices(batches, most=1_000_000):
        words = Words(pa.array(texts(batch), pa.large_string()))
        least, first, _ = runs(words)
        rows = words.doc[first]
        order = np.lexsort((least, rows))
        least, rows = least[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (least[1:] != least[:-1])
        ids = (batch.column(c).take(pa.array(rows[new])) for c in ("doc_id", "mark"))
        yield pa.RecordBatch.from_arrays([pa.array(least[new]), *ids], ["minimiser", "doc_id", "mark"])


def packed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs with a minimiser that other documents have too, as texts."""
    for batch in text_slices(batches, most=1_000_000):
        words = Words(pa.array(texts(batch), pa.large_string()))
        least, first, last = runs(words)
        lists = batch.column("shared")
        place = mixed(np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy()).astype(np.uint64)) ^ lists.flatten().to_numpy().view(np.uint64)
        chosen = np.isin(mixed(words.doc[first].astype(np.uint64)) ^ least.view(np.uint64), place)
        least, first, last = least[chosen], first[chosen], last[chosen]
        data, rows = words.data.tobytes(), words.doc[first]
        bodies = [data[a:b] for a, b in zip(words.begin[first].tolist(), words.end[last].tolist())]
        ids = (batch.column(c).take(pa.array(rows)) for c in ("doc_id", "mark"))
        yield pa.RecordBatch.from_arrays([pa.array(least), *ids, pa.array(first - words.first[rows]), pa.array(bodies, pa.binary()).cast(pa.string())], ["minimiser", "doc_id", "mark", "start", "words"])


def repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word positions covered by windows seen in an earlier document.

    Rows come sorted by minimiser and document, so only the distinct windows
    of the minimiser at hand are kept from one batch to the next."""
    current, seen = None, np.empty(0, np.uint64)
    owner = np.empty(0, np.int64)
    for whole in batches:
        for batch in text_slices(iter([whole]), "words", 2_000_000):
            words = Words(batch.column("words"))
            hashes = window_hashes(words.hashes(), WINDOW)
            at = np.flatnonzero(words.doc[: len(hashes)] == words.doc[WINDOW - 1 :])
            rows, hashes = words.doc[at], hashes[at]
            group = batch.column("minimiser").to_numpy()
            docs = batch.column("doc_id").to_numpy()
            if current != group[0]:
                seen, owner = seen[:0], owner[:0]
            # A window has one minimiser, so its hash alone tells groups apart.
            keys, ids = np.concatenate([seen, hashes]), np.concatenate([owner, docs[rows]])
            order = np.lexsort((ids, keys))
            new = np.ones(len(order), bool)
            new[1:] = keys[order][1:] != keys[order][:-1]
            earliest = np.empty(len(order), np.int64)
            earliest[order] = ids[order][new][np.cumsum(new) - 1]
            hit = np.flatnonzero(earliest[len(seen) :] < docs[rows])
            tops = order[new]
            last = np.concatenate([np.full(len(seen), group[0]), group[rows]])[tops] == group[-1]
            current, seen, owner = group[-1], keys[tops][last], ids[tops][last]
            row = rows[hit]
            start = batch.column("start").to_numpy()[row] + at[hit] - words.first[row]
            # Neighbouring windows of a run become one stretch.
            begin = np.ones(len(hit), bool)
            begin[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
            end = np.append(begin[1:], True)[: len(hit)]
            take = pa.array(row[begin])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(take), batch.column("mark").take(take), pa.array(start[begin]), pa.array(start[end] + WINDOW)], ["doc_id", "mark", "a", "b"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words,
    joined by single spaces, that no window of 13 words covers which also
    stands in a document with a smaller id.

    Null texts have no words; rows without an id are left out; repeated rows
    don't remove each other. A text of any length is taken whole, in one batch of
    its own if it is long. Windows are told apart by 64-bit hashes within
    their minimiser's group.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    same = Window.partitionBy("minimiser")
    found = rows.mapInArrow(minimisers, "minimiser long, doc_id long, mark long")
    found = found.select("*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high")).where("low < high")
    shared = found.groupBy("doc_id", "mark").agg(F.collect_set("minimiser").alias("shared"))
    near = rows.join(shared, ["doc_id", "mark"])
    packed = near.mapInArrow(packed_runs, RUNS).repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
    covered = packed.mapInArrow(repeated_runs, "doc_id long, mark long, a long, b long")
    covered = covered.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("a", "b")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total, removed, kept = [], [], []
            for text, cuts in zip(texts(batch), batch.column("cuts").to_pylist()):
                words = text.translate(SPACES).split(" ")
                words = [w for w in words if w]
                gone = np.zeros(len(words) + 1, np.int64)
                for c in cuts or ():
                    gone[c["a"]] += 1
                    gone[c["b"]] -= 1
                stays = np.cumsum(gone)[:-1] == 0
                total.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(" ".join(w for w, s in zip(words, stays.tolist()) if s) if cuts else " ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(covered, ["doc_id", "mark"], "left").select("doc_id", "text", "cuts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


SPACES = dict.fromkeys(range(0x09, 0x0E), " ")


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of earlier ones."""
    return without_repeats(read_table(spark, folder, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
