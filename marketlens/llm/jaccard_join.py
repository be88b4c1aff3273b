"""Exact set-similarity join of documents by their word shingles.

Two sets of similar size differ in a bounded number of shingles. Dealing all
shingles into more segments than that leaves some segments without any
difference, so similar sets share the content of at least those segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import identified, read_table, stored, text_slices, texts
from marketlens.llm.links import components
from marketlens.llm.words import Words, mixed, window_hashes

#: Upper size of a band over its lower one; similar sets lie in one band or two neighbours.
WIDTH = 1.6
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=8)
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per band: its smallest size, the most differences of two similar sets
    up to its end, and its number of segments (1: one-deletion neighbourhoods).

    Up to one difference, the set itself and the set without each one of its
    members cost least: there are few, and they match hardly anything else.
    They would miss a set with two more members. Beyond that, segments are cheaper; the spare ones let each set leave out
    its most common ones (see ``candidates``)."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, int(low[-1] * max(WIDTH, 100 / percent + 0.01)) + 1))
    starts = np.array(low)
    most = (2 * (starts[1:] - 1) * (100 - percent)) // (100 + percent)
    return starts[:-1], most, np.where(most <= 1, 1, most + 4 + most // 6)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text, and where each
    text's begin. A text with fewer words has them all as its one shingle."""
    single, count = words.hashes(), np.diff(words.first)
    hashes = window_hashes(single, size)
    inside = words.doc[: len(hashes)] == words.doc[size - 1 :] if len(hashes) else np.empty(0, bool)
    docs, hashes = words.doc[: len(hashes)][inside], hashes[inside]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [mixed(window_hashes(single[words.first[i] : words.first[i + 1]], int(count[i])) + np.uint64(count[i]))[0] for i in short]
    docs, hashes = np.concatenate([docs, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    docs, hashes = docs[new], hashes[new]
    return hashes, np.searchsorted(docs, np.arange(len(count) + 1))


def set_names(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set: equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64) * ODD).view(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the sets in ``rows``: row, key and how many keys it may leave out."""
    low, most, parts = bands(percent)
    sizes = np.diff(first)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for step in (0, 1):
        band = np.searchsorted(low, sizes[rows], "right") - 1 + step
        chosen = rows if not step else rows[sizes[rows] * 100 >= low[band] * percent]
        band = band if not step else band[sizes[rows] * 100 >= low[band] * percent]
        n = sizes[chosen]
        ends = np.cumsum(n)
        # Members of the chosen sets, each with the position of its set.
        owner = np.repeat(np.arange(len(chosen)), n)
        member = hashes[np.arange(len(owner)) - np.repeat(ends - n, n) + np.repeat(first[chosen], n)]
        m = parts[band]
        base = np.cumsum(m) - m
        slot = base[owner] + ((member >> np.uint64(20)) % m[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(m.sum()), np.uint64)
        np.add.at(sums, slot, mixed(member ^ ODD))
        of = np.repeat(np.arange(len(chosen)), m)
        place = (band[of] * 1_000_003 + np.arange(len(of)) - base[of]).astype(np.uint64) * ODD
        partner = np.minimum(n * 100 // percent, np.append(low, 1 << 41)[band + 1] - 1)
        spare = np.where(m == 1, 0, m - 1 - (n + partner) * (100 - percent) // (100 + percent))
        out.append((chosen[of], mixed(sums + place), spare[of]))
        near = (m[owner] == 1) & (most[band[owner]] > 0)
        less = sums[slot[near]] - mixed(member[near] ^ ODD)
        out.append((chosen[owner[near]], mixed(less + (band[owner[near]] * 1_000_003).astype(np.uint64) * ODD), np.zeros(int(near.sum()), np.int64)))
    row, key, spare = (np.concatenate(x) for x in zip(*out))
    return row, key.view(np.int64), spare


def hashed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in text_slices(batches, most=1_000_000):
        hashes, first = shingle_sets(Words(pa.array(texts(batch), pa.large_string()), lower=True), size)
        yield batch, hashes, first, set_names(hashes, first)


def compared(percent: int):
    """For each pair of sets ``x`` and ``y``: the members that only one of them
    has, and how far these are ``over`` what similar sets differ by (see
    ``close_pairs``); up to ``near``, the sets are similar, counted exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single, over, near = [np.empty(0, np.int64)], [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                single.append(np.setxor1d(x, y, assume_unique=True))
                over.append((100 + percent) * len(single[-1]) - (100 - percent) * len(y))
                near.append((100 - percent) * len(x))
            ends = np.cumsum([len(v) for v in single])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(single)))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(over, pa.int64()), pa.array(near, pa.int64()), lists], ["a", "b", "over", "near", "single"])

    return run


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``mark`` (a hash of the text), ``leads`` (true for
    one text of each group) and ``component_id``: the smallest id that a
    document reaches over links to documents whose sets of ``size``-word
    shingles have a Jaccard similarity of ``percent`` or more.

    Equal sets are one from the start. Every similar pair of different sets
    is either compared or already connected through others; none is left out.
    Null and wordless texts have empty sets and are linked with nothing; rows
    without an id are left out; of repeated ids each row is returned.
    Sets and shingles are told apart by 64-bit hashes.
    """
    rows = identified(docs).withColumn("mark", F.xxhash64("text"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, first, names in hashed(batches, size):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(np.diff(first)), pa.array(names)], ["doc_id", "mark", "n_shingles", "name"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, first, names in hashed(batches, size):
            _, once = np.unique(names, return_index=True)  # copies in a batch travel once
            for part in np.array_split(once[np.diff(first)[once] > 0], 1 + len(hashes) // 200_000):
                row, key, spare = signatures(hashes, first, part, percent)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(names[row]), pa.array(spare.astype(np.int32))], ["key", "name", "spare"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, first, names in hashed(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())], ["name", "members"])

    named = stored(rows.mapInArrow(name, "doc_id long, mark long, n_shingles long, name long"), "sets")
    same = Window.partitionBy("key")
    signed = rows.mapInArrow(sign, "key long, name long, spare int")
    shared = signed.select("*", F.min("name").over(same).alias("low"), F.max("name").over(same).alias("high")).where("low < high")
    shared = stored(shared.groupBy("key", "name").agg(F.min("spare").alias("spare")), "shared")

    def differences(pairs: DataFrame) -> DataFrame:
        """One document stands for each set; only those in pairs are read again."""
        pairs = stored(pairs, "pairs")
        needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "name")
        chosen = named.where("n_shingles > 0").join(needed, "name", "left_semi").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
        chosen = stored(chosen.select("doc_id"), "chosen")
        sets = stored(rows.join(chosen, "doc_id", "left_semi").mapInArrow(members, "name long, members binary").dropDuplicates(["name"]), "members")
        x = sets.select(F.col("name").alias("a"), F.col("members").alias("x"))
        y = sets.select(F.col("name").alias("b"), F.col("members").alias("y"))
        found = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
        return stored(found.mapInArrow(compared(percent), "a long, b long, over long, near long, single array<long>"), "differences")

    # Sets are compared with the leaders of their keys first, so that only those
    # of different groups that share differences from a leader are left to compare.
    led = differences(leaders(shared))
    links = led.where("over <= near").select("a", "b")
    roots = stored(components(links), "roots")
    more = differences(close_pairs(led, roots, percent)).where("over <= near").select("a", "b")
    roots = stored(components(links.unionByName(more)), "roots")
    group = named.where("n_shingles > 0").join(roots.withColumnRenamed("id", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = group.groupBy("root").agg(F.min(F.struct("doc_id", "mark")).alias("first"))
    full = group.select("doc_id", "mark", "n_shingles", "root").join(least, "root")
    full = full.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "mark", (F.struct("doc_id", "mark") == F.col("first")).alias("leads"))
    return full.unionByName(named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "mark", F.lit(True).alias("leads")))


def leaders(shared: DataFrame) -> DataFrame:
    """Each set (``b``) with the leader (``a``) of every key that it keeps.

    Similar sets share more keys than either may leave out. Both leave out
    their most common ones, in one order for all, so the rarest shared key is
    kept by both, and they have its leader in common. That holds whichever set
    leads a key. Here the set that meets most others in the key hands over to
    the one that meets most among its own leaders: the keys of a large group of
    near copies then have few leaders, and a set is not compared once a key."""
    counted = shared.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    rank = F.row_number().over(Window.partitionBy("name", "spare").orderBy(F.desc("n"), F.desc("key")))
    kept = counted.withColumn("rank", rank).where("rank > spare").withColumn("met", F.sum("n").over(Window.partitionBy("name")))
    first = F.max(F.struct("met", "name")).over(Window.partitionBy("key"))
    led = stored(kept.select(first.alias("first"), F.col("name").alias("b")).distinct(), "leaders")
    above = led.groupBy(F.col("b").alias("name")).agg(F.max("first")["name"].alias("a"))
    return led.select("first.name", "b").join(above, "name").select("a", "b").where("a <> b").distinct()


def close_pairs(led: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets with a common leader that may be similar and are not yet
    in one group.

    Sets x and y that differ from their leader in X and Y differ from each other
    in ``|X| + |Y| - 2 |X & Y|`` members. They are similar when ``100 + percent``
    times that is at most ``100 - percent`` times ``|x| + |y|``, so when
    ``2 (100 + percent) |X & Y|`` reaches the sum of both ``over``. Without common
    differences both are as close to the leader, hence in its group. Otherwise
    they meet at the rarest one, where enough others must be left to both."""
    double = 2 * (100 + percent)
    member = Window.partitionBy("a", "member")
    rows = led.join(roots.select(F.col("id").alias("b"), "root"), "b", "left").withColumn("root", F.coalesce("root", "b"))
    # A leader may have very many sets, so they are not brought together in one task.
    apart = rows.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = rows.join(apart, "a", "left_semi").select("a", "b", "root", "over", "near", F.explode("single").alias("member"))
    rows = rows.select("*", F.count("*").over(member).alias("n"), F.min("root").over(member).alias("low"), F.max("root").over(member).alias("high"))
    rows = rows.where("low < high").drop("low", "high")
    rest = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("n"), "member"))
    rows = stored(rows.withColumn("rest", rest).drop("n"), "single")
    # One of the two is not similar to the leader; the other is at least as close.
    far = rows.where(f"over > near and {double} * rest >= over - near").select("a", "member", *(F.col(c).alias(f"far_{c}") for c in ("b", "root", "over", "rest")))
    other = rows.where(f"{double} * rest >= over + greatest(over, near + 1)").drop("near")
    fits = F.expr(f"root <> far_root and struct(over, b) < struct(far_over, far_b) and {double} * least(rest, far_rest) >= over + far_over")
    return far.join(other, ["a", "member"]).where(fits).select(F.col("far_b").alias("a"), "b").distinct()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), 4, 85).drop("mark", "leads")
