"""Quality rules: text statistics and a language model of word pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.common import keep_documents, read_table, release_memory, stored, text_slices, texts, with_ids
from marketlens.llm.words import BLANK, Words, mixed, window_hashes

MARKS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Width of a language's band around its median, in robust deviations.
SPREAD = 3.5
#: Bytes of text whose word pairs are counted in one part, on average, and the
#: largest share of a part that one word's pairs should take: those of a frequent
#: word are spread over more parts, so that no task has all of "the".
PART, SHARE = 8_000_000, 1 / 16
#: Frequent words travel as two-byte codes, the others as hashes. The codes are
#: chosen by counting about so many bytes of text; no result depends on them.
CODES, COUNTED = (1 << 16) - 1, 32_000_000
#: A block of texts travels as one row for each part: the words ``before``
#: others in order, how many pairs each begins (``n_pairs``) and their second
#: ``words``, in how many texts a pair stands (``n_texts``), which (``places``),
#: and how many ``times``; with the bytes that each number takes (0: see ``Codes``).
COUNTS = {"before": 0, "n_pairs": 4, "words": 0, "n_texts": 4, "places": 2, "times": 4}
BLOCKS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("part", pa.int64()), ("n", pa.int64()), ("half", pa.int64()), ("marks", pa.binary()), *((c, pa.binary()) for c in COUNTS)])
#: What parts tell and learn about words, in the order of their hashes; ``home``
#: is the group that adds up a word's numbers from all parts.
FACTS = pa.schema([("lang", pa.string()), ("home", pa.int64()), ("part", pa.int64()), ("words", pa.binary()), ("numbers", pa.binary()), ("totals", pa.list_(pa.int64()))])
SCORES = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("marks", pa.binary()), ("sums", pa.binary())])


def language(column: str = "lang") -> F.Column:
    """Two-letter code, or empty: at most 677 values."""
    return F.regexp_extract(F.lower(F.coalesce(F.col(column).cast("string"), F.lit(""))), "^([a-z]{2})", 1)


def pressed(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of whole numbers: all first bytes, all second ones
    and so on, as these compress better."""
    data = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True) if data else b""


def expanded(data: bytes, width: int) -> np.ndarray:
    """The numbers that ``pressed`` was given."""
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True) if data else b""
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel().astype(np.int64)


def word_keys(words: Words) -> np.ndarray:
    """40 bits that tell words apart; 0 is left for what stands before a text's first."""
    return np.maximum(words.hashes() >> np.uint64(24), np.uint64(1)).astype(np.int64)


class Codes:
    """Short codes of frequent words.

    keys: frequent words, the most frequent first.
    shares: the part that each has in all words.
    """

    def __init__(self, keys: np.ndarray, shares: np.ndarray):
        self.order = np.argsort(keys)
        self.keys, self.sorted, self.shares = np.append(0, keys), keys[self.order], np.append(0, shares)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's code, from 1; 0 for a word without one."""
        if not len(self.order):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.order) - 1)
        return np.where(self.sorted[at] == words, self.order[at] + 1, 0)

    def spread(self, code: np.ndarray, parts: int) -> np.ndarray:
        """Over how many of all ``parts`` the pairs after each word go."""
        return 1 + (self.shares[code] * parts / SHARE).astype(np.int64)

    def pressed(self, words: np.ndarray, ordered: bool = False) -> bytes:
        """The codes, then the words without one. Where the codes are in order, the
        steps between them take less."""
        codes = self.find(words)
        first = pressed(np.diff(codes, prepend=0) & 0xFFFF if ordered else codes, 2)
        return len(first).to_bytes(8, "little") + first + pressed_steps(words[codes == 0])

    def expanded(self, data: bytes, ordered: bool = False) -> np.ndarray:
        size = 8 + int.from_bytes(data[:8], "little")
        codes = expanded(data[8:size], 2)
        codes = np.cumsum(codes) & 0xFFFF if ordered else codes
        out = self.keys[codes]
        out[codes == 0] = expanded_steps(data[size:])
        return out


def pressed_steps(words: np.ndarray) -> bytes:
    """Words as the steps between them, which are small where words are in order."""
    return pressed(np.diff(words, prepend=0) & (1 << 40) - 1, 5)


def expanded_steps(data: bytes) -> np.ndarray:
    return np.cumsum(expanded(data, 5)) & (1 << 40) - 1


def frequent_words(rows: DataFrame, size: int) -> Codes:
    """Codes for the words of ``rows``, whose texts have ``size`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(pa.array(texts(batch), pa.large_string()))
            starts = np.zeros(int((np.diff(words.first) > 0).sum()), np.int64)
            keys, times = np.unique(np.concatenate([word_keys(words), starts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], ["key", "times"])

    chosen = rows.where(F.pmod("text_mark", F.lit(1 + size // COUNTED)) == 0).select("text")
    counted = chosen.mapInArrow(run, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    found = counted.orderBy(F.desc("times"), "key").limit(CODES).toArrow()
    times = found["times"].to_numpy()
    return Codes(found["key"].to_numpy(), times / max(times.sum(), 1))


def word_counts(parts: dict[str, int], codes: Codes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word pairs of each block of texts, dealt out by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in text_slices(batches, most=3_000_000):
            for start in range(0, len(whole), 1 << 16):  # places have two bytes
                yield from block_counts(whole.slice(start, 1 << 16), parts, codes)

    return run


def block_counts(batch: pa.RecordBatch, parts: dict[str, int], codes: Codes) -> Iterator[pa.RecordBatch]:
    words = Words(pa.array(texts(batch), pa.large_string()))
    hashes = word_keys(words)
    before = np.concatenate([[0], hashes[:-1]])[: len(hashes)]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    langs, marks = np.array(batch.column("lang").to_pylist(), object), batch.column("mark").to_numpy()
    second = batch.column("text_mark").to_numpy() >> 62 & 1
    for lang in sorted(set(langs.tolist())):
        rows = np.flatnonzero(langs == lang)
        rows = rows[np.argsort(second[rows], kind="stable")]
        own = np.flatnonzero((langs == lang)[words.doc])
        if not len(own):
            continue
        places = np.zeros(len(langs), np.int64)
        places[rows] = np.arange(len(rows))
        known, at = np.unique(np.concatenate([before[own], hashes[own]]), return_inverse=True)
        entries, times = np.unique((at[: len(own)] * len(known) + at[len(own) :]) * len(rows) + places[words.doc[own]], return_counts=True)
        pair, place = np.divmod(entries, len(rows))
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        n_texts = np.diff(np.append(first, len(pair)))
        left, right = (known[x] for x in np.divmod(pair[first], len(known)))
        code = codes.find(left)
        part = ((left * parts[lang] >> 40) + right % codes.spread(code, sum(parts.values()))) % parts[lang]
        # The same for equal texts, so that a repeated task gives the same block.
        block = int(mixed(marks[rows].view(np.uint64) + np.arange(len(rows), dtype=np.uint64)).sum().view(np.int64))
        pairs = np.lexsort((left, code, code == 0, part))
        ends = np.cumsum(n_texts[pairs])
        entries = np.arange(len(place)) + np.repeat(first[pairs] - ends + n_texts[pairs], n_texts[pairs])
        ends, out = np.cumsum(np.bincount(part)), []
        last = np.cumsum(np.bincount(part, n_texts)).astype(np.int64)
        for k in np.unique(part).tolist():
            i, j = (x[(e[k - 1] if k else 0) : e[k]] for x, e in ((pairs, ends), (entries, last)))
            heads = np.flatnonzero(np.diff(left[i], prepend=-1))
            arrays = [left[i][heads], np.diff(np.append(heads, len(i))), right[i], n_texts[i], place[j], times[j]]
            out.append({"block": block, "lang": lang, "part": k, "n": len(rows), "half": int((second[rows] == 0).sum()), "marks": None if out else marks[rows].tobytes()} | {c: pressed(x, COUNTS[c]) if COUNTS[c] else codes.pressed(x, c == "before") for c, x in zip(COUNTS, arrays)})
        yield pa.RecordBatch.from_pylist(out, BLOCKS)


class Pairs:
    """The distinct word pairs of a part: positions ``left`` and ``right`` of
    their words in ``known``, and ``counts`` in each half of the texts. ``pair``,
    ``second``, ``places`` and ``times`` say which pairs stand in which texts,
    one block of ``rows`` after another."""

    def __init__(self, table: pa.Table, codes: Codes):
        self.rows = table.to_pylist()
        found = {c: [expanded(r[c], width) if width else codes.expanded(r[c], c == "before") for r in self.rows] for c, width in COUNTS.items()}
        self.sizes = [len(x) for x in found["places"]]
        self.second = np.concatenate([x >= r["half"] for x, r in zip(found["places"], self.rows)])
        before, n_pairs, words, n_texts, self.places, self.times = (np.concatenate(found.pop(c)) for c in COUNTS)
        self.known, at = np.unique(np.concatenate([np.repeat(before, n_pairs), words]), return_inverse=True)
        pairs, pair = np.unique(at[: len(words)] * len(self.known) + at[len(words) :], return_inverse=True)
        self.left, self.right = np.divmod(pairs, len(self.known))
        self.pair = np.repeat(pair, n_texts)
        self.counts = [np.bincount(self.pair, self.times * (self.second == half), len(pairs)).astype(np.int64) for half in (0, 1)]


def levels(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == i).sum()) for i in range(1, 5)]


def part_facts(homes: dict[str, int], codes: Codes) -> Callable[[pa.Table], pa.Table]:
    """For each half of the texts and each word of a part: how often it stands
    before another, before how many once, twice and more often, and after how
    many different words. The part's ``levels`` go to one home."""

    def run(table: pa.Table) -> pa.Table:
        found = Pairs(table, codes)
        lang, part, size = found.rows[0]["lang"], found.rows[0]["part"], len(found.known)
        numbers = [np.bincount(at, x, size) for c in found.counts for at, x in ((found.left, c), (found.left, c == 1), (found.left, c == 2), (found.left, c > 2), (found.right, c > 0))]
        cuts = np.searchsorted(found.known * homes[lang] >> 40, np.arange(homes[lang] + 1))
        totals = [n for c in found.counts for n in levels(c)]
        out = []
        for home, (i, j) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
            mine = home == part % homes[lang]
            if i < j or mine:
                out.append({"lang": lang, "home": home, "part": part, "words": pressed_steps(found.known[i:j]), "numbers": pressed(np.concatenate([x[i:j] for x in numbers]), 5), "totals": totals if mine else [0] * 8})
        del found, numbers
        release_memory()  # also for what runs while this worker waits
        return pa.Table.from_pylist(out, FACTS)

    return run


def whole_facts(parts: dict[str, int]) -> Callable[[pa.Table], pa.Table]:
    """The same numbers added up over all parts, for each part's words; and for
    every part what this home adds to the language's totals: ``levels`` of pairs,
    and for each half the words, their different predecessors and ``levels`` of these."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        words = [expanded_steps(r["words"]) for r in rows]
        known, at = np.unique(np.concatenate(words), return_inverse=True)
        numbers = np.concatenate([expanded(r["numbers"], 5).reshape(10, -1) for r in rows], axis=1)
        sums = np.stack([np.bincount(at, x, len(known)) for x in numbers]).astype(np.int64)
        totals = np.sum([r["totals"] for r in rows], axis=0).tolist()
        for after in (sums[4], sums[9]):
            totals += [int((after > 0).sum()), int(after.sum()), *levels(after)]
        # A part needs a word's numbers as a first or second one only where it has it as such.
        needed = np.repeat([numbers[0] + numbers[5] > 0, numbers[4] + numbers[9] > 0] * 2, [4, 1] * 2, axis=0)
        ends = np.cumsum([len(x) for x in words]).tolist()
        asked = {r["part"]: pressed((sums[:, at[i:j]] * needed[:, i:j]).ravel(), 5) for r, i, j in zip(rows, [0, *ends], ends)}
        return pa.Table.from_pylist([{"lang": rows[0]["lang"], "home": rows[0]["home"], "part": k, "numbers": asked.get(k, b""), "totals": totals} for k in range(parts[rows[0]["lang"]])], FACTS)

    return run


def discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more,
    given their ``levels``. Where these are too few to tell, fixed values."""
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
        if min(found) > 0:
            return np.array([0, *found])
    return np.array([0, 0.5, 1, 1.5])


def pair_logs(found: Pairs, half: int, numbers: np.ndarray, pairs: list[int], totals: list[int]) -> np.ndarray:
    """Log probability of each pair's second word after its first, under the
    model of one half of the texts."""
    n_before, once, twice, more, after = numbers
    n_words, n_pairs, *n = totals
    less = discounts(n)
    # Any word that the model doesn't know counts as one more word.
    spare = less[1:] @ [n[0], n[1], n_words - n[0] - n[1]] / (n_words + 1)
    alone = (after - less[np.minimum(after, 3)] + spare) / n_pairs if n_pairs else np.ones(len(after))
    less, count = discounts(pairs), found.counts[half]
    spare = less[1] * once + less[2] * twice + less[3] * more
    seen, alone = n_before[found.left], alone[found.right]
    return np.log(np.where(seen > 0, (count - less[np.minimum(count, 3)] + spare[found.left] * alone) / np.maximum(seen, 1), alone))


def part_scores(codes: Codes) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each block, the log probabilities that one part's pairs add to its texts."""

    def run(blocks: pa.Table, facts: pa.Table) -> pa.Table:
        if not len(blocks):
            return SCORES.empty_table()
        found, answers = Pairs(blocks, codes), sorted(facts.to_pylist(), key=lambda r: r["home"])
        numbers = np.concatenate([expanded(r["numbers"], 5).reshape(10, -1) for r in answers], axis=1)
        totals = np.sum([r["totals"] for r in answers], axis=0).tolist()
        first, second = (pair_logs(found, i, numbers[5 * i : 5 * i + 5], totals[4 * i : 4 * i + 4], totals[8 + 6 * i : 14 + 6 * i]) for i in (0, 1))
        logs = np.where(found.second, first[found.pair], second[found.pair]) * found.times
        out, start = [], 0
        for r, size in zip(found.rows, found.sizes):
            sums = np.bincount(found.places[start : start + size], logs[start : start + size], r["n"])
            out.append({"block": r["block"], "part": r["part"], "marks": r["marks"], "sums": sums.astype(np.float32).tobytes()})
            start += size
        del found, numbers, first, second, logs, sums
        release_memory()
        return pa.Table.from_pylist(out, SCORES)

    return run


def block_scores(table: pa.Table) -> pa.Table:
    """Log probability of each text of a block, from all its parts."""
    rows = table.to_pylist()
    marks = np.frombuffer(next(r["marks"] for r in rows if r["marks"]), np.int64)
    parts = {r["part"]: np.frombuffer(r["sums"], np.float32) for r in rows}  # once, should equal blocks meet
    sums = np.zeros(len(marks))
    for part in sorted(parts):
        sums += parts[part]
    return pa.table({"mark": marks, "log_probability": sums})


def log_probabilities(rows: DataFrame) -> DataFrame:
    """``mark`` and ``log_probability`` of each text with words, under a model of
    word pairs in its language with interpolated modified Kneser-Ney smoothing.

    Texts fall into two halves by their hash, and each half is judged by the
    model of the other. So no text, nor a copy of it, makes its own words likely.
    """
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()  # at most 677
    parts = {r["lang"]: 1 + (r["n"] or 0) // PART for r in sizes}
    homes = {lang: 1 + n // 8 for lang, n in parts.items()}
    codes = frequent_words(rows, sum(r["n"] or 0 for r in sizes))
    blocks = rows.mapInArrow(word_counts(parts, codes), from_arrow_schema(BLOCKS))
    dealt = blocks.groupBy("lang", "part")
    facts = dealt.applyInArrow(part_facts(homes, codes), from_arrow_schema(FACTS)).groupBy("lang", "home").applyInArrow(whole_facts(parts), from_arrow_schema(FACTS))
    scores = dealt.cogroup(facts.groupBy("lang", "part")).applyInArrow(part_scores(codes), from_arrow_schema(SCORES))
    found = scores.groupBy("block").applyInArrow(block_scores, "mark long, log_probability double")
    return found.groupBy("mark").agg(F.max("log_probability").alias("log_probability"))


def statistics(words: Words, bodies: list[str]) -> dict[str, np.ndarray]:
    """Counts per text, over all texts of a batch at once."""
    n = np.diff(words.first)

    def per_text(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(sums[words.offsets])

    hashes = window_hashes(words.hashes(), 3)
    inside = words.doc[: len(hashes)] == words.doc[2:] if len(hashes) else np.empty(0, bool)
    at = np.flatnonzero(inside)
    keyed = mixed(hashes[at] + words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words.doc), bool)
    for i in range(3):
        covered[at[again] + i] = True
    repeated_lines = []
    for body in bodies:
        lines = [x for x in body.split("\n") if x.strip(" \t\x0b\x0c\r")]
        repeated_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": n,
        "word_chars": per_text(~BLANK[words.data] & ((words.data & 0xC0) != 0x80)),
        "n_symbols": per_text(MARKS[words.data]),
        "n_dup_lines": np.array(repeated_lines, np.int64),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=len(n)),
    }


def judge(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, its text statistics, ``log_perplexity``,
    ``base_failed``, ``kept`` and ``mark``, a hash of the text.

    A text fails the base rules with fewer than 50 words, or when over half of
    them lie in repeated runs of three. Of the others, those whose perplexity
    under the model of their language is outside its band, around the median
    of that language's passing texts, are rejected: too high is noise, too low
    is boilerplate. Null texts are empty and fail; a null language is one of its
    own; rows without an id are left out; repeated rows are judged alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), language().alias("lang"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("doc_id", "lang", "text")).withColumn("text_mark", F.xxhash64("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bodies = texts(batch)
            words = Words(pa.array(bodies, pa.large_string()))
            found = statistics(words, bodies)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "mark", "text_mark")), *(pa.array(found[x].astype(np.int64)) for x in names)], ["doc_id", "lang", "mark", "text_mark", *names])

    measured = rows.where("doc_id is not null").mapInArrow(run, f"doc_id long, lang string, mark long, text_mark long, {', '.join(f'{x} long' for x in names)}")
    # Texts without words have no perplexity.
    measured = measured.join(log_probabilities(rows), "mark", "left").withColumn("log_perplexity", F.expr("coalesce(-log_probability / nullif(n_words, 0), 0)")).drop("mark", "log_probability")
    measured = stored(measured.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "quality")
    thirds = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = measured.where("not base_failed").groupBy("lang").agg(thirds.alias("q"))
    # Half the distance of the quartiles is 0.6745 deviations of a normal spread.
    width = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01)) * SPREAD
    bands = bands.select("lang", (F.col("q")[1] - width).alias("low"), (F.col("q")[1] + width).alias("high"))
    # One row for each two-letter code: at most 677.
    return measured.join(F.broadcast(bands), "lang", "left").select("doc_id", *names, "log_perplexity", "base_failed", F.expr("not base_failed and log_perplexity between low and high").alias("kept"), F.col("text_mark").alias("mark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, with the figures behind it."""
    return judge(read_table(spark, folder, "documents")).drop("mark")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, all columns unchanged."""
    return keep_documents(docs, judge(with_ids(docs)).where("kept"))
