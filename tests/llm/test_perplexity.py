import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import perplexity
from marketlens.llm.perplexity import judge
from marketlens.llm.words import Words


def test_rejects_words_with_marks_stuck_to_them(spark):
    """All texts are made up for the test."""
    rng = random.Random(3)
    small = ["the", "of", "and", "to", "in", "is", "that", "it"]
    large = ["".join(rng.choices("aeionrst", k=6)) for _ in range(3000)]

    def prose(n):
        return [rng.choice(small if rng.random() < 0.5 else large) for _ in range(n)]

    rows = [(i, " ".join(prose(200)), "en") for i in range(400)]
    rows += [(2000 + i, " ".join(w + rng.choice(["***", "%%%", "&&&"]) for w in prose(200)), "en") for i in range(20)]
    rows += [(3000, None, "en"), (3001, "", None), (None, "a b", "en"), (0, rows[0][1], "en")]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == 423
    kept = [r.doc_id for r in found if r.kept]
    assert kept.count(0) == 2 and len(kept) >= 395 and max(kept) < 1000


def test_perplexity_counts_distinct_pairs(spark):
    rows = [(1, "a b a b c", "en"), (2, "a b a b c", "en"), (3, "c b", "en"), (4, "a b", "de")]
    found = {r.doc_id: r.log_perplexity for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    # The third text is judged by the first two: 1/8 for c at the start, 1/4 for b
    # after the unknown c. They are judged by it: 1/12, 5/12, 1/6, 5/12 and 5/12.
    # The last text has no other in its language.
    assert {i: round(2.718281828459045**x, 4) for i, x in found.items()} == {1: 3.9773, 2: 3.9773, 3: 5.6569, 4: 1.0}


def smoothed(texts):
    """Probability of a word after another by interpolated modified Kneser-Ney
    smoothing, written out plainly."""
    pairs = Counter(pair for text in texts for pair in zip(["", *text.split()], text.split()))
    after = Counter(w for _, w in pairs)

    def less(counts):
        n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else 0
        found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)] if all(n) else [0]
        return [0, *(found if min(found) > 0 else (0.5, 1, 1.5))]

    of_pairs, of_words = less(pairs), less(after)

    def probability(v, w):
        alone = 1.0
        if after:
            spare = sum(of_words[min(c, 3)] for c in after.values())
            alone = (after[w] - of_words[min(after[w], 3)] + spare / (len(after) + 1)) / len(pairs)
        seen = [c for (x, _), c in pairs.items() if x == v]
        if not seen:
            return alone
        spare = sum(of_pairs[min(c, 3)] for c in seen)
        return (pairs[v, w] - of_pairs[min(pairs[v, w], 3)] + spare * alone) / sum(seen)

    return probability


@pytest.mark.parametrize("part", [16_000_000, 3000])
def test_perplexity_is_that_of_the_smoothed_model(spark, monkeypatch, part):
    """Texts of made-up words, counted in one part and in many."""
    monkeypatch.setattr(perplexity, "PART", part)
    rng = random.Random(5)
    words = ["".join(rng.choices("aeionrst", k=3)) for _ in range(150)]
    rows = [(i, " ".join(words[int(150 * rng.random() ** 3)] for _ in range(rng.randrange(1, 80))), rng.choice(["en", "en", "de"])) for i in range(150)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string").repartition(3)
    half = {r.doc_id: r.half for r in docs.select("doc_id", (F.shiftright(F.xxhash64("text"), 62) % 2 != 0).alias("half")).collect()}
    models = {(lang, h): smoothed([t for i, t, x in rows + rows[:3] if x == lang and half[i] == h]) for lang in ("en", "de") for h in (False, True)}
    found = {r.doc_id: r.log_perplexity for r in judge(docs).collect()}
    for i, text, lang in rows:
        model, own = models[lang, not half[i]], text.split()
        assert found[i] == pytest.approx(-sum(math.log(model(v, w)) for v, w in zip(["", *own], own)) / len(own), rel=1e-5)


def test_word_pairs_travel_in_few_bytes():
    """Texts of made-up words, half of them the same few ones. Hashes alone would
    take ten bytes a pair."""
    rng = np.random.default_rng(2)
    names = np.array([f"w{i}" for i in range(20_000)])
    texts = [" ".join(names[(len(names) * rng.random(300) ** 4).astype(int)]) for _ in range(400)]
    keys, times = np.unique(perplexity.word_keys(Words(pa.array(texts, pa.large_string()))), return_counts=True)
    order = np.argsort(-times, kind="stable")[:5000]
    codes = perplexity.Codes(keys[order], times[order] / times.sum())
    marks = pa.array(range(400), pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * 400), marks, marks], ["text", "lang", "mark", "text_mark"])
    blocks = pa.Table.from_batches(perplexity.block_counts(batch, {"en": 4}, codes))
    assert sum(len(r[c]) for r in blocks.to_pylist() for c in perplexity.COUNTS) < 5 * 400 * 300
    words = np.concatenate([keys, keys[::-1], [0]])
    for ordered in (False, True):
        assert (codes.expanded(codes.pressed(words, ordered), ordered) == words).all()
    assert sum(perplexity.Pairs(blocks, codes).counts).sum() == 400 * 300
