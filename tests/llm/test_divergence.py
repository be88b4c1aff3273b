import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm.divergence import shares, source_divergence

COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def brute_force(rows):
    docs, uses, groups = Counter(), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        groups.add((lang, source))
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        uses[lang, source].update(terms)
        docs.update((lang, t) for t in set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for (where, t), n in docs.items() if where == lang and n >= 10]
        sources = sorted(s for where, s in groups if where == lang)
        counts = {s: {t: uses[lang, s][t] for t in kept} for s in sources}
        counts[None] = {t: sum(counts[s][t] for s in sources) for t in kept}
        p = {}
        for s, c in counts.items():
            n = sum(c.values())
            p[s] = {t: 1 + 10**9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-gap(p[s][t], p[None][t]), t.encode(), t) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_finds_what_counting_everything_finds(spark):
    rng = random.Random(3)
    common = ["the", "The", "internationalisation", "internationalism", "intern", "é", "Éa", "日本語のとても長い言葉", "x1y", "don't", "a\x00b", "ab" * 3000]
    rare = ["internationalise", "日本語のとても長い話", "thee"]
    rows = [(None, "en", "a"), ("", "de", "only"), ("?", None, None), ("?", None, "b"), ("once", "fr", "x"), ("the", "en", "z")]
    for i in range(400):
        words = [rng.choice(common[: 4 + i % 9]) for _ in range(rng.randrange(25))] + ([rng.choice(rare)] if rng.random() < 0.05 else [])
        rows += [(rng.choice([" ", "-", ", "]).join(words), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "ç", None]))] * rng.choice([1, 1, 3])
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, value int, term string").repartition(4)
    found = source_divergence(docs)
    assert tuple(found.columns) == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_shares_are_exact_beyond_64_bits():
    counts, total, terms = 10**14 + 7, 3 * 10**15, 12345
    assert shares(np.array([counts]), np.array([total]), terms).tolist() == [1 + 10**9 * (counts + 2) // (total + 2 * terms)]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
