import random
import re
from collections import Counter

from marketlens.llm.phrases import collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def brute_force(rows, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        rows = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < 10:
                continue
            if len(phrase) == 2 and any(100 * b >= 50 * a for p, b in found.items() if len(p) == 3 and b >= 10 and phrase in (p[:2], p[1:])):
                continue
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_finds_what_counting_everything_finds(spark):
    rng = random.Random(7)
    words = ["new", "York", "the", "é", "Ünder", "of", "a\x00b", "日本", "x"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]
    rows = [(None, "en"), ("", "en"), (" ,. ", None), ("again and again " * 40, "fr"), ("one two " * 3000, "de")]
    for _ in range(300):
        text = "".join(rng.choice(["New York City", "out of the box", *words]) + rng.choice(marks) for _ in range(rng.randrange(30)))
        rows += [(text, rng.choice(["en", "en", "en", None, ""]))] * rng.choice([1, 1, 2])
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n int, phrase string").repartition(4)
    for top in (2000, 5):
        found = collocations(docs, top)
        assert tuple(found.columns) == COLUMNS
        assert sorted(map(tuple, found.collect())) == brute_force(rows, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
