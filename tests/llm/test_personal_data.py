import random
import re

import numpy as np

from marketlens.llm import personal_data as p
from marketlens.llm.tagger import Tagger

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@- +2") for _ in range(rng.randrange(25)))
        found = p.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)]
        assert [s[1:] for s in found if s[0] == 3] == [m.span() for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert [s[1:] for s in found if s[0] == 1] == [m.span() for m in IP.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]


def test_spread_digits_and_cards():
    # Made-up numbers.
    assert p.pattern_spans("+1 - 2 - 3 - 4 - 5 - 6 - 7 - 8 - 9") == [(3, 0, 34)]
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789") + rng.choice(["", "", "", " ", "-", "x"]) for _ in range(rng.randrange(25)))
        want = []
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
            if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
                want.append((2, *m.span()))
        assert [s for s in p.pattern_spans(text) if s[0] == 2] == want


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    tagger, x, y = Tagger(), rng.integers(0, 130, (3, 6)), rng.integers(0, 5, (3, 6))

    def loss():
        scores, _ = tagger.scores(x)
        nxt, total = tagger.weights["next"], 0.0
        for k in range(3):
            best = scores[0, k].astype(float)
            for s in scores[1:, k]:
                best = np.log(np.exp(best[:, None] + nxt).sum(0)) + s
            gold = sum(scores[t, k, y[k, t]] for t in range(6)) + sum(nxt[y[k, t], y[k, t + 1]] for t in range(5))
            total += np.log(np.exp(best).sum()) - gold
        return total / 3

    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    grads = tagger.gradients(x, y)
    for name, at in (("right", (3, 5)), ("left", (20, 40)), ("out", (4, 2)), ("next", (1, 3)), ("embed", (x[0, 0], 2))):
        values = []
        for step in (1e-4, -1e-4):
            tagger.weights[name][at] += step
            values.append(loss())
            tagger.weights[name][at] -= step
        assert abs((values[0] - values[1]) / 2e-4 - grads[name][at]) < 1e-3


def test_finds_and_masks(spark):
    # Made-up addresses and numbers.
    rows = [(1, "write to ann@mail.example.com or +1 (017) 555-7713 now", "x"), (2, None, "y"), (3, "", None), (4, "card 4111 1111 1111 1111 from 10.0.0.1, not 300.1.1.1", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in p.find(docs).collect()}
    assert (found[1].n_email, found[1].n_phone, found[4].n_card, found[4].n_ip, found[2].spans) == (1, 1, 1, 1, "")
    texts = {r.doc_id: (r.text, r.spans) for r in p.mask(docs).collect()}
    assert texts == {1: ("write to <email> or <phone> now", "x"), 2: (None, "y"), 3: ("", None), 4: ("card <card> from <ip>, not 300.1.1.1", "z")}
