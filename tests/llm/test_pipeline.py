import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_clean_documents(spark):
    # Made-up words; an address and a card number that nobody has.
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60, 160))) for _ in range(120)]
    near = texts[7].split()
    near[30] = "changed"
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(200, texts[3] + "  ", "en", "s", 1), (201, " ".join(near), "en", "s", 1), (202, "too short", "en", "s", 1), (203, None, None, None, None)]
    other = " ".join(reversed(texts[11].split()))
    rows += [(5, other, "en", "s", 1), (5, "short text under a repeated id", "en", "s", 1), (None, " ".join(reversed(texts[12].split())), "en", "s", 1), (9, texts[9], "en", "s", 1)]
    rows += [(300, texts[20][::-1] + " write to ann@mail.example.com", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    stages = dict(corpus_pipeline.STAGES)

    def step(name, docs):
        out = stages[name](spark, docs, "")
        assert name == "packing" or out.columns == docs.columns
        return out

    good = step("quality rules", docs)
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in good.collect())
    assert not any("short" in t for *_, t in kept) and (False, 5, other) in kept and (False, 9, texts[9]) in kept
    assert len(kept) >= 115
    single = step("exact dedup", docs)
    found = [r.text for r in single.collect()]
    assert len(found) == len({(t or "").replace(" ", "") for _, t, *_ in rows}) == len({(t or "").replace(" ", "") for t in found})
    assert texts[3] + "  " in found and single.where("doc_id is null").count() == 1
    apart = step("n-gram Jaccard join", single)
    assert apart.where(F.col("text").isin(texts[7], " ".join(near))).count() == 1
    assert apart.count() == single.count() - 1
    masked = step("PII", apart)
    assert masked.count() == apart.count() and masked.where("text like '%<email>%' and text not like '%ann@%'").count() == 1
    assert step("packing", masked).select("doc_id").distinct().count() == masked.select("doc_id").distinct().count()


def test_quality_rules_reject_words_in_no_order(spark):
    """Made-up words, each followed by one of three others; then some such texts shuffled."""
    rng = random.Random(4)
    follows = [rng.sample(range(300), 3) for _ in range(300)]
    texts = []
    for _ in range(150):
        word, text = rng.randrange(300), []
        for _ in range(120):
            text.append(f"w{word}")
            word = rng.choice(follows[word])
        texts.append(text)
    rows = [(i, " ".join(t), "en") for i, t in enumerate(texts)] + [(1000 + i, " ".join(rng.sample(t, len(t))), "en") for i, t in enumerate(texts[:6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r.doc_id for r in corpus_pipeline.quality_rules(spark, docs, "").collect()]
    assert len(kept) >= 140 and max(kept) < 1000
