import random

from marketlens.llm.passages import without_repeats


def brute_force(rows):
    first, split = {}, {}
    for i, text in rows:
        split[i] = (text or "").split()
        for j in range(len(split[i]) - 12):
            key = tuple(split[i][j : j + 13])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, words in split.items():
        gone = {j + k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < i for k in range(13)}
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def test_removes_what_comparing_all_windows_removes(spark):
    rng = random.Random(2)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(rng.randrange(11, 60))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "é " * 40), (3, "é\n" * 30)]
    for i in range(4, 160):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [str(rng.randrange(99)) for _ in range(20)] for _ in range(rng.randrange(7))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string, cuts int")).count() == 0


def test_very_long_and_repeated_texts(spark):
    long = " ".join(str(i) for i in range(300_000))
    rows = [(1, "start " + long), (2, long + " end"), (2, long + " end"), (3, " ".join(str(i) for i in range(5000, 5013))), (None, long)]
    found = sorted((r.doc_id, r.n_words, r.n_removed, r.kept[-3:]) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, 300_001, 0, "999"), (2, 300_001, 300_000, "end"), (2, 300_001, 300_000, "end"), (3, 13, 13, "")]
