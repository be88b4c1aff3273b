import random

from marketlens.llm import jaccard_join
from marketlens.llm.common import stored
from marketlens.llm.jaccard_join import similar_groups


def brute_force(rows, size, percent):
    """Compares all pairs and joins what is linked."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, " \n ")]
    passage = [f"shared{i}" for i in range(60)]
    for n in (3, 6, 9, 14, 20, 30, 60, 150, 400):
        for _ in range(3):
            words = [rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(n)] + passage * (n > 50)
            for _ in range(7):
                copy = list(words)
                for _ in range(rng.randrange(0, 2 + n // 40)):
                    copy[rng.randrange(len(copy))] = rng.choice(["new", "other"])
                rows.append((len(rows), " ".join(copy[rng.randrange(2) :])))
    for n in (12, 13):  # the same text with two more words
        words = [f"short{n}x{i}" for i in range(n + 2)]
        rows += [(len(rows), " ".join(words[:n])), (len(rows) + 1, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for size, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, size, percent).collect()}
        assert found == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string, name string")).count() == 0


def test_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Copies with up to five changed words: most are similar to the first text or
    to few others, though all share much with each other."""
    rng = random.Random(7)
    base = [f"word{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 700):
        copy = list(base) if i % 9 else rows[rng.randrange(i)][1].split()
        for _ in range(rng.randrange(1, 6) if i % 9 else 1):
            copy[rng.randrange(150)] = f"new{rng.randrange(1000)}"
        rows.append((i, " ".join(copy)))
    pairs = []

    def counting(df, name):
        found = stored(df, name)
        if name == "pairs":
            pairs.append(found.count())
        return found

    monkeypatch.setattr(jaccard_join, "stored", counting)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, 4, 85).collect()}
    assert found == brute_force(rows, 4, 85)
    assert len({group for _, group in found.values()}) > 100
    assert sum(pairs) < 10 * len(rows)


def test_near_copies_are_compared_with_few_leaders(spark, monkeypatch):
    """Copies with up to eight changed words, some changes common to many copies:
    each shared change has a key of its own, but needs no leader of its own."""
    rng = random.Random(3)
    base = [f"word{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 600):
        copy = list(base)
        for _ in range(rng.randrange(1, 9)):
            at = rng.randrange(150)
            copy[at] = f"new{at}x{rng.randrange(3)}"
        rows.append((i, " ".join(copy)))
    compared = []

    def counting(df, name):
        found = stored(df, name)
        if name == "differences":
            compared.append(found.selectExpr("count(*)", "coalesce(sum(size(single)), 0)").first())
        return found

    monkeypatch.setattr(jaccard_join, "stored", counting)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, 5, 80).collect()}
    assert found == brute_force(rows, 5, 80)
    pairs, members = compared[0]
    assert pairs < 2 * len(rows) and members < 100 * len(rows)
