import random

from marketlens.llm import secrets as s

WORDS = frozenset(["international", "station", "green", "house"])


def made_up(rng, size=40):
    """A random value, made up for the test."""
    return "".join(rng.choice("0123456789abcdef") for _ in range(size))


def test_coverage_and_labels():
    assert s.coverage("greenhouse-12345", WORDS) == 10 / 16
    assert s.coverage("x7x7x7x7x7x7x7x7", WORDS) == 0
    value = made_up(random.Random(1))
    assert s.clear_label(value, 'api_key = "', '"') == 1
    assert s.clear_label(value, "see https://host.example/", " ") == 0
    assert s.clear_label("incomprehensibilities", "the ", " ") == 0
    assert s.clear_label(value, "build ", " ") is None


def test_finds_held_out_secrets(spark):
    rng = random.Random(5)
    rows, secret = [], {}
    for i in range(200):
        value, name = made_up(rng), rng.choice(["token", "api_key", "password"])
        rows.append((i, f'zzz {name} = "{value}" zzz greenhouse-station-greenhouse', "x", i))
        secret[i] = (8 + len(name), 48 + len(name))
    # No rule labels these: the forest has to know them by their characters.
    rows += [(1000 + i, f"note {made_up(rng)} end", None, 0) for i in range(20)]
    rows += [(2000, None, "x", 1), (2001, "", "x", 1), (None, made_up(rng), "x", 1), (2002, "é" * 50 + " " + "a" * 100_000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, label long")
    found = s.find_secrets(docs, words=WORDS).collect()
    assert len(found) == 421
    hits = {(r.doc_id, r.start, r.end) for r in found if r.is_secret}
    assert {h for h in hits if h[0] < 1000} == {(i, *span) for i, span in secret.items()}
    assert len({h for h in hits if 1000 <= h[0] < 2000}) >= 18


def test_verdicts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "greenhouse-station-greenhouse", None)], "doc_id long, text string, path string")
    verdicts = spark.createDataFrame([(1, 0, True)], "doc_id long, start long, is_secret boolean")
    assert [r.is_secret for r in s.find_secrets(docs, verdicts, words=WORDS).collect()] == [True]
    assert [r.is_secret for r in s.find_secrets(docs, words=WORDS).collect()] == [False]
    assert s.find_secrets(docs.limit(0), words=WORDS).count() == 0


def test_finds_passwords_of_any_length_and_characters(spark):
    """All passwords are made up for the test."""
    def values(text):
        return [text[a:b] for a, b in s.candidates(text)]

    assert values('password = "Tr0ub4dor&3"') == ["Tr0ub4dor&3"]
    assert values("{'db_password': 'två ord 1', x: 'y'}") == ["två ord 1"]
    assert values("Pwd=a,b!7;Server=db, then token: x9.") == ["a,b!7", "x9"]
    assert values(f'token="{"k" * 20}!" and {"z" * 16}') == ["k" * 20 + "!", "z" * 16]
    assert values("no password here, secret:") == []
    rng = random.Random(9)
    rows = []
    for i in range(200):
        value = "".join(rng.choices("abcdefgh", k=4) + rng.choices("0123456789", k=3) + rng.choices("!&%é", k=2) + rng.choices("KLMNPQ", k=3))
        rows.append((i, f'password = "{value}" and password: station or greenhouse-station-greenhouse'))
    found = s.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), words=WORDS).collect()
    assert len(found) == 600
    assert {(r.doc_id, r.start, r.end) for r in found if r.is_secret} == {(i, 12, 24) for i in range(200)}
