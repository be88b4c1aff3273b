import hashlib
import random
import re

import pyarrow as pa

from marketlens.llm.exact_dedup import exact_groups, joined_groups, local_groups


def brute_force(rows):
    groups = {}
    for doc, text in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc))
    out = []
    for doc, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append((doc, min(groups[body])[1], len(groups[body]), min(groups[body]) == (-len(text or ""), doc), hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out)


def test_groups_what_comparing_texts_groups(spark):
    rng = random.Random(5)
    base = ["", "a", "a b", " a", "é" * 300, "é" * 299 + "x", "same start " * 40 + "1", "same start " * 40 + "2", "long " * 50_000]
    rows = [(i, rng.choice(["", " ", "\n\t"]) + rng.choice(base)) for i in range(300)] + [(1000, None), (-5, "a  b")]
    rows += [(1001, "twice"), (1001, "twice"), (1002, "one id"), (1002, "two texts")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, body string").repartition(5)
    found = exact_groups(docs)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()) == brute_force(rows)
    assert exact_groups(docs.limit(0)).count() == 0


def test_large_batches_are_split_into_groups_in_slices():
    n = 3000
    bodies = [f"{i % 2000}:" + "x" * 10_000 for i in range(n)]
    ids = list(range(n))
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "mark": ids, "digest": ["d"] * n, "chars": [len(b) for b in bodies], "body": bodies})
    local = list(local_groups(iter([batch])))
    assert max(b.nbytes for b in local) < 12_000_000
    whole = pa.Table.from_batches(local).sort_by("lead").combine_chunks().to_batches()
    settled = list(joined_groups(iter(whole)))
    assert len(settled) > 2
    sizes = {i: (k, s) for b in settled for i, k, s in zip(*(b.column(c).to_pylist() for c in ("doc_id", "keep_id", "group_size")))}
    assert sizes == {i: (i % 2000, 2 if i % 2000 < 1000 else 1) for i in ids}
