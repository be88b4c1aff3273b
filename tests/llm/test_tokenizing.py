import os
import random

import pytest
from tokenizers import Tokenizer

from marketlens.llm.packing import pack
from marketlens.llm.tokenizing import encode_and_decode

#: Made-up texts: blanks of all kinds, special tokens, accents and controls.
ODD = [None, "", "  \t\n", "a\u00a0b\u2003c", "<|startoftext|>Hi<|endoftext|>there", "e\u0301 \u0301e ﬁ Σας ΑΣ", "x\x1cy \x1f z\x85w", "ab" * 4000, "\U0001f468\u200d\U0001f469 日本語 text", "it's we'll 1234 a1b2 !?.."]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def some_docs(spark):
    rng = random.Random(4)
    letters = "aáeioubcdst'N0. \n"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(200)] + ["long text, " * 20000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, ODD[3], ""), (3, ODD[3], ""), (None, "no id", "")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encodes_and_decodes_as_the_library(spark, tokenizer):
    rows, docs = some_docs(spark)
    want = []
    for doc, text, _ in rows:
        if doc is not None:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            want.append((doc, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    found = [(r.doc_id, list(r.ids), r.decoded) for r in encode_and_decode(docs).collect()]
    assert sorted(found) == sorted(want)
    assert encode_and_decode(docs.limit(0)).count() == 0


def test_packs_each_id_once_without_padding(spark, tokenizer):
    rows, docs = some_docs(spark)
    rows = [r for r in rows if r[0] != 3]
    pieces = pack(docs.where("doc_id <> 3")).collect()
    by_doc, sequences = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.sequence_length))
        assert len(p.ids) == 4 * p.length
    for doc, text, _ in rows:
        if doc is not None:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert b"".join(b for _, b in sorted(by_doc.pop(doc))) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert not by_doc
    for parts in sequences.values():
        end = 0
        for offset, length, size in sorted(parts):
            assert offset == end
            end += length
        assert end == size <= 4096 and size & (size - 1) == 0
    assert pack(docs.limit(0)).count() == 0
