import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm.frames import BLOCK, compress, expand
from marketlens.llm.token_files import read_tokens, write_tokens


def round_trip(numbers):
    blocks = compress(np.array(numbers, np.uint32))
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return expand(b"".join(blocks), starts)[: len(numbers)].tolist(), blocks


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 2**32 - 1), st.integers(1, 700)), max_size=6))
def test_any_numbers_come_back(runs):
    numbers = [((value >> (32 - bits)) + i) % 2**32 for bits, value, size in runs for i in range(size)]
    assert round_trip(numbers)[0] == numbers


def test_few_large_numbers_do_not_widen_a_block():
    numbers = [7 + i % 4 for i in range(BLOCK)]
    for i in range(0, BLOCK, 100):
        numbers[i] = 2**32 - 1 - i
    back, (block,) = round_trip(numbers)
    assert back == numbers
    assert len(block) == 8 + BLOCK * 2 // 8 + 11 * 6


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_files_hold_what_the_library_encodes(spark, scratch, tokenizer):
    odd = ["", None, " \n ", "Ünï cödé\u00a0x\u2028y", "don't <|endoftext|> stop<|endoftext|>", "\x1c a\x1db", "e\u0301 ΑΣ ΑΣ.", "\U0001f600" * 50, "word " * 30000]
    rows = [(i * 7 % 61 - 20, odd[i % len(odd)] if i % 3 else f"Text number {i}, " * i, "other") for i in range(61)]
    rows += [(5, "again", ""), (5, "again", ""), (None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    found = read_tokens(write_tokens(docs, f"{scratch}/tokens")).collect()
    found = sorted(found, key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows if r[0] is not None)
    start, want = 0, {}
    for doc, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.setdefault(doc, []).append(zlib.crc32(np.array(ids, "<u4").tobytes()))
    for r in found:
        assert r.start == start and r.n_tokens == len(r.ids) // 4
        want[r.doc_id].remove(zlib.crc32(r.ids))
        start += r.n_tokens


def test_empty_table_gives_no_files(spark, scratch):
    files = write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/no-tokens")
    assert files.count() == 0 and read_tokens(files).count() == 0
