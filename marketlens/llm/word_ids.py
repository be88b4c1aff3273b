"""Token ids of many texts at once: each distinct word is encoded once and
found again by its hash, so most of the work is on arrays."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from marketlens.llm.words import Words

#: Slots of the table of known words, as a power of two.
SLOT_BITS = 20
CODES = np.arange(256)
CAPITAL = (CODES >= 65) & (CODES <= 90)
WORDY = CAPITAL | ((CODES >= 97) & (CODES <= 122)) | ((CODES >= 48) & (CODES <= 57))
MARK = (CODES > 32) & (CODES < 127) & ~WORDY


class TokenWords(Words):
    """The words of texts, with marks after them (``word,``) apart and A-Z in
    lower case: a tokenizer that does both gives the same ids for fewer distinct
    words. Words that hold ``<|``, which special tokens begin with, stay whole."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        data = self.data
        capital = CAPITAL[data]
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = WORDY[data[:-1]] & MARK[data[1:]]
        for at in (np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))).tolist():
            word = int(np.searchsorted(self.begin, at, "right")) - 1
            span = slice(self.begin[word], self.end[word])
            capital[span] = cuts[span] = False
        self.data = data + capital.astype(np.uint8) * np.uint8(32)
        cuts[self.offsets] = False
        starts = cuts.copy()
        starts[self.begin] = True
        cuts[self.end] = True
        self.begin, self.end = np.flatnonzero(starts), np.flatnonzero(cuts)
        self.first = np.searchsorted(self.begin, self.offsets)


class WordIds:
    """Ids of the words that ``encode`` turns into lists of ids.

    encode: takes distinct words and gives each one's ids. It must encode a
    text as the sum of its parts as ``TokenWords`` cuts it.

    A fixed number of slots remembers words; a word that repeats takes the slot of
    another. Their ids start anew beyond ``most``, so memory is bounded however
    many words come by. Words are told apart by 64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], kind=np.uint16, most: int = 6_000_000):
        self.encode, self.kind, self.most = encode, kind, most
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.rows = np.full(1 << SLOT_BITS, -1, np.int32)
        self.flat = np.empty(0, self.kind)
        self.starts = np.zeros(1, np.int64)

    def extended(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The known ids and those given, and where each word's begin."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), self.kind, int(sizes.sum()))
        return np.concatenate([self.flat, flat]), np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (without nulls) one after another, and where each
        text's begin (one more entry than texts)."""
        if len(self.flat) > self.most:
            self.clear()
        words = TokenWords(texts)
        hashes = words.hashes()
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        rows = self.rows[slots].astype(np.int64)
        new = np.flatnonzero((rows < 0) | (self.keys[slots] != hashes))
        flat, starts = self.flat, self.starts
        if len(new):
            _, first, same, times = np.unique(hashes[new], return_index=True, return_inverse=True, return_counts=True)
            first = new[first]
            data = words.data.tobytes()
            ids = self.encode([data[a:b].decode() for a, b in zip(words.begin[first].tolist(), words.end[first].tolist())])
            flat, starts = self.extended(ids)
            rows[new] = len(self.starts) - 1 + same
            kept = np.flatnonzero((times > 1) | (self.rows[slots[first]] < 0))
            self.keys[slots[first[kept]]] = hashes[first[kept]]
            self.rows[slots[first[kept]]] = np.arange(len(kept)) + len(self.starts) - 1
            self.flat, self.starts = self.extended([ids[i] for i in kept.tolist()])
        begin = starts[rows]
        sizes = starts[rows + 1] - begin
        ends = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        return flat[np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])], ends[words.first]
