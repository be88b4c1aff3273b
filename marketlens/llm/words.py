"""Words and segments of many texts at once, as arrays over their bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
RANDOM = np.random.default_rng(20_240_601)
#: A random number for each byte and two odd multipliers: hashes are sums of
#: byte numbers times powers of a multiplier, modulo 2**64.
BYTES = RANDOM.integers(1, 1 << 63, 256, np.uint64)
FACTORS = [int(x) | 1 for x in RANDOM.integers(1 << 40, 1 << 63, 2, np.uint64)]


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the first multiplier and of its inverse."""
    both = []
    for factor in (FACTORS[0], pow(FACTORS[0], -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of each text of an Arrow string array without nulls.

    ``begin`` and ``end`` are byte positions in ``data``, ``doc`` is the row of
    each word, ``first`` the number of words before each row (one more entry
    than rows).
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if lower:
            capital = (self.data >= 65) & (self.data <= 90)
            self.data = self.data + capital.astype(np.uint8) * np.uint8(32)
        inside = np.empty(len(self.data) + 1, bool)
        np.logical_not(BLANK[self.data], out=inside[:-1])
        inside[-1] = False
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cuts = self.offsets[1:-1]
        starts[cuts] = inside[cuts]  # a text begins anew even without a blank
        ends = inside[:-1] & (starts[1:] | ~inside[1:])
        self.begin = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, self.offsets)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._sums: np.ndarray | None = None

    def hashes(self, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of the bytes of each given segment."""
        up, down = powers(1 << max(21, int(len(self.data)).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTES[self.data] * up[: len(self.data)], out=self._sums[1:])
        begin, end = (self.begin, self.end) if begin is None else (begin, end)
        return mixed((self._sums[end] - self._sums[begin]) * down[begin])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbours, from their hashes."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(out) else 0):
        out *= np.uint64(FACTORS[1])
        out += words[i : i + len(out)]
    return mixed(out)
