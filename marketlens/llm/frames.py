"""Compressing whole numbers with patched frames of reference.

Numbers go in blocks. A block stores its least number, and the differences to it
packed at the width that most of them fit; the few wider ones are listed with
their positions as exceptions.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a block, and the share of them that must fit its width.
BLOCK, SHARE = 1024, 0.9
#: A block's head: its least number, bits a number, and number of exceptions.
HEAD = np.dtype([("least", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
#: Numbers packed together, so that they fill whole 64-bit words at any width.
GROUP = 64


def bit_lengths(x: np.ndarray) -> np.ndarray:
    """Bits that each number takes; 0 takes none."""
    return np.frexp(x.astype(np.float64))[1]


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """Each row's numbers side by side at ``width`` bits, as 64-bit words."""
    columns = np.ascontiguousarray(values.reshape(-1, GROUP).T, np.uint64)
    out = np.zeros((width, columns.shape[1]), np.uint64)
    for i in range(GROUP if width else 0):
        word, shift = divmod(i * width, 64)
        out[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).reshape(len(values), -1)


def unpacked(words: np.ndarray, width: int) -> np.ndarray:
    """The numbers of ``packed`` words, a row for each block."""
    columns = np.ascontiguousarray(words.reshape(-1, max(width, 1)).T) if width else words
    out = np.zeros((GROUP, len(words) * BLOCK // GROUP), np.uint64)
    for i in range(GROUP if width else 0):
        word, shift = divmod(i * width, 64)
        out[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= columns[word + 1] << np.uint64(64 - shift)
    out &= np.uint64((1 << width) - 1)
    return np.ascontiguousarray(out.T).reshape(len(words), BLOCK)


def compress(numbers: np.ndarray) -> list[bytes]:
    """The blocks of unsigned 32-bit numbers; the last is filled up with its
    last number, so the reader has to know how many there are."""
    if not len(numbers):
        return []
    blocks = np.pad(numbers.astype(np.uint32), (0, -len(numbers) % BLOCK), "edge").reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    at = int(np.ceil(SHARE * BLOCK)) - 1
    widths = bit_lengths(np.partition(rest, at, axis=1)[:, at])
    wide = rest >> np.minimum(widths, 31).astype(np.uint32)[:, None] > 0
    wide[widths == 32] = False
    heads = np.zeros(len(blocks), HEAD)
    heads["least"], heads["width"], heads["exceptions"] = least, widths, wide.sum(axis=1)
    bodies: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        body = packed(rest[rows] & np.uint32((1 << width) - 1), width)
        for row, words in zip(rows.tolist(), body):
            bodies[row] = words.astype("<u8").tobytes()
    which, places = np.nonzero(wide)
    values, places = rest[wide].astype("<u4"), places.astype("<u2")
    ends = np.searchsorted(which, np.arange(len(blocks) + 1)).tolist()
    return [h.tobytes() + b + values[i:j].tobytes() + places[i:j].tobytes() for h, b, i, j in zip(heads, bodies, ends, ends[1:])]


def expand(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The numbers of blocks that begin at ``starts`` in ``data``."""
    heads = np.concatenate([np.frombuffer(data, HEAD, 1, s) for s in starts.tolist()] or [np.empty(0, HEAD)])
    rest = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        rows = np.flatnonzero(heads["width"] == width)
        body = [np.frombuffer(data, "<u8", width * BLOCK // 64, s + HEAD.itemsize) for s in starts[rows].tolist()]
        rest[rows] = unpacked(np.stack(body), width)
    for row in np.flatnonzero(heads["exceptions"]).tolist():
        count = int(heads["exceptions"][row])
        at = int(starts[row]) + HEAD.itemsize + int(heads["width"][row]) * BLOCK // 8
        places = np.frombuffer(data, "<u2", count, at + 4 * count)
        rest[row, places] = np.frombuffer(data, "<u4", count, at)
    return (rest + heads["least"][:, None]).reshape(-1)
