"""Keeping only what may still be frequent while counting level by level.

Whatever contains a rare part is rare itself. So each level of a count sends only
entries whose parts were frequent on the level before. The frequent parts travel
to the tasks as bits of a fixed number, whatever the size of the data: a rare
part may share its bit with a frequent one, which costs work but no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mixed

#: Bits that stand for all frequent keys, as a power of two (4 MB).
KEY_BITS = 25


def frequent_bits(keys: DataFrame) -> np.ndarray:
    """The bits of all 64-bit numbers in the column ``key``, as bytes. Spark sets
    them in at most 1024 rows of 4 KB."""
    place = F.shiftrightunsigned("key", 64 - KEY_BITS) + 1
    rows = keys.select(place.alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("bucket"))
    size = (1 << KEY_BITS) // 8
    out = np.zeros(size, np.uint8)
    for row in rows.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        out[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_be_frequent(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    place = (keys >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def with_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts (without nulls) with each byte replaced as ``table`` says. Only
    ASCII characters may be replaced, by others, so lengths stay."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(table[data].tobytes()))


def byte_table(**groups: str) -> np.ndarray:
    """A table of all bytes in which A-Z are lower-cased and the characters of
    ``line`` and ``blank`` become a line feed and a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for name, to in (("line", 10), ("blank", 32)):
        table[[ord(c) for c in groups.get(name, "")]] = to
    return table


def text_keys(texts: pa.Array) -> np.ndarray:
    """A 64-bit number for each text of a short list."""
    return np.array([xxhash.xxh64_intdigest(t) for t in texts.to_pylist()], np.uint64)


def joined_keys(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of numbers."""
    return mixed(keys * np.uint64(0xD6E8FEB86659FD93) + others)
