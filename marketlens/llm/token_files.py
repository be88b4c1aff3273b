"""Writing token ids to compressed binary files and reading them back.

A file holds the blocks of its ids (see ``frames``), then three tables of 64-bit
numbers: where each block begins, the documents' ids, and their token counts. A
tail of 16 bytes gives the number of blocks and of documents, so a reader can
jump to any token without reading what comes before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.common import identified, read_table, shared_folder, stored, text_slices, vocabulary_text
from marketlens.llm.frames import BLOCK, compress, expand
from marketlens.llm.word_ids import WordIds

#: Ends each document.
END_ID = 2
#: Words encoded at once, and what stands between them.
GROUP, BETWEEN = 100, "\x01"
#: Blocks read at once.
STEP = 1024
FILES = "part long, path string, documents long, ids long"


def library_encoder(vocabulary: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes distinct words with the ``tokenizers`` library. They go in groups,
    as a call for each word would cost more than its encoding; a control
    character, which is a token of its own, stands between them."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def one(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    (between,) = one(BETWEEN)

    def encode(words: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        for start in range(0, len(words), GROUP):
            group = words[start : start + GROUP]
            text = f" {BETWEEN} ".join(group)
            if text.count(BETWEEN) >= len(group):
                out.extend(map(one, group))
                continue
            ids = one(text)
            begin = 0
            for _ in group[1:]:
                end = ids.index(between, begin)
                out.append(ids[begin:end])
                begin = end + 1
            out.append(ids[begin:])
        return out

    return encode


@lru_cache(maxsize=1)
def library_ids(vocabulary: str) -> WordIds:
    """Words known to a Python worker, kept over its tasks."""
    return WordIds(library_encoder(vocabulary), np.uint32)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path there."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if ":/" in path else (fs.LocalFileSystem(), path)


class TokenFile:
    """A file being written; whole blocks leave memory at once."""

    def __init__(self, path: str):
        system, place = opened(path)
        self.out = system.open_output_stream(place)
        self.at, self.count = 0, 0
        self.starts: list[int] = []
        self.documents: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.rest = np.empty(0, np.uint32)

    def add(self, documents: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.documents.append(documents)
        self.sizes.append(sizes)
        self.count += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self.write(ids[:whole])
        self.rest = ids[whole:]

    def write(self, ids: np.ndarray) -> None:
        blocks = compress(ids)
        for block in blocks:
            self.starts.append(self.at)
            self.at += len(block)
        self.out.write(b"".join(blocks))

    def close(self) -> None:
        self.write(self.rest)
        documents, sizes = np.concatenate(self.documents), np.concatenate(self.sizes)
        for table in (np.array(self.starts), documents, sizes, np.array([len(self.starts), len(documents)])):
            self.out.write(table.astype("<i8").tobytes())
        self.out.close()


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents with the ``tokenizers`` library and write their ids,
    each document's followed by id 2, to files under ``folder`` in ascending
    order of ``doc_id``. Returns one row per file, in their order by ``part``.

    Null and empty texts have only the end id; rows without an id are left out;
    repeated rows are all written, in any order among them; an empty table gives
    no files; further columns are not read. Texts are sorted by Spark in ranges,
    one task writes one file, and memory is bounded by a batch or the longest
    text. A repeated task writes a new file, and only files in the result count.

    vocabulary: content of a ``tokenizers`` JSON file whose splitter breaks at
    blanks, by default the one under TOKENIZER_DIR.
    """
    content = vocabulary or vocabulary_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, file = library_ids(content), TaskContext.get().partitionId(), None
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in text_slices(batches):
            flat, starts = known.ids(pc.fill_null(batch.column("text"), ""))
            file = file or TokenFile(path)
            file.add(batch.column("doc_id").to_numpy(), np.insert(flat, starts[1:], END_ID), np.diff(starts) + 1)
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [sum(map(len, file.documents))], "ids": [file.count]})

    system, place = opened(folder)
    system.create_dir(place, recursive=True)
    ordered = identified(docs).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, FILES), "token-files")


def documents_of(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The documents of a file in turn: their ids, token counts and tokens, a
    number of blocks at a time."""
    system, place = opened(path)
    with system.open_input_file(place) as file:
        end = file.size() - 16
        blocks, documents = np.frombuffer(file.read_at(16, end), "<i8").tolist()
        tables = np.frombuffer(file.read_at(8 * (blocks + 2 * documents), end - 8 * (blocks + 2 * documents)), "<i8")
        begins = np.append(tables[:blocks], end - 8 * (blocks + 2 * documents))
        names, sizes = tables[blocks : blocks + documents], tables[blocks + documents :]
        ends = np.cumsum(sizes)
        done = before = 0
        parts: list[np.ndarray] = []
        for first in range(0, blocks, STEP):
            last = min(first + STEP, blocks)
            data = file.read_at(int(begins[last] - begins[first]), int(begins[first]))
            parts.append(expand(data, begins[first:last] - begins[first]))
            whole = int(np.searchsorted(ends, min(last * BLOCK, ends[-1]), "right"))
            if whole > done:
                ids = np.concatenate(parts)
                used = int(ends[whole - 1]) - before
                yield names[done:whole], sizes[done:whole], ids[:used]
                parts, done, before = [ids[used:]], whole, before + used


def read_tokens(files: DataFrame) -> DataFrame:
    """The documents in the files of ``write_tokens``: ``doc_id``, ``start`` (the
    ids of all documents before it, over all files), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit numbers.

    One task reads one file at a time. Only the files' sizes, a row for each, are
    summed in one place."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(files.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0))), "token-places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                for names, sizes, ids in documents_of(path):
                    ends = np.cumsum(sizes)
                    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
                    offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int64))
                    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(names), [None, offsets, data]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(start + ends - sizes), pa.array(sizes), tokens], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return placed.select("path", "first").repartitionByRange(max(1, files.count()), "first").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files for training, read
    them back, and report where each document lies, with a checksum."""
    files = write_tokens(read_table(spark, folder, "documents"), f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}")
    return read_tokens(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
