"""Packing documents into training sequences of several lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import identified, read_table, vocabulary_text
from marketlens.llm.tokenizing import encoded

#: Context sizes; a document goes to the smallest that holds it.
TIERS = (512, 1024, 2048, 4096)
#: Tokens in one training step; each step has sequences of one length.
STEP_TOKENS = 1 << 16
END_ID = 2
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long, step long"


class Packer:
    """Fills sequences of each tier exactly, cutting documents where needed.

    A piece is (doc_id, start, ids, tokens of the whole document). ``rows`` are
    pieces with their place: sequence number, offset, sequence length, step.
    """

    def __init__(self, first: int):
        self.next, self.first = first, first
        self.waiting: dict[int, list[tuple]] = {t: [] for t in TIERS}
        self.tokens = dict.fromkeys(TIERS, 0)
        self.made: dict[int, int] = {}
        self.rows: list[tuple] = []

    def route(self, piece: tuple) -> None:
        """Put a piece into its tier; whole long windows leave at once."""
        doc, start, ids, total = piece
        while len(ids) > TIERS[-1]:
            self.emit([(doc, start, ids[: TIERS[-1]], total)], TIERS[-1])
            start, ids = start + TIERS[-1], ids[TIERS[-1] :]
        if len(ids):
            tier = next(t for t in TIERS if t >= len(ids))
            self.waiting[tier].append((doc, start, ids, total))
            self.tokens[tier] += len(ids)

    def take(self, tier: int, most: int) -> tuple:
        """The newest piece of a tier, cut to ``most`` tokens; the rest waits."""
        doc, start, ids, total = self.waiting[tier].pop()
        self.tokens[tier] -= len(ids)
        if len(ids) > most:
            self.route((doc, start + most, ids[most:], total))
        return doc, start, ids[:most], total

    def fill(self, size: int, tiers: tuple[int, ...]) -> None:
        """One sequence of ``size`` tokens: the longest waiting piece that fits,
        again and again; when none fits whole, the shortest tier's is cut."""
        pieces, gap = [], size
        while gap:
            able = [t for t in reversed(tiers) if self.waiting[t]]
            tier = next((t for t in able if len(self.waiting[t][-1][2]) <= gap), able[-1])
            pieces.append(self.take(tier, gap))
            gap -= len(pieces[-1][2])
        self.emit(pieces, size)

    def emit(self, pieces: list[tuple], size: int) -> None:
        count = self.made.get(size, 0)
        self.made[size] = count + 1
        # Steps of one length and as many tokens; the length keeps them apart.
        step = self.first + (count // max(1, STEP_TOKENS // size)) * 16 + size.bit_length()
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, self.next, offset, size, step))
            offset += len(ids)
        self.next += 1

    def pack(self) -> None:
        """Long windows first, their gaps filled from shorter tiers; then what
        waits in each shorter tier goes into sequences of that length."""
        for i in reversed(range(len(TIERS))):
            below = TIERS[: i + 1]
            while self.waiting[TIERS[i]] and sum(self.tokens[t] for t in below) >= TIERS[i]:
                self.fill(TIERS[i], below)

    def finish(self) -> None:
        """What is left goes into sequences whose lengths are powers of two, so
        none needs padding."""
        self.pack()
        while left := sum(self.tokens.values()):
            self.fill(min(TIERS[-1], 1 << (left.bit_length() - 1)), TIERS)

    def batch(self) -> pa.RecordBatch:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        columns = list(zip(*self.rows)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of 512 to 4096 tokens without padding.

    A document's ids are those of its text (null: empty) followed by the end
    id 2. One row per piece: the document, the piece's start and ``ids`` (little
    endian, four bytes each), its sequence and offset there, the sequence's
    length, and the training step: steps hold as many tokens each and
    sequences of one length. Each task packs its own documents, so nothing is
    shuffled and memory is bounded by a batch; what doesn't fill a sequence
    waits for the next batch, and the last rest of a task makes shorter
    sequences, whose lengths are powers of two. An empty table gives no rows.
    """
    content = vocabulary or vocabulary_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40)
        end = np.array([END_ID], np.uint16)
        for batch, flat, starts in encoded(batches, content):
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), starts.tolist(), starts[1:].tolist()):
                packer.route((doc, 0, np.concatenate([flat[a:b], end]), b - a + 1))
            packer.pack()
            yield packer.batch()
        packer.finish()
        yield packer.batch()

    return identified(docs).mapInArrow(run, SCHEMA)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training
    sequences, with a checksum of its ids to verify the written data."""
    return pack(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
