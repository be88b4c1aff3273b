"""Exact de-duplication by most-significant-byte radix partitioning."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import identified, read_table, text_slices

#: Leading bytes that choose the partition; inside it the splitting goes on.
LEAD = 256
#: Bytes of text that a task splits into groups at once, beside the texts of one run.
SLICE = 8_000_000


def radix_groups(bodies: list[str], rows: list[int], at: int = 0, width: int = 16) -> Iterator[list[int]]:
    """Split rows by successive characters of their texts until each group is a
    single row or its texts have ended; digits get wider as the groups shrink."""
    todo = [(rows, at, width)]
    while todo:
        rows, at, width = todo.pop()
        if len(rows) == 1:
            yield rows
            continue
        parts: dict[str, list[int]] = defaultdict(list)
        for row in rows:
            parts[bodies[row][at : at + width]].append(row)
        for digit, members in parts.items():
            if len(digit) < width:
                yield members
            else:
                todo.append((members, at + width, width * 4))


def best_rows(ids: list[int], chars: list[int], sizes: list[int], bodies: list[str]) -> tuple[list[int], list[int]]:
    """For every row the best row of its group (most characters, then smallest
    id) and the group's size."""
    best, total = [0] * len(ids), [0] * len(ids)
    for rows in radix_groups(bodies, list(range(len(ids)))):
        top = min(rows, key=lambda r: (-chars[r], ids[r]))
        size = sum(sizes[r] for r in rows)
        for row in rows:
            best[row], total[row] = top, size
    return best, total


def local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups inside each slice of a batch: the best row keeps the text and the
    size, so however many copies a text has, one text a slice travels. Lengths lead
    the bytes, as they differ more than first lines do."""
    for batch in text_slices(batches, "body", SLICE):
        ids, marks, chars, bodies = (batch.column(c).to_pylist() for c in ("doc_id", "mark", "chars", "body"))
        best, total = best_rows(ids, chars, [1] * len(ids), bodies)
        tops = [b == i for i, b in enumerate(best)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": ids,
                "mark": marks,
                "digest": batch.column("digest"),
                "best_id": [ids[b] for b in best],
                "chars": chars,
                "size": total,
                "body": [x if top else None for x, top in zip(bodies, tops)],
                "lead": [f"{len(x)}:{x[:LEAD]}" if top else str(ids[b]) for x, top, b in zip(bodies, tops, best)],
            },
            schema=LOCAL,
        )


def settled(table: pa.Table) -> pa.RecordBatch:
    """Groups among the rows that hold texts; the others pass as they are."""
    tops, rest = table.filter(pc.is_valid(table["body"])), table.filter(pc.is_null(table["body"]))
    ids, chars, sizes, bodies = (tops[c].to_pylist() for c in ("doc_id", "chars", "size", "body"))
    best, total = best_rows(ids, chars, sizes, bodies)
    none, marks = [None] * len(rest), tops["mark"].to_pylist()
    both = {c: tops[c].to_pylist() + rest[c].to_pylist() for c in ("doc_id", "mark", "digest")}
    keep = {"keep_id": [ids[b] for b in best] + none, "keep_mark": [marks[b] for b in best] + none, "group_size": total + none}
    return pa.RecordBatch.from_pydict(both | {"link": ids + rest["best_id"].to_pylist()} | keep, schema=SETTLED)


def joined_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups over all batches, from rows sorted by their leading bytes: each
    run of equal leads is split further, and no run is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in text_slices(batches, "body", SLICE):
        leads = batch.column("lead")
        last = pc.index(pc.equal(leads, leads[len(leads) - 1]), True).as_py()
        if waiting and (last or leads[0] != waiting[-1].column("lead")[0]):
            head = leads[0] == waiting[-1].column("lead")[0]
            cut = pc.index(pc.not_equal(leads, leads[0]), True).as_py() if head else 0
            yield settled(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting, batch, last = [], batch.slice(cut), last - cut
        if last:
            yield settled(pa.Table.from_batches([batch.slice(0, last)]))
        waiting.append(batch.slice(last))
    if waiting:
        yield settled(pa.Table.from_batches(waiting))


ROW = [("doc_id", pa.int64()), ("mark", pa.int64()), ("digest", pa.string())]
LOCAL = pa.schema([*ROW, ("best_id", pa.int64()), ("chars", pa.int64()), ("size", pa.int64()), ("body", pa.string()), ("lead", pa.string())])
SETTLED = pa.schema([*ROW, ("link", pa.int64()), ("keep_id", pa.int64()), ("keep_mark", pa.int64()), ("group_size", pa.int64())])


def exact_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they are the same after removing blanks; null and
    empty texts are equal to each other. Returns one row per input row with an
    id: ``doc_id``, ``keep_id`` (the document with most characters, then the
    smallest id), ``group_size``, ``kept`` (true for every copy of the row that
    stays), ``text_sha256`` of the text without blanks, and ``mark``, a hash of
    the text. No digest decides equality. Ids may repeat; an empty table gives no
    rows.

    Texts are first split inside slices of a few megabytes, so one text per slice
    and group is shuffled, by its leading bytes; the copies that it stands for travel
    as ids and meet its answer in a second shuffle, at most a slice of them per key.
    """
    text = F.coalesce("text", F.lit(""))
    rows = identified(docs).select("doc_id", F.xxhash64("text").alias("mark"), F.length(text).cast("long").alias("chars"), F.translate(text, " \t\n\x0b\x0c\r", "").alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    row = "doc_id long, mark long, digest string"
    local = rows.mapInArrow(local_groups, f"{row}, best_id long, chars long, size long, body string, lead string")
    found = local.repartition("lead").sortWithinPartitions("lead").mapInArrow(joined_groups, f"{row}, link long, keep_id long, keep_mark long, group_size long")
    same = Window.partitionBy("link", "digest")
    found = found.withColumn("keep", F.max(F.when(F.col("keep_id").isNotNull(), F.struct("keep_id", "keep_mark", "group_size"))).over(same))
    kept = (F.col("doc_id") == F.col("keep.keep_id")) & (F.col("mark") == F.col("keep.keep_mark"))
    return found.select("doc_id", "keep.keep_id", "keep.group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"), "mark")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays, with a digest of the
    text without blanks for lookups in later batches."""
    return exact_groups(read_table(spark, folder, "documents")).drop("mark")
