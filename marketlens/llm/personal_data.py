"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import identified, read_table, text_slices, texts
from marketlens.llm.tagger import Tagger, classes

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Digits are taken whole, so that a long run of them is read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Where personal data can be: every kind has an @ or several digits.
HINT = re.compile(r"@|[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]")
#: Labelled documents that the tagger learns from, at most.
SAMPLE = 600
#: Characters in a window, and from one window to the next.
WINDOW, STEP = 48, 24

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: int, found: str) -> bool:
    """Whether a text of the right form can be what it looks like."""
    digits = "".join(c for c in found if "0" <= c <= "9")
    if kind == 1:
        return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in found.split("."))
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so that long words cost one reading."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        # What stands before a failed @ can't belong to a later one.
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the patterns and their checks find."""
    found = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    for kind, pattern in (((1, IP), (2, CARD)) if HINT.search(text) else ()) + (((3, PHONE),) if "+" in text else ()):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Surroundings of all hints, joined where they meet."""
    out: list[list[int]] = []
    for m in HINT.finditer(text):
        a, b = max(0, m.start() - STEP), min(len(text), m.end() + STEP)
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def windows(text: str, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a stretch and where they begin; blanks at its end."""
    starts = np.arange(0, max(1, b - a - WINDOW + STEP), STEP)
    padded = np.full(starts[-1] + WINDOW, 32, np.int64)
    padded[: b - a] = classes(text[a:b])
    return padded[starts[:, None] + np.arange(WINDOW)], starts


def learn(sample: list[str]) -> Tagger:
    """A tagger trained on the spans that the patterns label in these texts."""
    inputs, labels = [np.empty((0, WINDOW), np.int64)], [np.empty((0, WINDOW), np.int64)]
    for text in sample:
        tags = np.zeros(len(text) + 2 * WINDOW, np.int64)
        for kind, a, b in pattern_spans(text):
            tags[a:b] = kind + 1
        for a, b in stretches(text)[:20]:
            found, starts = windows(text, a, b)
            inputs.append(found)
            labels.append(tags[a + starts[:, None] + np.arange(WINDOW)] * (a + starts[:, None] + np.arange(WINDOW) < b))
    return Tagger().fit(np.concatenate(inputs), np.concatenate(labels))


def tagged_spans(tagger: Tagger, text: str) -> Iterator[Span]:
    """Runs of one tag. Where windows overlap their scores are averaged, and
    one path is chosen over the whole stretch."""
    for a, b in stretches(text):
        found, starts = windows(text, a, b)
        total, times = np.zeros((starts[-1] + WINDOW, 5)), np.zeros((starts[-1] + WINDOW, 1))
        for first in range(0, len(found), 2000):
            scores, _ = tagger.scores(found[first : first + 2000])
            for k, start in enumerate(starts[first : first + 2000]):
                total[start : start + WINDOW] += scores[:, k]
                times[start : start + WINDOW] += 1
        path = tagger.best_path((total / times)[: b - a])
        cuts = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:]):
            if path[start]:
                yield int(path[start]) - 1, a + int(start), a + int(end)


FORMS = (re.compile(rf"[{re.escape(''.join(sorted(LOCAL)))}]+@{DOMAIN.pattern}"), IP, CARD, PHONE)


def all_spans(tagger: Tagger, text: str, base: list[Span]) -> list[Span]:
    """The patterns' spans, and what the tagger finds beside them: a number
    that the patterns read as part of a longer, invalid one. It must have its
    kind's form and pass its check, and touches no other span."""
    out = list(base)
    for kind, a, b in tagged_spans(tagger, text):
        while a < b and text[a].isspace():
            a += 1
        while a < b and text[b - 1].isspace():
            b -= 1
        if all(b <= x or y <= a for _, x, y in out) and FORMS[kind].fullmatch(text, a, b) and valid(kind, text[a:b]):
            out.append((kind, a, b))
    return sorted(out)


def trained(docs: DataFrame) -> Tagger:
    """Learns from at most ``SAMPLE`` documents with hints, chosen by hash."""
    hints = docs.select(F.col("text").cast("string").alias("text")).where(F.col("text").rlike("@|[0-9]{3}") & (F.length("text") < 20_000))
    return learn([r.text for r in hints.orderBy(F.xxhash64("text"), "text").limit(SAMPLE).collect()])


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, the number of each kind that the patterns find,
    their spans as ``base`` and all spans, the tagger's too, as ``spans``.

    A span is kind:start:end in code points, ordered by kind and start. Null
    and empty texts have none; rows without an id are left out."""
    tagger = trained(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bodies = texts(batch)
            base = [pattern_spans(t) for t in bodies]
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in base], pa.int64()) for k in range(4)]
            spans = [written(all_spans(tagger, t, b)) for t, b in zip(bodies, base)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(map(written, base), pa.string()), pa.array(spans, pa.string())], ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    return identified(docs).mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def mask(docs: DataFrame) -> DataFrame:
    """The same rows with each span in ``text`` replaced by its kind in angle
    brackets; null texts stay null, other columns stay as they are."""
    tagger = trained(docs)

    def masked(text: str | None) -> str | None:
        spans = all_spans(tagger, text, pattern_spans(text)) if text else []
        end = len(text or "") + 1
        for kind, a, b in sorted(spans, key=lambda s: -s[1]):
            # Where patterns of two kinds overlap, both are covered.
            text, end = text[:a] + f"<{KINDS[kind]}>" + text[b:] if b <= end else text[:a] + f"<{KINDS[kind]}>" + text[end:], a
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(masked, batch.column(at).to_pylist()), batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document, with a digest of the
    patterns' spans to compare runs."""
    return find(read_table(spark, folder, "documents")).withColumn("base_sha256", F.sha2("base", 256)).drop("base")
