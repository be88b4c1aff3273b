"""Finding secrets (keys, tokens, passwords) that were pasted into texts.

Loose patterns find every long run of key characters, and whatever is assigned
to a credential's name. Most are no secrets, so a random forest, trained on labelled findings, removes the false ones.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored, text_slices, texts, vocabulary_text

FINDING = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")
#: Words that tell what a finding is, beside it or in its document's path.
HINTS = (
    frozenset("secret token password passwd pwd key apikey credential credentials auth bearer private access".split()),
    frozenset("sha md5 hash checksum digest commit revision integrity uuid guid id".split()),
    frozenset("example sample dummy fake placeholder your test tests mock fixture doc docs".split()),
    frozenset("http https www com org net html path file image jpg png".split()),
)
NAME = r"(?i:secret|token|passw(?:or)?d|pwd|credential|(?:api|access|private|auth)[_-]?key)[\w-]{0,20}[\"']?\s{0,3}[:=]{1,2}>?\s{0,3}"
NAMED = re.compile(NAME + "[\"']?$")
ASSIGNED = re.compile(NAME)
#: A value ends at its closing quote; without quotes at a blank or before the next name.
QUOTED = {q: re.compile(rf"{q}((?:\\.|[^\\{q}\n])+){q}") for q in "\"'"}
PLAIN = re.compile(r"[\"']?((?:(?![&;,][\w.-]+=)\S)+)")
LETTERS = re.compile(r"[a-z]{4,}")
#: Characters read on either side of a finding.
AROUND = 60
#: Vowels, consonants, capitals, digits, others.
KINDS = np.array([3 if 48 <= b < 58 else 2 if 65 <= b < 91 else 4 if not 97 <= b < 123 else 0 if chr(b) in "aeiouy" else 1 for b in range(256)])
#: Features of the finding itself: transitions, length, entropy, coverage.
OWN = 25 + 3
CONTEXT = 2 * len(HINTS) + 2
#: Labelled findings of either kind that the forest learns from, at most.
SAMPLE = 5_000


def dictionary(path: str | None = None) -> frozenset[str]:
    """Words of four to twelve letters in the tokenizer's vocabulary."""
    vocabulary = json.loads(vocabulary_text(path))["model"]["vocab"]
    return frozenset(w for x in vocabulary for w in [re.sub("^[^a-z]+|[^a-z]+$", "", x.lower())] if LETTERS.fullmatch(w) and len(w) <= 12)


def coverage(value: str, words: frozenset[str]) -> float:
    """Share of the characters in dictionary words, the longest first from the left."""
    covered = 0
    for run in LETTERS.findall(value.lower()):
        at = 0
        while at <= len(run) - 4:
            size = next((n for n in range(min(12, len(run) - at), 3, -1) if run[at : at + n] in words), 0)
            covered += size
            at += size or 1
    return covered / len(value)


def entropy(value: str) -> float:
    """Bits per character."""
    counts = np.bincount(np.frombuffer(value.encode(), np.uint8))
    shares = counts[counts > 0] / counts.sum()
    return float(-(shares * np.log2(shares)).sum())


def hints(text: str) -> list[float]:
    found = set(re.findall("[a-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", text).replace("_", " ").lower()))
    return [float(not found.isdisjoint(group)) for group in HINTS]


def features(value: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    kinds = KINDS[np.frombuffer(value.encode(), np.uint8)]
    transitions = np.bincount(kinds[:-1] * 5 + kinds[1:], minlength=25) / max(1, len(kinds) - 1)
    beside = [float(bool(re.search(r"[:=]\s*[\"']?$", before))), float(before[-1:] in "\"'" and before[-1:] == after[:1] != "")]
    return [*transitions.tolist(), float(np.log2(len(value))), entropy(value), coverage(value, words), *hints(f"{before} {after}"), *hints(path), *beside]


def clear_label(value: str, before: str, after: str) -> int | None:
    """1 for a mixed, varied value assigned to a credential's name, 0 for plain
    words, numbers, rules and parts of addresses, none for doubtful findings."""
    mixed = re.search("[0-9]", value) and re.search("[A-Za-z]", value)
    if mixed and NAMED.search(before) and entropy(value) >= 3:
        return 1
    if not mixed or before[-1:] in ("@", ".") or "://" in before.rsplit(" ", 1)[-1] or after[:1] == "@":
        return 0
    return None


def candidates(text: str) -> list[tuple[int, int]]:
    """Where long runs of key characters stand, and values of any length and
    characters that follow a credential's name. A value without blanks takes
    the place of the runs inside it."""
    runs, named = [m.span() for m in FINDING.finditer(text)], set()
    for m in ASSIGNED.finditer(text):
        quoted = QUOTED.get(text[m.end() : m.end() + 1])
        found = quoted and quoted.match(text, m.end())
        if found:
            named.add(found.span(1))
        elif found := PLAIN.match(text, m.end()):
            value = found[1].rstrip(".,;)]}>\"'")
            if value:
                named.add((found.start(1), found.start(1) + len(value)))
    whole = sorted(span for span in named if not re.search(r"\s", text[slice(*span)]))
    starts = [a for a, _ in whole]
    for a, b in runs:
        i = bisect_right(starts, a) - 1
        if i < 0 or whole[i][1] < b:
            named.add((a, b))
    return sorted(named)


def findings(docs: DataFrame, words: frozenset[str], path: str = "source") -> DataFrame:
    """Every candidate in the whole texts: ``doc_id``,
    ``start`` and ``end`` in code points, ``features`` and a clear ``label``."""
    place = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), place.alias("path"), F.col("text").cast("string").alias("text"))
    dictionary_words = docs.sparkSession.sparkContext.broadcast(words)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("features", pa.list_(pa.float64())), ("label", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for doc, place, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "path"), texts(batch)):
                for a, b in candidates(text):
                    before, after = text[max(0, a - AROUND) : a], text[b : b + AROUND]
                    found.append((doc, a, b, features(text[a:b], before, after, place, dictionary_words.value), clear_label(text[a:b], before, after)))
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)
                        found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)

    return rows.mapInArrow(run, "doc_id long, start long, end long, features array<double>, label int")


def train(found: DataFrame, sample: int = SAMPLE) -> RandomForestClassificationModel | None:
    """A forest from at most ``sample`` labelled findings of each kind, chosen
    by hash; none where one kind is missing.

    Each is learnt twice, once without its surroundings, so that a secret is
    also known where nothing names it."""
    order = [F.xxhash64("doc_id", "start"), "doc_id", "start"]
    kinds = [found.where(F.col("label") == k).orderBy(*order).limit(sample) for k in (0, 1)]
    if any(k.isEmpty() for k in kinds):
        return None
    rows = kinds[0].unionByName(kinds[1]).select(F.col("label").cast("double").alias("label"), "features")
    alone = rows.withColumn("features", F.concat(F.slice("features", 1, OWN), F.array_repeat(F.lit(0.0), CONTEXT)))
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, minInstancesPerNode=2, seed=11)
    return forest.fit(rows.unionByName(alone).withColumn("features", array_to_vector("features")))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", words: frozenset[str] | None = None) -> DataFrame:
    """Per finding ``doc_id``, ``start``, ``end`` (code points, end exclusive),
    ``probability`` and ``is_secret``.

    ``labelled`` holds verdicts on earlier findings (``doc_id``, ``start``,
    ``is_secret``); where it is silent, clear cases are labelled by rule. If
    no finding or every finding is labelled a secret there is nothing to tell
    apart, and a finding is a secret only if it is labelled so. Null and empty texts have no findings, a
    null path gives no hint, rows without an id are left out, repeated rows
    give repeated findings, and other columns are ignored."""
    found = findings(docs, dictionary() if words is None else words, path)
    if labelled is not None:
        verdicts = labelled.groupBy("doc_id", "start").agg(F.max(F.col("is_secret").cast("int")).alias("verdict"))
        found = found.join(verdicts, ["doc_id", "start"], "left").withColumn("label", F.coalesce("verdict", "label")).drop("verdict")
    found = stored(found, "findings")
    forest = train(found)
    if forest is None:
        scored = found.withColumn("p", F.coalesce("label", F.lit(0)).cast("double"))
    else:
        scored = forest.transform(found.withColumn("features", array_to_vector("features"))).withColumn("p", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "end", F.col("p").alias("probability"), (F.col("p") >= 0.5).alias("is_secret"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """What looks like a secret in the documents, and whether it is one."""
    return find_secrets(read_table(spark, folder, "documents"))
