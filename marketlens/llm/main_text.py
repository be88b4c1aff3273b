"""Main text of web pages: markup first, then what pages of one host repeat."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, stored, text_slices, texts
from marketlens.llm.words import Words, mixed, window_hashes

#: Quotes count only after "="; a tag or comment without an end takes the rest of the page.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
ASIDE = frozenset(["nav", "header", "footer", "aside", "form", "button", "select", "iframe", "svg"])
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: An element with one of these as a class, id or role is not main text,
#: also with words that only say where it is or what it looks like.
SIDE = frozenset("ad ads advert adverts advertisement banner comment comments cookie cookies footer menu nav navigation newsletter notice promo related share sidebar sponsored".split())
PLACE = frozenset("area bar block bottom box buttons container left links list main page primary right secondary section site top widget wrapper".split())
INLINE = frozenset("a abbr b bdi bdo br cite code em font i img kbd mark q s samp small span strong sub sup time u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Start tags that end an open p.
ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: Elements that a start tag ends if they are open in the same list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}} | dict.fromkeys(["tbody", "thead", "tfoot"], {"tbody", "thead", "tfoot"})
CELLS = frozenset(["td", "th", "caption"])
SCOPES = frozenset("ul ol menu dl table select button object svg math".split())
#: Words that pages of a host must share in a row.
REPEAT = 8


def beside(attributes: str) -> bool:
    """Whether a class, id or role says that the element is not main text:
    ``site-footer`` does, ``no-sidebar`` and ``share-price`` don't."""
    for found in NAMES.finditer(attributes):
        for name in "".join(x or "" for x in found.groups()).lower().split():
            words = set(re.split("[-_]+", name))
            if words & SIDE and words <= SIDE | PLACE:
                return True
    return False


def ended(tree: list[str], opened: Counter[str], name: str, ends: bool) -> int:
    """How many of the open elements stay open when this tag comes.

    opened: how often each name is in ``tree``, to search only for what is there."""
    if not any(opened[x] for x in ((name,) if ends else ENDS.get(name, set()) | ({"p"} if name in ENDS_P else set()))):
        return len(tree)
    if ends:
        for i in range(len(tree) - 1, -1, -1):
            if tree[i] == name:
                return i
            if name in INLINE and tree[i] not in INLINE:
                break
        return len(tree)
    stay, part = len(tree), name in CELLS or name in ("tr", "tbody", "thead", "tfoot")
    if name in ENDS_P:
        for i in range(len(tree) - 1, -1, -1):
            if tree[i] == "p":
                stay = i
            if tree[i] not in INLINE:
                break
    for i in range(stay - 1, -1, -1) if name in ENDS else ():
        if tree[i] in ENDS[name]:
            return i
        if tree[i] == "table" or not part and (tree[i] in SCOPES or tree[i] in CELLS):
            break
    return stay


def blocks(page: str) -> list[tuple[bool, str]]:
    """Blocks of text, each with whether it stands in an article."""
    out: list[tuple[bool, str]] = []
    parts: list[str] = []
    tree: list[str] = []  # open elements; those from ``skip`` on are left out
    opened: Counter[str] = Counter()
    skip, inside, at = -1, 0, 0
    named = seen = False  # left out for its name only; the page's article has begun
    held = (-1, -1)  # a left-out element around the article, and the article

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((inside > 0, text))

    for m in TAG.finditer(page):
        if skip < 0:
            parts.append(page[at : m.start()])
        at, name, ends = m.end(), (m[3] or "").lower(), bool(m[2])
        if not name:
            continue
        stay = ended(tree, opened, name, ends)
        opened.subtract(tree[stay:])
        del tree[stay:]
        if len(tree) <= skip:
            skip = -1
        if len(tree) <= held[1]:  # the article is over, what is around it isn't
            close()
            skip, inside, held = held[0] if len(tree) > held[0] else -1, 0, (-1, -1)
            if ends:
                continue
        # Only drawings and formulas can close themselves.
        opens = not ends and name not in VOID and not (m[4].endswith("/") and (name in ("svg", "math") or "svg" in tree or "math" in tree))
        article = name in ("article", "main")
        if skip >= 0 and named and article and opens and not seen:
            skip, held = -1, (skip, len(tree))
        if skip < 0:
            if name not in INLINE:
                close()
            elif name == "br":
                parts.append(" ")
            aside = opens and name in ASIDE and not (name == "header" and inside)
            # Once the article has begun, further ones can be readers' comments.
            if aside or opens and name not in ("html", "body") and (seen or not article) and beside(m[4]):
                skip, named = len(tree), not aside
            elif article:
                inside, seen = max(0, inside + (-1 if ends else 1)), True
        if opens:
            tree.append(name)
            opened[name] += 1
    if skip < 0:
        parts.append(page[at:])
    close()
    return out


def loose_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of ``REPEAT`` words outside the articles: its hash within the
    host, its page's hash and where it starts."""
    for batch in text_slices(batches, "loose", 4_000_000):
        words = Words(pa.array(texts(batch, "loose"), pa.large_string()))
        runs = window_hashes(words.hashes(), REPEAT)
        at = np.flatnonzero(words.doc[: len(runs)] == words.doc[REPEAT - 1 :]) if len(runs) else np.empty(0, np.int64)
        rows = words.doc[at]
        hosts = Words(pa.array([f"host:{h}" for h in texts(batch, "host")], pa.large_string()))
        host = hosts.hashes(hosts.offsets[:-1], hosts.offsets[1:])
        for i in range(0, len(at), 100_000):
            part, row = at[i : i + 100_000], rows[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(mixed(runs[part] + host[row]).view(np.int64)), batch.column("page").take(pa.array(row)), pa.array(part - words.first[row])], ["run", "page", "start"])


def without_runs(inside: list[bool], found: list[str], starts: list[int] | None) -> str:
    """The blocks, joined, without the runs that start at these loose words."""
    if not starts:
        return "\n\n".join(found)
    gone = {i for a in starts for i in range(a, a + REPEAT)}
    kept, at = [], 0
    for own, block in zip(inside, found):
        if not own:
            words = block.split(" ")
            block = " ".join(w for i, w in enumerate(words, at) if i not in gone)
            at += len(words)
        kept += [block] if block else []
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page: its blocks without
    menus, notices, adverts, forms, comments and the like, joined by an empty line.

    Articles stay whole; of the rest, a run of words goes if pages of the host
    repeat it that differ in what is left of them. Copies of a page count as
    one, and a page of which nothing would be left doesn't count, so neither
    loses its text to the other.
    Equal runs of words of all pages of a host meet by their hash, so a host's
    size makes no difference. Null and empty pages have an empty text; pages
    without a URL count as one host."""
    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), "://([^/?#]*)", 1)
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), F.col("html").cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [blocks(t) for t in texts(batch, "html")]
            inside = pa.array([[own for own, _ in f] for f in found], pa.list_(pa.bool_()))
            loose = pa.array([" ".join(t for own, t in f if not own) for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), inside, pa.array([[t for _, t in f] for f in found], pa.list_(pa.string())), loose], [*names, "inside", "blocks", "loose"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(without_runs, *(batch.column(c).to_pylist() for c in ("inside", "blocks", "starts")))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), batch.column("page"), pa.array(found, pa.string())], ["page_id", "url", "page", "text"])

    def finished(starts: DataFrame, how: str) -> DataFrame:
        """Pages with text outside articles; the others need no comparison."""
        return joined(split.where("loose != ''").join(starts.groupBy("page").agg(F.collect_set("start").alias("starts")), "page", how))

    def joined(found: DataFrame) -> DataFrame:
        return found.select("page_id", "url", "page", "inside", "blocks", "starts").mapInArrow(finish, f"page_id {kind}, url string, page long, text string")

    def differing(rows: DataFrame, column: str) -> DataFrame:
        """Runs with several values. Each task sends one row for a run, however many pages have it."""
        return rows.groupBy("run").agg(F.min(column).alias("low"), F.max(column).alias("high")).where("low < high").select("run")

    names = ["page_id", "url", "host"]
    split = stored(rows.mapInArrow(run, f"page_id {kind}, url string, host string, inside array<boolean>, blocks array<string>, loose string").withColumn("page", F.xxhash64("host", "inside", "blocks")), "page-blocks")
    runs = stored(split.where("loose != ''").select("host", "page", "loose").mapInArrow(loose_runs, "run long, page long, start long"), "page-runs")
    shared = stored(runs.join(differing(runs, "page"), "run"), "shared-runs")
    left = finished(shared, "inner").where("text != ''").select("page", F.xxhash64("text").alias("left")).distinct()
    repeated = differing(shared.join(left, "page"), "left")
    whole = joined(split.where("loose = ''").withColumn("starts", F.lit(None).cast("array<long>")))
    return finished(shared.join(repeated, "run"), "left").unionByName(whole).drop("page")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages, ready to become documents."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
