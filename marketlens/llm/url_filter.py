"""Filtering pages by their URL: host and path rules, and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table

#: (host, path): what becomes of pages there; the longest rule that fits wins.
RULES = {
    ("org", "/"): "allow",
    ("example.org", "/es/"): "block",
    ("example.org", "/en/1"): "block",
    ("com", "/fr/"): "allow",
    ("com", "/de/"): "block",
}
#: One of these in a URL is enough to reject it.
STRICT = ("adult", "casino", "casinos", "escort", "escorts", "hentai", "porn", "porno", "pornhub", "sexcam", "spam", "viagra", "xxx")
#: Each of these is harmless alone; two different ones reject a URL.
SOFT = ("ads", "bet", "bets", "betting", "bonus", "cheap", "dating", "farm", "free", "gambling", "jackpot", "loan", "loans", "lottery", "nude", "pills", "poker", "replica", "sex", "slots", "track", "tracker", "warez", "win")
ENOUGH = 2


def automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), 1))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), ENOUGH))
    found.make_automaton()
    return found


def weight(url: str, terms: ahocorasick.Automaton) -> int:
    """Weight of the different terms that stand in a URL as whole words."""
    url = url.lower()
    seen = {}
    for end, (term, value) in terms.iter(url) if len(terms) else ():
        begin = end + 1 - len(term)
        if not (begin and url[begin - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            seen[term] = value
    return sum(seen.values())


def fitting_rule(host: str, path: str, rules: Mapping[tuple[str, str], str], paths: Sequence[int]) -> tuple[str, str] | None:
    """The longest rule for the host or a domain above it and a path that the
    page's begins with; rules are looked up, so many of them cost no more."""
    best, labels = None, host.split(".")
    for i in range(len(labels)):
        name = ".".join(labels[i:])
        for size in paths:
            rule = (name, path[:size])
            if len(rule[1]) == size and rule in rules and (best is None or len(name) + size > len(best[0] + best[1])):
                best = rule
    return best


def judge_urls(pages: DataFrame, rules: Mapping[tuple[str, str], str] = RULES, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> DataFrame:
    """Allow or block each page by its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``term_weight`` and ``verdict``. A rule decides where one fits; else one
    strict term or two different soft ones block the page. Terms count as whole
    words anywhere in the URL. A null URL, or one without ``://``, has an empty
    host and path; repeated rows are judged alike.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    rows = pages.select("page_id", url.alias("url"), F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    rules, paths = dict(rules), sorted({len(path) for _, path in rules}, reverse=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(strict, soft)
        for batch in batches:
            urls, hosts, found = (batch.column(c).to_pylist() for c in ("url", "host", "path"))
            fits = [fitting_rule(h, p, rules, paths) for h, p in zip(hosts, found)]
            weights = [weight(u, terms) for u in urls]
            verdicts = [rules[r] if r else "block" if w >= ENOUGH else "allow" for r, w in zip(fits, weights)]
            columns = [batch.column("page_id"), batch.column("host"), batch.column("path"), pa.array(["".join(r) if r else None for r in fits], pa.string()), pa.array(weights, pa.int64()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "term_weight", "verdict"])

    return rows.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, term_weight long, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch or keep, judged by URL alone."""
    return judge_urls(read_table(spark, folder, "pages"))
