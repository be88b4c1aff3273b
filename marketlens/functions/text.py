"""Text comparison that ignores letter case, accents and trailing blanks.

Place names, states, categories, statuses and payment types arrive spelled in
several ways (``São Paulo``, ``SAO PAULO``, ``sao paulo ``).  Jobs that group or
match on such text use :func:`fold_text`, a plain binary string, so Spark keeps
hash aggregation, hash joins and map-side combining.  Stored values are never
changed; a merged group is labelled with :func:`spelling_label`.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks whose letters may carry diacritics: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
# Combining diacritical marks, dropped when text arrives decomposed.
_COMBINING_MARKS = range(0x0300, 0x0370)


def _accent_table() -> tuple[str, str]:
    """Map every Latin letter with diacritics to its ASCII base letter.

    The table follows Unicode canonical decomposition: a letter whose NFD form
    is an ASCII letter followed only by combining marks maps to that letter.
    Combining marks themselves map to nothing, so ``translate`` removes them.
    """
    source, target = [], []
    for block in _LATIN_BLOCKS:
        for code in block:
            char = chr(code)
            parts = unicodedata.normalize("NFD", char)
            if (
                len(parts) > 1
                and parts[0].isascii()
                and all(unicodedata.combining(p) for p in parts[1:])
            ):
                source.append(char)
                target.append(parts[0])
    marks = "".join(chr(code) for code in _COMBINING_MARKS)
    return "".join(source) + marks, "".join(target)


ACCENTED, UNACCENTED = _accent_table()


def fold_text(col: Column | str) -> Column:
    """Comparison key: trailing blanks removed, lower case, accents stripped.

    NULL stays NULL, so NULL text forms its own group when grouped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(F.rtrim(c)), ACCENTED, UNACCENTED)


def fold_literal(value: str) -> str:
    """The :func:`fold_text` key of a Python string, for comparisons."""
    decomposed = unicodedata.normalize("NFD", value.rstrip(" ").lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def same_text(col: Column | str, value: str) -> Column:
    """True when ``col`` equals ``value`` ignoring case, accents and trailing
    blanks; false (never NULL) otherwise.

    The exact comparison runs first, so rows already spelled like ``value``
    skip the folding work.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c == F.lit(value)) | (fold_text(c) == F.lit(fold_literal(value))), F.lit(False))


def in_texts(col: Column | str, values: list[str]) -> Column:
    """True when ``col`` matches one of ``values`` ignoring case, accents and
    trailing blanks; NULL when ``col`` is NULL."""
    return fold_text(col).isin([fold_literal(v) for v in values])


def spelling_label(col: Column | str) -> Column:
    """Aggregate: the most frequent spelling of a merged text group, trailing
    blanks removed; ties go to the smallest spelling in binary order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.mode(F.rtrim(c), deterministic=True)


def trimmed_width(col: Column | str) -> Column:
    """Length in characters once trailing blanks are removed (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))
