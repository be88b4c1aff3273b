"""Byte-pair encoding of words by walking a trie of their shared prefixes.

A vocabulary of the "word ends marked with ``</w>``" kind encodes each word on
its own. The encoding of a prefix is fixed by its last token: it is the token
``t`` that ends the prefix such that the token before it (the last token of the
prefix without ``t``) and ``t`` stay apart when the two are encoded together.
So one state, the last token, is kept per trie node, and following the states
backwards gives the whole encoding. Words that begin alike share those states
and the shared part is encoded once.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import regex

#: What the vocabulary's splitter treats as one piece; white space is dropped.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    visible Latin-1 characters stand for themselves, the rest follow 255."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Token ids of words under one vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, vocabulary: str):
        """vocabulary: the content of the tokenizer's JSON file."""
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for table in (self.ids, self.special):
            for token, i in table.items():
                self.tokens[i] = token
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        # A token that its own merges don't rebuild never appears.
        whole = {t for t in self.ids if self.merge(self.split(t)) == [t]}
        self.inner = {t: self.ids[t] for t in whole if not t.endswith(END)}
        self.final = {t[: -len(END)]: self.ids[t] for t in whole if t.endswith(END)}
        made = {left + right: (left, right) for left, right in reversed(self.rank)}
        self.edges = [tuple(self.edge(t, made, side) for side in (1, 0)) if t in whole else ((), ()) for t in self.tokens]
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.apart: dict[int, bool] = {}

    def split(self, token: str) -> list[str]:
        """Single symbols of a token, the last with the word end if it has one."""
        if token.endswith(END) and token != END:
            body = token[: -len(END)]
            return [*body[:-1], body[-1] + END]
        return list(token)

    def merge(self, parts: list[str]) -> list[str]:
        """Join neighbours, best-ranked pair first and leftmost among equals."""
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), 1 << 30))
            if (parts[best], parts[best + 1]) not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def edge(self, token: str, made: dict[str, tuple[str, str]], side: int) -> list[tuple[str, int]]:
        """The parts that stand at one end of a token (0 left, 1 right) while it
        is put together, smallest first, each with the rank of the merge that
        takes it up (beyond all ranks for the token itself)."""
        out = [(token, len(self.rank))]
        while token in made:
            pair = made[token]
            token = pair[side]
            out.append((token, self.rank[pair]))
        return out[::-1]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens, encoded together, come out as these two.

        Merges happen in order of rank, so the parts that meet at the border
        are followed upwards until a merge across it comes first."""
        ends, begins, rank, i, j = self.edges[left][0], self.edges[right][1], self.rank, 0, 0
        known = True
        while known:
            (a, until_a), (b, until_b) = ends[i], begins[j]
            across = rank.get((a, b))
            if across is not None and across < until_a and across <= until_b:
                known = False
            elif i + 1 == len(ends) and j + 1 == len(begins):
                break
            elif until_a <= until_b:
                i += 1
            else:
                j += 1
        if len(self.apart) > 400_000:
            self.apart.clear()
        self.apart[left << 20 | right] = known
        return known

    def encode_sorted(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, given as byte symbols in sorted order.

        Sorted order is the depth-first order of the trie: ``tokens`` and
        ``starts`` hold the states on the path to the current word (the last
        token of each prefix, and where it begins), and a word keeps those of
        the prefix that it shares with the word before it.
        """
        inner, final, apart, longest = self.inner.get, self.final.get, self.apart.get, self.longest
        out: list[list[int]] = []
        tokens: list[int] = []
        starts: list[int] = []
        before = ""
        for word in words:
            size = len(word)
            if (token := final(word)) is not None:
                out.append([token])
                continue
            shared, most = 0, min(len(tokens), size - 1)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del tokens[shared:], starts[shared:]
            before = word
            for end in range(shared + 1, size + 1):
                seen = inner if end < size else final
                for start in range(end - longest if end > longest else 0, end):
                    token = seen(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        left = tokens[start - 1]
                        known = apart(left << 20 | token)
                        if known or known is None and self.stays_apart(left, token):
                            break
                else:
                    raise ValueError(f"no token ends {word[:end]!r}")
                tokens.append(token)
                starts.append(start)
            del tokens[size - 1 :], starts[size - 1 :]  # the word's end has no children
            ids = [token]
            while start:
                ids.append(tokens[start - 1])
                start = starts[start - 1]
            ids.reverse()
            out.append(ids)
        return out

    def pieces(self, chunk: str) -> list[str | int]:
        """A chunk's words as byte symbols, or the ids of special tokens."""
        if self.marks and "<" in chunk and (parts := self.marks.split(chunk))[1:]:
            return [y for p in parts if p for y in ([self.special[p]] if p in self.special else self.pieces(p))]
        if chunk.isascii() and chunk.isprintable():
            plain = chunk.lower()
            return [plain] if plain.isalpha() else PIECE.findall(plain)
        plain = unicodedata.normalize("NFC", chunk)
        plain = "".join(map(str.lower, plain)) if "Σ" in plain else plain.lower()
        table = self.symbols
        return ["".join([table[b] for b in p.encode()]) for p in PIECE.findall(plain)]

    def encode_chunks(self, found: list[str]) -> list[list[int]]:
        """Ids of each chunk of text between blanks; chunks may repeat."""
        split = list(map(self.pieces, found))
        words = sorted(set(chain.from_iterable(split)).difference(self.special.values()))
        known = dict(zip(words, self.encode_sorted(words)))
        known.update((i, [i]) for i in self.special.values())
        return [known[p[0]] if len(p) == 1 else list(chain.from_iterable(map(known.__getitem__, p))) for p in split]
