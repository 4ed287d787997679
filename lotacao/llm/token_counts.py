"""Token counts of whole texts by byte-level BPE, merged in numpy arrays.

Pre-tokens are held as ragged arrays of symbols. In each step every pre-token applies its own
lowest-ranked pair wherever it occurs, all pre-tokens at once; what is left when no pair has a
rank are its tokens.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotacao.llm.words import slices

#: The split pattern of the byte-level vocabulary.
PRETOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Coarser: no pre-token crosses the ends of these pieces, so their counts can be kept and added.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Ranks and results of the vocabulary's merges, looked up for arrays of pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.results = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.bytes = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.kept: dict[str, int] = {}

    def ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place; none across pre-tokens or at the end."""
        following = np.minimum(places + 1, len(symbols) - 1)
        wanted = symbols[places] << 32 | symbols[following]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        valid = (self.keys[at] == wanted) & (owner[places] == owner[following]) & (following > places)
        return np.where(valid, self.order[at], _NO_RANK)

    def surviving(self, pretokens: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty pre-token keeps."""
        counts = np.array([len(p) for p in pretokens], np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(pretokens), np.uint8)]
        owner = np.repeat(np.arange(len(counts)), counts)
        ranks = self.ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ranks))))
            merged = (ranks == lowest) & (lowest < _NO_RANK)
            # In a run such as "aaaa" the pairs overlap: every second one merges.
            places = np.arange(len(ranks))
            run_start = np.maximum.accumulate(np.where(merged & ~np.append(False, merged[:-1]), places, 0))
            merged &= (places - run_start) % 2 == 0
            symbols[merged] = self.results[ranks[merged]]
            counts -= np.bincount(owner[merged], minlength=len(counts))
            # What merged into its neighbour goes, and so do pre-tokens that are done.
            stays = ~np.append(False, merged[:-1]) & (lowest < _NO_RANK)
            renewed = (merged | np.append(merged[1:], False))[stays]
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            places = np.flatnonzero(renewed)
            ranks[places] = self.ranks(symbols, owner, places)
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.kept) > 600_000:
            self.kept.clear()
        split, extra = [], []
        for text in texts:
            parts, found = [text or ""], 0
            for mark in self.special:
                found += sum(p.count(mark) for p in parts)
                parts = [q for p in parts for q in p.split(mark)] if found else parts
            split.append([piece for p in parts for piece in PIECE.findall(p)])
            extra.append(found)
        new = list(set().union(*split).difference(self.kept))
        if new:
            pretokens = [PRETOKEN.findall(piece) for piece in new]
            sizes = self.surviving([p.encode() for ps in pretokens for p in ps])
            owner = np.repeat(np.arange(len(new)), [len(ps) for ps in pretokens])
            self.kept.update(zip(new, np.bincount(owner, sizes, len(new)).astype(int).tolist(), strict=True))
        return [n + sum(map(self.kept.__getitem__, pieces)) for n, pieces in zip(extra, split, strict=True)]


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def token_count(text: str | Column, tokenizer_file: str) -> Column:
    """Tokens of a text by the byte-level BPE vocabulary in ``tokenizer_file``.

    Equal to the tokenizer library's count without added special tokens; special strings inside a
    text count as one token each. A null or empty text has none. Every executor must be able to read
    the file.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        table = merge_table(tokenizer_file)
        return pa.array([n for _, part in slices(texts) for n in table.count(part)], pa.int64())

    return counted(text)
