"""Sampled SentencePiece segmentations, reproducible by row, and lossless decoding.

All ways to cut a word into vocabulary pieces form a lattice. Filtering forward sums the weights of the
ways that reach each place; sampling backward from the end draws each piece in proportion to the ways it
completes. Lattices are kept per distinct word, and all words of many texts are sampled together.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotacao.llm.words import BASE, slices

#: Pieces hold letters, digits or other characters, after any spaces, so these parts can be cut on their own.
WORD = re.compile(r" *(?:[^\W\d_]+|\d+|(?:[^\w ]|_)+)| +")
_SPACE_MARK = "▁"


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from consecutive ones."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _hash(text: bytes) -> int:
    found = 0
    for byte in text:
        found = (found + byte + 1) * BASE % (1 << 64)
    return found


class _Ends(dict):
    """The last node of each word; words not met before are numbered downward from -1, in order of arrival."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = -len(self.new)
        return -len(self.new)


class Lattices:
    """The vocabulary, and the lattices of the words met so far.

    A word has a node for each byte. A node's edges are the pieces that end there, as the cumulated
    probability, the piece and the node it starts from. Places inside a character have no edge to them.
    """

    def __init__(self, model_file: str, flatness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        spelt = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_ids = np.array([spelt[byte] for byte in range(256)], np.int32)
        self.surfaces = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                         else model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in ids]
        # The vocabulary lists pieces by rank; its weights follow their ranks as word frequencies do.
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        hashes = np.array([_hash(self.surfaces[i]) for i in plain], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], np.array(plain, np.int32)[order]
        self.weights = np.zeros(len(self.surfaces))
        self.weights[plain] = -flatness * np.log(np.arange(1.0, len(plain) + 1))
        self.beginnings = np.zeros(1 << 22, bool)
        self.beginnings[[_hash(self.surfaces[i][:n]) >> 42 for i in plain for n in range(1, len(self.surfaces[i]) + 1)]] = True
        self.forget()

    def forget(self) -> None:
        self.ends = _Ends()
        self.sums, self.ids, self.starts = np.empty(0, np.float32), np.empty(0, np.int32), np.empty(0, np.int32)
        self.firsts = np.zeros(1, np.int32)  # each node's first edge
        self.nodes = 0

    def _edges(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece inside the words, and of the bytes of characters without a piece."""
        start, hashes, length, found = np.arange(len(text)), np.zeros(len(text), np.uint64), 0, []
        while len(start):
            inside = start + length < word_end[start]
            start, hashes = start[inside], hashes[inside]
            hashes = (hashes + text[start + length] + np.uint64(1)) * np.uint64(BASE)
            length += 1
            # Go on only where some piece begins like this.
            open_ = self.beginnings[hashes >> np.uint64(42)]
            start, hashes = start[open_], hashes[open_]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[at] == hashes
            found.append((start[same], start[same] + length, self.pieces[at[same]]))
        start, end, ids = (np.concatenate(c) for c in zip(*found, strict=True))
        letters = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
        following = np.zeros(len(text) + 1, np.int64)
        following[letters[:-1]] = letters[1:]
        bare = following > 0
        bare[start[following[start] == end]] = False
        spelt = np.flatnonzero(np.repeat(bare[letters[:-1]], np.diff(letters)))
        return np.append(start, spelt), np.append(end, spelt + 1), np.append(ids, self.byte_ids[text[spelt]])

    def _add(self, words: list[str]) -> np.ndarray:
        """Keep the words' lattices; returns the last node of each."""
        text = np.frombuffer("".join(words).encode(), np.uint8)
        sizes = np.array([len(word.encode()) for word in words])
        ends = np.cumsum(sizes)
        begin = np.repeat(ends - sizes, sizes)
        start, end, ids = self._edges(text, np.repeat(ends, sizes))
        depth = end - begin[start]
        order = np.lexsort((end, depth))
        start, end, ids, depth = start[order], end[order], ids[order], depth[order]
        first, weight = start == begin[start], self.weights[ids]
        # Logarithm of the summed weights of all ways to each place, for all words at once by depth.
        ways, through = np.zeros(len(text) + 1), np.empty(len(end))
        borders = np.flatnonzero(np.append(True, depth[1:] != depth[:-1]))
        for a, b in zip(borders.tolist(), [*borders[1:].tolist(), len(end)], strict=True):
            through[a:b] = np.where(first[a:b], 0, ways[start[a:b]]) + weight[a:b]
            groups = np.flatnonzero(np.append(True, end[a + 1 : b] != end[a : b - 1]))
            ways[end[a:b][groups]] = np.logaddexp.reduceat(through[a:b], groups)
        order = np.argsort(end, kind="stable")
        start, end, ids, first = start[order], end[order], ids[order], first[order]
        chance = np.exp(through[order] - ways[end])
        groups = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        sums = np.cumsum(chance)
        sums -= np.repeat(sums[groups] - chance[groups], np.diff(np.append(groups, len(end))))
        sums[np.append(groups[1:], len(end)) - 1] = 1.0
        firsts = np.zeros(len(text), np.int32)
        firsts[end[groups] - 1] = groups + len(self.ids)
        self.firsts = np.concatenate([self.firsts, firsts])
        self.sums = np.concatenate([self.sums, sums.astype(np.float32)])
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, np.where(first, -1, self.nodes + start).astype(np.int32)])
        last = self.nodes + ends
        self.ends.update(zip(words, last.tolist(), strict=True))
        self.nodes += len(text)
        return last

    def sample(self, texts: list[str | None], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of each text's."""
        if self.nodes > 5_000_000:
            self.forget()
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        sizes = np.array([len(words) for words in split])
        owner = np.repeat(np.arange(len(texts)), sizes)
        node = np.fromiter(map(self.ends.__getitem__, chain.from_iterable(split)), np.int32, len(owner))
        if self.ends.new:
            words, self.ends.new = self.ends.new, []
            last, new = self._add(words), np.flatnonzero(node < 0)
            node[new] = last[-1 - node[new]]
        number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        state = seeds[owner] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        left, steps = np.arange(len(owner)), []
        while len(left):
            state += np.uint64(0xD1342543DE82EF95)
            chance = (_mixed(state[left]) >> np.uint64(11)) * 2.0**-53
            edge = self.firsts[node[left]]
            further = np.flatnonzero(self.sums[edge] <= chance)
            while len(further):
                edge[further] += 1
                further = further[self.sums[edge[further]] <= chance[further]]
            steps.append((left, self.ids[edge]))
            node[left] = self.starts[edge]
            left = left[node[left] >= 0]
        lengths = np.bincount(np.concatenate([s for s, _ in steps]), minlength=len(owner)) if steps else np.zeros(0, np.int64)
        ids, place = np.empty(int(lengths.sum()), np.int32), np.cumsum(lengths)
        for words, pieces in steps:  # from the words' ends
            place[words] -= 1
            ids[place[words]] = pieces
        return ids, np.bincount(owner, lengths, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def lattices(model_file: str, flatness: float) -> Lattices:
    return Lattices(model_file, flatness)


def sampled_pieces(text: str | Column, key: str | Column, model_file: str, seed: int = 0, flatness: float = 0.3) -> Column:
    """Piece ids of one segmentation of the text, drawn by ``key`` and ``seed``: the same ones in every run.

    Pieces of rank r weigh r ** -flatness; at 0 all segmentations are equally likely, at large values the one
    with few and frequent pieces wins. Characters without a piece become byte pieces. A null text gives null,
    an empty one no pieces.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        table, found = lattices(model_file, flatness), []
        for start, part in slices(texts, 1_000_000):
            seeds = [xxhash.xxh64_intdigest(k or b"", seed) for k in keys.slice(start, len(part)).to_pylist()]
            ids, sizes = table.sample(part, np.array(seeds, np.uint64))
            missing = np.array([t is None for t in part] + [False])
            found.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=missing), pa.array(ids)))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    text, key = (F.col(c) if isinstance(c, str) else c for c in (text, key))
    return encoded(text, key.cast("string").cast("binary"))


def decoded_text(pieces: str | Column, model_file: str) -> Column:
    """The text that the piece ids stand for; null for null. It gives back exactly what was encoded."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        sizes = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)))
        # The pieces taken lie one after the other, so a text is what lies between its first and last one's ends.
        taken = pa.array(lattices(model_file, 0.3).surfaces, pa.large_binary()).take(rows.flatten())
        _, ends, letters = taken.buffers()
        ends = np.frombuffer(ends, np.int64)[sizes] if len(taken) else np.zeros(len(sizes), np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), len(rows), [None, pa.py_buffer(ends), letters])
        # The first piece starts with the space that encoding put before the text.
        return pc.if_else(rows.is_valid(), pc.utf8_slice_codeunits(texts, 1), None).cast(pa.string())

    return decoded(F.col(pieces) if isinstance(pieces, str) else pieces)
