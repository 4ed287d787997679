"""Words of a text and their hashes, as the text operators' tasks use them.

Words are runs of bytes other than ASCII white space (space and \\x09 to \\x0D), which is what
``bytes.split()`` returns on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Odd multiplier of the polynomial hashes of word sequences, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


class WordNumbers(dict):
    """Numbers words in order of arrival and keeps a 64-bit hash of each.

    It forgets everything once it holds more than ``limit`` words, so that a task's memory
    does not grow with the vocabulary; numbers hold within one call.
    """

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit, self.hashes, self._room, self._new = limit, np.empty(0, np.uint64), np.empty(0, np.uint64), []
        self.restarts = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self._new.append(xxhash.xxh64_intdigest(word))
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.hashes = self._room = np.empty(0, np.uint64)
            self.restarts += 1
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self._new:
            known = len(self.hashes)
            if len(self) > len(self._room):  # grow by half, so that short texts don't copy all hashes each
                self._room = np.concatenate([self.hashes, np.empty(len(self) * 3 // 2 - known, np.uint64)])
            self._room[known : len(self)] = self._new
            self.hashes, self._new = self._room[: len(self)], []
        return found

    def hashed(self, words: list[bytes]) -> np.ndarray:
        """The words' 64-bit hashes."""
        numbers = self.numbers(words)
        return self.hashes[numbers]


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def sequence_hashes(hashes: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words, from the words' hashes."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    inverse = _INVERSE if base == BASE else pow(base, -1, 1 << 64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(base, len(hashes)), out=sums[1:])
    return (sums[width:] - sums[:n]) * powers(inverse, n)


def slices(column: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, list]]:
    """Start and values of consecutive slices of about ``most_bytes``, so that long texts don't pile up."""
    start, size, values = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_py()
        values.append(text)
        size += len(text or "")
        if size >= most_bytes:
            yield start, values
            start, size, values = i + 1, 0, []
    if values:
        yield start, values
