"""Best-fit packing of tokenized documents into training sequences of fixed capacity.

Pools of pieces are packed where they were tokenized. Lengths are indexed with their counts; for
the longest piece left, a single length, a pair or a triple that fills its gap exactly is looked up
and consumed as often as the counts allow. Pieces without an exact complement, usually a few in a
hundred, are gathered into new pools, where the rest is placed by best fit.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.llm.token_counts import byte_letters
from lotacao.llm.words import slices
from lotacao.plans.workspace import run_folder

#: Small Latin letters, which normalization leaves alone and the merge model takes as they are, then perhaps
#: ASCII marks, which the tokenizer splits off as one run.
PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
#: Tokens of one pool, four bytes each: what a task holds at a time.
POOL_TOKENS = 12_000_000


def _pair(counts: np.ndarray, total: int) -> list[int] | None:
    half = total // 2
    both = (counts[1 : half + 1] > 0) & (counts[total - 1 : total - half - 1 : -1] > 0)
    if total % 2 == 0 and half:
        both[half - 1] = counts[half] > 1
    at = int(both.argmax()) if half else 0
    return [total - at - 1, at + 1] if half and both[at] else None


def complement(counts: np.ndarray, gap: int) -> list[int] | None:
    """One to three available lengths that sum to ``gap`` (none if it is zero)."""
    if gap == 0:
        return []
    if counts[gap] > 0:
        return [gap]
    if found := _pair(counts, gap):
        return found
    for longest in np.flatnonzero(counts[: max(gap - 1, 0)])[::-1].tolist():
        counts[longest] -= 1
        found = _pair(counts, gap - longest)
        counts[longest] += 1
        if found:
            return [longest, *found]
    return None


def fill(lengths: np.ndarray, capacity: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; -1 for pieces left over unless this is the ``last`` pool."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    by_length = np.argsort(lengths, kind="stable")
    free = np.concatenate([[0], np.cumsum(counts)[:-1]])  # where each length's unused pieces start
    sequence, offset = np.full(len(lengths), -1, np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            parts = complement(counts, capacity - length)
            counts[length] += 1
            if parts is None:
                break
            parts = [length, *parts]
            times = min(int(counts[x]) // n for x, n in Counter(parts).items())
            place = 0
            for x in parts:
                pieces = by_length[free[x] : free[x] + times]
                sequence[pieces], offset[pieces] = np.arange(used, used + times), place
                free[x] += times
                counts[x] -= times
                place += x
            used += times
    if last:
        gaps: list[tuple[int, int]] = []  # of open sequences, smallest first
        left = np.flatnonzero(sequence < 0)
        for piece in left[np.argsort(-lengths[left], kind="stable")].tolist():
            length = int(lengths[piece])
            at = bisect_left(gaps, (length, -1))
            gap, number = gaps.pop(at) if at < len(gaps) else (capacity, used)
            used += number == used
            sequence[piece], offset[piece] = number, capacity - gap
            if gap > length:
                insort(gaps, (gap - length, number))
    return sequence, offset


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers; starts afresh once it holds ``limit`` words."""

    def __init__(self, path: str, limit: int = 150_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, word: bytes) -> bytes:
        found = PLAIN.fullmatch(word)
        if not found:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            encoded = np.array(ids, "<u4").tobytes()
        elif found[2]:
            encoded = self[found[1]] + self[found[2]]
        else:
            tokens = self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.letters))
            encoded = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        self[word] = encoded
        return encoded

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self) > self.limit:
            self.clear()
        # Special strings count only as written, so texts that may hold one keep their case.
        return [b"".join(map(self.__getitem__, (t if b"<|" in t else t.lower()).split())) for t in (t or b"" for t in texts)]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _pieces(doc_ids: pa.Array, encoded: list[bytes], end: bytes, capacity: int) -> list[pa.Array]:
    """doc_id, piece, start, length and ids of the documents' pieces; the ids share one buffer."""
    sizes = np.array([len(ids) // 4 + 1 for ids in encoded], np.int64)
    pieces = -(-sizes // capacity)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(sizes[owner] - number * capacity, capacity)
    edges = np.append(0, np.cumsum(4 * length)).astype(np.int32)
    ids = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(end.join([*encoded, b""]))])
    return [doc_ids.take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(number * capacity), pa.array(length), ids]


def _packed(pool: list[list[pa.Array]], capacity: int, last: bool, first: int, schema: pa.Schema) -> tuple[pa.RecordBatch, int]:
    columns = [pa.concat_arrays(parts) for parts in zip(*pool, strict=True)]
    sequence, offset = fill(columns[3].to_numpy(), capacity, last)
    numbers = pa.array(sequence + first, mask=sequence < 0)
    return pa.record_batch([*columns, numbers, pa.array(offset)], schema=schema), first + int(sequence.max(initial=-1)) + 1


def _numbers_from(stage: int) -> int:
    """First sequence number of the running task: tasks and stages number apart."""
    return (2 * TaskContext.get().partitionId() + stage) << 32


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its token ids and
    ``end_id``; a null or empty text is the end alone. Only longer documents are cut, into full pieces
    and a rest. Returns doc_id, piece, start, length, ids (little-endian unsigned 32-bit), sequence_id
    and offset. The tokenizer must drop white space, so that words encode on their own. Tokenized pieces
    are written once to the shared folder of ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    end = np.array([end_id], "<u4").tobytes()

    def types(ids: pa.DataType) -> pa.Schema:
        return pa.schema([("doc_id", ids), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                          ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pool, tokens, number, kinds = word_ids(tokenizer_file), [], 0, _numbers_from(0), None
        for batch in batches:
            kinds = kinds or types(batch.column(0).type)
            for start, texts in slices(batch.column(1)):
                pool.append(_pieces(batch.column(0).slice(start, len(texts)), words.encode(texts), end, capacity))
                tokens += pc.sum(pool[-1][3]).as_py()
                if tokens >= pool_tokens:
                    full, number = _packed(pool, capacity, False, number, kinds)
                    yield full
                    pool, tokens = [], 0
        if pool:
            yield _packed(pool, capacity, False, number, kinds)[0]
        words.clear()  # Spark keeps idle workers, more than there are cores

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, tokens, number, kinds = [], 0, _numbers_from(1), None
        for batch in batches:
            kinds = kinds or types(batch.column(0).type)
            pool.append(batch.columns[:5])
            tokens += pc.sum(batch.column(3)).as_py() or 0
            if tokens >= 2 * pool_tokens:
                full, number = _packed(pool, capacity, True, number, kinds)
                yield full
                pool, tokens = [], 0
        if pool:
            yield _packed(pool, capacity, True, number, kinds)[0]

    folder = run_folder(spark, "pieces")
    docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(tokenized, schema).write.parquet(folder)
    pieces = spark.read.schema(schema).parquet(folder)
    left = pieces.filter(F.col("sequence_id").isNull())
    tokens = left.agg(F.sum("length")).first()[0] or 0
    rest = left.repartition(tokens // pool_tokens + 1).mapInArrow(gathered, schema)
    return pieces.filter(F.col("sequence_id").isNotNull()).unionByName(rest)
