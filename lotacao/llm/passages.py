"""Removal of repeated passages: words in a window whose words also start earlier in the collection.

A first pass counts windows in count-min sketches, one per task, which are merged by ranges of cells.
Sketches only overestimate, so a window that occurs once by the merged sketch is unique. A second pass
groups exactly the windows that may repeat. To keep the sketch small, a window is counted by the rarest-looking
run of words within it, the one with the least hash: equal windows share it, and neighbouring windows
mostly do too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotacao.llm.words import BASE, WordNumbers, sequence_hashes, slices
from lotacao.plans.workspace import run_folder

#: Words of the run that a window is counted by.
ANCHOR_WORDS = 8
#: Cells of one range of the sketch, and most cells of each of its two rows (2 bits a cell while merging,
#: then one). A larger collection is served by the same sketch: more windows then go to the exact pass.
RANGE_CELLS, MOST_CELLS = 1 << 22, 1 << 29
#: Second multiplier, for hashes of 96 bits in the exact pass.
OTHER_BASE = 0xC2B2AE3D27D4EB4F
#: Bits that hold a word's place in its text; a text of at most 2 GB has fewer words.
_PLACE = np.uint64((1 << 30) - 1)
#: Windows that a task sorts at a time in the exact pass.
SORTED_WINDOWS = 4_000_000


def _anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs that windows are counted by, in order, and which of them counts each window."""
    run = min(ANCHOR_WORDS, width)
    runs = sequence_hashes(hashes, run) * np.uint64(OTHER_BASE)
    runs ^= runs >> np.uint64(29)
    # A run's hash above its place: the least one of a window is its first run with the least hash.
    least = runs & ~_PLACE | np.arange(len(runs), dtype=np.uint64)
    span, reach = width - run + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    changes = np.append(True, least[1:] != least[:-1])
    return runs[(least[changes] & _PLACE).astype(np.int64)], np.cumsum(changes) - 1


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The anchors' cells in the sketch's two rows; the second row's follow the first's."""
    low, high = anchors & np.uint64(0xFFFFFFFF), anchors >> np.uint64(32)
    return [(low % np.uint64(cells)).astype(np.int64), (high % np.uint64(cells)).astype(np.int64) + cells]


def _compact(ascending: np.ndarray) -> bytes:
    """Steps between ascending numbers, first all low bytes, then all higher ones, which a shuffle compresses well."""
    return np.ascontiguousarray(np.diff(ascending, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _expanded(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def repeat_sketch(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Bits of the cells counted twice or more, packed, and the number of cells of each row.

    ``texts`` has one binary column. The rows have about as many cells as there are bytes of text over 8,
    rounded up to a power of two, at most ``MOST_CELLS``.
    """
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    cells = min(MOST_CELLS, max(1 << 12, 1 << int(np.ceil(np.log2(size / 8 + 1)))))
    span = min(cells, RANGE_CELLS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, held = WordNumbers(), [], 0

        def ranges() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            codes = ((found % span) << 1 | (counts > 1)).astype("<u4")
            numbers = found // span
            starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
            parts = [_compact(c) for c in np.split(codes, starts[1:])]
            return pa.record_batch([pa.array(numbers[starts].astype(np.int32)), pa.array(parts, pa.binary())], names=["range", "cells"])

        for batch in batches:
            for _, part in slices(batch.column(0)):
                for text in part:
                    hashes = words.hashed((text or b"").split())
                    if len(hashes) >= width:
                        waiting += _cells(_anchors(hashes, width)[0], cells)
                        held += len(waiting[-1])
                if held >= SORTED_WINDOWS:
                    yield ranges()
                    waiting, held = [], 0
        if waiting:
            yield ranges()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, counts = None, np.zeros(span, np.uint8)

        def bits() -> pa.RecordBatch:
            packed = np.packbits(counts > 1).tobytes()
            return pa.record_batch([pa.array([number], pa.int32()), pa.array([packed], pa.binary())], names=["range", "cells"])

        for batch in batches:
            for value, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if value != number and number is not None:
                    yield bits()
                    counts[:] = 0
                number = value
                codes = _expanded(part.as_py())
                places = codes >> 1
                counts[places] = np.minimum(counts[places] + 1 + (codes & 1), 2)
        if number is not None:
            yield bits()

    schema = "range int, cells binary"
    parts = texts.mapInArrow(counted, schema)
    rows = parts.repartition(min(256, 2 * cells // span), "range").sortWithinPartitions("range").mapInArrow(merged, schema)
    table = np.zeros(max(1, 2 * cells // 8), np.uint8)
    for row in rows.collect():
        table[row["range"] * span // 8 : (row["range"] + 1) * span // 8] = np.frombuffer(row["cells"], np.uint8)
    return table, cells


def repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """Per document with any: ``windows``, where windows start that repeat an earlier one, as lists of word numbers.

    ``docs`` has ``doc_id`` and ``text``. Earlier is a smaller doc_id, or an earlier start in the same document.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    table, cells = repeat_sketch(docs.select("text"), width)
    sketch = spark.sparkContext.broadcast(table)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The earliest of equal windows in the task, with its hash; the later ones, already known to repeat, without."""
        words, docs_held, waiting, held, bits = WordNumbers(), [], [], 0, sketch.value

        def split() -> pa.RecordBatch:
            document, start, first, second = (np.concatenate(c) for c in zip(*waiting, strict=True))
            ids = pa.array(docs_held)
            # The documents' order is that of their ids.
            rank = np.empty(len(ids), np.int64)
            rank[pa.compute.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            order = np.lexsort((start, rank[document], second, first))
            document, start, first, second = (c[order] for c in (document, start, first, second))
            earliest = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
            return pa.record_batch([ids.take(pa.array(document)), pa.array(start.astype(np.int32)), pa.array(first.view(np.int64), mask=~earliest), pa.array(second.astype(np.int32))],
                                   names=["doc_id", "start", "first", "second"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, part in slices(batch.column(1)):
                for doc_id, text in zip(ids[at:], part, strict=False):
                    hashes = words.hashed((text or b"").split())
                    if len(hashes) < width:
                        continue
                    anchors, owner = _anchors(hashes, width)
                    one, two = (bits[c >> 3] >> (7 - (c & 7)) & 1 for c in _cells(anchors, cells))
                    starts = np.flatnonzero((one & two)[owner])
                    if len(starts):
                        first, second = sequence_hashes(hashes, width)[starts], sequence_hashes(hashes, width, OTHER_BASE)[starts]
                        waiting.append((np.full(len(starts), len(docs_held)), starts, first, second >> np.uint64(33)))
                        docs_held.append(doc_id)
                        held += len(starts)
                if held >= SORTED_WINDOWS:
                    yield split()
                    docs_held, waiting, held = [], [], 0
        if waiting:
            yield split()

    folder = run_folder(spark, "windows")
    schema = f"doc_id {kind}, start int, first long, second int"
    docs.mapInArrow(suspected, schema).write.option("compression", "zstd").parquet(folder)
    windows = spark.read.schema(schema).parquet(folder)
    # Every task sent one window of a kind at most, so no group is larger than the number of tasks.
    place = F.row_number().over(Window.partitionBy("first", "second").orderBy("doc_id", "start"))
    later = windows.filter(F.col("first").isNotNull()).withColumn("place", place).filter("place > 1").select("doc_id", "start")
    return later.union(windows.filter(F.col("first").isNull()).select("doc_id", "start")).groupBy("doc_id").agg(F.collect_list("start").alias("windows"))


def without_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` with two more columns: ``kept_text`` and ``n_removed``, the number of words taken out.

    A word goes if a window of ``width`` words covers it that also starts earlier in the collection, by the input as
    it is. Texts that lose words are joined again by single spaces; others stay as they are. A null text
    stays null and loses none. doc_id must be unique and not null.
    """

    @F.arrow_udf("text string, removed long")
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, starts in zip(texts, windows, strict=True):
            if not starts.is_valid or not text.is_valid:
                kept.append(text.as_py())
                removed.append(0)
                continue
            words = text.as_py().split()
            edges = np.zeros(len(words) + width + 1, np.int64)
            starts = starts.values.to_numpy()
            edges[starts] += 1
            edges[starts + width] -= 1
            stays = np.cumsum(edges)[: len(words)] == 0
            kept.append(b" ".join([w for w, s in zip(words, stays.tolist(), strict=True) if s]))
            removed.append(len(words) - int(stays.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])

    found = repeated_words(docs, width).withColumnRenamed("doc_id", "_repeats_of")
    joined = docs.join(found, docs["doc_id"] == found["_repeats_of"], "left")
    result = joined.withColumn("_cut", cut(docs["text"].cast("binary"), found["windows"]))
    return result.select(*(docs[c] for c in docs.columns), F.col("_cut.text").alias("kept_text"), F.col("_cut.removed").alias("n_removed"))
