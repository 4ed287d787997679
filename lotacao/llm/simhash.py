"""SimHash fingerprints and their near-duplicate components, found with vantage-point trees.

Two fingerprints that differ in at most d bits differ in at most d // 2 bits in one of their halves, so
each half has a tree of its own with that smaller radius. A node sends the halves nearer to its vantage
point than its median distance one way and the others the other way; a half within the radius of the
border goes both ways, which by the triangle inequality is enough to meet every neighbour. The upper
levels deal fingerprints to tasks, the lower ones go on within a task until few are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotacao.llm.components import component_labels
from lotacao.llm.words import slices

#: Distinct fingerprints of one task, about, and of one exact comparison.
TASK_ROWS, LEAF_ROWS = 40_000, 256
#: Fingerprints that the upper levels' vantage points and medians are taken from.
SAMPLE_ROWS = 20_000
_HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: str | Column, width: int = 3) -> Column:
    """SimHash of the text's ``width``-word shingles, as a long of 64 bits.

    A-Z are lower-cased; words are split at ASCII white space; a shingle counts as often as it occurs. A
    shorter text is one shingle; a null, empty or blank one has the fingerprint 0. A bit is set if it is set
    in over half of the shingles' XXH64 hashes (seed 42).
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in slices(texts):
            for text in part:
                words = (text or b"").lower().split()
                if not words:
                    found.append(0)
                    continue
                line = b" ".join(words)
                ends = np.cumsum([len(w) + 1 for w in words]) - 1
                last = ends[width - 1 :] if len(words) >= width else ends[-1:]
                first = np.append(0, ends + 1)[: len(last)]
                shingles = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                bits = np.unpackbits(np.array(shingles, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)
                found.append(int(np.packbits(set_bits, bitorder="little").view("<i8")[0]))
        return pa.array(found, pa.int64())

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _split(halves: np.ndarray, radius: int, vantage: np.uint64, median: int) -> tuple[np.ndarray, np.ndarray]:
    """Which halves a node sends to its near side and to its far side; those near the border go to both."""
    distance = np.bitwise_count(halves ^ vantage).astype(np.int64)
    return distance <= median + radius, distance > median - radius


def _node(halves: np.ndarray) -> tuple[np.uint64, int]:
    """Vantage point and median distance: of a few candidates the one that spreads the distances most."""
    candidates = halves[:: max(1, len(halves) // 8)][:8]
    distances = [np.bitwise_count(halves[:: max(1, len(halves) // 2000)] ^ c) for c in candidates]
    best = int(np.argmax([d.std() for d in distances]))
    return candidates[best], int(np.median(distances[best]))


def _upper_levels(sample: np.ndarray, radius: int, depth: int) -> list | None:
    """Nested nodes [vantage, median, near, far] for the first ``depth`` levels; None is a task's part."""
    if depth == 0 or len(sample) < 16:
        return None
    vantage, median = _node(sample)
    near, far = _split(sample, 0, vantage, median)
    if near.all() or far.all():
        return None
    return [vantage, median, _upper_levels(sample[near], radius, depth - 1), _upper_levels(sample[far], radius, depth - 1)]


def _parts(halves: np.ndarray, places: np.ndarray, radius: int, node: list | None, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The task parts that the upper levels send the halves at ``places`` to."""
    if node is None:
        yield path, places
        return
    near, far = _split(halves[places], radius, node[0], node[1])
    yield from _parts(halves, places[near], radius, node[2], 2 * path)
    yield from _parts(halves, places[far], radius, node[3], 2 * path + 1)


def _leaves(halves: np.ndarray, places: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Groups small enough to compare that hold every pair of halves within the radius."""
    waiting = [places]
    while waiting:
        group = waiting.pop()
        if len(group) > LEAF_ROWS:
            near, far = _split(halves[group], radius, *_node(halves[group]))
            # Halves that are nearly all alike cannot be split further and are compared in blocks.
            if max(near.sum(), far.sum()) < 0.9 * len(group):
                waiting += [group[near], group[far]]
                continue
        yield group


def _linked(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (members, first member) that join each set of fingerprints connected within the group."""
    near = np.zeros(len(prints), bool)
    for at in range(0, len(prints), LEAF_ROWS):
        block = np.bitwise_count(prints[at : at + LEAF_ROWS, None] ^ prints[None, :]) <= most_bits
        near[at : at + LEAF_ROWS] = block.sum(axis=1) > 1
    left = prints[near]
    while len(left):
        # Each step takes what is near one member of the set out of the rest, so no pair is listed.
        first, reached, left = left[:1], list(left[:1]), left[1:]
        while reached and len(left):
            found = np.bitwise_count(left ^ reached.pop()) <= most_bits
            if found.any():
                yield left[found], np.repeat(first, found.sum())
                reached += list(left[found])
                left = left[~found]


def fingerprint_links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect whatever lies within ``most_bits``.

    ``prints`` has one column ``fingerprint`` of distinct longs. The number of links is at most that of the
    fingerprints times the parts they are sent to, however many pairs are near each other.
    """
    radius = most_bits // 2
    prints = prints.select("fingerprint")
    count = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / TASK_ROWS))))
    drawn = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS if depth else 0).toArrow()
    sample = drawn.column(0).to_numpy().astype(np.int64).view(np.uint64)
    trees = [_upper_levels(half, radius, depth) for half in (sample & _HALF, sample >> np.uint64(32))]

    def halves_of(values: np.ndarray, side: int) -> np.ndarray:
        return values >> np.uint64(32) if side else values & _HALF

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for side, tree in enumerate(trees):
                for path, places in _parts(halves_of(values, side), np.arange(len(values)), radius, tree):
                    if len(places):
                        yield pa.record_batch([pa.array(np.full(len(places), 2 * path + side)), pa.array(values[places].view(np.int64))], names=["part", "fingerprint"])

    def compared(key: tuple, group: pa.Table) -> pa.Table:
        values = group.column("fingerprint").to_numpy().view(np.uint64)
        side = key[0].as_py() % 2
        found = [pair for places in _leaves(halves_of(values, side), np.arange(len(values)), radius) for pair in _linked(values[places], most_bits)]
        columns = [np.concatenate(c) if found else np.empty(0, np.uint64) for c in (zip(*found, strict=True) if found else [(), ()])]
        return pa.table([pa.array(c.view(np.int64)) for c in columns], names=["a", "b"])

    return prints.mapInArrow(dealt, "part long, fingerprint long").groupBy("part").applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, most_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    ``docs`` has ``doc_id`` and ``text``. Documents link if their fingerprints differ in at most
    ``most_bits`` bits; a component is named by its smallest doc_id. Fingerprints and links are kept in the
    shared folder of ``spark.checkpoint.dir``.
    """
    marked = docs.select("doc_id", fingerprint("text", width).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = component_labels(fingerprint_links(distinct, most_bits), distinct.select(F.col("fingerprint").alias("node"), "least"))
    named = marked.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return named.select("doc_id", digits.alias("fingerprint"), F.col("least").alias("component_id"))
