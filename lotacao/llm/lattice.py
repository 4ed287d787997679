"""Near duplicates among embeddings, found by the lattice cells that vectors share.

In each of several tables a random projection takes the unit vectors to a few groups of eight coordinates, and each
group is decoded to the nearest point of the E8 lattice. A vector also takes the cells next to its own that lie
nearest. Only cells with company get the vectors themselves, which are then compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.llm.components import component_labels

#: With these, 99.9 % of pairs with a cosine of 0.98 share a cell, and about one in a million pairs of unrelated vectors does.
TABLES, GROUPS, NEIGHBOURS, SCALE = 6, 2, 3, 0.8
#: Vectors of one block; those of a fuller cell are compared block by block.
BLOCK_ROWS = 500


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.nonzero(near.sum(axis=1) % 2)[0]
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
    return near


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice for each row of eight coordinates."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    return np.where(((x - whole) ** 2).sum(axis=1, keepdims=True) <= ((x - half) ** 2).sum(axis=1, keepdims=True), whole, half)


def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a point to those next to it."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in enumerate(pairs):
        whole[row, [i, j]] = a, b
    half = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, half[(half < 0).sum(axis=1) % 2 == 0]])


def _whole(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)


class Cells:
    """Cell keys of unit vectors: for each table the own cell and the ``NEIGHBOURS`` nearest others."""

    def __init__(self, dimensions: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.projections = SCALE * draw.normal(size=(TABLES, dimensions, 8 * GROUPS))
        self.weights = draw.integers(0, 1 << 63, (TABLES, GROUPS, 8)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.steps = lattice_steps()

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        found, n = [], len(vectors)
        for projection, weights in zip(self.projections, self.weights, strict=True):
            x = (vectors @ projection).reshape(-1, 8)
            points = nearest_lattice_points(x)
            own = (_whole(points).reshape(n, GROUPS, 8) * weights).sum(axis=(1, 2), dtype=np.uint64)
            # The steps that come nearest to the vector, whichever group they change.
            closeness = ((x - points) @ self.steps.T).reshape(n, -1)
            nearest = np.argpartition(-closeness, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            change = (_whole(self.steps) * weights[:, None]).sum(axis=2, dtype=np.uint64).ravel()
            found += [own[:, None], own[:, None] + change[nearest]]
        return np.concatenate(found, axis=1).view(np.int64)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = {}
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(lengths):  # vectors of different lengths have cells of their own
            part = batch.filter(pa.array(lengths == size))
            cells.setdefault(size, Cells(int(size), int(size)))
            keys = cells[size].keys(_unit_vectors(part.column("embedding")))
            rows = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, rows], [*part.schema.names, "cells"])


class _Sets:
    """Sets of rows that are joined as links are found."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = self.first[a] != self.first[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            one, other = self.first[i], self.first[j]
            if one != other:
                self.first[self.first == max(one, other)] = min(one, other)


def _links(rows: pa.Table, least_cosine: float) -> pa.RecordBatch:
    """Per row with links that are first met in its cell: how many vectors they lead to, and a row of the same set."""
    places, sizes = rows.column("place").to_numpy(), rows.column("embedding").combine_chunks().value_lengths().to_numpy()
    cell, block, mixed = (rows.column(c).to_numpy() for c in ("cell", "block", "mixed"))
    copies, nodes = rows.column("copies").to_numpy(), rows.column("node").to_numpy()
    cells = rows.column("cells").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    vectors = np.zeros((len(rows), sizes.max()))
    for size in np.unique(sizes):
        vectors[sizes == size, :size] = _unit_vectors(rows.column("embedding").combine_chunks().filter(pa.array(sizes == size)))
    counts, sets = np.zeros(len(rows), np.int64), _Sets(len(rows))
    for apart in range(1, len(rows)):
        a = np.nonzero(places[apart:] == places[:-apart])[0]
        if not len(a):
            break
        b = a + apart
        close = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least_cosine) & (sizes[a] == sizes[b])
        # A group of two blocks leaves the pairs within a block to that block's own group.
        close &= (mixed[a] == 0) | (block[a] != block[b])
        a, b = a[close], b[close]
        shared = (cells[a][:, :, None] == cells[b][:, None, :]).any(axis=2)
        first = np.where(shared, cells[a], np.iinfo(np.int64).max).min(axis=1) == cell[a]
        a, b = a[first], b[first]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        sets.join(a, b)
    linked = np.nonzero(counts)[0]
    return pa.record_batch({"node": nodes[linked], "links": counts[linked], "other": nodes[sets.first[linked]]})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label link if their cosine is at least ``least_cosine``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest vec_id that links lead to, the own one included, and ``kept``
    marks the rows that bear it. No pair below the cosine is linked; a pair above it is missed if the two never
    share a cell. Rows without label or vec_id, and vectors that are null, zero or hold null or non-finite
    components, link with nothing. Equal vectors, told by a hash of 128 bits, are compared once.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # A null component makes the sum null; one that isn't finite makes it infinite or NaN.
    able = (length > 0) & (length < float("inf")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    key = ["label", "seal", "seal_2"]
    named = vectors.select("vec_id", "label", "embedding", F.when(able, F.xxhash64("embedding")).alias("seal"), F.xxhash64(F.lit(1), "embedding").alias("seal_2"))
    copies = named.filter("seal is not null").groupBy(*key).agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    numbered = copies.withColumn("node", F.monotonically_increasing_id())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema) + ", cells array<long>"
    marked = numbered.mapInArrow(_with_cells, schema).checkpoint()

    taken = marked.select("label", "node", F.explode(F.array_distinct("cells")).alias("cell"))
    crowded = taken.groupBy("label", "cell").agg(F.count("*").alias("size")).filter("size > 1")
    # A cell of several blocks has a group for each two of them; every vector goes to the groups of its block.
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    dealt = (
        taken.join(crowded, ["label", "cell"])
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("label", "cell", "node", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    place = ["label", "cell", "low", "high"]
    groups = dealt.join(marked.select("node", "embedding", "cells", "copies"), "node").repartition(*place).sortWithinPartitions(*place)
    compared = groups.select(
        F.xxhash64(*place).alias("place"), "cell", "block", (F.col("low") != F.col("high")).cast("int").alias("mixed"), "node", "embedding", "cells", "copies")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            places = rows.column("place").to_numpy()
            # The last group may go on in the next batch.
            ends = np.nonzero(places != places[-1])[0]
            end = int(ends[-1]) + 1 if len(ends) else 0
            held = rows.slice(end)
            if end:
                yield _links(rows.slice(0, end), least_cosine)
        if held is not None:
            yield _links(held, least_cosine)

    links = compared.mapInArrow(linked, "node long, links long, other long").checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = component_labels(links.select(F.col("node").alias("a"), F.col("other").alias("b")), marked.select("node", "least"))
    classes = marked.select("node", *key, "copies").join(components, "node").join(counts, "node", "left")
    found = named.drop("embedding").join(classes.drop("node"), key, "left").withColumn("component_id", F.coalesce("least", "vec_id"))
    n_links = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))
    return found.select("vec_id", n_links.alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
