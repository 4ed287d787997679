"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by k-means with adaptive bounds. A part keeps its entry and a list of the next closest ones,
in order, with a lower bound of the distance to each, and an outer bound for all entries that are not listed. When entries have
moved, the bounds shrink by as much. Only listed entries whose bound does not exceed the distance to the part's own
entry are measured again, and all entries only if the outer bound fails too. The list's length follows the number of
entries that parts had to look at. All that the bounds leave open is decided on whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A vector's components are multiplied by this and rounded down.
GRID = 1024
#: Components of this size or more are treated as infinite, because squared distances must fit into a long.
LIMIT = 2.0**17
#: Listed entries at first, at least and at most; parts that may look beyond the list, of all.
FIRST_LISTED, LEAST_LISTED, MOST_LISTED, BEYOND = 16, 2, 32, 0.01
#: Rows whose distances to all entries are held at once.
BLOCK_ROWS = 1000
#: Widens each bound by more than the rounding errors of its distances.
_WIDER = 1 + 1e-6


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(axis=-1)


class Nearest:
    """The nearest entry of each part of one position, its closest entries and their lower bounds.

    ``bounds`` has one column more than ``listed``: the outer bound. A bound also holds for all later entries.
    """

    def __init__(self, entry: np.ndarray, listed: np.ndarray, bounds: np.ndarray):
        self.entry, self.listed, self.bounds = entry, listed, bounds

    @classmethod
    def of_all(cls, parts: np.ndarray, book: np.ndarray, length: int) -> Nearest:
        """Look at all entries; of equally near ones the first is taken."""
        length = min(length, len(book) - 1)
        entry, listed, bounds = np.empty(len(parts), np.uint8), np.empty((len(parts), length), np.uint8), np.empty((len(parts), length + 1), np.float32)
        whole, squares = book.astype(np.float64), (book.astype(np.float64) ** 2).sum(axis=1)
        for a in range(0, len(parts), BLOCK_ROWS):
            block = slice(a, min(a + BLOCK_ROWS, len(parts)))
            x = parts[block].astype(np.float64)
            own = (x**2).sum(axis=1)
            distances = own[:, None] - 2 * x @ whole.T + squares
            error = 1e-12 * (own + squares.max())  # far above the rounding errors of the sums
            open_ones = np.nonzero((distances <= (distances.min(axis=1) + 2 * error)[:, None]).sum(axis=1) > 1)[0]
            entry[block] = distances.argmin(axis=1)
            entry[a + open_ones] = _squares(parts[a + open_ones, None], book).argmin(axis=1)
            np.put_along_axis(distances, entry[block, None].astype(np.int64), np.inf, axis=1)
            order = np.argpartition(distances, length, axis=1)[:, : length + 1]
            order = np.take_along_axis(order, np.take_along_axis(distances, order, axis=1).argsort(axis=1), axis=1)
            listed[block] = order[:, :length]
            bounds[block] = np.sqrt(np.maximum(np.take_along_axis(distances, order, axis=1) - error[:, None], 0)) / _WIDER
        return cls(entry, listed, bounds)

    def resized(self, length: int) -> Nearest:
        """A shorter list, whose outer bound is the first bound left out; or a longer one with unknown entries at its end."""
        more = length - self.listed.shape[1]
        if more <= 0:
            return Nearest(self.entry, self.listed[:, :length], self.bounds[:, : length + 1])
        # An entry's own number adds nothing to look at, and the outer bound holds for it as for any other.
        return Nearest(self.entry, np.column_stack([self.listed, *[self.entry] * more]), np.column_stack([self.bounds, *[self.bounds[:, -1]] * more]))

    def moved(self, parts: np.ndarray, book: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Follow the entries from ``before`` to ``book``; returns how many bounds did not hold, for each part."""
        way = np.sqrt(_squares(book, before)) * _WIDER
        shrunk = self.bounds - np.column_stack([way[self.listed], np.full(len(parts), way.max())])
        # In order again: each bound also holds for those after it.
        self.bounds = (np.minimum.accumulate(shrunk[:, ::-1], axis=1)[:, ::-1] / _WIDER).astype(np.float32)
        own = np.sqrt(_squares(parts, book[self.entry])) * _WIDER
        failed = (self.bounds <= own[:, None]).sum(axis=1)
        length = self.listed.shape[1]
        for n in range(1, length + 1):
            rows = np.nonzero(failed == n)[0]
            if len(rows):
                among = np.column_stack([self.entry[rows], self.listed[rows, :n]])
                distances = _squares(parts[rows, None], book[among])
                order = np.lexsort((among, distances))
                among, distances = np.take_along_axis(among, order, axis=1), np.take_along_axis(distances, order, axis=1)
                self.entry[rows], self.listed[rows, :n], self.bounds[rows, :n] = among[:, 0], among[:, 1:], np.sqrt(distances[:, 1:]) / _WIDER
        rows = np.nonzero(failed > length)[0]
        if len(rows):
            again = Nearest.of_all(parts[rows], book, length)
            self.entry[rows], self.listed[rows], self.bounds[rows] = again.entry, again.listed, again.bounds
        return failed


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.nbytes // max(1, len(rows))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _rows(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """vec_id, label and the vector's whole-numbered components as ``whole`` (32-bit integers), without unusable vectors."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))

    def floored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy().astype(np.float64)
            if len(values) % (parts * len(batch)) or len(batch.column("embedding").value_lengths().unique()) > 1:
                raise ValueError(f"vectors must have one length that {parts} divides")
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), _binary(np.floor(values * GRID).astype(np.int32).reshape(len(batch), -1))], names=["vec_id", "label", "whole"])

    rows = vectors.select("vec_id", "label", "embedding").filter((F.size("embedding") > 0) & finite)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(floored, f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole binary")


def _assigned(rows: DataFrame, books: np.ndarray, before: np.ndarray | None, had: int, length: int) -> DataFrame:
    """``rows`` with each part's nearest entry, its list and bounds, and the most bounds that failed for a vector's parts."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = _rows(batch.column("whole"), np.int32, parts, width).astype(np.int64)
            found, failed = [], np.zeros((len(batch), parts), np.int64)
            if before is None:
                found = [Nearest.of_all(whole[:, p], books[p], length) for p in range(parts)]
            else:
                entry, listed = (_rows(batch.column(c), np.uint8, parts, n) for c, n in (("entries", 1), ("listed", had)))
                bounds = _rows(batch.column("bounds"), np.float32, parts, had + 1)
                for p in range(parts):
                    found.append(Nearest(entry[:, p, 0].copy(), listed[:, p].copy(), bounds[:, p]).resized(length))
                    failed[:, p] = found[p].moved(whole[:, p], books[p], before[p])
            distances = np.sum([_squares(whole[:, p], books[p][found[p].entry]) for p in range(parts)], axis=0)
            columns = [_binary(np.stack([getattr(f, c) for f in found], axis=1)) for c in ("entry", "listed", "bounds")]
            yield pa.record_batch([*(batch.column(c) for c in ("vec_id", "label", "whole")), *columns, pa.array(failed.max(axis=1)), pa.array(distances)],
                                  names=["vec_id", "label", "whole", "entries", "listed", "bounds", "failed", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole binary, entries binary, listed binary, bounds binary, failed long, error long"
    return rows.mapInArrow(assign, schema).checkpoint()


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The entries as the means of their parts, rounded down; an entry without parts stays."""
    parts, size, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            whole, entries = _rows(batch.column("whole"), np.int32, parts, width), _rows(batch.column("entries"), np.uint8, parts)
            for p in range(parts):
                np.add.at(totals[p], entries[:, p], np.column_stack([whole[:, p], np.ones(len(whole), np.int64)]))
        places = np.nonzero(totals.ravel())[0]
        yield pa.record_batch({"place": places, "total": totals.ravel()[places]})

    # One number for each component of the codebooks, however many rows there are.
    sums = rows.select("whole", "entries").mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * size * (width + 1), np.int64)
    totals[sums.column("place").to_numpy()] = sums.column("total").to_numpy()
    totals = totals.reshape(parts, size, width + 1)
    return np.where(totals[..., -1:] > 0, totals[..., :-1] // np.maximum(totals[..., -1:], 1), books)


def _next_length(rows: DataFrame, length: int) -> int:
    """The shortest list that all but a few vectors can do with, or twice as long a one if too many looked beyond it."""
    counts = dict(rows.groupBy("failed").count().collect())
    most = BEYOND * sum(counts.values())
    enough = next(n for n in range(length + 2) if sum(c for f, c in counts.items() if f > n) <= most)
    return min(max(enough, LEAST_LISTED), MOST_LISTED) if enough <= length else min(2 * length, MOST_LISTED)


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """vec_id, label, code, error and codebooks_sha256 of each usable row of ``vectors`` (vec_id, label, embedding).

    Each of ``parts`` equal parts has a codebook of up to 256 ``entries``, which starts as that part of the vectors
    with the smallest vec_ids, fewer if there are fewer vectors, and is fitted in ``rounds``. Of equally near
    entries the first is taken. ``code`` has two hexadecimal digits for each part's entry, ``error`` is the squared
    distance between the whole-numbered vector and its entries. ``codebooks_sha256`` seals the entries as decimal
    numbers by part, entry and position. Vectors that are null, empty or hold null, non-finite or huge components
    (``LIMIT``) are left out; a vector of another length raises ValueError.
    """
    rows = whole_vectors(vectors, parts).checkpoint()
    first = rows.orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    if not first:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit("").alias("codebooks_sha256"))
    books = np.stack([np.frombuffer(r.whole, np.int32).reshape(parts, -1) for r in first], axis=1).astype(np.int64)
    before, had, length = None, 0, min(FIRST_LISTED, len(first) - 1)
    for done in range(rounds + 1):
        rows = _assigned(rows, books, before, had, length)
        if done < rounds:
            had, length = length, min(_next_length(rows, length), len(first) - 1) if done else length
            before, books = books, _means(rows, books)
    seal = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.select("vec_id", "label", F.lower(F.hex("entries")).alias("code"), "error", F.lit(seal).alias("codebooks_sha256"))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of the errors of all rows with the same label; rows without one are taken together."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
