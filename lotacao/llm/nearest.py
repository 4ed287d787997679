"""Approximate nearest neighbours by largest inner product, from a navigable small-world graph per shard.

Rows are numbered so that a layer of the hierarchy is a leading part of the next one below; each layer is
one flat array of neighbour places. Points are added, and queries answered, many at a time: every step
opens the nearest unopened candidates of all searches together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct vectors of a shard, about: what a task holds and builds a graph of.
SHARD_ROWS = 16_000
LINKS, FACTOR = 32, 16
BATCH = 512


class Graph:
    """Layers of neighbour arrays over points in Euclidean space; -1 fills a row's free places."""

    def __init__(self, points: np.ndarray, width: int = 96):
        self.points, self.squares = points, np.einsum("ij,ij->i", points, points)
        sizes = [len(points)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // FACTOR)
        self.layers: list[np.ndarray] = []  # from the top
        for size in reversed(sizes):
            self._build(size, width)

    def _distances(self, vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Squared distances, but for the vectors' own squares, which don't change an order."""
        return self.squares[places] - 2 * np.einsum("ij,ikj->ik", vectors, self.points[places])

    def _search(self, links: np.ndarray, vectors: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest places found for each vector, nearest first, from its entry places."""
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), len(links) + 1), bool)  # the last column stands for free places
        seen[:, -1] = True
        seen[rows, entry] = True
        places = np.full((len(vectors), width), -1)
        distances, opened = np.full(places.shape, np.inf, np.float32), np.ones(places.shape, bool)
        places[:, : entry.shape[1]], opened[:, : entry.shape[1]] = entry, False
        distances[:, : entry.shape[1]] = self._distances(vectors, entry)
        active = np.arange(len(vectors))
        while len(active):
            waiting = np.where(opened[active], np.inf, distances[active])
            nearest = np.argpartition(waiting, 3, axis=1)[:, :4]
            useful = np.isfinite(np.take_along_axis(waiting, nearest, 1))
            going = useful.any(axis=1)
            active, nearest, useful = active[going], nearest[going], useful[going]
            if not len(active):
                break
            opened[active[:, None], nearest] = True
            found = np.where(useful[:, :, None], links[places[active[:, None], nearest]], -1).reshape(len(active), -1)
            found.sort(axis=1)
            fresh = ~seen[active[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[active[:, None], found] = True
            found = np.where(fresh, found, 0)
            reached = np.where(fresh, self._distances(vectors[active], found), np.inf)
            every = np.concatenate([distances[active], reached], axis=1)
            best = np.argpartition(every, width - 1, axis=1)[:, :width]
            distances[active] = np.take_along_axis(every, best, 1)
            places[active] = np.take_along_axis(np.concatenate([places[active], found], axis=1), best, 1)
            opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), best, 1)
        order = np.argsort(distances, axis=1, kind="stable")
        places, distances = np.take_along_axis(places, order, 1), np.take_along_axis(distances, order, 1)
        return np.where(np.isfinite(distances), places, -1), distances

    def _spread(self, places: np.ndarray, distances: np.ndarray, squares: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` candidates, nearest first, of which none is nearer to an earlier one than to its centre."""
        vectors = self.points[places]
        between = self.squares[places][:, :, None] + self.squares[places][:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        centre = distances + squares[:, None]
        kept = np.zeros(places.shape, bool)
        for k in range(places.shape[1]):
            hidden = (kept[:, :k] & (between[:, k, :k] < centre[:, k, None])).any(axis=1)
            kept[:, k] = ~hidden & (places[:, k] >= 0) & (kept.sum(axis=1) < most)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :most]
        chosen = np.full((len(places), most), -1)
        chosen[:, : order.shape[1]] = np.where(np.take_along_axis(kept, order, 1), np.take_along_axis(places, order, 1), -1)
        return chosen

    def _build(self, size: int, width: int) -> None:
        links = np.full((size + 1, LINKS), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(1, min(BATCH, done))))
            vectors = self.points[new]
            # The batch's points see each other by brute force and the earlier ones through the graph.
            among = self.squares[new][None, :] - 2 * vectors @ vectors.T
            among[new[None, :] >= new[:, None]] = np.inf
            near = np.argsort(among, axis=1)[:, :LINKS]
            places, distances = np.where(np.isfinite(np.take_along_axis(among, near, 1)), new[near], -1), np.take_along_axis(among, near, 1)
            if done:
                found, reached = self._search(links[:done], vectors, self._entry(vectors, done), min(width, max(4, done)))
                places, distances = np.concatenate([places, found], axis=1), np.concatenate([distances, reached], axis=1)
            order = np.argsort(distances, axis=1)[:, : 2 * LINKS]
            places, distances = np.take_along_axis(places, order, 1), np.take_along_axis(distances, order, 1)
            links[new, : LINKS // 2] = self._spread(places, distances, self.squares[new], LINKS // 2)
            self._link_back(links, new)
            done = int(new[-1]) + 1
        self.layers.append(links[:size])

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Add the new points to their neighbours' rows; a full row keeps a spread choice."""
        ends = links[new, : LINKS // 2]
        start, end = np.repeat(new, LINKS // 2)[ends.ravel() >= 0], ends[ends >= 0]
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        touched, first, count = np.unique(end, return_index=True, return_counts=True)
        for a in range(0, int(count.max(initial=0)), LINKS):  # a hub is served in rounds, with all of its new links
            some = count > a
            rows, offset = touched[some], first[some] + a
            slots = offset[:, None] + np.arange(LINKS)[None, :]
            valid = slots < (first + count)[some][:, None]
            every = np.concatenate([links[rows], np.where(valid, start[np.minimum(slots, len(start) - 1)], -1)], axis=1)
            packed = np.take_along_axis(every, np.argsort(every < 0, axis=1, kind="stable"), 1)
            full = (packed >= 0).sum(axis=1) > LINKS
            links[rows[~full]] = packed[~full, :LINKS]
            if full.any():
                places = packed[full]
                distances = np.where(places >= 0, self._distances(self.points[rows[full]], places), np.inf)
                near = np.argsort(distances, axis=1)
                links[rows[full]] = self._spread(np.take_along_axis(places, near, 1), np.take_along_axis(distances, near, 1), self.squares[rows[full]], LINKS)

    def _entry(self, vectors: np.ndarray, below: int | None = None) -> np.ndarray:
        """Where to enter the next layer: the nearest places of the layers above it."""
        entry = np.zeros((len(vectors), 1), np.int64)
        for links in self.layers:
            if below is None or len(links) <= below:
                entry = np.maximum(self._search(links, vectors, entry, min(8, max(4, len(links))))[0][:, :4], 0)
                entry = entry if len(links) >= 4 else entry[:, :1]
        # A place may come up twice where a layer is small; each counts once.
        entry.sort(axis=1)
        return entry if (np.diff(entry, axis=1) > 0).all() else entry[:, -1:]

    def nearest(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Places of the ``width`` nearest points found for each vector, nearest first; -1 fills up."""
        base, self.layers = self.layers[-1], self.layers[:-1]
        try:
            return self._search(base, vectors, self._entry(vectors), max(4, width))[0]
        finally:
            self.layers.append(base)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds finite numbers only."""
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # A null component makes the sum null; one that isn't finite makes it infinite or NaN.
    return rows.filter((length > 0) & (length < float("inf")))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, width: int = 300) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: query_id, rank from 1, vec_id, score.

    ``queries`` has ``query_id`` and ``embedding``, ``vectors`` has ``vec_id`` and ``embedding``, all of one
    dimension. A query is not its own neighbour; rows with null, zero or non-finite vectors take no part. Ties
    go to the smaller vec_id. Scores are exact, in double precision; which vectors are found is approximate, better
    with a larger ``width``. Equal vectors are indexed once.
    """
    # No more than k + 1 of equal vectors can be among a query's neighbours.
    equal = Window.partitionBy("embedding")
    copies = (
        usable(vectors.select("vec_id", "embedding"), "embedding")
        .withColumn("copy", F.row_number().over(equal.orderBy("vec_id")))
        .filter(F.col("copy") <= k + 1)
        .withColumn("stands_for", F.min("vec_id").over(equal))
        .checkpoint()
    )
    points = copies.filter("copy = 1").select(F.col("vec_id").alias("id"), "embedding", F.lit(False).alias("asks"))
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = points.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, round(count / SHARD_ROWS))
    asked = usable(queries.select(F.col("query_id").alias("id"), "embedding"), "embedding").withColumn("asks", F.lit(True))
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).unionByName(everywhere)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, graph = [], [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            if not asks.all():
                own = batch.filter(pa.array(~asks))
                held.append(_matrix(own.column("embedding")))
                ids.append(own.column("id").to_numpy())
            if not asks.any() or (graph is None and not held):
                continue
            if graph is None:
                held, ids = np.concatenate(held), np.concatenate(ids)
                # One more coordinate gives all points the same length, so that the nearest has the largest product.
                # It is counted from that length, as one long vector would else take the short ones' precision.
                squares = np.einsum("ij,ij->i", held, held)
                more = -squares / (np.sqrt(np.maximum(longest - squares, 0)) + longest**0.5)
                graph = Graph(np.column_stack([held, more]).astype(np.float32))
            queries = batch.filter(pa.array(asks))
            names, wanted = queries.column("id").to_numpy(), _matrix(queries.column("embedding"))
            for a in range(0, len(names), BATCH):
                part = wanted[a : a + BATCH]
                places = graph.nearest(np.column_stack([part, np.full(len(part), -(longest**0.5))]).astype(np.float32), width)[:, : 2 * k + 2]
                # Exact scores choose among the nearest by the graph's rounded distances.
                scores = np.where(places >= 0, np.einsum("ij,ikj->ik", part, held[places]), -np.inf)
                best = np.lexsort((ids[places], -scores))[:, : k + 1]
                places, scores = np.take_along_axis(places, best, 1), np.take_along_axis(scores, best, 1)
                row, column = np.nonzero(places >= 0)
                yield pa.record_batch([pa.array(names[a + row]), pa.array(ids[places[row, column]]), pa.array(scores[row, column])], names=["query_id", "stands_for", "score"])

    found = (
        dealt.repartitionById(shards, "shard").sortWithinPartitions("asks", "id").select("id", "embedding", "asks")
        .mapInArrow(searched, "query_id long, stands_for long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    named = found.join(copies.select("stands_for", "vec_id"), "stands_for").filter("vec_id <> query_id")
    return named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
