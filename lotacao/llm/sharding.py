"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring of cells; a row's key hashes to a cell and belongs to the next
point clockwise. A shard takes rows up to its bound, and the rows beyond continue clockwise to the next
points with room. Only the row counts of the cells meet in one place: their number is fixed.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring. Rows are ordered within a cell, so a task orders one in 16,384 of all rows.
CELLS = 1 << 14


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The ring's points as (cell, shard), clockwise. A further shard adds points and moves none."""
    points: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            place = int.from_bytes(sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % CELLS
            points.setdefault(place, shard)
    return sorted(points.items())


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard: the mean times 1 + slack; without slack, counts differ by one at most."""
    if slack:
        return [math.ceil(rows / shards * (1 + slack))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def deal(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs (cell, first, end, shard, slot of the first) that place each cell's rows within the shards' room."""
    room, taken, runs = list(room), [0] * len(room), []
    places = [cell for cell, _ in points]
    waiting = [(cell, 0, count, bisect_left(places, cell) % len(points)) for cell, count in sorted(counts.items())]
    while waiting:
        onward = []
        for cell, first, end, node in waiting:
            shard = points[node][1]
            fits = min(end - first, room[shard])
            if fits:
                runs.append((cell, first, first + fits, shard, taken[shard]))
                room[shard] -= fits
                taken[shard] += fits
            if first + fits < end:
                onward.append((cell, first + fits, end, (node + 1) % len(points)))
        waiting = onward
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = 128, slack: float = 0.0) -> DataFrame:
    """``rows`` with a ``shard`` from 0 and a ``slot``, numbered without gaps from 0 within the shard.

    Rows of a cell are ordered by their key's hash and then by all columns, which must be orderable, so a
    rerun gives the same result; rows equal in all columns are interchangeable. Rows with a null key are
    spread by their other columns. Columns of ``rows`` named shard or slot are replaced. With slack, shards
    fill unevenly up to their bound and fewer rows move when a shard is added.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    everything = F.xxhash64(*(F.col(f"row.`{c}`") for c in columns))
    key_hash = F.when(F.col(f"row.`{key}`").isNull(), everything).otherwise(F.xxhash64(F.col(f"row.`{key}`")))
    placed = rows.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")).withColumn("hash", key_hash)
    placed = placed.withColumn("cell", F.pmod("hash", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    runs = deal(counts, ring(shards, virtual_nodes), bounds(sum(counts.values()), shards, slack))
    fields = "array<struct<cell int, first long, end long, shard int, slot long>>"
    listed = json.dumps([dict(zip(("cell", "first", "end", "shard", "slot"), run, strict=True)) for run in runs])
    table = spark.range(1).select(F.inline(F.from_json(F.lit(listed), fields)))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("hash", "row")) - 1
    dealt = placed.withColumn("place", place).join(F.broadcast(table), "cell")
    return dealt.filter((F.col("place") >= F.col("first")) & (F.col("place") < F.col("end"))).select(
        "row.*", "shard", (F.col("slot") + F.col("place") - F.col("first")).alias("slot"))
