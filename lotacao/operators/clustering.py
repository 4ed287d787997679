"""Grouping entities into profiles: standardising, k-means, silhouette, naming.

k-means runs as Spark jobs over the entity table. Every restart, and every k
of a sweep, advances in the same pass: points are exploded by run index and
meet the centres of their run in a literal array (its size is runs x k x
features, independent of the data). Each pass aggregates per (run, cluster)
with map-side combining, and only those centres come back to the driver.

Silhouette needs the distance from every entity to every other, so it is
computed over hash blocks of bounded size: each block pair is one task input
holding two bounded arrays, and only per-entity, per-cluster sums come out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTITY = ["ent_cod", "ent_nome"]
FEATURES = ["pressao_aih_por_leito", "media_permanencia", "leitos_sus_por_mil_hab", "pct_leitos_uti"]
Z_NAMES = ["z_pressao", "z_permanencia", "z_leitos_mil", "z_uti"]
DEFAULT_K = 3
DEFAULT_RESTARTS = 50
DEFAULT_SEED = 42
# Centres that moved by less than this (squared, in standard deviations) are checked for points that would still change group.
NEARLY_STILL = 1e-8
# Seeding draws this many points in each of its rounds, whatever the number of entities, groups and restarts.
SEEDS_PER_ROUND, SEED_ROUNDS = 64, 4

# Profile names for three groups, in the order they are chosen.
HIGH_PRESSURE = "Alta pressão"
LOW_TURNOVER = "Baixa rotatividade"
SLACK_NETWORK = "Rede folgada"


def complete_entities(annual: DataFrame, features=FEATURES) -> DataFrame:
    """Entities whose clustering features are all known; the rest stay unclustered."""
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return annual.filter(cond)


def unclustered_entities(annual: DataFrame, features=FEATURES) -> DataFrame:
    cond = None
    for f in features:
        c = F.col(f).isNull()
        cond = c if cond is None else cond | c
    return annual.filter(cond).select(*ENTITY)


def standardize_features(annual: DataFrame, features=FEATURES, names=Z_NAMES) -> DataFrame:
    """Z-scores with the population deviation; a constant feature gives 0."""
    rows = complete_entities(annual, features)
    stats = rows.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    cols = []
    for i, (f, name) in enumerate(zip(features, names)):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if sd is None or sd == 0 or mean is None:
            cols.append(F.lit(0.0).alias(name))
        else:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(name))
    return rows.select(*ENTITY, *cols)


def feature_vector(names=Z_NAMES) -> Column:
    return F.array(*[F.col(n).cast("double") for n in names])


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _nearest(point: Column, centres: Column) -> Column:
    """struct(d2, idx) of the nearest centre; ties go to the lowest index."""
    scored = F.transform(centres, lambda c, i: F.struct(squared_distance(point, c).alias("d2"), i.alias("idx")))
    return F.array_min(scored)


@dataclass
class KMeansResult:
    """Best restart per k: centres (list of lists) and inertia."""

    centres: dict
    inertia: dict
    iterations: int


_MASK64 = (1 << 64) - 1


def _mix(values):
    """splitmix64 finaliser over uint64 arrays: a fast deterministic hash."""
    import numpy as np

    z = values.astype(np.uint64)
    with np.errstate(over="ignore"):
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return z


def _uniforms(codes, seed: int, run: int, step: int):
    """Uniform numbers in (0, 1), one per entity code, for a seed, run and step."""
    import numpy as np

    salt = _mix(np.array([(seed * 1000003 + run * 7919 + step) & _MASK64], dtype=np.uint64))[0]
    with np.errstate(over="ignore"):
        h = _mix(codes.astype(np.uint64) ^ salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


_CANDIDATE_SCHEMA = "run int, key double, z array<double>"
_PASS_SCHEMA = "run int, idx int, n bigint, d2 double, s array<double>"


def _drawn(points: DataFrame, chosen: list, seed: int, step: int) -> list:
    """Up to ``SEEDS_PER_ROUND`` more points, drawn in proportion to their squared distance from those chosen.

    The first round draws evenly. A draw depends on the entity code alone, so a repeated task draws the same.
    """

    def pick(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["z"].to_numpy())
            far = np.ones(len(x))
            if chosen:
                far = np.min([((x - np.asarray(c)) ** 2).sum(-1) for c in chosen], axis=0)
            at = np.flatnonzero(far > 0)
            if not len(at):
                continue
            # The largest keys are a weighted sample without replacement.
            key = np.log(_uniforms(pdf["ent_cod"].to_numpy()[at], seed, 0, step)) / far[at]
            best = np.argsort(-key)[:SEEDS_PER_ROUND]
            yield pd.DataFrame({"key": key[best], "z": list(x[at[best]])})

    found = points.select("ent_cod", "z").mapInPandas(pick, "key double, z array<double>")
    return [list(r["z"]) for r in found.orderBy(F.desc("key"), "z").limit(SEEDS_PER_ROUND).collect()]


def _summary(points: DataFrame, seed: int):
    """At most ``SEED_ROUNDS * SEEDS_PER_ROUND`` means that stand for all points, and how many each stands for."""
    import numpy as np

    chosen = []
    for step in range(SEED_ROUNDS):
        chosen += _drawn(points, chosen, seed, step)
    groups = sorted(_lloyd_pass(points, {0: chosen}).collect(), key=lambda g: g["idx"]) if chosen else []
    means = np.array([[g[f"s{j}"] / g["n"] for j in range(len(Z_NAMES))] for g in groups])
    return means, np.array([g["n"] for g in groups], dtype=float)


def _start(means, sizes, k: int, restart: int, seed: int) -> list:
    """Centres of one restart: k-means++ draws among the summary's means, moved until they rest on the summary."""
    import numpy as np

    draws = np.random.default_rng((seed & _MASK64, k, restart))
    centres = means[[draws.choice(len(means), p=sizes / sizes.sum())]]
    while len(centres) < k:
        far = sizes * ((means[:, None, :] - centres) ** 2).sum(-1).min(1)
        # With fewer distinct points than groups, some centres coincide.
        following = draws.choice(len(means), p=far / far.sum()) if far.any() else 0
        centres = np.vstack([centres, means[following]])
    label = None
    while True:
        nearest = ((means[:, None, :] - centres) ** 2).sum(-1).argmin(1)
        if label is not None and (nearest == label).all():
            return sorted(centres.tolist())
        label = nearest
        for j in np.unique(label):
            centres[j] = np.average(means[label == j], axis=0, weights=sizes[label == j])


def _lloyd_pass(points: DataFrame, centres: dict) -> DataFrame:
    """Per (run, cluster): members, squared distances and coordinate sums.

    Runs with the same k are assigned together as one numpy tensor.
    """
    by_k = {}
    for run, cs in centres.items():
        by_k.setdefault(len(cs), []).append(run)

    def step(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["z"].to_numpy())
            n, dims = x.shape
            out = []
            for k, runs in by_k.items():
                c = np.asarray([centres[r] for r in runs])
                d2 = ((x[None, :, None, :] - c[:, None, :, :]) ** 2).sum(-1)
                idx = d2.argmin(2)
                md = np.take_along_axis(d2, idx[:, :, None], 2)[:, :, 0]
                flat = (np.arange(len(runs))[:, None] * k + idx).ravel()
                counts = np.bincount(flat, minlength=len(runs) * k).reshape(len(runs), k)
                dist = np.bincount(flat, weights=md.ravel(), minlength=len(runs) * k).reshape(len(runs), k)
                sums = np.stack(
                    [np.bincount(flat, weights=np.broadcast_to(x[None, :, j], idx.shape).ravel(),
                                 minlength=len(runs) * k) for j in range(dims)], axis=-1
                ).reshape(len(runs), k, dims)
                for i, run in enumerate(runs):
                    for j in np.nonzero(counts[i])[0]:
                        out.append((run, int(j), int(counts[i, j]), float(dist[i, j]), sums[i, j].tolist()))
            yield pd.DataFrame(out, columns=["run", "idx", "n", "d2", "s"])

    partial = points.select("z").mapInPandas(step, _PASS_SCHEMA)
    dims = len(Z_NAMES)
    return partial.groupBy("run", "idx").agg(
        F.sum("n").alias("n"),
        F.sum("d2").alias("d2"),
        *[F.sum(F.col("s")[j]).alias(f"s{j}") for j in range(dims)],
    )


def _farthest(points: DataFrame, centres: dict) -> dict:
    """Per run, the point farthest from its centre, or none if every point lies on one."""

    def pick(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["z"].to_numpy())
            out = []
            for run, cs in centres.items():
                d2 = ((x[:, None, :] - np.asarray(cs)[None, :, :]) ** 2).sum(-1).min(1)
                i = int(d2.argmax())
                out.append((run, float(d2[i]), x[i].tolist()))
            yield pd.DataFrame(out, columns=["run", "key", "z"])

    found = points.select("z").mapInPandas(pick, _CANDIDATE_SCHEMA).filter("key > 0")
    rows = found.groupBy("run").agg(F.max(F.struct("key", "z"))["z"].alias("z")).collect()
    return {r["run"]: list(r["z"]) for r in rows}


def _unsettled(points: DataFrame, moves: dict) -> set:
    """Runs in which some point is nearer to another centre after the move than to the one it was grouped by.

    ``moves`` maps a run to its centres before and after. Differences within rounding don't count.
    """

    def compare(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["z"].to_numpy())
            out = []
            for run, (before, after) in moves.items():
                label = ((x[:, None, :] - np.asarray(before)[None, :, :]) ** 2).sum(-1).argmin(1)
                d2 = ((x[:, None, :] - np.asarray(after)[None, :, :]) ** 2).sum(-1)
                own = d2[np.arange(len(x)), label]
                if (own > d2.min(1) * (1 + 1e-12) + 1e-24).any():
                    out.append(run)
            yield pd.DataFrame({"run": pd.Series(out, dtype="int32")})

    return {r["run"] for r in points.select("z").mapInPandas(compare, "run int").distinct().collect()}


def fit_kmeans(
    points: DataFrame,
    ks=(DEFAULT_K,),
    restarts: int = DEFAULT_RESTARTS,
    seed: int = DEFAULT_SEED,
) -> KMeansResult:
    """Lloyd's k-means with k-means|| starts, all restarts and all k in the same passes.

    ``points`` has the entity key and a ``z`` array column; cache it. A few
    rounds draw points far from those drawn before, and every restart chooses
    its centres among the means of the points around them; restarts that
    choose the same ones go on as one. Each pass is one Spark job: tasks
    assign their points with numpy and emit partial sums per (run, cluster),
    which Spark combines; only runs x k rows return.
    A run ends when no point is nearer to another group's mean than to its own;
    an empty group restarts at the point farthest from all centres.
    Restart r of a given k starts from the same draws whether it is fitted
    alone or inside a sweep. Returns, per k, the centres and inertia of the
    restart with the least inertia (ties to the lowest restart number).
    """
    means, sizes = _summary(points, seed)
    starts = {}
    for k in ks if len(means) else ():
        for restart in range(restarts):
            start = _start(means, sizes, k, restart, seed)
            starts.setdefault((k, *(round(x, 9) for c in start for x in c)), start)
    centres = dict(enumerate(starts.values()))

    inertia = {}
    active = set(centres)
    iteration = 0
    dims = len(Z_NAMES)
    while active:
        iteration += 1
        per_run = {}
        for r in _lloyd_pass(points, {run: centres[run] for run in sorted(active)}).collect():
            per_run.setdefault(r["run"], []).append(r)
        active &= set(per_run)  # without points there is nothing to group
        still, empty = {}, {}
        for run, groups in per_run.items():
            old = centres[run]
            inertia[run] = sum(g["d2"] for g in groups)
            new = [list(c) for c in old]
            for g in groups:
                new[g["idx"]] = [g[f"s{j}"] / g["n"] for j in range(dims)]
            missing = set(range(len(old))) - {g["idx"] for g in groups}
            if missing:
                empty[run] = min(missing)
            if max(sum((a - b) ** 2 for a, b in zip(c0, c1)) for c0, c1 in zip(old, new)) <= NEARLY_STILL:
                still[run] = (old, new)
            centres[run] = new
        refilled = _farthest(points, {run: centres[run] for run in empty}) if empty else {}
        for run, point in refilled.items():
            centres[run][empty[run]] = point
        still = {run: move for run, move in still.items() if run not in refilled}
        if still:
            active -= set(still) - _unsettled(points, still)

    best_centres, best_inertia = {}, {}
    for run in sorted(inertia):
        k = len(centres[run])
        if k not in best_inertia or inertia[run] < best_inertia[k] - 1e-12:
            best_inertia[k] = inertia[run]
            best_centres[k] = centres[run]
    return KMeansResult(best_centres, best_inertia, iteration)


POINTS_PER_PARTITION = 50_000


def with_z(standardized: DataFrame, names=Z_NAMES) -> DataFrame:
    """Entity key and feature array, in partitions of about ``POINTS_PER_PARTITION`` entities.

    The iterative jobs re-read these points every pass, so the partition count
    follows the entity count rather than the shuffle setting.
    """
    points = standardized.select(*ENTITY, feature_vector(names).alias("z"))
    n = points.count()
    return points.repartition(max(1, math.ceil(n / POINTS_PER_PARTITION)))


def nearest_centre(centres) -> Column:
    """The id of the centre nearest to ``z`` (ties to the lowest id)."""
    literal = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return _nearest(F.col("z"), literal)["idx"].cast("int")


def assign(points: DataFrame, centres) -> DataFrame:
    """Label every point with its nearest centre."""
    return points.select(*ENTITY, "z", nearest_centre(centres).alias("cluster"))


def kmeans_fit(standardized: DataFrame, k: int = DEFAULT_K, restarts: int = DEFAULT_RESTARTS,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster id per standardized entity, from the best of ``restarts`` runs."""
    points = with_z(standardized).cache()
    result = fit_kmeans(points, (k,), restarts, seed)
    return assign(points, result.centres[k]).select(*ENTITY, "cluster")


# Silhouette over blocks of entities.

# Entities are dealt into at most this many blocks, as each entity gives one row of sums for each block it meets ...
MOST_BLOCKS = 12
# ... and into more only when a block, some 50 bytes an entity, would hold more entities than this.
LARGEST_BLOCK = 250_000
# Distances computed at once, so that they stay in the processor's cache.
TILE_ROWS, TILE_COLUMNS = 64, 2048


def _blocks(labelled: DataFrame, block_size: int, name: str) -> tuple[DataFrame, int]:
    """Entities grouped into hash blocks, in the order of their keys, and the number of blocks.

    Blocks have about ``block_size / 2`` entities, or more where there are very many entities.
    """
    n = labelled.count()
    n_blocks = max(1, math.ceil(n / LARGEST_BLOCK), min(MOST_BLOCKS, math.ceil(2 * n / block_size)))
    block = F.pmod(F.xxhash64(*[F.col(c) for c in ENTITY]), F.lit(n_blocks)).cast("int")
    member = F.struct(*ENTITY, "clusters", "z")
    grouped = labelled.groupBy(block.alias(f"{name}_bloco")).agg(F.sort_array(F.collect_list(member)).alias("_m"))
    return grouped.select(
        f"{name}_bloco",
        F.flatten(F.col("_m.clusters")).alias(f"{name}_clusters"),
        F.flatten(F.col("_m.z")).alias(f"{name}_z"),
    ), n_blocks


def _one_labelling(labelled: DataFrame) -> tuple[DataFrame, list[int]]:
    k = labelled.agg(F.max("cluster")).first()[0]
    return labelled.select(*ENTITY, "z", F.array("cluster").alias("clusters")), [1 if k is None else k + 1]


class _Side:
    """One block of a pair, its entities sorted by their labels so that those of a group lie together."""

    def __init__(self, clusters, z, ks: list[int]):
        import numpy as np

        labels = np.asarray(clusters, dtype=np.int64).reshape(-1, len(ks))
        groups, group = np.unique(labels, axis=0, return_inverse=True)
        group = group.ravel()
        self.place = np.argsort(group, kind="stable")
        self.group, self.labels = group[self.place], labels[self.place]
        self.z = np.ascontiguousarray(np.asarray(z, dtype=float).reshape(len(labels), -1)[self.place].T)
        # Which clusters, over all labellings, each group of equal labels belongs to.
        self.member = np.concatenate([groups[:, i, None] == np.arange(k) for i, k in enumerate(ks)], axis=1).astype(float)

    def runs(self, start: int, end: int):
        """Where each group starts among the entities from ``start`` to ``end``, and which groups these are."""
        import numpy as np

        group = self.group[start:end]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        return starts, group[starts]


def _distance_sums(q: _Side, t: _Side, mutual: bool):
    """Sums of distances from each entity of ``q`` to each cluster of ``t`` and, if ``mutual``, the other way round."""
    import numpy as np

    to_t, to_q = np.zeros((q.z.shape[1], len(t.member))), np.zeros((t.z.shape[1], len(q.member)))
    columns = [(j, min(j + TILE_COLUMNS, t.z.shape[1])) for j in range(0, t.z.shape[1], TILE_COLUMNS)]
    columns = [(j, end, *t.runs(j, end)) for j, end in columns]
    for i in range(0, q.z.shape[1], TILE_ROWS):
        rows = slice(i, i + TILE_ROWS)
        own_starts, own_groups = q.runs(i, i + TILE_ROWS)
        for j, end, starts, groups in columns:
            total = np.zeros((q.z[0, rows].size, end - j))
            for mine, other in zip(q.z, t.z, strict=True):
                step = mine[rows, None] - other[None, j:end]
                step *= step
                total += step
            np.sqrt(total, out=total)
            to_t[rows, groups] += np.add.reduceat(total, starts, axis=1)
            if mutual:
                to_q[j:end, own_groups] += np.add.reduceat(total, own_starts, axis=0).T
    return to_t @ t.member, to_q @ q.member


def silhouette_values(queries: DataFrame, ks: list[int], targets: DataFrame | None = None, block_size: int = 4096) -> DataFrame:
    """Per query entity and labelling its silhouette s = (b - a) / max(a, b); 0 in a one-entity cluster.

    The tables hold ``z`` and ``clusters``, one label for each of ``ks``, so that distances are computed once for all
    labellings. Each task takes a pair of blocks (bounded arrays); no row per pair of entities is ever produced.
    ``targets`` hold the queries too. Without them the queries are compared with each other: each pair of blocks is
    moved and computed once and serves both.
    """
    q_blocks, nq = _blocks(queries, block_size, "q")
    if targets is None:
        t_blocks, nt = q_blocks.withColumnsRenamed({c: "t" + c[1:] for c in q_blocks.columns}), nq
    else:
        t_blocks, nt = _blocks(targets, block_size, "t")
    first = F.lit(0) if targets is not None else F.col("q_bloco")
    pairs = q_blocks.select("*", F.explode(F.sequence(first, F.lit(nt - 1))).alias("t_bloco")).join(t_blocks, "t_bloco")
    pairs = pairs.repartition(nq * nt)
    mutual = targets is None
    labels, sums = [f"c{i}" for i in range(len(ks))], [f"s{i}" for i in range(sum(ks))]

    def compare(batches):
        import numpy as np
        import pandas as pd

        def rows(block, side, found):
            return pd.DataFrame({"bloco": np.full(len(found), block, dtype=np.int32), "pos": side.place.astype(np.int32)}
                                | {c: side.labels[:, i].astype(np.int32) for i, c in enumerate(labels)}
                                | {c: found[:, i] for i, c in enumerate(sums)})

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                both = mutual and row.q_bloco != row.t_bloco
                q, t = _Side(row.q_clusters, row.q_z, ks), _Side(row.t_clusters, row.t_z, ks)
                to_t, to_q = _distance_sums(q, t, both)
                yield rows(row.q_bloco, q, to_t)
                if both:
                    yield rows(row.t_bloco, t, to_q)

    schema = ", ".join(["bloco int", "pos int", *(f"{c} int" for c in labels), *(f"{c} double" for c in sums)])
    per_entity = pairs.mapInPandas(compare, schema).groupBy("bloco", "pos", *labels).agg(*[F.sum(c).alias(c) for c in sums])

    members = (queries if targets is None else targets).select(F.posexplode("clusters").alias("i", "cluster"))
    size = {(r["i"], r["cluster"]): r["count"] for r in members.groupBy("i", "cluster").count().collect()}
    scored, at = [], 0
    for i, k in enumerate(ks):
        own, n = F.col(labels[i]), [size.get((i, c), 0) for c in range(k)]
        total = [F.col(c) for c in sums[at:at + k]]
        at += k
        n_own = F.element_at(F.array(*map(F.lit, n)), own + 1)
        a = F.try_divide(F.element_at(F.array(*total), own + 1), (n_own - 1).cast("double"))
        b = F.array_min(F.array(*[F.when(own != c, total[c] / n[c]) if n[c] else F.lit(None).cast("double") for c in range(k)]))
        s = F.when((n_own <= 1) | b.isNull(), F.lit(0.0)).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
        scored.append(F.struct(F.lit(k).alias("k"), own.alias("cluster"), s.alias("s")))
    return per_entity.select(F.inline(F.array(*scored)))


def silhouette(labelled: DataFrame, block_size: int = 4096) -> DataFrame:
    """Exact mean silhouette with Euclidean distance, over all labelled entities."""
    values = silhouette_values(*_one_labelling(labelled), block_size=block_size)
    return values.agg(
        F.count_distinct("cluster").cast("int").alias("k"), F.avg("s").alias("silhouette")
    )


def sample_for_estimate(labelled: DataFrame, size: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """At least ``size`` entities (all when fewer), chosen by a hash of the code."""
    n = labelled.count()
    if n <= size:
        return labelled
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("ent_cod")), F.lit(1 << 52)).cast("double") / float(1 << 52)
    fraction = min(1.0, 1.15 * size / n)
    while True:
        chosen = labelled.filter(h < F.lit(fraction))
        if fraction >= 1.0 or chosen.count() >= size:
            return chosen
        fraction = min(1.0, fraction * 1.25)


def silhouette_estimate(labelled: DataFrame, size: int = 5000, block_size: int = 4096) -> DataFrame:
    """Mean silhouette of a deterministic sample of entities, against all entities."""
    labelled, ks = _one_labelling(labelled)
    sample = sample_for_estimate(labelled, size).cache()
    values = silhouette_values(sample, ks, labelled, block_size)
    return values.agg(
        F.max("k").cast("int").alias("k"),
        F.count(F.lit(1)).cast("bigint").alias("amostra"),
        F.avg("s").alias("silhouette_estimada"),
    )


def k_sweep(standardized: DataFrame, ks=(2, 3, 4, 5, 6), restarts: int = DEFAULT_RESTARTS,
            seed: int = DEFAULT_SEED) -> tuple[DataFrame, KMeansResult, DataFrame]:
    """Inertia and exact silhouette of the best fit for each k; also the fit and points."""
    points = with_z(standardized).cache()
    result = fit_kmeans(points, tuple(ks), restarts, seed)
    return sweep_scores(points, result, ks), result, points


def sweep_scores(points: DataFrame, result: KMeansResult, ks) -> DataFrame:
    """k, inertia and exact silhouette of each k's best fit, all silhouettes in one pass."""
    ks = [int(k) for k in ks]
    labels = F.array(*[nearest_centre(result.centres[k]) for k in ks])
    values = silhouette_values(points.select(*ENTITY, "z", labels.alias("clusters")), ks)
    sil = {r["k"]: r["s"] for r in values.groupBy("k").agg(F.avg("s").alias("s")).collect()}
    rows = [(k, float(result.inertia[k]), sil.get(k)) for k in ks]
    return points.sparkSession.createDataFrame(rows, "k int, inercia double, silhouette double")


def cluster_means(labels: DataFrame, annual: DataFrame, features=FEATURES) -> DataFrame:
    """Mean of each unscaled feature per cluster."""
    joined = labels.select(*ENTITY, "cluster").join(annual, ENTITY)
    return joined.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features])


def name_clusters(means: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Profile names: highest pressure, then longest stay of the rest, then the slack network.

    ``means`` holds k rows, so the unpartitioned windows here see k rows only.
    """
    if k != 3:
        return means.select("cluster", F.concat(F.lit("Cluster "), F.col("cluster").cast("string")).alias("cluster_nome"))
    by_pressure = Window.orderBy(F.desc("pressao_aih_por_leito"), F.asc("cluster"))
    ranked = means.withColumn("_p", F.row_number().over(by_pressure))
    rest = Window.orderBy(F.col("_p") == 1, F.desc("media_permanencia"), F.asc("cluster"))
    ranked = ranked.withColumn("_s", F.row_number().over(rest))
    name = (
        F.when(F.col("_p") == 1, F.lit(HIGH_PRESSURE))
        .when(F.col("_s") == 1, F.lit(LOW_TURNOVER))
        .otherwise(F.lit(SLACK_NETWORK))
    )
    return ranked.select(F.col("cluster").cast("int").alias("cluster"), name.alias("cluster_nome"))


ASSIGNMENT_COLUMNS = ["ent_cod", "ent_nome", "uf_cod", "cluster", "cluster_nome", *FEATURES, "taxa_ocupacao_pct",
                      "custo_medio_aih"]


def cluster_assignments(labels: DataFrame, annual: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    names = name_clusters(cluster_means(labels, annual), k)
    joined = labels.select(*ENTITY, "cluster").join(annual, ENTITY).join(F.broadcast(names), "cluster")
    return joined.select(*ASSIGNMENT_COLUMNS)


PROFILE_MEASURES = [*FEATURES, "taxa_ocupacao_pct", "custo_medio_aih"]


def cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Per group name: member count and plain means, rounded half to even."""
    return assignments.groupBy("cluster_nome").agg(
        F.count(F.lit(1)).alias("entidades"),
        *[F.bround(F.avg(c), 2).alias(c) for c in PROFILE_MEASURES],
    )


def cluster_members(assignments: DataFrame) -> DataFrame:
    """Per group name: member count and the sorted list of member codes."""
    return assignments.groupBy("cluster_nome").agg(
        F.count(F.lit(1)).alias("entidades"),
        F.array_sort(F.collect_set("ent_cod")).alias("membros"),
    )
