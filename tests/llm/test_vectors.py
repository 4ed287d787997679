import hashlib

import numpy as np

from lotacao.llm import lattice, nearest, vector_codes

KIND = "vec_id long, embedding array<float>, label int, copies string"


def rows_of(vectors, labels=None):
    """Rows with a column that shares its name with one used inside; then unusable vectors."""
    rows = [(i, [float(x) for x in v], int(labels[i]) if labels is not None else i % 3, "x") for i, v in enumerate(vectors.astype(np.float32))]
    n, size = len(rows), vectors.shape[1]
    bad = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [1.0] * (size - 1)]
    return rows, [(n + i, v, 0, "x") for i, v in enumerate(bad)]


def expected_codes(vectors, parts, entries, rounds):
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        distances = np.stack([((whole[:, None, p] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        nearest = distances.argmin(axis=2)
        for p in range(parts) if done < rounds else ():
            for e in set(nearest[:, p].tolist()):
                books[p, e] = whole[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    seal = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(bytes(c.tolist()).hex(), int(e), seal) for c, e in zip(nearest, distances.min(axis=2).sum(axis=1))]


def test_codes_equal_plain_k_means(spark, monkeypatch):
    draw = np.random.default_rng(4)
    # Coarse values make many equal distances; copies make equal entries.
    vectors = np.concatenate([draw.normal(size=(900, 8)), draw.integers(-2, 3, (900, 8)) / 4])[draw.permutation(1800)]
    vectors[5:20] = vectors[3]
    rows, bad = rows_of(vectors)
    table = spark.createDataFrame(rows + [b for b in bad if b[1] != [0.0] * 8], KIND).repartition(4)
    for listed, entries in ((1, 40), (16, 256)):
        monkeypatch.setattr(vector_codes, "FIRST_LISTED", listed)
        found = sorted(vector_codes.vector_codes(table, entries=entries).collect())
        assert [(r.code, r.error, r.codebooks_sha256) for r in found] == expected_codes(vectors, 4, entries, 4)


def test_few_and_no_vectors(spark):
    vectors = np.arange(12.0).reshape(3, 4)
    codes = vector_codes.vector_codes(spark.createDataFrame(rows_of(vectors)[0], KIND))
    assert [(r.code, r.error) for r in sorted(codes.collect())] == [("00000000", 0), ("01010101", 0), ("02020202", 0)]
    nothing = spark.createDataFrame([], KIND)
    assert vector_codes.vector_codes(nothing).count() == 0 and lattice.near_duplicate_vectors(nothing).count() == 0


def test_label_errors(spark):
    codes = spark.createDataFrame([(1, 5, 2), (2, 5, 3), (3, None, 4), (4, None, 5)], "vec_id long, label int, error long")
    assert {r.vec_id: r.label_error for r in vector_codes.with_label_errors(codes).collect()} == {1: 5, 2: 5, 3: 9, 4: 9}


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    points = lattice.nearest_lattice_points(x)
    doubled = (2 * points).astype(int)
    assert (np.ptp(doubled % 2, axis=1) == 0).all() and (points.sum(axis=1) % 2 == 0).all()
    distance = ((x - points) ** 2).sum(axis=1)
    assert (((x - points)[:, None] - lattice.lattice_steps()) ** 2).sum(axis=2).min(axis=1).min() >= 0 and (distance <= 1 + 1e-9).all()
    assert ((((x - points)[:, None] - lattice.lattice_steps()) ** 2).sum(axis=2) >= distance[:, None] - 1e-9).all()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", 60)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(150, 32))
    # Pairs, chains and one large group of near copies, some exact copies and some of another length.
    near = np.concatenate([centres, centres[:80] + 0.1 * draw.normal(size=(80, 32)), centres[0] + 0.1 * draw.normal(size=(250, 32)), centres[:30], 3 * centres[30:40]])
    labels = np.where(draw.random(len(near)) < 0.8, 1, 2)
    rows, bad = rows_of(near, labels)
    found = sorted(lattice.near_duplicate_vectors(spark.createDataFrame(rows + bad + [(None, rows[0][1], 1, "x")], KIND).repartition(6)).filter("vec_id is not null").collect())
    unit = near.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(near))
    for _ in range(len(near)):
        lower = np.where(linked, component, len(near)).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    n = len(near)
    assert 0 <= (linked.sum(axis=1) - 1).sum() - sum(r.n_links for r in found[:n]) <= 0.002 * linked.sum()
    assert np.mean([r.component_id == c for r, c in zip(found, component)]) > 0.99
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in found[n:])
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_one_very_long_vector_leaves_the_others_found(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[17] *= 10_000
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"), table).collect()
    products = vectors[::20].astype(np.float64) @ vectors.T.astype(np.float64)
    products[np.arange(150), np.arange(150) * 20] = -np.inf
    best = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-products, axis=1)[:, :20]) for v in row}
    assert len(found) == len(best) and len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(best)
