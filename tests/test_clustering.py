import math
import random

import numpy as np
import pytest

from lotacao.operators import clustering
from lotacao.plans.grouping import Grouping


def _annual(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f"e{i:03d}", 11, *[None if v is None else float(v) for v in r], 50.0, 1000.0)
         for i, r in enumerate(rows)],
        "ent_cod bigint, ent_nome string, uf_cod int, pressao_aih_por_leito double, media_permanencia double, "
        "leitos_sus_por_mil_hab double, pct_leitos_uti double, taxa_ocupacao_pct double, custo_medio_aih double",
    )


def test_population_z_scores(spark):
    z = clustering.standardize_features(_annual(spark, [(1, 5, 5, None), (2, 5, 5, 1), (3, 5, 5, 1), (4, 5, 5, 1)]))
    got = sorted(r.z_pressao for r in z.collect())
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert {r.z_permanencia for r in z.collect()} == {0.0}


def test_silhouette_uses_plain_distance(spark):
    pts = spark.createDataFrame([(1, "a", [0.0], 0), (2, "b", [1.0], 0), (3, "c", [4.0], 1), (4, "d", [5.0], 1)],
                                "ent_cod bigint, ent_nome string, z array<double>, cluster int")
    assert clustering.silhouette(pts).first().silhouette == pytest.approx(0.746032, abs=1e-6)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_planted_groups_are_recovered_and_scored(spark):
    rnd = random.Random(7)
    centres = [(10, 1, 1, 1), (1, 10, 1, 1), (1, 1, 10, 10)]
    rows = [tuple(c + rnd.gauss(0, 0.3) for c in centres[i % 3]) for i in range(90)]
    g = Grouping(_annual(spark, rows), restarts=5)
    labels = {r.ent_cod: r.cluster for r in g.labels.collect()}
    for planted in range(3):
        assert len({labels[i + 1] for i in range(90) if i % 3 == planted}) == 1
    assert len(set(labels.values())) == 3
    x = np.array([r.z for r in g.labelled.orderBy("ent_cod").collect()])
    lab = np.array([r.cluster for r in g.labelled.orderBy("ent_cod").collect()])
    assert clustering.silhouette(g.labelled).first().silhouette == pytest.approx(_brute_silhouette(x, lab), abs=1e-9)
    means = np.array([x[lab == c].mean(0) for c in range(3)])
    nearest = ((x[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == lab).all()
    inertia = sum(((x[lab == c] - means[c]) ** 2).sum() for c in range(3))
    assert g.fit.inertia[3] == pytest.approx(inertia, rel=1e-9)
    profiles = {r.cluster_nome: r.entidades for r in clustering.cluster_profiles(g.assignments).collect()}
    assert sorted(profiles.values()) == [30, 30, 30]
    assert set(profiles) == {clustering.HIGH_PRESSURE, clustering.LOW_TURNOVER, clustering.SLACK_NETWORK}


def test_naming_by_profile(spark):
    means = spark.createDataFrame([(0, 50.0, 9.0), (1, 30.0, 6.0), (2, 35.0, 5.0)],
                                  "cluster int, pressao_aih_por_leito double, media_permanencia double")
    names = {r.cluster: r.cluster_nome for r in clustering.name_clusters(means).collect()}
    assert names == {0: "Alta pressão", 1: "Baixa rotatividade", 2: "Rede folgada"}


def test_estimate_close_to_exact(spark):
    rnd = random.Random(3)
    rows = [(i + 1, f"p{i}", [rnd.gauss(i % 2 * 3, 1), rnd.gauss(0, 1)], i % 2) for i in range(400)]
    pts = spark.createDataFrame(rows, "ent_cod bigint, ent_nome string, z array<double>, cluster int")
    exact = clustering.silhouette(pts, block_size=64).first().silhouette
    est = clustering.silhouette_estimate(pts, size=150, block_size=64).first()
    assert est.amostra >= 150
    assert math.isclose(est.silhouette_estimada, exact, abs_tol=0.02)


def test_sweep_and_single_fit_agree(spark):
    rnd = random.Random(11)
    rows = [tuple(rnd.gauss(0, 1) for _ in range(4)) for _ in range(60)]
    g = Grouping(_annual(spark, rows), restarts=4)
    single = clustering.fit_kmeans(g.points, (3,), 4, 42)
    sweep = clustering.fit_kmeans(g.points, (2, 3, 4), 4, 42)
    assert sweep.inertia[3] == pytest.approx(single.inertia[3], rel=1e-12)
    assert np.allclose(np.array(sweep.centres[3]), np.array(single.centres[3]))


def _least_inertia(x, k, restarts, rnd):
    """Plain k-means from random points, many times over."""
    least = math.inf
    for _ in range(restarts):
        centres = x[rnd.sample(range(len(x)), k)]
        for _ in range(60):
            label = ((x[:, None, :] - centres) ** 2).sum(-1).argmin(1)
            centres = np.array([x[label == j].mean(0) if (label == j).any() else centres[j] for j in range(k)])
        least = min(least, ((x - centres[label]) ** 2).sum())
    return least


def _points(spark, x):
    rows = [(i + 1, f"p{i}", [float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "ent_cod bigint, ent_nome string, z array<double>").repartition(3)


def test_inertia_is_near_the_least_that_plain_restarts_find(spark):
    rnd = random.Random(23)
    x = np.array([[rnd.gauss(0, 1) ** 3 for _ in range(4)] for _ in range(500)] + [[9.0, 9.0, 9.0, 9.0]] * 250)
    fit = clustering.fit_kmeans(_points(spark, x), (2, 5), 20, 42)
    for k in (2, 5):
        assert fit.inertia[k] <= 1.02 * _least_inertia(x, k, 50, rnd)


def test_equal_points_and_no_points(spark):
    x = np.array([[1.0, 0, 0, 0]] * 5 + [[0, 2.0, 0, 0]] * 4)
    fit = clustering.fit_kmeans(_points(spark, x), (2, 3), 3, 42)
    assert fit.inertia == {2: 0.0, 3: 0.0} and len(fit.centres[3]) == 3
    assert clustering.fit_kmeans(_points(spark, x).filter("ent_cod < 0"), (3,), 3, 42).centres == {}


def test_silhouette_deals_entities_into_few_blocks(spark):
    rnd = np.random.default_rng(5)
    x, lab = rnd.normal(size=(600, 2)), rnd.integers(0, 3, 600)
    rows = [(i // 2, f"p{i % 2}", x[i].tolist(), int(lab[i])) for i in range(600)]
    pts = spark.createDataFrame(rows, "ent_cod bigint, ent_nome string, z array<double>, cluster int").cache()
    # Each entity gives a row for each block it meets, so their number may not grow with the entities.
    blocks, n = clustering._blocks(clustering._one_labelling(pts)[0], 8, "q")
    assert blocks.count() <= n == clustering.MOST_BLOCKS
    assert clustering.silhouette(pts, block_size=8).first().silhouette == pytest.approx(_brute_silhouette(x, lab), abs=1e-9)
