"""Yearly comparisons, contradictions, control totals, run logs and profiles, against values worked out by hand."""

import random

import numpy as np
from lotacao.operators import clustering, quality, rollup
from lotacao.plans import profiles
from lotacao.sources import landing, monthly_reports

from tests.helpers import landed, monthly_export

YEARLY = ("ent_cod bigint, ent_nome string, ano int, meses_validos bigint, aih_aprovadas double, leitos_sus_total double, "
          "custo_medio_aih double, taxa_ocupacao_pct double, media_permanencia double")


def test_years_compare_with_the_year_before_only(spark):
    rows = [(1, "a", 2021, 12, 100.0, 0.0, 10.0, 50.0, 4.0), (1, "a", 2022, 12, 150.0, 5.0, None, 60.0, 3.0),
            (1, "a", 2024, 12, 300.0, 5.0, 20.0, 70.0, 3.0), (2, "b", 2021, 11, 10.0, 4.0, 8.0, 50.0, 4.0),
            (2, "b", 2022, 12, 20.0, 5.0, 10.0, 50.0, 4.0)]
    got = {(r.ent_cod, r.ano): tuple(r)[6:] for r in rollup.year_over_year(spark.createDataFrame(rows, YEARLY)).collect()}
    assert got == {(1, 2021): (None,) * 5, (1, 2022): (50.0, None, None, 10.0, -1.0), (1, 2024): (None,) * 5,
                   (2, 2021): (None,) * 5, (2, 2022): (None, 25.0, 25.0, 0.0, 0.0)}


def test_totals_that_differ_from_their_rows(spark):
    text = monthly_export("Morbidade Hospitalar", "AIH aprovadas", ["2025/Jan", "2025/Fev", "2025/Mar"],
                          ['"1100000001 Alfa";1;-;4;5', '"1100000002 Beta";-;3;x;3', '"0000000000 Nada";9;9;9;9'])
    lines = monthly_reports.metric_lines(landing.routed_files(landed(spark, [("a.csv", text, "latin-1", 0)])))
    got = {r.competencia: tuple(None if v is None else float(v) for v in r[3:]) for r in monthly_reports.control_totals(lines).collect()}
    assert got == {"2025-02": (2.0, 3.0, -1.0), "2025-03": (None, 4.0, None)}


def test_other_years_join_the_nearest_group_by_the_model_s_scaling(spark):
    model = spark.createDataFrame([("far", [100.0, 1.0, 5.0, 5.0], [50.0, 1.0, 5.0, 5.0], [50.0, 0.1, 1.0, 0.0]),
                                   ("near", [0.0, 1.4, 5.0, 5.0], [50.0, 1.0, 5.0, 5.0], [50.0, 0.1, 1.0, 0.0])],
                                  "cluster_nome string, centro array<double>, medias array<double>, desvios array<double>")
    rows = spark.createDataFrame([(1, 20.0, 1.0, 5.0, 9.0), (2, 20.0, 1.4, 5.0, 0.0)], ["ent_cod", *clustering.FEATURES])
    assert {r.ent_cod: r.cluster_nome for r in profiles.placed(rows, model).collect()} == {1: "far", 2: "near"}


def test_no_point_is_nearer_to_another_mean(spark):
    rnd = random.Random(5)
    x = np.array([[rnd.gauss(0, 1) for _ in range(4)] for _ in range(20_000)])
    points = spark.createDataFrame([(i, str(i), z.tolist()) for i, z in enumerate(x)], "ent_cod bigint, ent_nome string, z array<double>").cache()
    centres = clustering.fit_kmeans(points, (3,), 2).centres[3]
    label = np.array([r.cluster for r in clustering.assign(points, centres).orderBy("ent_cod").collect()])
    means = np.array([x[label == c].mean(0) for c in range(3)])
    assert (((x[:, None] - means) ** 2).sum(-1).argmin(1) == label).all()


def test_fewer_different_points_than_groups(spark):
    points = spark.createDataFrame([(i, str(i), [float(i % 2)] * 4) for i in range(6)], "ent_cod bigint, ent_nome string, z array<double>")
    fit = clustering.fit_kmeans(points, (3,), 2)
    assert fit.inertia[3] == 0
