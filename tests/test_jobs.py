"""Whole jobs over the landed tables, and what they find when a table is damaged."""

import pytest
from pyspark.sql import functions as F

from lotacao.operators import clustering, mart, quality, rollup
from lotacao.plans import jobs, reports
from lotacao.plans.grouping import Grouping
from lotacao.plans.landed import LandedData
from lotacao.sources import  monthly_reports
from tests.helpers import landed, monthly_export


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def outputs(spark, folder, tmp_path_factory):
    """Tables that the monthly job wrote."""
    out = str(tmp_path_factory.mktemp("outputs"))
    jobs.run_monthly_fact_job(spark, folder, out)
    return out


def equal(a, b):
    return a.select(b.columns).exceptAll(b).isEmpty() and b.exceptAll(a.select(b.columns)).isEmpty()


def test_monthly_job_writes_all_tables(spark, folder, outputs):
    data = LandedData(spark, folder)
    assert equal(spark.read.parquet(f"{outputs}/{jobs.FACT}"), data.fact)
    counts = {r.objeto: r.linhas for r in spark.read.parquet(f"{outputs}/{jobs.LOAD_COUNTS}").collect()}
    assert counts == {r.objeto: r.linhas for r in jobs.load_counts(spark, folder).collect()} and len(counts) == 15
    assert counts[jobs.FACT] == data.fact.count() and counts["populacao"] == data.population.count() and counts[jobs.NATIONAL] == 1
    rejected = {r.path: r.vencidas for r in reports.superseded_files(spark, folder).filter("metrica = 'obitos'").collect()}
    months = data.scan.filter("metrica = 'obitos'").groupBy("path").agg((F.count("*") / F.count_distinct("ent_cod", "ent_nome")).alias("m"), F.count("*").alias("n"))
    assert counts["obitos"] == sum(r.n - r.m * rejected[r.path] for r in months.collect())


def test_reconciliation_finds_lost_and_doubled_rows(spark, outputs, tmp_path):
    stages = {(r.metrica, r.etapa): r.valor for r in jobs.run_reconciliation_job(spark, outputs).collect()}
    assert len(stages) == 20 and stages["valor_total", "substituido"] < 0 and all(stages[m, "publicado"] > 0 for m in rollup.RECONCILED)
    lines, fact, annual = jobs.staged_lines(spark, outputs), *(spark.read.parquet(f"{outputs}/{n}") for n in (jobs.FACT, jobs.ANNUAL))
    largest = annual.orderBy(F.desc("obitos")).limit(1)
    assert rollup.unreconciled(rollup.value_stages(lines, fact, annual.unionByName(largest))) == sorted(rollup.RECONCILED)
    assert rollup.unreconciled(rollup.value_stages(lines, fact, annual.withColumn("obitos", F.col("obitos") - 1))) == ["obitos"]


def test_kpis_disagree_when_a_fact_row_is_doubled(spark, outputs):
    fact, annual = (spark.read.parquet(f"{outputs}/{n}") for n in (jobs.FACT, jobs.ANNUAL))

    def gap(rows):
        return {r.kpi: abs(r.diferenca_relativa) for r in rollup.kpi_reconciliation(rows, annual=annual).collect() if r.rota == "mensal"}

    assert gap(fact)["aih_aprovadas"] == 0 and gap(fact)["custo_medio_aih"] < 1e-12
    doubled = fact.unionByName(fact.filter("ano = 2025 and not competencia_suspeita").orderBy(F.desc("valor_total")).limit(1))
    assert gap(doubled)["aih_aprovadas"] > 0 and gap(doubled)["custo_medio_aih"] > 1e-12


def test_measures_of_all_levels_equal_separate_calls(spark, folder, tmp_path):
    extract = reports.dashboard_extract(spark, folder).withColumn("regiao", F.when(F.col("uf_cod") % 5 > 0, F.col("regiao")))
    extract.write.parquet(f"{tmp_path}/extrato")
    places = jobs.run_dashboard_measures_job(spark, f"{tmp_path}/extrato", str(tmp_path))
    groups = spark.read.parquet(f"{tmp_path}/{jobs.GROUP_MEASURES}")
    assert {r.nivel for r in places.select("nivel").distinct().collect()} == {"brasil", "regiao", "uf"}

    def rounded(rows):  # sums of doubles depend on the order of the rows
        return sorted((tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in rows.collect()))

    extract = spark.read.parquet(f"{tmp_path}/extrato")
    for found, column in ((places.filter("nivel = 'regiao'").withColumnRenamed("membro", "regiao"), "regiao"),
                          (places.filter("nivel = 'uf'").withColumnRenamed("membro", "uf_sigla"), "uf_sigla"), (groups, "cluster_nome")):
        for period in (["ano"], ["ano", "mes"]):
            apart = mart.measures_by(extract, [column, *period])
            chosen = found.filter("mes is null" if period == ["ano"] else "mes is not null").select(apart.columns)
            assert rounded(chosen) == rounded(apart) != []
    assert rounded(places.filter("nivel = 'brasil' and mes is null").select("ano", *mart.measure_columns())) == rounded(mart.measures_by(extract, ["ano"]))


def test_serving_queries(spark, folder):
    """The dashboard's tables against their definitions over the extract."""
    extract = reports.dashboard_extract(spark, folder).cache()
    closed = extract.filter("ano = 2025")
    fact = LandedData(spark, folder).fact
    assert extract.count() == fact.count() and closed.filter("not ano_fechado_2025 or day(data_competencia) <> 1").isEmpty()
    sliced = mart.slice_extract(extract, regions=["Sudeste"], clusters=["Alta pressão"])
    assert sliced.count() == closed.filter("uf_cod between 30 and 39 and cluster_nome = 'Alta pressão'").count() > 0
    occupancy = {r.uf_sigla: r.o for r in closed.groupBy("uf_sigla").agg(F.expr("100 * sum(dias_permanencia) / sum(leitos_sus_total * dias_no_mes)").alias("o")).collect()}
    ranking = mart.occupancy_ranking(extract).orderBy("posicao").collect()
    assert [r.uf_sigla for r in ranking] == sorted(occupancy, key=lambda uf: -occupancy[uf]) and [r.posicao for r in ranking] == list(range(1, len(ranking) + 1))
    scatter = mart.profile_scatter(extract)
    detail = mart.entity_detail(extract, LandedData(spark, folder).states)
    assert scatter.count() == detail.count() == closed.select("uf_cod", "cluster_nome").distinct().count()
    assert sorted(round(r.taxa_ocupacao_pct or 0, 6) for r in scatter.collect()) == sorted(round(r.taxa_ocupacao_pct or 0, 6) for r in detail.collect())


def test_group_tables(spark, folder):
    data = LandedData(spark, folder)
    groups = Grouping(data.annual)
    members, rows = clustering.cluster_members(groups.assignments).collect(), groups.assignments.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.cluster_nome, []).append(r)
    assert {m.cluster_nome: m.membros for m in members} == {name: sorted(r.ent_cod for r in group) for name, group in by_group.items()}
    for mean in groups.means.collect():
        own = [r for r in rows if r.cluster == mean.cluster]
        assert all(abs(mean[f] - sum(r[f] for r in own) / len(own)) < 1e-9 for f in clustering.FEATURES)
    ordered = reports.sort_assignments(spark, folder).orderBy("posicao").collect()
    keys = [(r.cluster_nome.encode(), r.ent_nome.encode(), r.ent_cod) for r in ordered]
    assert keys == sorted(keys) and [r.posicao for r in ordered] == list(range(1, len(rows) + 1))


def test_sweep_scores_equal_single_silhouettes(spark, folder):
    points = Grouping(LandedData(spark, folder).annual).points
    fit = clustering.fit_kmeans(points, (2, 4), restarts=2)
    for r in clustering.sweep_scores(points, fit, (2, 4)).collect():
        for size in (8, 4096):  # many blocks, and one
            alone = clustering.silhouette(clustering.assign(points, fit.centres[r.k]), size).first()
            assert alone.k == r.k and abs(alone.silhouette - r.silhouette) < 1e-9


def test_ranges_and_correlations(spark):
    rows = [(11, "AA", 10.0, 1.0, 3.0), (12, "BB", 30.0, 2.0, 3.0), (13, "CC", 20.0, None, 3.0), (14, "DD", 30.0, 4.0, 3.0)]
    states = spark.createDataFrame(rows, "uf_cod int, uf_sigla string, taxa_ocupacao_pct double, media_permanencia double, custo_medio_aih double")
    for name in {*mart.RANGE_INDICATORS, *mart.CORRELATED} - set(states.columns):
        states = states.withColumn(name, F.lit(None).cast("double"))
    found = {r.indicador: tuple(r)[1:] for r in mart.indicator_range(states).collect()}
    assert found["taxa_ocupacao_pct"] == (10.0, "AA", 30.0, "BB") and found["media_permanencia"] == (1.0, "AA", 4.0, "DD")
    pairs = {r.variavel: (r.pares, r.correlacao) for r in mart.feature_correlation(states).collect()}
    assert pairs["media_permanencia"][0] == 3 and abs(pairs["media_permanencia"][1] - 0.7559289460184544) < 1e-12
    assert pairs["custo_medio_aih"] == (4, None) and pairs["pct_leitos_uti"] == (0, None)


def test_a_file_that_ends_at_its_header_has_no_total(spark):
    text = monthly_export("Morbidade Hospitalar", "Óbitos", ["2025/Jan"], []).split('"Total";1;2')[0]
    data = LandedData(spark, landed=landed(spark, [("a.csv", text, "utf-8", 0)]))
    assert [tuple(r) for r in monthly_reports.control_totals(data.lines, data.routed).collect()] == [("a.csv", "obitos", "2025-01", None, 0, None)]
