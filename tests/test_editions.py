import threading

import pytest

from lotacao.operators import mart, rollup
from lotacao.plans import jobs, reports
from lotacao.plans.landed import LandedData


def rows(spark, edition, count):
    return spark.createDataFrame([(edition, 2020 + i % 3, i) for i in range(count)], "marca int, ano int, n int")


def test_published_editions_agree(spark, data_dir):
    rows = {(r.edicao, r.objeto): r for r in jobs.publish_editions_job(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 6 and all(r.atual == (r.edicao == 2) for r in rows.values())
    for edition in (1, 2):
        mart_row, annual = rows[edition, "mart"], rows[edition, "indicadores_ano"]
        assert (mart_row.linhas, mart_row.aih_aprovadas) == (annual.linhas, annual.aih_aprovadas)
    data = LandedData(spark, f"{data_dir}/sf0.001")
    early = data.landed_up_to("2026-07-10 00:00:00").fact
    assert rows[1, "fato_mensal"].linhas == early.count() and rows[2, "fato_mensal"].linhas == data.fact.count()
    assert rows[1, "indicadores_ano"].aih_aprovadas == rollup.annual_indicators(early).groupBy().sum("aih_aprovadas").first()[0]


def test_a_new_session_finds_the_mart(spark, data_dir):
    published = reports.mart_view(spark, f"{data_dir}/sf0.001").collect()
    found = spark.newSession().table(mart.MART_VIEW)
    assert len(published) == LandedData(spark, f"{data_dir}/sf0.001").annual.count() > 0
    assert sorted(found.collect()) == sorted(published) and {r.cluster_nome for r in published} >= {"Alta pressão", "Rede folgada"}
