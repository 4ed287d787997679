"""Invented exports with odd rows, parsed by Spark and by the plain model.

Every file here is made up for the test.
"""

from pyspark.sql import functions as F

from lotacao.plans.landed import LandedData
from lotacao.sources import landing, monthly_reports
from lotacao.operators import align
from tests.helpers import landed, monthly_export

MONTHS = ["2025/Jan", "2025/Fev", "2025/Mar"]
SIH = "Morbidade Hospitalar do SUS - invented"
BEDS = "CNES - Recursos Físicos - Leitos de internação - invented"


def _files():
    first = monthly_export(SIH, "AIH aprovadas por Unidade", MONTHS, [
        '"1100000001 Alfa";10;20;-', '"2100000002 São Beta  ";30;x;40', '"00 Ignorado";1;1;1',
        '"1100000003 Gama";5', '"1100000004 Delta";1;2;3;6;7;8',
    ])
    revision = monthly_export(SIH, "AIH aprovadas por Unidade", MONTHS, [
        '"1100000001 Alfa";11;21;31',
    ], newline="\r\n")
    stay = monthly_export(SIH, "Dias permanência por Unidade", MONTHS, ['"1100000001 Alfa";50;60;70',
                                                                       '"1100000001 Alfa";51;61;71'])
    beds = monthly_export(BEDS, "Quantidade SUS por Unidade", MONTHS, ['"1100000001 Alfa";3;3;3'])
    other = monthly_export(SIH, "Valor médio AIH por Unidade", MONTHS, ['"1100000001 Alfa";1;1;1'])
    return [
        ("landing/a/uf=AV/x_2.csv", first, "latin-1", 1),
        ("landing/a/uf=AV/x_9.csv", revision, "utf-8", 0),
        ("landing/a/uf=AV/copy_x_9.csv", revision, "utf-8", 5),
        ("landing/a/uf=AV/deep/y_1.csv", stay, "utf-8", 2),
        ("landing/a/uf=AV/z_1.csv", beds, "latin-1", 3),
        ("landing/a/uf=AV/w_1.csv", other, "latin-1", 4),
        ("landing/a/uf=AV/notes.txt", "Não editar.\n", "latin-1", 6),
    ]


def test_routes_by_content(spark):
    files = landed(spark, _files())
    routes = {r.path: r.metrica for r in landing.route_files(files).collect()}
    assert routes["landing/a/uf=AV/x_2.csv"] == "aih_aprovadas"
    assert routes["landing/a/uf=AV/deep/y_1.csv"] == "dias_permanencia"
    assert routes["landing/a/uf=AV/z_1.csv"] == "leitos_int_sus"
    assert routes["landing/a/uf=AV/w_1.csv"] is None
    assert "landing/a/uf=AV/notes.txt" not in routes


def test_audits(spark):
    files = landed(spark, _files())
    data = LandedData(spark, landed=files)
    reasons = {(r.path, r.linha): r.motivo for r in monthly_reports.rejected_lines(data.lines).collect()}
    assert reasons[("landing/a/uf=AV/x_2.csv", 7)] == "nao_entidade"
    assert reasons[("landing/a/uf=AV/x_2.csv", 9)] == "celulas_a_mais"
    assert reasons[("landing/a/uf=AV/x_2.csv", 6)] == "celula_invalida"
    sup = {r.path: r for r in align.superseded_files(data.lines, data.metric_files, data.files).collect()}
    assert sup["landing/a/uf=AV/copy_x_9.csv"].copia_identica
    assert sup["landing/a/uf=AV/x_2.csv"].vencidas == 1
    late = {r.path: r.linhas_atrasadas for r in align.late_arrivals(data.lines, data.metric_files).collect()}
    assert late == {"landing/a/uf=AV/x_2.csv": 1, "landing/a/uf=AV/copy_x_9.csv": 1}
    variants = {r.ent_cod: r for r in monthly_reports.entity_label_variants(data.lines).collect()}
    assert variants[2100000002].rotulos == 1 and variants[2100000002].nome_min == "São Beta"
    assert data.scan.filter(F.col("ent_cod") == 1100000003).count() == 3
    rejected = [(r.metrica, r.ent_cod, r.path) for r in align.duplicate_winning_lines(data.lines).collect()]
    assert rejected == [("dias_permanencia", 1100000001, "landing/a/uf=AV/deep/y_1.csv")]
