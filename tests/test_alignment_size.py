import math

from pyspark.sql import functions as F

from lotacao.operators import align
from lotacao.plans import landed
from lotacao.sources.monthly_reports import kept_lines
from tests.helpers import landed as landed_files
from tests.helpers import monthly_export

SOURCE = "Morbidade Hospitalar do SUS - por local de internação - invented"


def _data(spark):
    months = ["2024/Dez", "2025/Jan", "2025/Fev"]
    # Invented exports; the second entity's line ends early.
    files = [(f"landing/uf=AA/x_{i}.csv", monthly_export(SOURCE, "AIH aprovadas por Unidade", months, [f'"11{i:08d} Alfa";1;"{i}";3', f'"12{i:08d} Beta"; 4 ']), "utf-8", i)
             for i in range(8)]
    return landed.LandedData(spark, report_files=landed_files(spark, files))


def test_tasks_that_hold_entity_months_grow_with_the_exports(spark, monkeypatch):
    data = _data(spark)
    size = sum(r.length for r in data.report_files.select("length").collect())
    monkeypatch.setattr(landed, "EXPORT_BYTES_PER_TASK", size // 40)
    assert data.aligned.rdd.getNumPartitions() == math.ceil(size / (size // 40))


def test_a_task_holds_the_months_of_a_few_exports(spark):
    # Only the stated length counts here; the contents are empty.
    files = landed_files(spark, [("a.csv", "", "utf-8", 0)]).withColumn("length", F.lit(1 << 30).cast("bigint"))
    assert landed.LandedData(spark, report_files=files)._entity_tasks() >= 128


def test_packed_lines_keep_months_and_cells(spark):
    packed = align.packed_lines(kept_lines(_data(spark).lines))
    got = {(r.ent_nome, r.ent_cod % 100): (r.periodos, r.valores) for r in packed.collect()}
    assert got["Alfa", 7] == ([202412, 202501, 202502], "1;7;3")
    assert got["Beta", 7] == ([202412, 202501, 202502], "4;;")
    rows = {(r.ent_nome, r.competencia): r.aih_aprovadas for r in _data(spark).aligned.filter("ent_cod % 100 = 7").collect()}
    assert rows == {("Alfa", "2024-12"): 1, ("Alfa", "2025-01"): 7, ("Alfa", "2025-02"): 3,
                    ("Beta", "2024-12"): 4, ("Beta", "2025-01"): None, ("Beta", "2025-02"): None}


def test_lines_are_shared_out_by_entity_once_and_unsorted(spark, capsys):
    _data(spark).aligned.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]  # below it is what reads the exports
