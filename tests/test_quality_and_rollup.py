"""Hand-computed edge cases of the flag, the median and the rollups."""

import pytest

from lotacao.operators import indicators, quality, rollup
from tests.helpers import panel


def _flags(spark, admissions):
    rows = [dict(mes=i + 1, aih_aprovadas=a) for i, a in enumerate(admissions)]
    out = quality.flag_incomplete(panel(spark, rows)).orderBy("competencia").collect()
    return [r.competencia_suspeita for r in out], [r.razao_mediana for r in out]


def test_threshold_boundary(spark):
    flags, _ = _flags(spark, [100.0, 100.0, 100.0, 60.0, 59.0, None])
    assert flags == [False, False, False, False, True, True]


def test_even_count_median_is_interpolated(spark):
    flags, ratios = _flags(spark, [10.0, 60.0, 100.0, 100.0])
    assert flags == [True, False, False, False]
    assert ratios[0] == pytest.approx(10 / 80)


def test_zero_median_flags_nothing(spark):
    flags, ratios = _flags(spark, [0.0, 0.0, 5.0])
    assert flags == [False, False, False]
    assert ratios == [None, None, None]


def test_missing_intensive_care_stock(spark):
    rows = [
        dict(mes=1, aih_aprovadas=10.0, leitos_int_sus=100.0, leitos_comp_sus=20.0),
        dict(mes=2, aih_aprovadas=10.0, leitos_int_sus=100.0, leitos_comp_sus=None),
    ]
    fact = indicators.monthly_indicators(panel(spark, rows))
    monthly = [r.pct_leitos_uti for r in fact.orderBy("mes").collect()]
    assert monthly[0] == pytest.approx(100 * 20 / 120) and monthly[1] is None
    annual = rollup.annual_indicators(fact).first()
    assert annual.pct_leitos_uti == pytest.approx(18.1818, abs=1e-4)


def test_all_null_flow_sums_to_zero(spark):
    fact = indicators.monthly_indicators(panel(spark, [dict(mes=m, aih_aprovadas=10.0) for m in (1, 2)]))
    row = rollup.annual_indicators(fact).first()
    assert row.obitos == 0.0 and row.meses_validos == 2


def test_two_occupancy_routes(spark):
    rows = [
        dict(mes=1, aih_aprovadas=100.0, dias_permanencia=2175.0, leitos_int_sus=100.0),
        dict(mes=2, aih_aprovadas=100.0, dias_permanencia=2175.0, leitos_int_sus=200.0),
    ]
    fact = indicators.monthly_indicators(panel(spark, rows))
    annual = rollup.annual_indicators(fact).first()
    assert annual.taxa_ocupacao_pct == pytest.approx(4350 / (150 * 59) * 100)
    kpi = rollup.bed_day_kpis(fact).first()
    assert kpi.ocupacao_pct == pytest.approx(round(4350 / (100 * 31 + 200 * 28) * 100, 2))
    rec = {(r.kpi, r.rota): r for r in rollup.kpi_reconciliation(fact).collect()}
    assert rec[("aih_aprovadas", "mensal")].diferenca_relativa == 0.0
    assert rec[("taxa_ocupacao_pct", "mensal")].valor == pytest.approx(4350 / (100 * 31 + 200 * 28) * 100)


def test_published_ratios_follow_from_published_totals(spark):
    row = spark.createDataFrame(
        [(14645121.0, 71979134.0, 25771240470.43, 630193.0, 358642.0833, 0.0, 213421037, 365)],
        "aih_aprovadas double, dias_permanencia double, valor_total double, obitos double, leitos_sus_total double, "
        "leitos_exist_total double, populacao bigint, dias_no_periodo bigint",
    )
    out = rollup.national_kpis(row.withColumn("valor_total", row.valor_total.cast("decimal(28,2)"))).first()
    assert out.taxa_ocupacao_pct == pytest.approx(54.9860, abs=1e-4)
    assert out.media_permanencia == pytest.approx(4.9149, abs=1e-4)
    assert out.custo_medio_aih == pytest.approx(1759.7151, abs=1e-4)
    assert out.taxa_mortalidade_pct == pytest.approx(4.3031, abs=1e-4)
    assert out.leitos_sus_por_mil_hab == pytest.approx(1.6804, abs=1e-4)
