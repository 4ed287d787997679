"""The monthly fact: panel, quality flag, bed totals and nine ratios per entity-month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.functions.ratios import indicator_columns, nonnull_total
from lotacao.operators.quality import DEFAULT_THRESHOLD, suspect_flag, with_median_ratio

PANEL_COLUMNS = [
    "ent_cod", "ent_nome", "uf_cod", "ano", "mes", "competencia",
    "aih_aprovadas", "internacoes", "dias_permanencia", "media_permanencia", "valor_total", "obitos",
    "leitos_int_sus", "leitos_int_exist", "leitos_comp_sus", "leitos_comp_exist",
    "populacao", "dias_no_mes",
]
RATIO_COLUMNS = [
    "taxa_ocupacao_pct", "media_permanencia_calc", "custo_medio_aih", "taxa_mortalidade_pct",
    "leitos_sus_por_mil_hab", "aih_por_mil_hab", "pressao_aih_por_leito", "pct_rede_sus", "pct_leitos_uti",
]
FACT_COLUMNS = PANEL_COLUMNS + [
    "razao_mediana", "competencia_suspeita", "leitos_sus_total", "leitos_exist_total",
] + RATIO_COLUMNS


def capacity_columns() -> dict:
    """Public and existing beds, ward plus intensive care, a missing count as 0."""
    return {
        "leitos_sus_total": nonnull_total("leitos_int_sus", "leitos_comp_sus"),
        "leitos_exist_total": nonnull_total("leitos_int_exist", "leitos_comp_exist"),
    }


def capacity_totals(panel: DataFrame) -> DataFrame:
    return panel.select("ent_cod", "ent_nome", "competencia", *[c.alias(n) for n, c in capacity_columns().items()])


def monthly_indicators(panel: DataFrame, threshold: float = DEFAULT_THRESHOLD, medians: DataFrame | None = None) -> DataFrame:
    """The 31-column monthly fact; ``medians`` spares computing those of a stored panel again."""
    flagged = with_median_ratio(panel, medians).withColumn("competencia_suspeita", suspect_flag(threshold))
    with_beds = flagged.withColumns(capacity_columns())
    with_ratios = with_beds.withColumns(indicator_columns())
    return with_ratios.select(*FACT_COLUMNS)
