"""Ratios of the indicator set.

Every ratio is computed from totals, never averaged, and is null when an
operand is null or its divisor is 0 (never infinite or NaN).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(numerator: Column | str, denominator: Column | str, scale: float | None = None) -> Column:
    """numerator / denominator, optionally times a scale (100 for percent)."""
    ratio = F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
    return ratio * F.lit(scale) if scale is not None else ratio


def per_thousand(numerator: Column | str, population: Column | str) -> Column:
    """numerator / (population / 1000)."""
    return F.try_divide(_c(numerator).cast("double"), _c(population).cast("double") / F.lit(1000.0))


def nonnull_total(*parts: Column | str) -> Column:
    """Sum of parts with a missing part taken as 0; never null."""
    total = F.lit(0.0)
    for part in parts:
        total = total + F.coalesce(_c(part).cast("double"), F.lit(0.0))
    return total


def indicator_columns(
    *,
    admissions: str = "aih_aprovadas",
    patient_days: str = "dias_permanencia",
    amount: str = "valor_total",
    deaths: str = "obitos",
    public_beds: str = "leitos_sus_total",
    all_beds: str = "leitos_exist_total",
    intensive_beds: str = "leitos_comp_sus",
    population: str = "populacao",
    days: str = "dias_no_mes",
    stay_name: str = "media_permanencia_calc",
    full: bool = True,
) -> dict[str, Column]:
    """The nine ratios (five when ``full`` is false), in their delivery order.

    Occupancy divides patient-days by public beds times the days of the period.
    """
    beds = F.col(public_beds)
    cols = {
        "taxa_ocupacao_pct": safe_ratio(patient_days, beds.cast("double") * F.col(days).cast("double"), 100.0),
        stay_name: safe_ratio(patient_days, admissions),
        "custo_medio_aih": safe_ratio(amount, admissions),
        "taxa_mortalidade_pct": safe_ratio(deaths, admissions, 100.0),
        "leitos_sus_por_mil_hab": per_thousand(public_beds, population),
    }
    if full:
        cols.update(
            {
                "aih_por_mil_hab": per_thousand(admissions, population),
                "pressao_aih_por_leito": safe_ratio(admissions, public_beds),
                "pct_rede_sus": safe_ratio(public_beds, all_beds, 100.0),
                "pct_leitos_uti": safe_ratio(intensive_beds, public_beds, 100.0),
            }
        )
    return cols


def round_half_up(c: Column, places: int) -> Column:
    """Round halves away from zero, as SQL ROUND does."""
    return F.round(c, places)
