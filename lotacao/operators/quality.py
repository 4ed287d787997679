"""Incomplete months: exact median per entity, threshold flag, quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotacao.functions.ratios import safe_ratio

DEFAULT_THRESHOLD = 0.60
CLOSED_YEAR = 2025


def entity_medians(panel: DataFrame) -> DataFrame:
    """The exact median of admissions of each ent_cod over all its months."""
    return panel.groupBy("ent_cod").agg(F.median("aih_aprovadas").alias("mediana"))


def with_median_ratio(panel: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Add mediana (exact, per ent_cod over all its months) and razao_mediana.

    The panel is already hash-partitioned by ent_cod, so the window adds no
    shuffle, and one entity holds at most one row per month. A stored panel
    comes with its ``medians`` instead.
    """
    if medians is None:
        rows = panel.withColumn("mediana", F.median("aih_aprovadas").over(Window.partitionBy("ent_cod")))
    else:
        rows = panel.join(medians, "ent_cod", "left")
    return rows.withColumn("razao_mediana", safe_ratio("aih_aprovadas", "mediana"))


def suspect_flag(threshold: float = DEFAULT_THRESHOLD):
    """Missing admissions, or a known ratio strictly below the threshold; never null."""
    below = F.coalesce(F.col("razao_mediana") < F.lit(threshold), F.lit(False))
    return F.col("aih_aprovadas").isNull() | below


def ratio_to_median(panel: DataFrame) -> DataFrame:
    return with_median_ratio(panel).select("ent_cod", "ent_nome", "competencia", "mediana", "razao_mediana")


def flag_incomplete(panel: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    flagged = with_median_ratio(panel).withColumn("competencia_suspeita", suspect_flag(threshold))
    return flagged.select("ent_cod", "ent_nome", "competencia", "aih_aprovadas", "razao_mediana", "competencia_suspeita")


def valid_months(fact: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Fact rows of the closed year not flagged incomplete (flags use all years)."""
    return fact.filter((F.col("ano") == year) & ~F.col("competencia_suspeita"))


def suspect_log(fact: DataFrame) -> DataFrame:
    """Every flagged entity-month of all years."""
    return fact.filter(F.col("competencia_suspeita")).select(
        "ent_cod", "ent_nome", "competencia", "aih_aprovadas", "razao_mediana"
    )


def stay_crosscheck(fact: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Months where published and recomputed mean stay differ by more than the tolerance."""
    diff = F.col("media_permanencia") - F.col("media_permanencia_calc")
    return (
        fact.filter(F.col("media_permanencia").isNotNull() & F.col("media_permanencia_calc").isNotNull())
        .withColumn("diferenca", diff)
        .filter(F.abs("diferenca") > tolerance)
        .select("ent_cod", "ent_nome", "competencia", "media_permanencia", "media_permanencia_calc", "diferenca")
    )


def coverage_check(panel: DataFrame, annual: DataFrame, months: int = 12) -> DataFrame:
    """Panel entities with fewer valid closed-year months than ``months``, none included."""
    entities = panel.select("ent_cod", "ent_nome").distinct()
    joined = entities.join(annual.select("ent_cod", "ent_nome", "meses_validos"), ["ent_cod", "ent_nome"], "left")
    return joined.select(
        "ent_cod", "ent_nome", F.coalesce("meses_validos", F.lit(0)).cast("bigint").alias("meses_validos")
    ).filter(F.col("meses_validos") < months)


def suspect_rate_by_month(flags: DataFrame) -> DataFrame:
    """Share of entity rows flagged incomplete per state and month."""
    uf = F.substring(F.col("ent_cod").cast("string"), 1, 2).cast("int")
    grouped = flags.groupBy(uf.alias("uf_cod"), "competencia").agg(
        F.count(F.lit(1)).alias("entidades"),
        F.count(F.when(F.col("competencia_suspeita"), F.lit(1))).alias("suspeitas"),
    )
    return grouped.withColumn("pct_suspeitas", safe_ratio("suspeitas", "entidades", 100.0))


# Rule, value and limit: the value may not exceed the limit.
CONSISTENCY_RULES = [
    ("internacoes", "internacoes", "aih_aprovadas"),
    ("obitos", "obitos", "aih_aprovadas"),
    ("leitos_int", "leitos_int_sus", "leitos_int_exist"),
    ("leitos_comp", "leitos_comp_sus", "leitos_comp_exist"),
]


def contradictory_months(fact: DataFrame) -> DataFrame:
    """Entity-months whose metrics contradict each other, one row per broken rule.

    Admissions and deaths can't exceed approved admissions, public beds can't exceed existing ones, and
    patient-days need a bed. Such months often mix a revised export with an incomplete one.
    """
    def rule(name, value, limit):
        return F.struct(F.lit(name).alias("motivo"), value.cast("double").alias("valor"), limit.cast("double").alias("limite"))

    no_bed = F.when(F.col("leitos_sus_total") == 0, F.col("dias_permanencia"))
    rules = [rule(name, F.col(value), F.col(limit)) for name, value, limit in CONSISTENCY_RULES]
    checked = fact.select("ent_cod", "ent_nome", "competencia", F.inline(F.array(*rules, rule("sem_leito", no_bed, F.lit(0)))))
    return checked.filter(F.col("valor") > F.col("limite"))
