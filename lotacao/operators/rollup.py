"""Closed-year rollups by measure kind: entity, state and nation.

Flows (admissions, patient-days, money, deaths) sum over time and across
entities; bed stocks are averaged over the months of an entity and summed
across entities; population is a snapshot (maximum over months, sum across
entities); calendar days sum over months and take the maximum across
entities. Every ratio is recomputed from these totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.functions.numbers import locale_decimal, locale_double
from lotacao.functions.periods import month_start
from lotacao.functions.ratios import indicator_columns, round_half_up, safe_ratio
from lotacao.operators.align import METRIC_ENTITY
from lotacao.operators.quality import CLOSED_YEAR, valid_months
from lotacao.sources.monthly_reports import kept_lines, line_cells

ENTITY = ["ent_cod", "ent_nome"]
FLOWS = ["aih_aprovadas", "dias_permanencia", "valor_total", "obitos"]
ANNUAL_TOTALS = [
    "ent_cod", "ent_nome", "uf_cod", "meses_validos", "aih_aprovadas", "dias_permanencia", "valor_total", "obitos",
    "leitos_sus_total", "leitos_comp_sus", "leitos_exist_total", "dias_no_periodo", "populacao",
]
ANNUAL_RATIOS = [
    "taxa_ocupacao_pct", "media_permanencia", "custo_medio_aih", "taxa_mortalidade_pct", "leitos_sus_por_mil_hab",
    "aih_por_mil_hab", "pressao_aih_por_leito", "pct_rede_sus", "pct_leitos_uti",
]
NATIONAL_COLUMNS = [
    "aih_aprovadas", "dias_permanencia", "valor_total", "obitos", "leitos_sus_total", "leitos_exist_total",
    "populacao", "dias_no_periodo", "taxa_ocupacao_pct", "media_permanencia", "custo_medio_aih",
    "taxa_mortalidade_pct", "leitos_sus_por_mil_hab",
]


def _zero_sum(name: str, kind: str = "double"):
    zero = F.lit(0).cast(kind)
    return F.coalesce(F.sum(name), zero)


def annual_rollup(fact: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Closed-year totals per entity over its valid months."""
    return _totals(valid_months(fact, year), ENTITY)


def _totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    grouped = rows.groupBy(*keys).agg(
        F.max("uf_cod").alias("uf_cod"),
        F.count_distinct("mes").alias("meses_validos"),
        _zero_sum("aih_aprovadas").alias("aih_aprovadas"),
        _zero_sum("dias_permanencia").alias("dias_permanencia"),
        _zero_sum("valor_total", "decimal(28,2)").alias("valor_total"),
        _zero_sum("obitos").alias("obitos"),
        F.avg("leitos_sus_total").alias("leitos_sus_total"),
        F.avg("leitos_comp_sus").alias("leitos_comp_sus"),
        F.avg("leitos_exist_total").alias("leitos_exist_total"),
        F.sum("dias_no_mes").cast("bigint").alias("dias_no_periodo"),
        F.max("populacao").alias("populacao"),
    )
    cols = ANNUAL_TOTALS + [k for k in keys if k not in ENTITY]
    return grouped.select(
        *[F.col(c).cast("bigint").alias(c) if c == "meses_validos" else F.col(c) for c in cols]
    ).withColumn("uf_cod", F.col("uf_cod").cast("int"))


def annual_ratio_columns() -> dict:
    return indicator_columns(days="dias_no_periodo", stay_name="media_permanencia")


def annual_indicators(fact: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """The annual table: rollup plus the nine ratios of its totals."""
    rollup = annual_rollup(fact, year)
    return rollup.withColumns(annual_ratio_columns()).select(*ANNUAL_TOTALS, *ANNUAL_RATIOS)


def yearly_indicators(fact: DataFrame) -> DataFrame:
    """The annual table of every closed year, with ``ano``; a year is closed once the fact has all its twelve months."""
    closed = fact.groupBy("ano").agg(F.count_distinct("mes").alias("_meses")).filter("_meses = 12").select("ano")
    rows = fact.filter(~F.col("competencia_suspeita")).join(closed, "ano", "left_semi")
    return _totals(rows, [*ENTITY, "ano"]).withColumns(annual_ratio_columns()).select("ano", *ANNUAL_TOTALS, *ANNUAL_RATIOS)


def year_over_year(yearly: DataFrame) -> DataFrame:
    """Each entity's closed years compared with its year before: changes in percent, or differences for ratios.

    A change is null without the year before. The change in admissions also needs twelve valid months in both
    years, because sums over fewer months don't compare.
    """
    compared = ["meses_validos", "aih_aprovadas", "leitos_sus_total", "custo_medio_aih", "taxa_ocupacao_pct", "media_permanencia"]
    before = yearly.select(*ENTITY, (F.col("ano") + 1).alias("ano"), *[F.col(c).alias(f"{c}_antes") for c in compared])

    def change(name: str):
        return (safe_ratio(name, f"{name}_antes") - 1) * 100

    whole = (F.col("meses_validos") == 12) & (F.col("meses_validos_antes") == 12)
    return yearly.join(before, [*ENTITY, "ano"], "left").select(
        *ENTITY, "ano", "meses_validos", "aih_aprovadas", "taxa_ocupacao_pct",
        F.when(whole, change("aih_aprovadas")).alias("var_aih_pct"),
        change("leitos_sus_total").alias("var_leitos_pct"),
        change("custo_medio_aih").alias("var_custo_pct"),
        (F.col("taxa_ocupacao_pct") - F.col("taxa_ocupacao_pct_antes")).alias("dif_ocupacao"),
        (F.col("media_permanencia") - F.col("media_permanencia_antes")).alias("dif_permanencia"),
    )


def national_ratio_columns() -> dict:
    return indicator_columns(days="dias_no_periodo", stay_name="media_permanencia", full=False)


def _national_sums() -> list:
    return [
        _zero_sum("aih_aprovadas").alias("aih_aprovadas"),
        _zero_sum("dias_permanencia").alias("dias_permanencia"),
        _zero_sum("valor_total", "decimal(38,2)").cast("decimal(38,2)").alias("valor_total"),
        _zero_sum("obitos").alias("obitos"),
        _zero_sum("leitos_sus_total").alias("leitos_sus_total"),
        _zero_sum("leitos_exist_total").alias("leitos_exist_total"),
        _zero_sum("populacao", "bigint").cast("bigint").alias("populacao"),
        F.max("dias_no_periodo").cast("bigint").alias("dias_no_periodo"),
    ]


def national_kpis(annual: DataFrame) -> DataFrame:
    """One row of national totals from the annual table and five headline ratios."""
    totals = annual.agg(*_national_sums())
    return totals.withColumns(national_ratio_columns()).select(*NATIONAL_COLUMNS)


def state_annual_indicators(annual: DataFrame, states: DataFrame) -> DataFrame:
    """Closed-year indicators per state from entity totals, every ratio recomputed."""
    grouped = annual.groupBy("uf_cod").agg(
        F.count(F.lit(1)).alias("entidades"),
        _zero_sum("aih_aprovadas").alias("aih_aprovadas"),
        _zero_sum("dias_permanencia").alias("dias_permanencia"),
        _zero_sum("valor_total", "decimal(38,2)").cast("decimal(38,2)").alias("valor_total"),
        _zero_sum("obitos").alias("obitos"),
        _zero_sum("leitos_sus_total").alias("leitos_sus_total"),
        F.sum("leitos_comp_sus").alias("leitos_comp_sus"),
        _zero_sum("leitos_exist_total").alias("leitos_exist_total"),
        F.max("dias_no_periodo").cast("bigint").alias("dias_no_periodo"),
        F.sum("populacao").cast("bigint").alias("populacao"),
    )
    named = grouped.join(F.broadcast(states.select("uf_cod", "uf_sigla", "uf_nome")), "uf_cod", "left")
    return named.withColumns(annual_ratio_columns()).select(
        "uf_cod", "uf_sigla", "uf_nome", "entidades", "aih_aprovadas", "dias_permanencia", "valor_total", "obitos",
        "leitos_sus_total", "leitos_comp_sus", "leitos_exist_total", "dias_no_periodo", "populacao", *ANNUAL_RATIOS,
    )


def state_monthly_panel(fact: DataFrame, states: DataFrame) -> DataFrame:
    """The entity fact rolled up to state and month, all rows, ratios from sums."""
    grouped = fact.groupBy("uf_cod", "ano", "mes").agg(
        F.count(F.lit(1)).alias("entidades"),
        F.count(F.when(F.col("competencia_suspeita"), F.lit(1))).alias("suspeitas"),
        F.sum("aih_aprovadas").alias("aih_aprovadas"),
        F.sum("dias_permanencia").alias("dias_permanencia"),
        F.sum("valor_total").cast("decimal(28,2)").alias("valor_total"),
        F.sum("obitos").alias("obitos"),
        F.sum("leitos_sus_total").alias("leitos_sus_total"),
        F.sum("leitos_exist_total").alias("leitos_exist_total"),
        F.sum("leitos_comp_sus").alias("leitos_comp_sus"),
        F.sum("populacao").cast("bigint").alias("populacao"),
        F.max("dias_no_mes").cast("int").alias("dias_no_mes"),
    )
    named = grouped.join(F.broadcast(states.select("uf_cod", "uf_sigla")), "uf_cod", "left")
    ratios = indicator_columns(stay_name="media_permanencia", full=False)
    return named.withColumns(ratios).select(
        "uf_cod", "uf_sigla", "ano", "mes", "entidades", "suspeitas", "aih_aprovadas", "dias_permanencia",
        "valor_total", "obitos", "leitos_sus_total", "leitos_exist_total", "leitos_comp_sus", "populacao",
        "dias_no_mes", *ratios.keys(),
    )


def state_monthly_series(fact: DataFrame, states: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Admissions, bed-day occupancy and share of incomplete entities per state and month of one year."""
    grouped = fact.filter(F.col("ano") == year).groupBy("uf_cod", "ano", "mes").agg(
        F.sum("aih_aprovadas").alias("aih_aprovadas"),
        F.sum("dias_permanencia").alias("dias"),
        F.sum(F.col("leitos_sus_total") * F.col("dias_no_mes")).alias("leito_dias"),
        (F.avg(F.col("competencia_suspeita").cast("int")) * 100).alias("pct_suspeitas"),
    )
    return grouped.join(states.select("uf_cod", "uf_sigla"), "uf_cod", "left").select(
        "uf_cod", "uf_sigla", month_start(F.col("ano"), F.col("mes")).alias("data_competencia"), "aih_aprovadas",
        safe_ratio("dias", "leito_dias", 100.0).alias("taxa_ocupacao_pct"), "pct_suspeitas",
    )


def _bed_day_sums(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.sum("aih_aprovadas").alias("a"),
        F.sum("dias_permanencia").alias("d"),
        F.sum(F.col("leitos_sus_total") * F.col("dias_no_mes")).alias("bd"),
        F.sum("valor_total").alias("v"),
    )


def bed_day_kpis(fact: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """The validation query: closed-year admissions, bed-day occupancy, stay, cost; suspect months included."""
    sums = _bed_day_sums(fact.filter(F.col("ano") == year))
    return sums.select(
        round_half_up(F.col("a"), 0).cast("bigint").alias("aih_aprovadas"),
        round_half_up(safe_ratio("d", "bd", 100.0), 2).alias("ocupacao_pct"),
        round_half_up(safe_ratio("d", "a"), 2).alias("permanencia_media"),
        round_half_up(safe_ratio("v", "a"), 2).alias("custo_medio_aih"),
    )


def ratio_of_sums_gap(annual: DataFrame) -> DataFrame:
    """National ratios of sums beside plain means of the entity ratios."""
    row = annual.agg(
        *_national_sums(),
        F.avg("taxa_ocupacao_pct").alias("ocupacao_media_razoes"),
        F.avg("media_permanencia").alias("permanencia_media_razoes"),
    ).withColumns(national_ratio_columns())
    return row.select(
        F.col("taxa_ocupacao_pct").alias("ocupacao_razao_somas"),
        "ocupacao_media_razoes",
        (F.col("taxa_ocupacao_pct") - F.col("ocupacao_media_razoes")).alias("ocupacao_gap"),
        F.col("media_permanencia").alias("permanencia_razao_somas"),
        "permanencia_media_razoes",
        (F.col("media_permanencia") - F.col("permanencia_media_razoes")).alias("permanencia_gap"),
    )


KPIS = ["aih_aprovadas", "taxa_ocupacao_pct", "media_permanencia", "custo_medio_aih"]


def kpi_reconciliation(fact: DataFrame, year: int = CLOSED_YEAR, annual: DataFrame | None = None) -> DataFrame:
    """The four headline KPIs by the annual table and by the fact's own valid rows.

    The second route sums the fact's rows apart from the first, so a row lost or doubled on either side shows.
    ``annual`` is the table as published; if none is given it is built from the fact.
    """
    annual = annual_indicators(fact, year) if annual is None else annual
    monthly = _bed_day_sums(valid_months(fact, year)).select(
        F.col("a").alias("aih_aprovadas"),
        safe_ratio("d", "bd", 100.0).alias("taxa_ocupacao_pct"),
        safe_ratio("d", "a").alias("media_permanencia"),
        safe_ratio("v", "a").alias("custo_medio_aih"),
    )

    def struct_of(row: DataFrame, name: str) -> DataFrame:
        return row.select(F.struct(*[F.col(k).cast("double").alias(k) for k in KPIS]).alias(name))

    # One row each.
    both = struct_of(national_kpis(annual), "anual").crossJoin(struct_of(monthly, "mensal"))
    entries = []
    for kpi in KPIS:
        value, base = F.col(f"mensal.{kpi}"), F.col(f"anual.{kpi}")
        for route, shown, difference in (("anual", base, F.lit(0.0)), ("mensal", value, F.try_divide(value - base, base))):
            entries.append(F.struct(F.lit(kpi).alias("kpi"), F.lit(route).alias("rota"), shown.alias("valor"), difference.alias("diferenca_relativa")))
    return both.select(F.inline(F.array(*entries)))


RECONCILED = ["aih_aprovadas", "dias_permanencia", "valor_total", "obitos"]
STAGES = ["exportado", "substituido", "rejeitado", "suspeito", "publicado"]


def value_stages(lines: DataFrame, fact: DataFrame, annual: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Where every exported value of a year went: one row per flow metric and stage, 0 if nothing is summed.

    ``exportado`` sums all parsed exports; ``substituido``, ``rejeitado`` and ``suspeito`` take off what a later
    export overrides, what entities with two lines in their winning export hold, and what incomplete months hold.
    ``publicado`` comes from the annual table alone. The first four add up to it.
    """
    kept = kept_lines(lines).filter(F.col("metrica").isin(RECONCILED))
    per_file = kept.groupBy(*METRIC_ENTITY, "path").agg(F.count("*").alias("linhas"))
    winners = per_file.groupBy(*METRIC_ENTITY).agg(F.max(F.struct("path", "linhas")).alias("_vencedor"))
    cells = line_cells(kept).filter(F.col("ano") == year).select(
        *METRIC_ENTITY, "path", F.when(F.col("metrica") == "valor_total", locale_decimal(F.col("celula")).cast("double")).otherwise(locale_double(F.col("celula"))).alias("valor"))
    overridden = F.col("path") != F.col("_vencedor.path")
    exported = cells.join(winners, METRIC_ENTITY).groupBy("metrica").agg(
        F.sum("valor").alias("exportado"),
        (-F.sum(F.when(overridden, F.col("valor")))).alias("substituido"),
        (-F.sum(F.when(~overridden & (F.col("_vencedor.linhas") > 1), F.col("valor")))).alias("rejeitado"),
    )

    def sums(rows: DataFrame, name: str, sign: int) -> DataFrame:
        each = [F.struct(F.lit(m).alias("metrica"), (sign * F.sum(m).cast("double")).alias(name)) for m in RECONCILED]
        return rows.agg(F.array(*each).alias("_s")).select(F.inline("_s"))

    suspects = sums(fact.filter((F.col("ano") == year) & F.col("competencia_suspeita")), "suspeito", -1)
    joined = sums(annual, "publicado", 1).join(suspects, "metrica").join(exported, "metrica", "left")
    each = [F.struct(F.lit(s).alias("etapa"), F.coalesce(s, F.lit(0.0)).alias("valor")) for s in STAGES]
    return joined.select("metrica", F.inline(F.array(*each)))


def unreconciled(stages: DataFrame, tolerance: float = 1e-9) -> list[str]:
    """Metrics whose stages don't add up to what was published, within a share of what was exported."""
    published, exported = (F.sum(F.when(F.col("etapa") == s, F.col("valor"))) for s in ("publicado", "exportado"))
    gap = F.abs(F.sum("valor") - 2 * published)
    failed = stages.groupBy("metrica").agg((gap > tolerance * F.abs(exported)).alias("falha")).filter("falha")
    return sorted(r["metrica"] for r in failed.collect())
