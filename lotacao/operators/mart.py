"""Dashboard and mart: typed extract, readable view, measures at any grain, rankings.

The dashboard's measures are recomputed from sums at whatever grain is asked:
occupancy weights beds by the days of each month, and beds per thousand divide
mean beds by mean population.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotacao.functions.periods import month_start
from lotacao.functions.ratios import safe_ratio
from lotacao.functions.regions import region_of_state
from lotacao.operators.indicators import FACT_COLUMNS
from lotacao.operators.quality import CLOSED_YEAR

ENTITY = ["ent_cod", "ent_nome"]
CLOSED_FLAG = "ano_fechado_2025"


def entity_catalog(aligned: DataFrame, states: DataFrame) -> DataFrame:
    """One dimension row per entity with state, abbreviation and region."""
    entities = aligned.select(*ENTITY, "uf_cod").distinct()
    named = entities.join(F.broadcast(states.select("uf_cod", "uf_sigla", "uf_nome", "regiao")), "uf_cod", "left")
    return named.select(*ENTITY, "uf_cod", "uf_sigla", "uf_nome", "regiao")


def dashboard_extract(fact: DataFrame, assignments: DataFrame, states: DataFrame,
                      year: int = CLOSED_YEAR) -> DataFrame:
    """The monthly fact with abbreviation, region, group name, month date and closed-year flag.

    Both joins are left joins, so no fact row is ever dropped; the state
    lookup is a fixed-size table and is broadcast.
    """
    names = assignments.select(*ENTITY, "cluster_nome")
    joined = fact.join(F.broadcast(states.select("uf_cod", "uf_sigla")), "uf_cod", "left").join(names, ENTITY, "left")
    return joined.select(
        *FACT_COLUMNS,
        "uf_sigla",
        region_of_state(F.col("uf_cod")).alias("regiao"),
        "cluster_nome",
        month_start(F.col("ano"), F.col("mes")).alias("data_competencia"),
        F.coalesce(F.col("ano") == year, F.lit(False)).alias(CLOSED_FLAG),
    )


def write_extract(extract: DataFrame, path: str) -> DataFrame:
    """Write the typed extract for the dashboard, by year, replacing any earlier one; read it back."""
    extract.write.mode("overwrite").partitionBy("ano").parquet(path)
    written = extract.sparkSession.read.parquet(path)
    return written.select(*[F.col(f.name).cast(f.dataType) for f in extract.schema.fields])


MART_RENAMES = [
    ("meses_validos", "meses_validos"),
    ("aih_aprovadas", "internacoes_aprovadas"),
    ("obitos", "obitos"),
    ("valor_total", "valor_total"),
    ("taxa_ocupacao_pct", "ocupacao_pct"),
    ("media_permanencia", "permanencia_media_dias"),
    ("custo_medio_aih", "custo_medio_aih"),
    ("taxa_mortalidade_pct", "mortalidade_pct"),
    ("leitos_sus_por_mil_hab", "leitos_sus_por_mil_hab"),
    ("pressao_aih_por_leito", "pressao_aih_por_leito"),
    ("pct_leitos_uti", "pct_leitos_uti"),
]
MART_VIEW = "vw_indicadores_uf"


def mart_view(annual: DataFrame, assignments: DataFrame, states: DataFrame) -> DataFrame:
    """Closed-year indicators per entity under readable names, with state, region and group.

    SQL users find them as the published view ``MART_VIEW``.
    """
    names = assignments.select(*ENTITY, "cluster_nome")
    joined = annual.join(names, ENTITY, "left").join(
        F.broadcast(states.select("uf_cod", "uf_sigla", "regiao")), "uf_cod", "left"
    )
    return joined.select(*ENTITY, "uf_sigla", "regiao", "cluster_nome", *[F.col(a).alias(b) for a, b in MART_RENAMES])


def measure_columns() -> dict:
    """The dashboard's ten measures as aggregate expressions."""
    bed_days = F.col("leitos_sus_total") * F.col("dias_no_mes")
    return {
        "aih_aprovadas": F.sum("aih_aprovadas"),
        "dias_permanencia": F.sum("dias_permanencia"),
        "valor_total": F.sum("valor_total").cast("decimal(28,2)"),
        "obitos": F.sum("obitos"),
        "leitos_sus": F.avg("leitos_sus_total"),
        "taxa_ocupacao_pct": safe_ratio(F.sum("dias_permanencia"), F.sum(bed_days), 100.0),
        "media_permanencia": safe_ratio(F.sum("dias_permanencia"), F.sum("aih_aprovadas")),
        "custo_medio_aih": safe_ratio(F.sum("valor_total"), F.sum("aih_aprovadas")),
        "taxa_mortalidade_pct": safe_ratio(F.sum("obitos"), F.sum("aih_aprovadas"), 100.0),
        "leitos_sus_por_mil_hab": safe_ratio(F.avg("leitos_sus_total"), F.avg("populacao"), 1000.0),
    }


def measures_by(extract: DataFrame, dimensions: Sequence[str], measures: Sequence[str] | None = None) -> DataFrame:
    """The measures at the grain of ``dimensions``, every ratio recomputed from sums."""
    cols = measure_columns()
    chosen = list(cols) if measures is None else list(measures)
    return extract.groupBy(*dimensions).agg(*[cols[m].alias(m) for m in chosen])


#: Levels of the dashboard: name and the column that names its members; the nation has none.
PLACES = {"brasil": None, "regiao": "regiao", "uf": "uf_sigla"}
GROUPS = {"grupo": "cluster_nome"}
NATION = "Brasil"


def measures_by_level(extract: DataFrame, levels: Mapping[str, str | None]) -> DataFrame:
    """The measures of every member of each level, per month and (with a null ``mes``) per year, in one pass.

    Grouping sets recompute every ratio and mean from the rows themselves, so none is built from finer ones.
    ``nivel`` names the level. Rows without a value in a level's column form a member of their own, named null.
    """
    members = [column for column in levels.values() if column]
    sets = [[*([column] if column else []), "ano", *month] for column in levels.values() for month in ([], ["mes"])]
    cols = measure_columns()
    marks = [F.grouping(column).alias(f"_sem_{column}") for column in members]
    grouped = extract.groupingSets(sets, *members, "ano", "mes").agg(*[c.alias(m) for m, c in cols.items()], *marks)
    nation = next((name for name, column in levels.items() if column is None), None)
    level, member = F.lit(nation), F.lit(NATION)
    for name, column in levels.items():
        if column:
            here = F.col(f"_sem_{column}") == 0
            level, member = F.when(here, F.lit(name)).otherwise(level), F.when(here, F.col(column)).otherwise(member)
    return grouped.select(level.alias("nivel"), member.alias("membro"), "ano", "mes", *cols)


def closed_year(extract: DataFrame) -> DataFrame:
    return extract.filter(F.col(CLOSED_FLAG))


def slice_extract(extract: DataFrame, closed: bool = True, regions: Sequence[str] = (),
                  clusters: Sequence[str] = (), states: Sequence[str] = ()) -> DataFrame:
    """Apply the dashboard's slicers; an empty selection list means no filter on it."""
    out = closed_year(extract) if closed else extract
    if regions:
        out = out.filter(F.col("regiao").isin(list(regions)))
    if clusters:
        out = out.filter(F.col("cluster_nome").isin(list(clusters)))
    if states:
        out = out.filter(F.col("uf_sigla").isin(list(states)))
    return out


def profile_scatter(extract: DataFrame) -> DataFrame:
    return measures_by(closed_year(extract), ["uf_sigla", "cluster_nome"],
                       ["leitos_sus_por_mil_hab", "taxa_ocupacao_pct"])


def entity_detail(extract: DataFrame, states: DataFrame) -> DataFrame:
    named = closed_year(extract).join(F.broadcast(states.select("uf_cod", "uf_nome")), "uf_cod", "left")
    return measures_by(named, ["uf_nome", "cluster_nome"],
                       ["taxa_ocupacao_pct", "media_permanencia", "custo_medio_aih", "leitos_sus_por_mil_hab"])


def occupancy_ranking(extract: DataFrame) -> DataFrame:
    """States by closed-year occupancy, highest first; ties share a rank, nulls rank last.

    The window runs over one aggregated row per state.
    """
    per_state = measures_by(closed_year(extract), ["uf_sigla"], ["taxa_ocupacao_pct"])
    order = Window.orderBy(F.col("taxa_ocupacao_pct").desc_nulls_last())
    return per_state.withColumn("posicao", F.rank().over(order).cast("int"))


def count_above_threshold(fact: DataFrame, threshold: float = 60.0, year: int = CLOSED_YEAR) -> DataFrame:
    """States and entities whose aggregated closed-year occupancy is strictly above the threshold."""
    rows = fact.filter(F.col("ano") == year)
    per_entity = rows.groupBy(*ENTITY, "uf_cod").agg(
        F.sum("dias_permanencia").alias("d"),
        F.sum(F.col("leitos_sus_total") * F.col("dias_no_mes")).alias("bd"),
        F.count("dias_permanencia").alias("nd"),
        F.count(F.col("leitos_sus_total") * F.col("dias_no_mes")).alias("nbd"),
    )
    per_state = per_entity.groupBy("uf_cod").agg(
        F.sum("d").alias("d"), F.sum("bd").alias("bd"), F.sum("nd").alias("nd"), F.sum("nbd").alias("nbd")
    )

    def above(frame):
        occupancy = safe_ratio(F.when(F.col("nd") > 0, F.col("d")), F.when(F.col("nbd") > 0, F.col("bd")), 100.0)
        return frame.filter(occupancy > threshold)

    counted = above(per_state).select(F.lit("estados").alias("nivel")).unionByName(
        above(per_entity).select(F.lit("entidades").alias("nivel"))
    )
    return counted.agg(
        F.lit(float(threshold)).alias("limiar"),
        F.count(F.when(F.col("nivel") == "estados", F.lit(1))).alias("estados"),
        F.count(F.when(F.col("nivel") == "entidades", F.lit(1))).alias("entidades"),
    )


def monthly_series(fact: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """National admissions per month of the closed year with peak and trough.

    The windows run over one aggregated row per month.
    """
    months = fact.filter(F.col("ano") == year).groupBy("ano", "mes").agg(F.sum("aih_aprovadas").alias("aih_aprovadas"))
    date = month_start(F.col("ano"), F.col("mes"))
    peak = Window.orderBy(F.col("aih_aprovadas").desc_nulls_last(), date)
    trough = Window.orderBy(F.col("aih_aprovadas").asc_nulls_last(), date)
    return months.select(
        date.alias("data_competencia"),
        "aih_aprovadas",
        ((F.row_number().over(peak) == 1) & F.col("aih_aprovadas").isNotNull()).alias("pico"),
        ((F.row_number().over(trough) == 1) & F.col("aih_aprovadas").isNotNull()).alias("vale"),
    )


RANGE_INDICATORS = [
    "taxa_ocupacao_pct", "media_permanencia", "custo_medio_aih", "taxa_mortalidade_pct", "leitos_sus_por_mil_hab",
    "aih_por_mil_hab", "pressao_aih_por_leito", "pct_rede_sus", "pct_leitos_uti",
]


def indicator_range(state_annual: DataFrame) -> DataFrame:
    """Minimum and maximum of each indicator across states, with the state holding each."""
    long = state_annual.select(
        "uf_cod",
        "uf_sigla",
        F.inline(F.array(*[F.struct(F.lit(c).alias("indicador"), F.col(c).cast("double").alias("valor"))
                           for c in RANGE_INDICATORS])),
    )
    known = F.col("valor").isNotNull()
    return long.groupBy("indicador").agg(
        F.min("valor").alias("minimo"),
        F.min_by("uf_sigla", F.when(known, F.struct("valor", "uf_cod"))).alias("uf_minimo"),
        F.max("valor").alias("maximo"),
        F.max_by("uf_sigla", F.when(known, F.struct("valor", (-F.col("uf_cod")).alias("neg")))).alias("uf_maximo"),
    ).select("indicador", "minimo", "uf_minimo", "maximo", "uf_maximo")


CORRELATED = ["pressao_aih_por_leito", "media_permanencia", "leitos_sus_por_mil_hab", "pct_leitos_uti",
              "custo_medio_aih"]


def feature_correlation(annual: DataFrame, target: str = "taxa_ocupacao_pct", variables=CORRELATED) -> DataFrame:
    """Pearson correlation of the target with each variable over entities where both are known."""
    aggs = []
    for i, v in enumerate(variables):
        both = F.col(target).isNotNull() & F.col(v).isNotNull()
        x = F.when(both, F.col(v))
        y = F.when(both, F.col(target))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.covar_pop(x, y).alias(f"c{i}"),
            F.stddev_pop(x).alias(f"sx{i}"),
            F.stddev_pop(y).alias(f"sy{i}"),
        ]
    row = annual.agg(*aggs)
    entries = []
    for i, v in enumerate(variables):
        corr = F.when(F.col(f"n{i}") >= 2, F.try_divide(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")))
        entries.append(F.struct(F.lit(v).alias("variavel"), F.col(f"n{i}").cast("bigint").alias("pares"),
                                corr.alias("correlacao")))
    return row.select(F.inline(F.array(*entries)))
