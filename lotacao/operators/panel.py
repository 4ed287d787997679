"""The entity-by-month panel: aligned metrics, latest population, calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.functions.ordering import with_position
from lotacao.functions.periods import days_in_month
from lotacao.sources.landing import METRICS, POPULATION

ENTITY = ["ent_cod", "ent_nome"]
PANEL_ORDER = ["ent_cod", "ent_nome", "ano", "mes"]


def latest_year(population: DataFrame) -> DataFrame:
    """One row: the greatest year over all population rows, for the whole data set."""
    return population.agg(F.max("ano").alias("ano"))


def latest_snapshot(population: DataFrame) -> DataFrame:
    """Population of each entity in the single latest year; the greatest path wins."""
    in_latest = population.join(latest_year(population), "ano")
    best = in_latest.groupBy("ent_cod", "ano").agg(F.max(F.struct("path", "populacao")).alias("_best"))
    return best.select("ent_cod", F.col("ano").cast("int").alias("ano"), F.col("_best.populacao").alias("populacao"))


def build_panel(aligned: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Aligned metrics plus latest population on every month, and calendar days."""
    joined = aligned.join(snapshot.select("ent_cod", "populacao"), "ent_cod", "left")
    return joined.select(
        *aligned.columns,
        F.col("populacao").cast("bigint").alias("populacao"),
        days_in_month(F.col("ano"), F.col("mes")).cast("int").alias("dias_no_mes"),
    )


def ordered_panel(panel: DataFrame) -> DataFrame:
    """The panel with its delivery position by entity code, name, year and month."""
    return with_position(panel, PANEL_ORDER)


def global_latest_year(population: DataFrame) -> int | None:
    """The latest population year of the whole data set, as one scalar."""
    return latest_year(population).first()["ano"]


def population_gaps(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Panel entities without population, with the last year that has an estimate."""
    missing = panel.filter(F.col("populacao").isNull()).select(*ENTITY).distinct()
    last = population.groupBy("ent_cod").agg(F.max(F.struct("ano", "path", "populacao")).alias("_last"))
    out = missing.join(last, "ent_cod", "left")
    return out.select(
        *ENTITY,
        F.lit(global_latest_year(population)).cast("int").alias("ano_global"),
        F.col("_last.ano").cast("int").alias("ultimo_ano"),
        F.col("_last.populacao").cast("bigint").alias("populacao_ultimo_ano"),
    )


def routed_names(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("metrica").isNotNull()).select("metrica").distinct()


def routed_name_list(routed: DataFrame) -> list[str]:
    """Distinct routes found (at most eleven names)."""
    return sorted(r["metrica"] for r in routed_names(routed).collect())


def missing_metrics(scan: DataFrame, population: DataFrame, routed: DataFrame) -> DataFrame:
    """Expected inputs that are absent.

    One row per entity and metric it has no row for, and per entity without a
    population row; an expected name routed to no file at all also gives one
    row with null entity.
    """
    spark = scan.sparkSession
    found = set(routed_name_list(routed))
    expected = METRICS + [POPULATION]
    absent = spark.createDataFrame(
        [(m,) for m in expected if m not in found], "metrica string"
    ).select("metrica", F.lit(None).cast("bigint").alias("ent_cod"), F.lit(None).cast("string").alias("ent_nome"))
    per_entity = scan.groupBy(*ENTITY).agg(F.collect_set("metrica").alias("_tem"))
    lacking = per_entity.select(
        *ENTITY,
        F.explode(F.array_except(F.array(*[F.lit(m) for m in METRICS]), F.col("_tem"))).alias(
            "metrica"
        ),
    )
    no_population = per_entity.select(*ENTITY).join(population.select("ent_cod").distinct(), "ent_cod", "left_anti")
    return absent.unionByName(lacking.select("metrica", *ENTITY)).unionByName(
        no_population.select(F.lit(POPULATION).alias("metrica"), *ENTITY)
    )


class MissingInputs(ValueError):
    """Raised before any output is written when a required input has no routed file."""


# Metrics the indicators can do without.
OPTIONAL_METRICS = ["internacoes", "media_permanencia"]


def require_inputs(routed: DataFrame) -> None:
    """Fail early, naming required metrics or population that no file routes to."""
    found = set(routed_name_list(routed))
    required = [m for m in METRICS if m not in OPTIONAL_METRICS] + [POPULATION]
    absent = [m for m in required if m not in found]
    if absent:
        raise MissingInputs("no routed file for: " + ", ".join(absent))
