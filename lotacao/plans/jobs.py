"""Batch jobs: landed exports to written indicator tables, and the grouping job.

Outputs are written with overwrite semantics through Spark's commit protocol:
a rerun, or a restart after a stop, replaces each output whole. The monthly
fact is written first and read back for the outputs that depend on it, which
also cuts the lineage.
"""

from __future__ import annotations

import functools
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotacao.operators import align, clustering, mart, panel, quality, rollup
from lotacao.operators.mart import MART_VIEW, mart_view
from lotacao.plans import profiles, refresh
from lotacao.plans.grouping import Grouping
from lotacao.plans.landed import LandedData
from lotacao.plans.workspace import run_folder
from lotacao.sources import catalog, landing, locale_csv, monthly_reports

log = logging.getLogger(__name__)

FACT = "fato_mensal"
ANNUAL = "indicadores_ano"
NATIONAL = "kpis_nacionais"
SUSPECTS = "competencias_suspeitas"
QUARANTINE = "linhas_rejeitadas"
REJECTED_ENTITIES = "entidades_rejeitadas"
STAGED_LINES = "_linhas_analisadas"
LOAD_COUNTS = "contagens_carga"
ASSIGNMENTS = "clusters"
PROFILES = "perfis_clusters"
SCORES = "avaliacao_k"
UNCLUSTERED = "sem_cluster"
POPULATION_ROWS = "populacao"
RECONCILIATION = "conciliacao"
PLACE_MEASURES = "medidas_local"
GROUP_MEASURES = "medidas_grupo"
#: Outputs whose rows the run log counts, besides the metrics.
COUNTED = [POPULATION_ROWS, FACT, ANNUAL, NATIONAL, SUSPECTS]

ANNUAL_SCHEMA = (
    "ent_cod bigint, ent_nome string, uf_cod int, meses_validos bigint, aih_aprovadas double, "
    "dias_permanencia double, valor_total decimal(28,2), obitos double, leitos_sus_total double, "
    "leitos_comp_sus double, leitos_exist_total double, dias_no_periodo bigint, populacao bigint, "
    "taxa_ocupacao_pct double, media_permanencia double, custo_medio_aih double, taxa_mortalidade_pct double, "
    "leitos_sus_por_mil_hab double, aih_por_mil_hab double, pressao_aih_por_leito double, pct_rede_sus double, "
    "pct_leitos_uti double"
)


def landed_inputs(spark: SparkSession, location: str, year: int, threshold: float, raw_files: bool = False) -> LandedData:
    """Landed data from ``location``: Parquet tables of landed files, or with ``raw_files`` a landing folder."""
    location = location.rstrip("/")
    if raw_files:
        return LandedData(spark, landed=landing.read_landing(spark, location), year=year, threshold=threshold)
    # Files of both tables are routed by content alone.
    tables = LandedData(spark, location)
    return LandedData(spark, location, landed=tables.files, year=year, threshold=threshold)


def run_monthly_fact_job(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    year: int = quality.CLOSED_YEAR,
    threshold: float = quality.DEFAULT_THRESHOLD,
    states: DataFrame | None = None,
    raw_files: bool = False,
) -> DataFrame:
    """Landed exports to the monthly fact (by year), annual table, national KPIs and suspect log.

    Fails before writing anything when a required metric or the population
    has no routed file. Rejected lines go to a quarantine table with their raw
    text, and entities rejected for a metric (two kept lines in the winning
    export) to another; load counts are logged and written.
    """
    data = landed_inputs(spark, input_location, year, threshold, raw_files)
    panel.require_inputs(data.routed)
    return write_monthly_outputs(data, output_location)


def write_monthly_outputs(data: LandedData, output_location: str) -> DataFrame:
    """Write every output of the monthly job; row counts are observed as the outputs are written."""
    spark, out, counts = data.spark, output_location.rstrip("/"), {}

    def write(rows: DataFrame, name: str) -> DataFrame:
        counted = Observation(name)
        rows.observe(counted, F.count("*").alias("linhas")).write.mode("overwrite").parquet(f"{out}/{name}")
        counts[name] = counted.get["linhas"]
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    # The exports are parsed once and their lines placed by entity, which all that follows reads without another exchange.
    data = data.with_lines(catalog.write_placed(data.lines, f"{out}/{STAGED_LINES}", "ent_cod", ["mantida"]), placed=True)
    write(monthly_reports.rejected_lines(data.lines, with_text=True), QUARANTINE)
    write(align.duplicate_winning_lines(data.lines), REJECTED_ENTITIES)
    data = data.with_population(write(data.population, POPULATION_ROWS))
    counted = Observation(FACT)
    fact = catalog.write_placed(data.fact.observe(counted, F.count("*").alias("linhas")), f"{out}/{FACT}", "ent_cod", ["ano"])
    counts[FACT] = counted.get["linhas"]
    annual = write(rollup.annual_indicators(fact, data.year), ANNUAL)
    write(rollup.national_kpis(annual), NATIONAL)
    write(quality.suspect_log(fact), SUSPECTS)
    locale_csv.write_locale_csv(annual, f"{out}/{ANNUAL}_csv")

    delivered = spark.createDataFrame([(name, counts[name]) for name in COUNTED], "objeto string, linhas bigint")
    loaded = write(align.winning_row_counts(data.lines).unionByName(delivered), LOAD_COUNTS)
    for row in loaded.collect():
        log.info("loaded %s: %s rows", row["objeto"], row["linhas"])
    return fact


def run_cluster_job(
    spark: SparkSession,
    annual_location: str,
    output_location: str,
    k: int = clustering.DEFAULT_K,
    restarts: int = clustering.DEFAULT_RESTARTS,
    seed: int = clustering.DEFAULT_SEED,
    ks=(2, 3, 4, 5, 6),
) -> DataFrame:
    """Written annual table to assignments, profiles and k-sweep scores.

    The sweep is evidence only: the job keeps ``k`` whatever the scores say,
    and reuses the sweep's fit for it.
    """
    annual = locale_csv.read_locale_csv(spark, annual_location, ANNUAL_SCHEMA).cache()
    return write_grouping(annual, output_location, k, restarts, seed, ks)


def write_grouping(annual: DataFrame, output_location: str, k: int = clustering.DEFAULT_K,
                   restarts: int = clustering.DEFAULT_RESTARTS, seed: int = clustering.DEFAULT_SEED,
                   ks=(2, 3, 4, 5, 6)) -> DataFrame:
    """Group the rows of an annual table; write assignments, profiles, scores and the rows left out."""
    spark, out = annual.sparkSession, output_location.rstrip("/")
    grouping = Grouping(annual, k, restarts, seed, ks=tuple(sorted(set(ks) | {k})))
    fit = grouping.fit
    scores = clustering.sweep_scores(grouping.points, fit, ks)
    locale_csv.write_locale_csv(scores, f"{out}/{SCORES}")
    locale_csv.write_locale_csv(grouping.assignments, f"{out}/{ASSIGNMENTS}")
    locale_csv.write_locale_csv(clustering.cluster_profiles(grouping.assignments), f"{out}/{PROFILES}")
    unclustered = clustering.unclustered_entities(annual)
    unclustered.write.mode("overwrite").parquet(f"{out}/{UNCLUSTERED}")
    n_out = spark.read.parquet(f"{out}/{UNCLUSTERED}").count()
    if n_out:
        log.warning("%s entities left unclustered (a clustering feature is null)", n_out)
    return locale_csv.read_locale_csv(spark, f"{out}/{ASSIGNMENTS}", grouping.assignments.schema)


def run_state_cluster_job(state_annual: DataFrame, output_location: str) -> DataFrame:
    """The grouping job over states instead of entities; returns the assignments."""
    named = state_annual.select("uf_cod", "uf_nome")
    rows = state_annual.select(
        F.col("uf_cod").cast("bigint").alias("ent_cod"), F.coalesce("uf_nome", F.lit("?")).alias("ent_nome"), "uf_cod",
        *clustering.PROFILE_MEASURES,
    )
    groups = write_grouping(rows, output_location)
    return groups.join(named, "uf_cod").select("uf_cod", "uf_nome", "cluster", "cluster_nome", *clustering.PROFILE_MEASURES)


# The same jobs as queries over a folder of landed tables.

def monthly_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_monthly_fact_job(spark, folder, run_folder(spark, "monthly_fact_job"))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per parsed metric (winning files only) and per delivered output, as the monthly job logs them."""
    out = run_folder(spark, "load_counts")
    write_monthly_outputs(LandedData(spark, folder), out)
    return spark.read.parquet(f"{out}/{LOAD_COUNTS}")


def staged_lines(spark: SparkSession, location: str) -> DataFrame:
    """The parsed lines that the monthly job wrote to ``location``."""
    lines = spark.read.parquet(f"{location}/{STAGED_LINES}")
    return lines.withColumn("mantida", F.col("mantida").cast("boolean"))  # text when read from folder names


class Unreconciled(ValueError):
    """Raised when exported values neither reach the published totals nor are accounted for on the way."""


def run_reconciliation_job(spark: SparkSession, location: str, year: int = quality.CLOSED_YEAR) -> DataFrame:
    """Account for every value between the exports and the annual table that the monthly job wrote to ``location``.

    The stages are written beside the tables; the job then fails if those of a metric don't add up.
    """
    fact, annual = (spark.read.parquet(f"{location}/{name}") for name in (FACT, ANNUAL))
    rollup.value_stages(staged_lines(spark, location), fact, annual, year).write.mode("overwrite").parquet(f"{location}/{RECONCILIATION}")
    stages = spark.read.parquet(f"{location}/{RECONCILIATION}")
    failed = rollup.unreconciled(stages)
    if failed:
        raise Unreconciled("published totals differ from the exports for: " + ", ".join(failed))
    return stages


def reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "reconciliation_job")
    write_monthly_outputs(LandedData(spark, folder), out)
    return run_reconciliation_job(spark, out)


def run_dashboard_measures_job(spark: SparkSession, extract_location: str, output_location: str) -> DataFrame:
    """The published extract to its measures by place and period and by group and period; returns those by place."""
    extract = spark.read.parquet(extract_location)
    levels = mart.measures_by_level(extract, mart.PLACES | mart.GROUPS)
    levels.write.mode("overwrite").partitionBy("nivel").parquet(f"{output_location}/medidas")
    written = spark.read.parquet(f"{output_location}/medidas").select(*levels.columns)
    groups = F.col("nivel").isin(list(mart.GROUPS))
    written.filter(groups).withColumnRenamed("membro", "cluster_nome").drop("nivel").write.mode("overwrite").parquet(f"{output_location}/{GROUP_MEASURES}")
    written.filter(~groups).write.mode("overwrite").parquet(f"{output_location}/{PLACE_MEASURES}")
    return spark.read.parquet(f"{output_location}/{PLACE_MEASURES}")


def dashboard_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    out, data = run_folder(spark, "dashboard_measures"), LandedData(spark, folder)
    data.fact.write.parquet(f"{out}/{FACT}")
    fact = spark.read.parquet(f"{out}/{FACT}")
    grouping = Grouping(rollup.annual_indicators(fact, data.year))
    mart.write_extract(mart.dashboard_extract(fact, grouping.assignments, data.states), f"{out}/extrato")
    grouping.release()
    return run_dashboard_measures_job(spark, f"{out}/extrato", out)


def cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    facts = run_folder(spark, "monthly_fact_job")
    run_monthly_fact_job(spark, folder, facts)
    return run_cluster_job(spark, f"{facts}/{ANNUAL}_csv", run_folder(spark, "cluster_job"))


def state_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    data, out = LandedData(spark, folder), run_folder(spark, "state_cluster_job")
    rollup.state_annual_indicators(data.annual, data.states).write.parquet(f"{out}/estados")
    return run_state_cluster_job(spark.read.parquet(f"{out}/estados"), out)


def profile_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.run_profile_history_job(LandedData(spark, folder), run_folder(spark, "profile_history_job"))


LOCALE_OUTPUTS = [FACT, ANNUAL, NATIONAL, SUSPECTS]


def write_locale_outputs(data: LandedData, output_location: str) -> DataFrame:
    """The fact, annual, national and suspect-log tables as locale CSV folders; rows written per output."""
    out = output_location.rstrip("/")
    data.fact.write.mode("overwrite").parquet(f"{out}/_preparo/{FACT}")
    fact = data.spark.read.parquet(f"{out}/_preparo/{FACT}")
    rollup.annual_indicators(fact, data.year).write.mode("overwrite").parquet(f"{out}/_preparo/{ANNUAL}")
    annual = data.spark.read.parquet(f"{out}/_preparo/{ANNUAL}")
    tables = {FACT: fact, ANNUAL: annual, NATIONAL: rollup.national_kpis(annual), SUSPECTS: quality.suspect_log(fact)}
    counts = [(name, locale_csv.write_locale_csv(tables[name], f"{out}/{name}")) for name in LOCALE_OUTPUTS]
    return data.spark.createDataFrame(counts, "saida string, linhas bigint")


def write_locale_csv(spark: SparkSession, folder: str) -> DataFrame:
    return write_locale_outputs(LandedData(spark, folder), run_folder(spark, "write_locale_csv"))


def scan_locale_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "scan_locale_csv")
    locale_csv.write_locale_csv(LandedData(spark, folder).annual, f"{out}/{ANNUAL}")
    return locale_csv.read_locale_csv(spark, f"{out}/{ANNUAL}", ANNUAL_SCHEMA)


PUBLISHED = [FACT, ANNUAL, ASSIGNMENTS]


def publish(data: LandedData, root: str, grouping: Grouping | None = None) -> int:
    """Publish the fact (by year), the annual table, the assignments and the mart together; returns the edition.

    ``root`` takes the staged fact and, on the first publication, the catalogue tables.
    """
    spark, stage = data.spark, f"{root}/_preparo-{uuid.uuid4().hex[:12]}"
    data.fact.write.parquet(f"{stage}/{FACT}")
    fact = spark.read.parquet(f"{stage}/{FACT}")
    rollup.annual_indicators(fact, data.year).write.parquet(f"{stage}/{ANNUAL}")
    annual = spark.read.parquet(f"{stage}/{ANNUAL}")
    grouping = grouping or Grouping(annual)
    mart_rows = mart_view(annual, grouping.assignments, data.states)
    edition = catalog.publish_edition(
        {FACT: fact, ANNUAL: annual, ASSIGNMENTS: grouping.assignments, MART_VIEW: mart_rows}, root, {FACT: ["ano"]})
    grouping.release()
    return edition


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables; one row per table with its row count as read back."""
    edition = publish(LandedData(spark, folder), run_folder(spark, "publish_tables"))
    counts = [(name, catalog.read_edition(spark, name, edition).count()) for name in PUBLISHED]
    return spark.createDataFrame(counts, "tabela string, linhas bigint")


#: Published object and its column of admissions.
EDITION_SUMS = {FACT: "aih_aprovadas", ANNUAL: "aih_aprovadas", MART_VIEW: "internacoes_aprovadas"}


def run_publish_editions_job(data: LandedData, root: str, cutoffs: Sequence[str]) -> DataFrame:
    """Publish an edition of the files landed up to each cutoff and one of all files; size and sum of each as read back.

    ``edicao`` counts this run's editions from 1; ``atual`` marks the one that readers get who name none.
    """
    spark = data.spark
    editions = [publish(data.landed_up_to(cutoff), root) for cutoff in cutoffs] + [publish(data, root)]
    parts = []
    for number, edition in enumerate(editions, 1):
        current = catalog.is_current(spark, edition)
        for name, admissions in EDITION_SUMS.items():
            parts.append(catalog.read_edition(spark, name, edition).agg(
                F.lit(number).alias("edicao"), F.lit("mart" if name == MART_VIEW else name).alias("objeto"), F.count("*").alias("linhas"),
                F.coalesce(F.sum(admissions), F.lit(0.0)).alias("aih_aprovadas"), F.lit(current).alias("atual")))
    return functools.reduce(DataFrame.unionByName, parts)


def publish_editions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The state of 10 July 2026 and the latest one, published one after the other."""
    return run_publish_editions_job(LandedData(spark, folder), run_folder(spark, "publish_editions"), ["2026-07-10 00:00:00"])


def run_refresh_job(spark: SparkSession, root: str, landed: DataFrame) -> dict:
    """Merge newly landed files into the state under ``root`` and publish the fact as it stands; returns the run's counts."""
    counts = refresh.refresh(spark, root, landed)
    catalog.publish_edition({FACT: refresh.current_fact(spark, root)}, f"{root}/publicado", {FACT: ["ano"]})
    log.info("refresh %(versao)s took %(arquivos)s files and wrote the years %(anos)s", counts)
    return counts
