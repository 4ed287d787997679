"""Every report, audit and table of the library as a function of (spark, folder).

``folder`` holds the landed tables ``report_files`` and ``population_files``
and the ``states`` lookup, as Parquet. Each function returns a lazy DataFrame
(clustering steps run their fitting jobs when called).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotacao.functions.ordering import with_position
from lotacao.operators import align, clustering, indicators, mart, panel, quality, rollup
from lotacao.plans.grouping import Grouping
from lotacao.plans.landed import LandedData
from lotacao.plans.workspace import run_folder
from lotacao.sources import catalog, landing, monthly_reports


def _data(spark: SparkSession, folder: str) -> LandedData:
    return LandedData(spark, folder)


# Landed files and parsing.

def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.discover_files(_data(spark, folder).files)


def sniff_headers(spark: SparkSession, folder: str) -> DataFrame:
    return landing.sniff_headers(_data(spark, folder).files)


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.route_files(_data(spark, folder).files)


def scan_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).scan


def scan_population_report(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).population


def period_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_reports.period_calendar(_data(spark, folder).report_routed)


def cell_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_reports.cell_quality_counts(_data(spark, folder).lines)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_reports.rejected_lines(_data(spark, folder).lines)


def entity_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_reports.entity_label_variants(_data(spark, folder).lines)


def missing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return panel.missing_metrics(d.scan, d.population, d.routed)


def superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return align.superseded_files(d.lines, d.metric_files, d.files)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return align.late_arrivals(d.lines, d.metric_files)


def rejected_entity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Entities rejected for a metric because their winning export holds two kept lines for them."""
    return align.duplicate_winning_lines(_data(spark, folder).lines)


def export_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return align.export_revisions(_data(spark, folder).lines)


# Panel and fact.

def align_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).aligned


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).snapshot


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.ordered_panel(_data(spark, folder).panel)


def population_gaps(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return panel.population_gaps(d.panel, d.population)


def entity_catalog(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return mart.entity_catalog(d.aligned, d.states)


def ratio_to_median(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ratio_to_median(_data(spark, folder).panel)


def flag_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return quality.flag_incomplete(_data(spark, folder).panel)


def capacity_totals(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.capacity_totals(_data(spark, folder).panel)


def monthly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).fact


def valid_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.valid_months(_data(spark, folder).fact).select("ent_cod", "ent_nome", "competencia")


def suspect_log(spark: SparkSession, folder: str) -> DataFrame:
    return quality.suspect_log(_data(spark, folder).fact)


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    fact = _data(spark, folder).fact.select("ent_cod", "ent_nome", "ano", "mes", "competencia")
    return with_position(fact, panel.PANEL_ORDER).select("ent_cod", "ent_nome", "competencia", "posicao")


def stay_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stay_crosscheck(_data(spark, folder).fact)


def suspect_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.suspect_rate_by_month(quality.flag_incomplete(_data(spark, folder).panel))


def state_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return rollup.state_monthly_panel(d.fact, d.states)


def state_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return rollup.state_monthly_series(d.fact, d.states)


def contradictory_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.contradictory_months(_data(spark, folder).fact)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return monthly_reports.control_totals(d.lines, d.report_routed)


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Closed years compared; the annual tables are written once, as both sides of the comparison read them."""
    out = run_folder(spark, "year_over_year")
    _data(spark, folder).fact.write.parquet(f"{out}/fato_mensal")
    rollup.yearly_indicators(spark.read.parquet(f"{out}/fato_mensal")).write.parquet(f"{out}/indicadores_anuais")
    return rollup.year_over_year(spark.read.parquet(f"{out}/indicadores_anuais"))


# Closed-year rollups.

def annual_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.annual_rollup(_data(spark, folder).fact)


def annual_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).annual


def national_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).national


def state_annual_indicators(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return rollup.state_annual_indicators(d.annual, d.states)


def sort_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    annual = _data(spark, folder).annual.select("ent_cod", "ent_nome", "aih_aprovadas")
    ordered = with_position(annual, [F.desc("aih_aprovadas"), F.asc("ent_cod"), F.asc("ent_nome")])
    return ordered.select("ent_cod", "ent_nome", "aih_aprovadas", "posicao")


def bed_day_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.bed_day_kpis(_data(spark, folder).fact)


def coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return quality.coverage_check(d.panel, d.annual)


def ratio_of_sums_gap(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.ratio_of_sums_gap(_data(spark, folder).annual)


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Both routes read the fact as written once."""
    path = f"{run_folder(spark, 'kpi_reconciliation')}/fato_mensal"
    _data(spark, folder).fact.write.parquet(path)
    return rollup.kpi_reconciliation(spark.read.parquet(path))


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return mart.feature_correlation(_data(spark, folder).annual)


def indicator_range(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return mart.indicator_range(rollup.state_annual_indicators(d.annual, d.states))


def count_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return mart.count_above_threshold(_data(spark, folder).fact)


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return mart.monthly_series(_data(spark, folder).fact)


# Grouping.

def _grouping(spark: SparkSession, folder: str) -> Grouping:
    return Grouping(_data(spark, folder).annual)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping(spark, folder).standardized


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping(spark, folder).labels


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.silhouette(_grouping(spark, folder).labelled)


def silhouette_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.silhouette_estimate(_grouping(spark, folder).labelled)


def k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    g = _grouping(spark, folder)
    scores, _fit, _points = clustering.k_sweep(g.standardized)
    return scores


def cluster_means(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping(spark, folder).means


def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping(spark, folder).names


def cluster_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return _grouping(spark, folder).assignments


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_profiles(_grouping(spark, folder).assignments)


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_members(_grouping(spark, folder).assignments)


def sort_assignments(spark: SparkSession, folder: str) -> DataFrame:
    a = _grouping(spark, folder).assignments.select("ent_cod", "ent_nome", "cluster_nome")
    return with_position(a, ["cluster_nome", "ent_nome", "ent_cod"]).select(
        "ent_cod", "ent_nome", "cluster_nome", "posicao"
    )


# Mart and dashboard.

def _extract(spark: SparkSession, folder: str) -> tuple[DataFrame, LandedData]:
    """The dashboard extract; the fact feeds both the grouping and the extract, so it is persisted."""
    d = _data(spark, folder)
    fact = d.fact.persist(StorageLevel.MEMORY_AND_DISK)
    g = Grouping(rollup.annual_indicators(fact, d.year))
    return mart.dashboard_extract(fact, g.assignments, d.states), d


def _ungrouped_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The extract for measures that don't depend on the groups, without fitting any."""
    d = _data(spark, folder)
    nobody = spark.range(0).select(F.col("id").alias("ent_cod"), F.lit("").alias("ent_nome"), F.lit("").alias("cluster_nome"))
    return mart.dashboard_extract(d.fact, nobody, d.states)


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The typed extract, written for the dashboard and read back."""
    return mart.write_extract(_extract(spark, folder)[0], f"{run_folder(spark, 'dashboard_extract')}/extrato")


def mart_view(spark: SparkSession, folder: str) -> DataFrame:
    """The mart, published for SQL users and read back from its stored view."""
    d = _data(spark, folder)
    g = Grouping(d.annual)
    catalog.publish_edition({mart.MART_VIEW: mart.mart_view(g.annual, g.assignments, d.states)}, run_folder(spark, "mart_view"))
    g.release()
    return spark.table(mart.MART_VIEW)


def measures_by(spark: SparkSession, folder: str) -> DataFrame:
    return mart.measures_by(_ungrouped_extract(spark, folder), ["regiao", "ano"])


def slice_extract(spark: SparkSession, folder: str) -> DataFrame:
    sliced = mart.slice_extract(_ungrouped_extract(spark, folder), closed=True, regions=["Sudeste"])
    return sliced.select("ent_cod", "ent_nome", "competencia", "uf_sigla")


def profile_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return mart.profile_scatter(_extract(spark, folder)[0])


def entity_detail(spark: SparkSession, folder: str) -> DataFrame:
    extract, d = _extract(spark, folder)
    return mart.entity_detail(extract, d.states)


def occupancy_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return mart.occupancy_ranking(_ungrouped_extract(spark, folder))
