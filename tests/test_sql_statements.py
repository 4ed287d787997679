"""The Spark queries against the plain SQL statements of the same tables, run in DuckDB."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from lotacao.plans import panel_sql, reports

CASES = [
    ("route_files", panel_sql.ROUTE_FILES_SQL, ["path"]),
    ("scan_population_report", panel_sql.SCAN_POPULATION_REPORT_SQL, ["path", "ent_cod", "ano"]),
    ("latest_snapshot", panel_sql.LATEST_SNAPSHOT_SQL, ["ent_cod"]),
    ("align_metrics", panel_sql.ALIGN_METRICS_SQL, ["ent_cod", "ent_nome", "ano", "mes"]),
    ("monthly_indicators", panel_sql.MONTHLY_INDICATORS_SQL, ["ent_cod", "ent_nome", "ano", "mes"]),
    ("suspect_log", panel_sql.SUSPECT_LOG_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("annual_indicators", panel_sql.ANNUAL_INDICATORS_SQL, ["ent_cod", "ent_nome"]),
    ("national_kpis", panel_sql.NATIONAL_KPIS_SQL, []),
    ("bed_day_kpis", panel_sql.BED_DAY_KPIS_SQL, []),
    ("suspect_rate_by_month", panel_sql.SUSPECT_RATE_BY_MONTH_SQL, ["uf_cod", "competencia"]),
    ("capacity_totals", panel_sql.CAPACITY_TOTALS_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("ratio_to_median", panel_sql.RATIO_TO_MEDIAN_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("flag_incomplete", panel_sql.FLAG_INCOMPLETE_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("valid_months", panel_sql.VALID_MONTHS_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("stay_crosscheck", panel_sql.STAY_CROSSCHECK_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("coverage_check", panel_sql.COVERAGE_CHECK_SQL, ["ent_cod", "ent_nome"]),
    ("state_monthly_panel", panel_sql.STATE_MONTHLY_PANEL_SQL, ["uf_cod", "ano", "mes"]),
    ("state_annual_indicators", panel_sql.STATE_ANNUAL_INDICATORS_SQL, ["uf_cod"]),
    ("monthly_series", panel_sql.MONTHLY_SERIES_SQL, ["data_competencia"]),
    ("sniff_headers", panel_sql.SNIFF_HEADERS_SQL, ["path"]),
    ("build_panel", panel_sql.BUILD_PANEL_SQL, ["ent_cod", "ent_nome", "ano", "mes"]),
    ("sort_panel", panel_sql.SORT_PANEL_SQL, ["ent_cod", "ent_nome", "competencia"]),
    ("sort_by_volume", panel_sql.SORT_BY_VOLUME_SQL, ["ent_cod", "ent_nome"]),
    ("entity_catalog", panel_sql.ENTITY_CATALOG_SQL, ["ent_cod", "ent_nome"]),
    ("count_above_threshold", panel_sql.COUNT_ABOVE_THRESHOLD_SQL, []),
    ("ratio_of_sums_gap", panel_sql.RATIO_OF_SUMS_GAP_SQL, []),
    ("population_gaps", panel_sql.POPULATION_GAPS_SQL, ["ent_cod", "ent_nome"]),
    ("cell_quality_counts", panel_sql.CELL_QUALITY_COUNTS_SQL, ["metrica", "classe"]),
    ("entity_label_variants", panel_sql.ENTITY_LABEL_VARIANTS_SQL, ["ent_cod"]),
    ("scan_monthly_reports", panel_sql.SCAN_MONTHLY_REPORTS_SQL, ["path", "ent_cod", "ent_nome", "competencia"]),
    ("period_calendar", panel_sql.PERIOD_CALENDAR_SQL, ["rotulo"]),
    ("rejected_lines", panel_sql.REJECTED_LINES_SQL, ["path", "linha"]),
    ("kpi_reconciliation", panel_sql.KPI_RECONCILIATION_SQL, ["kpi", "rota"]),
    ("superseded_files", panel_sql.SUPERSEDED_FILES_SQL, ["path"]),
    ("export_revisions", panel_sql.EXPORT_REVISIONS_SQL, ["metrica", "competencia"]),
    ("late_arrivals", panel_sql.LATE_ARRIVALS_SQL, ["path"]),
    ("missing_metrics", panel_sql.MISSING_METRICS_SQL, ["metrica", "ent_cod", "ent_nome"]),
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for table in ("report_files", "population_files", "states"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_query_matches_its_statement(spark, duck, folder, name, sql, keys):
    got_df = getattr(reports, name)(spark, folder)
    columns = got_df.columns
    expected = duck.sql(sql).fetchall()
    names = [d[0] for d in duck.sql(sql).description]
    expected = [dict(zip(names, row)) for row in expected]
    got = [r.asDict() for r in got_df.collect()]
    assert len(got) == len(expected)

    def key(row):
        return tuple(row[k] for k in keys)

    by_key = {key(r): r for r in expected}
    assert len(by_key) == len(expected)
    for row in got:
        other = by_key[key(row)]
        for c in columns:
            assert _same(row[c], other[c]), (name, key(row), c, row[c], other[c])
