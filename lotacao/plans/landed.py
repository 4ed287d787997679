"""The shared lineage from landed tables to the monthly fact and the annual table.

``LandedData`` names each intermediate once so every report, audit and job
composes the same plan. Apart from a sum of the files' lengths nothing runs
until an action: Spark plans and optimises the whole lineage of whatever is
asked for.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotacao.operators import align, indicators, panel, quality, rollup
from lotacao.sources import landing, monthly_reports, population

REPORT_FILES = "report_files"
POPULATION_FILES = "population_files"
STATES = "states"
# Some 17,000 lines of seven years: about 150,000 entity-months.
EXPORT_BYTES_PER_TASK = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


class LandedData:
    """Lineage over a folder holding report_files, population_files and states.

    Tables can be passed in instead; ``landed`` is one table of every landed
    file (for example a ``binaryFile`` listing of a landing folder), routed by
    content into metric and population exports; ``lines`` replaces the parsed
    metric lines, which may be ``placed`` by ent_cod.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        report_files: DataFrame | None = None,
        population_files: DataFrame | None = None,
        states: DataFrame | None = None,
        landed: DataFrame | None = None,
        lines: DataFrame | None = None,
        placed: bool = False,
        year: int = quality.CLOSED_YEAR,
        threshold: float = quality.DEFAULT_THRESHOLD,
    ):
        self.spark = spark
        self.folder = folder
        self._report_files = report_files
        self._population_files = population_files
        self._states = states
        self._landed = landed
        self._lines = lines
        self._placed = placed
        self.year = year
        self.threshold = threshold

    # Landed tables.
    @cached_property
    def report_files(self) -> DataFrame:
        if self._landed is not None:
            return self._landed.select("path", "modified", "length", "content")
        if self._report_files is not None:
            return self._report_files.select("path", "modified", "length", "content")
        return landing.read_landed_table(self.spark, f"{self.folder}/{REPORT_FILES}.parquet")

    @cached_property
    def population_files(self) -> DataFrame:
        if self._landed is not None:
            return self._landed.select("path", "modified", "length", "content")
        if self._population_files is not None:
            return self._population_files.select("path", "modified", "length", "content")
        return landing.read_landed_table(self.spark, f"{self.folder}/{POPULATION_FILES}.parquet")

    @cached_property
    def states(self) -> DataFrame:
        if self._states is not None:
            return self._states
        return read_table(self.spark, self.folder, STATES)

    @cached_property
    def files(self) -> DataFrame:
        if self._landed is not None:
            return self.report_files
        return landing.landed_files(self.report_files, self.population_files)

    # Routing.
    @cached_property
    def report_routed(self) -> DataFrame:
        return landing.routed_files(self.report_files)

    @cached_property
    def population_routed(self) -> DataFrame:
        if self._landed is not None:
            return self.report_routed
        return landing.routed_files(self.population_files)

    @cached_property
    def routed(self) -> DataFrame:
        if self._landed is not None:
            return self.report_routed
        return landing.routed_files(self.files)

    @cached_property
    def metric_files(self) -> DataFrame:
        """Report exports routed to one of the ten metrics: path, modified, metrica."""
        return self.report_routed.filter(F.col("metrica").isin(landing.METRICS)).select("path", "modified", "metrica")

    # Parsing.
    @cached_property
    def lines(self) -> DataFrame:
        if self._lines is not None:
            return self._lines
        return monthly_reports.metric_lines(self.report_routed)

    def with_lines(self, lines: DataFrame, placed: bool = False) -> "LandedData":
        """The same lineage with the parsed metric lines taken from ``lines`` (for example a written table)."""
        return LandedData(
            self.spark, self.folder, report_files=self._report_files, population_files=self._population_files,
            states=self._states, landed=self._landed, lines=lines, placed=placed, year=self.year, threshold=self.threshold,
        )

    def with_population(self, rows: DataFrame) -> "LandedData":
        """The same lineage with the population taken from ``rows`` (for example a written table)."""
        other = self.with_lines(self.lines, self._placed)
        other.population = rows
        return other

    def landed_up_to(self, moment: str) -> "LandedData":
        """The same lineage over the files that had landed by ``moment``, written as the landing times are."""
        def earlier(files: DataFrame) -> DataFrame:
            return files.filter(F.col("modified") <= F.lit(moment).cast(files.schema["modified"].dataType))

        return LandedData(
            self.spark, self.folder, report_files=earlier(self.report_files), population_files=earlier(self.population_files),
            states=self.states, year=self.year, threshold=self.threshold,
        )

    @cached_property
    def scan(self) -> DataFrame:
        return monthly_reports.scan_monthly_reports(self.lines)

    @cached_property
    def population(self) -> DataFrame:
        return population.scan_population_report(self.population_routed)

    # Panel and fact.
    @cached_property
    def aligned(self) -> DataFrame:
        return align.align_metrics(self.lines, self._placed, None if self._lines is not None else self._entity_tasks())

    def _entity_tasks(self) -> int:
        """Tasks that share the entities, so that what one holds does not grow with the exports."""
        size = self.report_files.agg(F.sum("length")).first()[0] or 0
        return max(self.spark.sparkContext.defaultParallelism, math.ceil(size / EXPORT_BYTES_PER_TASK))

    @cached_property
    def snapshot(self) -> DataFrame:
        return panel.latest_snapshot(self.population)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.build_panel(self.aligned, self.snapshot)

    @cached_property
    def fact(self) -> DataFrame:
        return indicators.monthly_indicators(self.panel, self.threshold)

    @cached_property
    def annual(self) -> DataFrame:
        return rollup.annual_indicators(self.fact, self.year)

    @cached_property
    def national(self) -> DataFrame:
        return rollup.national_kpis(self.annual)
