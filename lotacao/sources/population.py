"""Yearly population exports: entities down, years across, digits only.

Line 4 is the header; a kept line's first cell is only digits, at least two of
them, which drops the country row ('1'), titles and footers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotacao.functions.numbers import digit_count
from lotacao.functions.periods import YEAR_LABEL
from lotacao.functions.text import clean_cells, computed_once, split_cells
from lotacao.sources.landing import POPULATION
from lotacao.sources.monthly_reports import body_lines

ENTITY_CODE = r"^[0-9]{2,}$"


def year_columns(header: Column) -> Column:
    indexed = F.transform(header, lambda h, i: F.struct((i + 1).alias("pos"), h.alias("rotulo")))
    years = F.filter(indexed, lambda p: p["rotulo"].rlike(YEAR_LABEL))
    return F.transform(years, lambda p: F.struct(p["pos"].alias("pos"), p["rotulo"].cast("int").alias("ano")))


def scan_population_report(routed: DataFrame) -> DataFrame:
    """One population per file, kept line and year; empty estimates give no row."""
    files = routed.filter(F.col("metrica") == POPULATION).select("path", "lines")
    lines = body_lines(files, lambda header: [year_columns(header).alias("anos")])
    split = computed_once(lines.select("path", "anos", "n_cabecalho", "texto"), ["path", "anos", "n_cabecalho"],
                          {"_raw": split_cells(F.col("texto"))})
    cells = computed_once(split, ["path", "anos"], {
        "celulas": clean_cells(F.col("_raw")), "cabe": F.size("_raw") <= F.col("n_cabecalho")})
    kept = cells.filter(F.col("cabe") & F.element_at("celulas", 1).rlike(ENTITY_CODE))
    long = kept.select(
        "path",
        F.element_at("celulas", 1).try_cast("bigint").alias("ent_cod"),
        F.inline(
            F.transform(
                "anos",
                lambda y: F.struct(
                    y["ano"].alias("ano"),
                    digit_count(F.try_element_at(F.col("celulas"), y["pos"])).alias("populacao"),
                ),
            )
        ),
    )
    return long.filter(F.col("populacao").isNotNull() & F.col("ent_cod").isNotNull()).select(
        "path", "ent_cod", F.col("ano").cast("int").alias("ano"), F.col("populacao").cast("bigint").alias("populacao")
    )
