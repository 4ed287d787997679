"""Repeated exports: winning files, alignment of the ten metrics, revision audits.

For each (metrica, ent_cod, ent_nome) the winning file is the greatest path
(code-point order) with a kept line for it; landing time does not matter. For
the panel the lines are shared out by entity once, in a small form, and each
task picks the winners of its entities. The audits take the winners from an
aggregate over narrow line keys and match lines to them by a join that includes
the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotacao.functions.numbers import locale_decimal, locale_double
from lotacao.functions.periods import month_code
from lotacao.sources.landing import METRICS
from lotacao.sources.monthly_reports import kept_lines, line_cells

ENTITY = ["ent_cod", "ent_nome"]
METRIC_ENTITY = ["metrica", "ent_cod", "ent_nome"]
MONEY_METRIC = "valor_total"


def winning_files(kept: DataFrame) -> DataFrame:
    """(metrica, ent_cod, ent_nome) -> path of the winning file."""
    return kept.select(*METRIC_ENTITY, "path").groupBy(*METRIC_ENTITY).agg(F.max("path").alias("path"))


def packed_lines(kept: DataFrame, *carried: str) -> DataFrame:
    """Kept lines in a small form to shuffle and sort: the months as numbers (202501) and their cells as one text.

    A cell missing at the end of a short line is empty. No cell holds a ';', at which lines are split.
    """
    months = F.transform("meses", lambda m: (m["ano"] * 100 + m["mes"]).cast("int"))
    cells = F.transform("meses", lambda m: F.try_element_at(F.col("celulas"), m["pos"]))
    return kept.select(
        *METRIC_ENTITY, "path", "linha", "uf_cod", months.alias("periodos"), F.array_join(cells, ";", "").alias("valores"), *carried)


def winning_lines(kept: DataFrame, *carried: str) -> DataFrame:
    """The kept line of each (metrica, ent_cod, ent_nome) from its winning file, with the ``carried`` columns.

    One aggregate keeps the line of the greatest path, so the exports are scanned once.
    ``duplicada`` is true when the winning file holds two or more kept lines
    for the entity.
    """
    first = F.struct(F.col("path"), (-F.col("linha")).alias("neg"))
    best = kept.groupBy(*METRIC_ENTITY).agg(
        F.max(F.struct("path", "linha", *carried)).alias("_linha"),
        F.max(first).alias("_primeira"),
    )
    return best.select(
        *METRIC_ENTITY,
        "_linha.*",
        (F.col("_linha.linha") != -F.col("_primeira.neg")).alias("duplicada"),
    )


def align_metrics(lines: DataFrame, placed: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per entity and month with the winning value of each metric; see ``align_packed``."""
    return align_packed(packed_lines(kept_lines(lines)), placed, partitions)


def align_packed(packed: DataFrame, placed: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per entity and month with the winning value of each metric, from packed lines.

    A metric value is never summed or averaged across files. An entity with
    two kept lines in its winning file for a metric is rejected for that
    metric (its values stay null) instead of multiplying rows.

    The lines are shuffled by entity as they are read, so that the tasks that
    read the exports sort nothing. The choice of the winners, the month pivot
    and the later per-entity window need no further exchange. ``partitions`` is
    the number of tasks that share the lines, as each holds the months of its
    entities. Lines ``placed`` by ent_cod already, as in a bucketed table, are
    not shuffled at all.
    """
    if not placed:
        packed = packed.repartition(partitions, "ent_cod") if partitions else packed.repartition("ent_cod")
    won = winning_lines(packed, "uf_cod", "periodos", "valores")
    months = won.filter(F.size("periodos") > 0).withColumn("celulas", F.split("valores", ";", -1))
    cells = months.select(*METRIC_ENTITY, "uf_cod", "duplicada", F.inline(F.arrays_zip("periodos", "celulas"))).select(
        *METRIC_ENTITY, "uf_cod", F.expr("periodos div 100").cast("int").alias("ano"), (F.col("periodos") % 100).alias("mes"),
        F.when(~F.col("duplicada"), F.col("celulas")).alias("celula"),
    )
    aggs = []
    for metric in METRICS:
        value = locale_decimal(F.col("celula")) if metric == MONEY_METRIC else locale_double(F.col("celula"))
        aggs.append(F.max(F.when(F.col("metrica") == metric, value)).alias(metric))
    grouped = cells.groupBy(*ENTITY, "ano", "mes").agg(F.max("uf_cod").alias("uf_cod"), *aggs)
    metric_cols = []
    for metric in METRICS:
        kind = "decimal(18,2)" if metric == MONEY_METRIC else "double"
        metric_cols.append(F.col(metric).cast(kind).alias(metric))
    return grouped.select(
        "ent_cod",
        "ent_nome",
        F.col("uf_cod").cast("int").alias("uf_cod"),
        F.col("ano").cast("int").alias("ano"),
        F.col("mes").cast("int").alias("mes"),
        month_code(F.col("ano"), F.col("mes")).alias("competencia"),
        *metric_cols,
    )


def winning_row_counts(lines: DataFrame) -> DataFrame:
    """Per metric, the parsed values (null cells included) of the lines that win their entity; 0 without a file."""
    kept = kept_lines(lines).select(*METRIC_ENTITY, "path", F.size("meses").alias("valores"))
    counted = kept.join(winning_files(kept), [*METRIC_ENTITY, "path"], "left_semi").groupBy("metrica").agg(F.sum("valores").alias("valores"))
    expected = lines.sparkSession.createDataFrame([(m,) for m in METRICS], "objeto string")
    return expected.join(counted, F.col("objeto") == F.col("metrica"), "left").select("objeto", F.coalesce("valores", F.lit(0)).cast("bigint").alias("linhas"))


def duplicate_winning_lines(lines: DataFrame) -> DataFrame:
    """Entities rejected for a metric: two or more kept lines in their winning file."""
    return winning_lines(kept_lines(lines)).filter("duplicada").select(*METRIC_ENTITY, "path")


def identical_copies(files: DataFrame) -> DataFrame:
    """path -> whether another landed file has exactly the same bytes."""
    digest = files.select("path", F.sha2("content", 256).alias("_sha"), "length")
    groups = digest.groupBy("_sha", "length").agg(F.count(F.lit(1)).alias("_n"))
    return digest.join(groups, ["_sha", "length"]).select("path", (F.col("_n") > 1).alias("copia_identica"))


def superseded_files(lines: DataFrame, metric_files: DataFrame, files: DataFrame) -> DataFrame:
    """Per routed metric file: kept lines, how many a later export overrides, identical copy."""
    kept = kept_lines(lines).select(*METRIC_ENTITY, "path")
    winners = winning_files(kept).withColumnRenamed("path", "_vencedor")
    judged = kept.join(winners, METRIC_ENTITY).groupBy("path").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(F.col("_vencedor") != F.col("path"), F.lit(1))).alias("vencidas"),
    )
    out = metric_files.select("path", "metrica").join(judged, "path", "left").join(identical_copies(files), "path", "left")
    return out.select(
        "path",
        "metrica",
        F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
        F.coalesce("vencidas", F.lit(0)).cast("bigint").alias("vencidas"),
        F.coalesce("copia_identica", F.lit(False)).alias("copia_identica"),
    )


def late_arrivals(lines: DataFrame, metric_files: DataFrame) -> DataFrame:
    """Files with kept lines that landed after the other file that wins over them."""
    kept = kept_lines(lines).select(*METRIC_ENTITY, "path", "modified")
    landed = metric_files.select(F.col("path").alias("_vencedor"), F.col("modified").alias("_chegada_vencedor"))
    winners = winning_files(kept).withColumnRenamed("path", "_vencedor").join(landed, "_vencedor")
    late = kept.join(winners, METRIC_ENTITY).filter(
        (F.col("_vencedor") != F.col("path")) & (F.col("modified") > F.col("_chegada_vencedor"))
    )
    return late.groupBy("path", "metrica", "modified").agg(F.count(F.lit(1)).alias("linhas_atrasadas"))


def export_revisions(lines: DataFrame) -> DataFrame:
    """Per metric and month: sums from winning and previous exports of repeated entities."""
    kept = kept_lines(lines)
    keys = kept.select(*METRIC_ENTITY, "path")
    winners = winning_files(keys).withColumnRenamed("path", "_vencedor")
    previous = (
        keys.join(winners, METRIC_ENTITY)
        .filter(F.col("path") < F.col("_vencedor"))
        .groupBy(*METRIC_ENTITY)
        .agg(F.max("path").alias("_anterior"))
    )
    pairs = winners.join(previous, METRIC_ENTITY)
    sides = pairs.select(*METRIC_ENTITY, F.col("_vencedor").alias("path"), F.lit(True).alias("_venc")).unionByName(
        pairs.select(*METRIC_ENTITY, F.col("_anterior").alias("path"), F.lit(False).alias("_venc"))
    )
    chosen = kept.join(sides, METRIC_ENTITY + ["path"])
    cells = line_cells(chosen).select(*METRIC_ENTITY, "competencia", "_venc", locale_double(F.col("celula")).alias("valor"))
    out = cells.groupBy("metrica", "competencia").agg(
        F.count_distinct("ent_cod", "ent_nome").alias("entidades"),
        F.sum(F.when(F.col("_venc"), F.col("valor"))).alias("soma_vencedora"),
        F.sum(F.when(~F.col("_venc"), F.col("valor"))).alias("soma_anterior"),
    )
    return out.withColumn("diferenca", F.col("soma_vencedora") - F.col("soma_anterior"))
