"""Monthly metric exports: entities down, months across, locale numbers.

Line 4 of an export is the header; body lines follow. Cells split at ';' and
lose their double quotes and surrounding white space. A kept line starts with
an entity label, a digit run, white space and a name, whose digits do not
start with '00'; a line with more cells than the header is skipped whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotacao.functions.numbers import cell_class, is_locale_number, locale_decimal, locale_double
from lotacao.functions.periods import (
    MONTH_LABEL,
    MONTH_LIKE_LABEL,
    days_in_month,
    label_month,
    label_year,
    month_code,
)
from lotacao.functions.text import clean_cell, clean_cells, computed_once, split_cells, strip_blanks, unquote
from lotacao.sources.landing import METRICS

HEADER_LINE = 4
ENTITY_LABEL = r"^([0-9]+)\s+(.+)$"
PSEUDO_ENTITY_PREFIX = "00"


def header_cells(lines: Column | str = "lines") -> Column:
    lines = F.col(lines) if isinstance(lines, str) else lines
    return clean_cells(split_cells(F.try_element_at(lines, F.lit(HEADER_LINE))))


def month_columns(header: Column) -> Column:
    """Header positions (1-based) that name a month, with year, month and code."""
    indexed = F.transform(header, lambda h, i: F.struct((i + 1).alias("pos"), h.alias("rotulo")))
    months = F.filter(indexed, lambda p: p["rotulo"].rlike(MONTH_LABEL))
    return F.transform(
        months,
        lambda p: F.struct(
            p["pos"].alias("pos"),
            label_year(p["rotulo"]).alias("ano"),
            label_month(p["rotulo"]).alias("mes"),
            month_code(label_year(p["rotulo"]), label_month(p["rotulo"])).alias("competencia"),
        ),
    )


def body_lines(files: DataFrame, header_columns) -> DataFrame:
    """One row per line after the header, numbered from 1 as in the file.

    ``header_columns`` maps the header cells to the per-file columns to carry.
    Output: the file's columns (without lines), n_cabecalho, those columns,
    linha and texto.
    """
    keep = [c for c in files.columns if c != "lines"]
    with_cells = computed_once(files, files.columns, {"_cabecalho": header_cells("lines")})
    header = F.col("_cabecalho")
    with_header = with_cells.select(*keep, F.size(header).alias("n_cabecalho"), *header_columns(header), "lines")
    carried = [c for c in with_header.columns if c != "lines"]
    exploded = with_header.select(*carried, F.posexplode("lines").alias("pos0", "texto"))
    return exploded.filter(F.col("pos0") >= HEADER_LINE).select(
        *carried,
        (F.col("pos0") + 1).cast("int").alias("linha"),
        "texto",
    )


def metric_lines(routed: DataFrame) -> DataFrame:
    """Body lines of every export routed to one of the ten metrics, parsed.

    Columns: path, modified, metrica, linha, texto, n_cabecalho, meses (month
    columns of the header), n_celulas, celulas (cleaned), rotulo (first cell
    without quotes, untrimmed), ent_cod, ent_nome, excesso (more cells than the
    header), mantida (a kept entity line).
    """
    metric_files = routed.filter(F.col("metrica").isin(METRICS)).select("path", "modified", "metrica", "lines")
    lines = body_lines(metric_files, lambda header: [month_columns(header).alias("meses")])
    split = computed_once(lines, lines.columns, {"_raw": split_cells(F.col("texto"))})
    raw = F.col("_raw")
    parsed = computed_once(
        split,
        split.columns,
        {
            "_celulas": clean_cells(raw),
            "_primeira": clean_cell(F.element_at(raw, 1)),
            "rotulo": unquote(F.element_at(raw, 1)),
        },
    )
    first = F.col("_primeira")
    digits = F.regexp_extract(first, ENTITY_LABEL, 1)
    is_entity = first.rlike(ENTITY_LABEL) & ~digits.startswith(PSEUDO_ENTITY_PREFIX)
    excess = F.size(raw) > F.col("n_cabecalho")
    code = F.when(is_entity, digits.try_cast("bigint"))
    fields = computed_once(
        parsed,
        parsed.columns,
        {
            "ent_cod": code,
            "ent_nome": F.when(is_entity, strip_blanks(F.regexp_extract(first, ENTITY_LABEL, 2))),
            "uf_cod": F.substring(code.cast("string"), 1, 2).cast("int"),
            "excesso": excess,
            "mantida": is_entity & code.isNotNull() & ~excess,
        },
    )
    return fields.select(
        "path",
        "modified",
        "metrica",
        "linha",
        "texto",
        "n_cabecalho",
        "meses",
        F.size("_raw").alias("n_celulas"),
        F.col("_celulas").alias("celulas"),
        "rotulo",
        "ent_cod",
        "ent_nome",
        "uf_cod",
        "excesso",
        "mantida",
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("mantida")


def line_cells(lines: DataFrame) -> DataFrame:
    """Explode lines into their month cells: one row per line and month column.

    A cell missing at the end of a short line is null.
    """
    return lines.select(
        *[c for c in lines.columns if c not in ("meses", "celulas", "texto")],
        F.inline(
            F.transform(
                "meses",
                lambda m: F.struct(
                    m["ano"].alias("ano"),
                    m["mes"].alias("mes"),
                    m["competencia"].alias("competencia"),
                    F.try_element_at(F.col("celulas"), m["pos"]).alias("celula"),
                ),
            )
        ),
    )


def scan_monthly_reports(lines: DataFrame) -> DataFrame:
    """Long form: one value per file, kept line and month column."""
    cells = line_cells(kept_lines(lines))
    return cells.select(
        "path",
        "metrica",
        "ent_cod",
        "ent_nome",
        F.col("ano").cast("int").alias("ano"),
        F.col("mes").cast("int").alias("mes"),
        "competencia",
        locale_double(F.col("celula")).alias("valor"),
    )


def cell_quality_counts(lines: DataFrame) -> DataFrame:
    """Month cells of kept lines per metric and parse class; missing cells are not counted."""
    cells = line_cells(kept_lines(lines)).filter(F.col("celula").isNotNull())
    return cells.groupBy("metrica", cell_class(F.col("celula")).alias("classe")).agg(
        F.count(F.lit(1)).alias("celulas")
    )


def _has_invalid_cell() -> Column:
    def invalid(m: Column) -> Column:
        cell = F.try_element_at(F.col("celulas"), m["pos"])
        return cell.isNotNull() & (cell != "") & (cell != "-") & ~is_locale_number(cell)

    return F.exists("meses", invalid)


def rejected_lines(lines: DataFrame, with_text: bool = False) -> DataFrame:
    """Non-empty body lines that are skipped or hold unreadable cells, with the reason."""
    reason = (
        F.when(F.col("excesso"), F.lit("celulas_a_mais"))
        .when(~F.col("mantida"), F.lit("nao_entidade"))
        .when(_has_invalid_cell(), F.lit("celula_invalida"))
    )
    out = lines.filter(F.length("texto") > 0).withColumn("motivo", reason).filter(F.col("motivo").isNotNull())
    cols = ["path", "linha", "motivo"] + (["metrica", "texto"] if with_text else [])
    return out.select(*cols)


def entity_label_variants(lines: DataFrame) -> DataFrame:
    """Raw spellings and trimmed names per entity code, over kept lines of all files."""
    return (
        kept_lines(lines)
        .groupBy("ent_cod")
        .agg(
            F.count_distinct("rotulo").alias("rotulos"),
            F.count_distinct("ent_nome").alias("nomes"),
            F.min("ent_nome").alias("nome_min"),
        )
    )


def period_calendar(routed: DataFrame) -> DataFrame:
    """Every month-like header label of metric exports, decoded; unknown letters give nulls."""
    metric_files = routed.filter(F.col("metrica").isin(METRICS))
    labels = metric_files.select(F.explode(header_cells("lines")).alias("rotulo")).filter(
        F.col("rotulo").rlike(MONTH_LIKE_LABEL)
    )
    distinct = labels.distinct()
    ano = label_year(F.col("rotulo"))
    mes = label_month(F.col("rotulo"))
    return distinct.select(
        "rotulo",
        ano.alias("ano"),
        mes.cast("int").alias("mes"),
        month_code(ano, mes).alias("competencia"),
        F.when(mes.isNotNull(), days_in_month(ano, mes)).cast("int").alias("dias_no_mes"),
    )


def control_totals(lines: DataFrame, routed: DataFrame | None = None) -> DataFrame:
    """Files and months whose entity rows don't add up to the file's own Total line.

    ``informado`` is null without a readable total; a dash is 0. Mean stays are left out, as means don't add up.
    ``routed`` adds the months of files without any line after their header, which have no total either.
    """
    money = "decimal(28,2)"
    total = F.coalesce(F.element_at("celulas", 1) == "Total", F.lit(False))
    cells = line_cells(lines.filter(F.col("metrica") != "media_permanencia").withColumn("_total", total))
    stated = F.when(F.col("celula") == "-", F.lit(0).cast(money)).otherwise(locale_decimal(F.col("celula"), 28))
    summed = cells.groupBy("path", "metrica", "competencia").agg(
        F.min(F.when(F.col("_total"), F.struct("linha", stated.alias("valor"))))["valor"].alias("informado"),
        F.coalesce(F.sum(F.when(F.col("mantida"), locale_decimal(F.col("celula"), 28))), F.lit(0)).cast(money).alias("somado"),
    )
    if routed is not None:
        months = F.explode(month_columns(header_cells("lines"))["competencia"]).alias("competencia")
        expected = routed.filter(F.col("metrica").isin(METRICS) & (F.col("metrica") != "media_permanencia")).select("path", "metrica", months).distinct()
        summed = expected.join(summed, ["path", "metrica", "competencia"], "left").withColumn("somado", F.coalesce("somado", F.lit(0).cast(money)))
    return summed.filter(~F.col("informado").eqNullSafe(F.col("somado"))).withColumn(
        "diferenca", (F.col("informado") - F.col("somado")).cast(money)
    )
