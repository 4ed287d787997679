"""Small builders for tests: invented exports and panels."""

from __future__ import annotations

import datetime as dt

from lotacao.operators.indicators import PANEL_COLUMNS

LANDED = "path string, modified timestamp, length bigint, content binary"


def landed(spark, files):
    """files: list of (path, text or bytes, encoding, minute)."""
    rows = []
    for path, text, encoding, minute in files:
        data = text if isinstance(text, bytes) else text.encode(encoding)
        rows.append((path, dt.datetime(2026, 7, 1, 0, minute), len(data), bytearray(data)))
    return spark.createDataFrame(rows, LANDED)


def monthly_export(source: str, metric_line: str, months: list[str], rows: list[str], newline: str = "\n") -> str:
    header = '"Unidade";' + ";".join(f'"{m}"' for m in months) + ';"Total"'
    lines = [source, metric_line, "Período: invented", header, *rows, '"Total";1;2', "Fonte: invented", "Notas:"]
    return newline.join(lines) + newline


PANEL_SCHEMA = (
    "ent_cod bigint, ent_nome string, uf_cod int, ano int, mes int, competencia string, aih_aprovadas double, "
    "internacoes double, dias_permanencia double, media_permanencia double, valor_total decimal(18,2), "
    "obitos double, leitos_int_sus double, leitos_int_exist double, leitos_comp_sus double, "
    "leitos_comp_exist double, populacao bigint, dias_no_mes int"
)


def panel(spark, rows):
    """rows: dicts with any panel columns; the rest are null."""
    import calendar

    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("ent_cod", 1100000001)
        r.setdefault("ent_nome", "Alfa")
        r.setdefault("uf_cod", 11)
        r.setdefault("ano", 2025)
        r["competencia"] = f"{r['ano']:04d}-{r['mes']:02d}"
        r.setdefault("dias_no_mes", calendar.monthrange(r["ano"], r["mes"])[1])
        full.append(tuple(r.get(c) for c in PANEL_COLUMNS))
    return spark.createDataFrame(full, PANEL_SCHEMA)
