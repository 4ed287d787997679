"""The monthly fact and its rollups as plain SQL (DuckDB dialect), over the landed tables.

These statements state independently what the Spark lineage computes, from
the same ``report_files``, ``population_files`` and ``states`` tables, and
serve to check it on small data. ``EXPORTS_CTE`` decodes and parses every
export; each constant below selects one table from it.
"""

MONTHS_PATTERN = "^[0-9]{4}/(Jan|Fev|Mar|Abr|Mai|Jun|Jul|Ago|Set|Out|Nov|Dez)$"

def _latin1_to_text(blob: str) -> str:
    """SQL that decodes ``blob`` as Latin-1: each byte from 0x80 up becomes its two UTF-8 bytes.

    The hex digits are split into space-ended byte tokens so a token can only
    match at a byte boundary; the 128 replacements follow the UTF-8 rule
    (0x80-0xBF -> C2 xx, 0xC0-0xFF -> C3 xx-0x40).
    """
    expr = f"regexp_replace(hex({blob}), '(..)', '\\1 ', 'g')"
    for byte in range(0x80, 0x100):
        lead, trail = (0xC2, byte) if byte < 0xC0 else (0xC3, byte - 0x40)
        expr = f"replace({expr}, '{byte:02X} ', '{lead:02X}{trail:02X} ')"
    return f"decode(unhex(replace({expr}, ' ', '')))"



EXPORTS_CTE = r"""
WITH landed AS (
    SELECT path, content FROM report_files WHERE suffix(path, '.csv')
    UNION ALL
    SELECT path, content FROM population_files WHERE suffix(path, '.csv')
),
decoded AS (
    SELECT path,
           coalesce(try(decode(content)),
                    CASE WHEN try(decode(content)) IS NULL THEN """ + _latin1_to_text("content") + r""" END) AS raw_text
    FROM landed
),
texts AS (
    SELECT path,
           CASE WHEN starts_with(raw_text, chr(65279)) THEN substr(raw_text, 2) ELSE raw_text END AS t
    FROM decoded
),
split AS (
    SELECT path,
           CASE WHEN t = '' THEN []::VARCHAR[]
                ELSE list_transform(string_split(regexp_replace(t, '\n$', ''), chr(10)),
                                    lambda x: regexp_replace(x, '\r$', '')) END AS lines
    FROM texts
),
heads AS (
    SELECT path, lines,
           lower(regexp_replace(lines[1], '^\s+|\s+$', '', 'g')) AS l1,
           lower(regexp_replace(lines[2], '^\s+|\s+$', '', 'g')) AS l2
    FROM split
),
routed AS (
    SELECT path, lines,
        CASE
            WHEN contains(l1, 'tabela 6579') OR contains(l1, 'população residente') THEN 'populacao'
            WHEN contains(l1, 'morbidade hospitalar') AND starts_with(l2, 'aih aprovadas') THEN 'aih_aprovadas'
            WHEN contains(l1, 'morbidade hospitalar') AND starts_with(l2, 'internações') THEN 'internacoes'
            WHEN contains(l1, 'morbidade hospitalar') AND starts_with(l2, 'dias permanência') THEN 'dias_permanencia'
            WHEN contains(l1, 'morbidade hospitalar') AND starts_with(l2, 'média permanência') THEN 'media_permanencia'
            WHEN contains(l1, 'morbidade hospitalar') AND starts_with(l2, 'valor total') THEN 'valor_total'
            WHEN contains(l1, 'morbidade hospitalar') AND starts_with(l2, 'óbitos') THEN 'obitos'
            WHEN contains(l1, 'leitos') AND contains(l1, 'complementares') AND starts_with(l2, 'quantidade sus') THEN 'leitos_comp_sus'
            WHEN contains(l1, 'leitos') AND contains(l1, 'complementares') AND starts_with(l2, 'quantidade existente') THEN 'leitos_comp_exist'
            WHEN contains(l1, 'leitos') AND NOT contains(l1, 'complementares') AND starts_with(l2, 'quantidade sus') THEN 'leitos_int_sus'
            WHEN contains(l1, 'leitos') AND NOT contains(l1, 'complementares') AND starts_with(l2, 'quantidade existente') THEN 'leitos_int_exist'
        END AS metrica,
        list_transform(string_split(lines[4], ';'),
                       lambda c: regexp_replace(replace(c, '"', ''), '^\s+|\s+$', '', 'g')) AS header
    FROM heads
),
body AS (
    SELECT r.path, r.metrica, r.header, b.linha, r.lines[b.linha] AS texto
    FROM routed r, LATERAL (SELECT unnest(range(5, len(r.lines) + 1)) AS linha) b
    WHERE r.metrica IS NOT NULL AND len(r.lines) >= 4
),
cells AS (
    SELECT path, metrica, header, linha, texto, string_split(texto, ';') AS raw,
           list_transform(string_split(texto, ';'),
                          lambda c: regexp_replace(replace(c, '"', ''), '^\s+|\s+$', '', 'g')) AS celulas
    FROM body
),
metric_lines AS (
    SELECT path, metrica, header, linha, celulas, replace(raw[1], '"', '') AS rotulo,
           regexp_extract(celulas[1], '^([0-9]+)\s+(.+)$', 1) AS digits,
           regexp_replace(regexp_extract(celulas[1], '^([0-9]+)\s+(.+)$', 2), '^\s+|\s+$', '', 'g') AS nome
    FROM cells
    WHERE metrica <> 'populacao' AND len(raw) <= len(header)
      AND regexp_matches(celulas[1], '^([0-9]+)\s+(.+)$')
),
kept AS (
    SELECT path, metrica, header, linha, celulas, rotulo, digits::BIGINT AS ent_cod, nome AS ent_nome,
           substr(ltrim(digits, '0'), 1, 2)::INTEGER AS uf_cod
    FROM metric_lines WHERE NOT starts_with(digits, '00')
),
winners AS (
    SELECT metrica, ent_cod, ent_nome, max(path) AS path FROM kept GROUP BY ALL
),
winning AS (
    SELECT k.*, count(*) OVER (PARTITION BY k.metrica, k.ent_cod, k.ent_nome) AS n_linhas
    FROM kept k JOIN winners w USING (metrica, ent_cod, ent_nome, path)
),
month_cells AS (
    SELECT w.metrica, w.ent_cod, w.ent_nome, w.uf_cod, w.n_linhas,
           substr(w.header[p.pos], 1, 4)::INTEGER AS ano,
           list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'],
                         substr(w.header[p.pos], 6, 3)) AS mes,
           CASE WHEN p.pos <= len(w.celulas) THEN w.celulas[p.pos] END AS celula
    FROM winning w, LATERAL (SELECT unnest(range(1, len(w.header) + 1)) AS pos) p
    WHERE regexp_matches(w.header[p.pos], '""" + MONTHS_PATTERN + r"""')
),
valued AS (
    SELECT *,
           CASE WHEN n_linhas = 1 AND regexp_matches(celula, '^-?[0-9]+(,[0-9]+)?$')
                THEN replace(celula, ',', '.') END AS numero
    FROM month_cells
),
aligned AS (
    SELECT ent_cod, ent_nome, max(uf_cod) AS uf_cod, ano, mes, printf('%04d-%02d', ano, mes) AS competencia,
           max(CASE WHEN metrica = 'aih_aprovadas' THEN numero::DOUBLE END) AS aih_aprovadas,
           max(CASE WHEN metrica = 'internacoes' THEN numero::DOUBLE END) AS internacoes,
           max(CASE WHEN metrica = 'dias_permanencia' THEN numero::DOUBLE END) AS dias_permanencia,
           max(CASE WHEN metrica = 'media_permanencia' THEN numero::DOUBLE END) AS media_permanencia,
           max(CASE WHEN metrica = 'valor_total' THEN numero::DECIMAL(18,2) END) AS valor_total,
           max(CASE WHEN metrica = 'obitos' THEN numero::DOUBLE END) AS obitos,
           max(CASE WHEN metrica = 'leitos_int_sus' THEN numero::DOUBLE END) AS leitos_int_sus,
           max(CASE WHEN metrica = 'leitos_int_exist' THEN numero::DOUBLE END) AS leitos_int_exist,
           max(CASE WHEN metrica = 'leitos_comp_sus' THEN numero::DOUBLE END) AS leitos_comp_sus,
           max(CASE WHEN metrica = 'leitos_comp_exist' THEN numero::DOUBLE END) AS leitos_comp_exist
    FROM valued GROUP BY ent_cod, ent_nome, ano, mes
),
population_lines AS (
    SELECT path, header, celulas FROM cells
    WHERE metrica = 'populacao' AND len(raw) <= len(header) AND regexp_matches(celulas[1], '^[0-9]{2,}$')
),
population AS (
    SELECT path, celulas[1]::BIGINT AS ent_cod, header[p.pos]::INTEGER AS ano,
           nullif(regexp_replace(CASE WHEN p.pos <= len(celulas) THEN celulas[p.pos] ELSE '' END,
                                 '[^0-9]', '', 'g'), '')::BIGINT AS populacao
    FROM population_lines, LATERAL (SELECT unnest(range(1, len(header) + 1)) AS pos) p
    WHERE regexp_matches(header[p.pos], '^[0-9]{4}$')
),
population_rows AS (SELECT * FROM population WHERE populacao IS NOT NULL),
snapshot AS (
    SELECT ent_cod, ano, arg_max(populacao, path) AS populacao
    FROM population_rows WHERE ano = (SELECT max(ano) FROM population_rows)
    GROUP BY ent_cod, ano
),
panel AS (
    SELECT a.*, s.populacao, day(last_day(make_date(a.ano, a.mes, 1)))::INTEGER AS dias_no_mes
    FROM aligned a LEFT JOIN snapshot s USING (ent_cod)
),
flagged AS (
    SELECT *, median(aih_aprovadas) OVER (PARTITION BY ent_cod) AS mediana FROM panel
),
fact AS (
    SELECT ent_cod, ent_nome, uf_cod, ano, mes, competencia, aih_aprovadas, internacoes, dias_permanencia,
           media_permanencia, valor_total, obitos, leitos_int_sus, leitos_int_exist, leitos_comp_sus,
           leitos_comp_exist, populacao, dias_no_mes,
           aih_aprovadas / nullif(mediana, 0) AS razao_mediana,
           (aih_aprovadas IS NULL OR coalesce(aih_aprovadas / nullif(mediana, 0) < 0.6, false)) AS competencia_suspeita,
           coalesce(leitos_int_sus, 0) + coalesce(leitos_comp_sus, 0) AS leitos_sus_total,
           coalesce(leitos_int_exist, 0) + coalesce(leitos_comp_exist, 0) AS leitos_exist_total
    FROM flagged
),
fact_ratios AS (
    SELECT *,
           dias_permanencia / nullif(leitos_sus_total * dias_no_mes, 0) * 100 AS taxa_ocupacao_pct,
           dias_permanencia / nullif(aih_aprovadas, 0) AS media_permanencia_calc,
           valor_total::DOUBLE / nullif(aih_aprovadas, 0) AS custo_medio_aih,
           obitos / nullif(aih_aprovadas, 0) * 100 AS taxa_mortalidade_pct,
           leitos_sus_total / nullif(populacao / 1000.0, 0) AS leitos_sus_por_mil_hab,
           aih_aprovadas / nullif(populacao / 1000.0, 0) AS aih_por_mil_hab,
           aih_aprovadas / nullif(leitos_sus_total, 0) AS pressao_aih_por_leito,
           leitos_sus_total / nullif(leitos_exist_total, 0) * 100 AS pct_rede_sus,
           leitos_comp_sus / nullif(leitos_sus_total, 0) * 100 AS pct_leitos_uti
    FROM fact
),
annual_totals AS (
    SELECT ent_cod, ent_nome, max(uf_cod) AS uf_cod, count(DISTINCT mes) AS meses_validos,
           coalesce(sum(aih_aprovadas), 0) AS aih_aprovadas, coalesce(sum(dias_permanencia), 0) AS dias_permanencia,
           coalesce(sum(valor_total), 0)::DECIMAL(28,2) AS valor_total, coalesce(sum(obitos), 0) AS obitos,
           avg(leitos_sus_total) AS leitos_sus_total, avg(leitos_comp_sus) AS leitos_comp_sus,
           avg(leitos_exist_total) AS leitos_exist_total, sum(dias_no_mes)::BIGINT AS dias_no_periodo,
           max(populacao) AS populacao
    FROM fact_ratios WHERE ano = 2025 AND NOT competencia_suspeita
    GROUP BY ent_cod, ent_nome
),
annual AS (
    SELECT *,
           dias_permanencia / nullif(leitos_sus_total * dias_no_periodo, 0) * 100 AS taxa_ocupacao_pct,
           dias_permanencia / nullif(aih_aprovadas, 0) AS media_permanencia,
           valor_total::DOUBLE / nullif(aih_aprovadas, 0) AS custo_medio_aih,
           obitos / nullif(aih_aprovadas, 0) * 100 AS taxa_mortalidade_pct,
           leitos_sus_total / nullif(populacao / 1000.0, 0) AS leitos_sus_por_mil_hab,
           aih_aprovadas / nullif(populacao / 1000.0, 0) AS aih_por_mil_hab,
           aih_aprovadas / nullif(leitos_sus_total, 0) AS pressao_aih_por_leito,
           leitos_sus_total / nullif(leitos_exist_total, 0) * 100 AS pct_rede_sus,
           leitos_comp_sus / nullif(leitos_sus_total, 0) * 100 AS pct_leitos_uti
    FROM annual_totals
)
"""

ROUTE_FILES_SQL = EXPORTS_CTE + "SELECT path, metrica FROM routed"

SCAN_POPULATION_REPORT_SQL = EXPORTS_CTE + "SELECT path, ent_cod, ano, populacao FROM population_rows"

LATEST_SNAPSHOT_SQL = EXPORTS_CTE + "SELECT ent_cod, ano, populacao FROM snapshot"

ALIGN_METRICS_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, uf_cod, ano, mes, competencia, aih_aprovadas, internacoes, dias_permanencia,
       media_permanencia, valor_total, obitos, leitos_int_sus, leitos_int_exist, leitos_comp_sus, leitos_comp_exist
FROM aligned
"""

MONTHLY_INDICATORS_SQL = EXPORTS_CTE + "SELECT * FROM fact_ratios"

SUSPECT_LOG_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia, aih_aprovadas, razao_mediana FROM fact_ratios WHERE competencia_suspeita
"""

ANNUAL_INDICATORS_SQL = EXPORTS_CTE + "SELECT * FROM annual"

NATIONAL_KPIS_SQL = EXPORTS_CTE + """
SELECT aih_aprovadas, dias_permanencia, valor_total, obitos, leitos_sus_total, leitos_exist_total, populacao,
       dias_no_periodo,
       dias_permanencia / nullif(leitos_sus_total * dias_no_periodo, 0) * 100 AS taxa_ocupacao_pct,
       dias_permanencia / nullif(aih_aprovadas, 0) AS media_permanencia,
       valor_total::DOUBLE / nullif(aih_aprovadas, 0) AS custo_medio_aih,
       obitos / nullif(aih_aprovadas, 0) * 100 AS taxa_mortalidade_pct,
       leitos_sus_total / nullif(populacao / 1000.0, 0) AS leitos_sus_por_mil_hab
FROM (
    SELECT coalesce(sum(aih_aprovadas), 0) AS aih_aprovadas, coalesce(sum(dias_permanencia), 0) AS dias_permanencia,
           coalesce(sum(valor_total), 0)::DECIMAL(38,2) AS valor_total, coalesce(sum(obitos), 0) AS obitos,
           coalesce(sum(leitos_sus_total), 0) AS leitos_sus_total,
           coalesce(sum(leitos_exist_total), 0) AS leitos_exist_total,
           coalesce(sum(populacao), 0)::BIGINT AS populacao, max(dias_no_periodo)::BIGINT AS dias_no_periodo
    FROM annual
)
"""

BED_DAY_KPIS_SQL = EXPORTS_CTE + """
SELECT round(sum(aih_aprovadas))::BIGINT AS aih_aprovadas,
       round(sum(dias_permanencia) / nullif(sum(leitos_sus_total * dias_no_mes), 0) * 100, 2) AS ocupacao_pct,
       round(sum(dias_permanencia) / nullif(sum(aih_aprovadas), 0), 2) AS permanencia_media,
       round(sum(valor_total)::DOUBLE / nullif(sum(aih_aprovadas), 0), 2) AS custo_medio_aih
FROM fact_ratios WHERE ano = 2025
"""

SUSPECT_RATE_BY_MONTH_SQL = EXPORTS_CTE + """
SELECT uf_cod, competencia, count(*) AS entidades, count(*) FILTER (WHERE competencia_suspeita) AS suspeitas,
       count(*) FILTER (WHERE competencia_suspeita) * 100.0 / count(*) AS pct_suspeitas
FROM fact_ratios GROUP BY uf_cod, competencia
"""

CAPACITY_TOTALS_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia, leitos_sus_total, leitos_exist_total FROM fact_ratios
"""

RATIO_TO_MEDIAN_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia, mediana, aih_aprovadas / nullif(mediana, 0) AS razao_mediana FROM flagged
"""

FLAG_INCOMPLETE_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia, aih_aprovadas, razao_mediana, competencia_suspeita FROM fact_ratios
"""

VALID_MONTHS_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia FROM fact_ratios WHERE ano = 2025 AND NOT competencia_suspeita
"""

STAY_CROSSCHECK_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia, media_permanencia, media_permanencia_calc,
       media_permanencia - media_permanencia_calc AS diferenca
FROM fact_ratios
WHERE media_permanencia IS NOT NULL AND media_permanencia_calc IS NOT NULL
  AND abs(media_permanencia - media_permanencia_calc) > 0.1
"""

COVERAGE_CHECK_SQL = EXPORTS_CTE + """
SELECT p.ent_cod, p.ent_nome, coalesce(a.meses_validos, 0)::BIGINT AS meses_validos
FROM (SELECT DISTINCT ent_cod, ent_nome FROM panel) p LEFT JOIN annual a USING (ent_cod, ent_nome)
WHERE coalesce(a.meses_validos, 0) < 12
"""

STATE_MONTHLY_PANEL_SQL = EXPORTS_CTE + """
SELECT m.uf_cod, s.uf_sigla, m.ano, m.mes, entidades, suspeitas, aih_aprovadas, dias_permanencia, valor_total,
       obitos, leitos_sus_total, leitos_exist_total, leitos_comp_sus, populacao, dias_no_mes,
       dias_permanencia / nullif(leitos_sus_total * dias_no_mes, 0) * 100 AS taxa_ocupacao_pct,
       dias_permanencia / nullif(aih_aprovadas, 0) AS media_permanencia,
       valor_total::DOUBLE / nullif(aih_aprovadas, 0) AS custo_medio_aih,
       obitos / nullif(aih_aprovadas, 0) * 100 AS taxa_mortalidade_pct,
       leitos_sus_total / nullif(populacao / 1000.0, 0) AS leitos_sus_por_mil_hab
FROM (
    SELECT uf_cod, ano, mes, count(*) AS entidades, count(*) FILTER (WHERE competencia_suspeita) AS suspeitas,
           sum(aih_aprovadas) AS aih_aprovadas, sum(dias_permanencia) AS dias_permanencia,
           sum(valor_total)::DECIMAL(28,2) AS valor_total, sum(obitos) AS obitos,
           sum(leitos_sus_total) AS leitos_sus_total, sum(leitos_exist_total) AS leitos_exist_total,
           sum(leitos_comp_sus) AS leitos_comp_sus, sum(populacao)::BIGINT AS populacao,
           max(dias_no_mes) AS dias_no_mes
    FROM fact_ratios GROUP BY uf_cod, ano, mes
) m LEFT JOIN states s USING (uf_cod)
"""

STATE_ANNUAL_INDICATORS_SQL = EXPORTS_CTE + """
SELECT t.uf_cod, s.uf_sigla, s.uf_nome, entidades, aih_aprovadas, dias_permanencia, valor_total, obitos,
       leitos_sus_total, leitos_comp_sus, leitos_exist_total, dias_no_periodo, populacao,
       dias_permanencia / nullif(leitos_sus_total * dias_no_periodo, 0) * 100 AS taxa_ocupacao_pct,
       dias_permanencia / nullif(aih_aprovadas, 0) AS media_permanencia,
       valor_total::DOUBLE / nullif(aih_aprovadas, 0) AS custo_medio_aih,
       obitos / nullif(aih_aprovadas, 0) * 100 AS taxa_mortalidade_pct,
       leitos_sus_total / nullif(populacao / 1000.0, 0) AS leitos_sus_por_mil_hab,
       aih_aprovadas / nullif(populacao / 1000.0, 0) AS aih_por_mil_hab,
       aih_aprovadas / nullif(leitos_sus_total, 0) AS pressao_aih_por_leito,
       leitos_sus_total / nullif(leitos_exist_total, 0) * 100 AS pct_rede_sus,
       leitos_comp_sus / nullif(leitos_sus_total, 0) * 100 AS pct_leitos_uti
FROM (
    SELECT uf_cod, count(*) AS entidades, coalesce(sum(aih_aprovadas), 0) AS aih_aprovadas,
           coalesce(sum(dias_permanencia), 0) AS dias_permanencia,
           coalesce(sum(valor_total), 0)::DECIMAL(38,2) AS valor_total, coalesce(sum(obitos), 0) AS obitos,
           coalesce(sum(leitos_sus_total), 0) AS leitos_sus_total, sum(leitos_comp_sus) AS leitos_comp_sus,
           coalesce(sum(leitos_exist_total), 0) AS leitos_exist_total, max(dias_no_periodo) AS dias_no_periodo,
           sum(populacao)::BIGINT AS populacao
    FROM annual GROUP BY uf_cod
) t LEFT JOIN states s USING (uf_cod)
"""

MONTHLY_SERIES_SQL = EXPORTS_CTE + """
SELECT make_date(2025, mes, 1) AS data_competencia, aih_aprovadas,
       aih_aprovadas IS NOT NULL AND row_number() OVER (ORDER BY aih_aprovadas DESC NULLS LAST, mes) = 1 AS pico,
       aih_aprovadas IS NOT NULL AND row_number() OVER (ORDER BY aih_aprovadas ASC NULLS LAST, mes) = 1 AS vale
FROM (SELECT mes, sum(aih_aprovadas) AS aih_aprovadas FROM fact_ratios WHERE ano = 2025 GROUP BY mes)
"""

SNIFF_HEADERS_SQL = EXPORTS_CTE + """
SELECT path, regexp_replace(lines[1], '^\\s+|\\s+$', '', 'g') AS linha1,
       regexp_replace(lines[2], '^\\s+|\\s+$', '', 'g') AS linha2
FROM split
"""

BUILD_PANEL_SQL = EXPORTS_CTE + """
SELECT *, row_number() OVER (ORDER BY ent_cod, ent_nome, ano, mes) AS posicao FROM panel
"""

SORT_PANEL_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, competencia, row_number() OVER (ORDER BY ent_cod, ent_nome, ano, mes) AS posicao
FROM fact_ratios
"""

SORT_BY_VOLUME_SQL = EXPORTS_CTE + """
SELECT ent_cod, ent_nome, aih_aprovadas,
       row_number() OVER (ORDER BY aih_aprovadas DESC, ent_cod, ent_nome) AS posicao
FROM annual
"""

ENTITY_CATALOG_SQL = EXPORTS_CTE + """
SELECT e.ent_cod, e.ent_nome, e.uf_cod, s.uf_sigla, s.uf_nome, s.regiao
FROM (SELECT DISTINCT ent_cod, ent_nome, uf_cod FROM aligned) e LEFT JOIN states s USING (uf_cod)
"""

COUNT_ABOVE_THRESHOLD_SQL = EXPORTS_CTE + """
SELECT 60.0::DOUBLE AS limiar,
       (SELECT count(*) FROM (
            SELECT uf_cod FROM fact_ratios WHERE ano = 2025 GROUP BY uf_cod
            HAVING sum(dias_permanencia) / nullif(sum(leitos_sus_total * dias_no_mes), 0) * 100 > 60)) AS estados,
       (SELECT count(*) FROM (
            SELECT ent_cod, ent_nome FROM fact_ratios WHERE ano = 2025 GROUP BY ent_cod, ent_nome
            HAVING sum(dias_permanencia) / nullif(sum(leitos_sus_total * dias_no_mes), 0) * 100 > 60)) AS entidades
"""

RATIO_OF_SUMS_GAP_SQL = EXPORTS_CTE + """
SELECT o_sum AS ocupacao_razao_somas, o_avg AS ocupacao_media_razoes, o_sum - o_avg AS ocupacao_gap,
       p_sum AS permanencia_razao_somas, p_avg AS permanencia_media_razoes, p_sum - p_avg AS permanencia_gap
FROM (
    SELECT coalesce(sum(dias_permanencia), 0)
               / nullif(coalesce(sum(leitos_sus_total), 0) * max(dias_no_periodo), 0) * 100 AS o_sum,
           avg(taxa_ocupacao_pct) AS o_avg,
           coalesce(sum(dias_permanencia), 0) / nullif(coalesce(sum(aih_aprovadas), 0), 0) AS p_sum,
           avg(media_permanencia) AS p_avg
    FROM annual
)
"""

POPULATION_GAPS_SQL = EXPORTS_CTE + """
SELECT p.ent_cod, p.ent_nome, (SELECT max(ano) FROM population_rows)::INTEGER AS ano_global,
       l.ano::INTEGER AS ultimo_ano, l.populacao AS populacao_ultimo_ano
FROM (SELECT DISTINCT ent_cod, ent_nome FROM panel WHERE populacao IS NULL) p
LEFT JOIN (
    SELECT ent_cod, max(ano) AS ano, arg_max(populacao, ano::VARCHAR || '|' || path) AS populacao
    FROM population_rows GROUP BY ent_cod
) l USING (ent_cod)
"""

CELL_QUALITY_COUNTS_SQL = EXPORTS_CTE + """
SELECT metrica,
       CASE WHEN regexp_matches(celula, '^-?[0-9]+(,[0-9]+)?$') THEN 'numero'
            WHEN celula = '-' THEN 'traco' WHEN celula = '' THEN 'vazio' ELSE 'invalido' END AS classe,
       count(*) AS celulas
FROM (
    SELECT k.metrica, k.celulas[p.pos] AS celula
    FROM kept k, LATERAL (SELECT unnest(range(1, len(k.header) + 1)) AS pos) p
    WHERE regexp_matches(k.header[p.pos], '""" + MONTHS_PATTERN + """') AND p.pos <= len(k.celulas)
)
GROUP BY ALL
"""

ENTITY_LABEL_VARIANTS_SQL = EXPORTS_CTE + """
SELECT ent_cod, count(DISTINCT rotulo) AS rotulos, count(DISTINCT ent_nome) AS nomes, min(ent_nome) AS nome_min
FROM kept GROUP BY ent_cod
"""

SCAN_MONTHLY_REPORTS_SQL = EXPORTS_CTE + """
SELECT k.path, k.metrica, k.ent_cod, k.ent_nome, substr(k.header[p.pos], 1, 4)::INTEGER AS ano,
       list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'],
                     substr(k.header[p.pos], 6, 3))::INTEGER AS mes,
       printf('%04d-%02d', substr(k.header[p.pos], 1, 4)::INTEGER,
              list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'],
                            substr(k.header[p.pos], 6, 3))) AS competencia,
       CASE WHEN p.pos <= len(k.celulas) AND regexp_matches(k.celulas[p.pos], '^-?[0-9]+(,[0-9]+)?$')
            THEN replace(k.celulas[p.pos], ',', '.')::DOUBLE END AS valor
FROM kept k, LATERAL (SELECT unnest(range(1, len(k.header) + 1)) AS pos) p
WHERE regexp_matches(k.header[p.pos], '""" + MONTHS_PATTERN + """')
"""

PERIOD_CALENDAR_SQL = EXPORTS_CTE + """
SELECT rotulo, ano, mes, CASE WHEN mes IS NOT NULL THEN printf('%04d-%02d', ano, mes) END AS competencia,
       CASE WHEN mes IS NOT NULL THEN day(last_day(make_date(ano, mes, 1)))::INTEGER END AS dias_no_mes
FROM (
    SELECT rotulo, substr(rotulo, 1, 4)::INTEGER AS ano,
           CASE WHEN list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'],
                                   substr(rotulo, 6, 3)) > 0
                THEN list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'],
                                   substr(rotulo, 6, 3))::INTEGER END AS mes
    FROM (SELECT DISTINCT unnest(header) AS rotulo FROM routed WHERE metrica IS NOT NULL AND metrica <> 'populacao')
    WHERE regexp_matches(rotulo, '^[0-9]{4}/\\p{L}{3}$')
)
"""

REJECTED_LINES_SQL = EXPORTS_CTE + """
SELECT path, linha::INTEGER AS linha, motivo FROM (
    SELECT path, linha,
        CASE WHEN len(raw) > len(header) THEN 'celulas_a_mais'
             WHEN NOT regexp_matches(celulas[1], '^([0-9]+)\\s+(.+)$')
                  OR starts_with(regexp_extract(celulas[1], '^([0-9]+)\\s+(.+)$', 1), '00') THEN 'nao_entidade'
             WHEN len(list_filter(range(1, len(header) + 1), lambda q:
                      regexp_matches(header[q], '""" + MONTHS_PATTERN + """') AND q <= len(celulas)
                      AND celulas[q] <> '' AND celulas[q] <> '-'
                      AND NOT regexp_matches(celulas[q], '^-?[0-9]+(,[0-9]+)?$'))) > 0 THEN 'celula_invalida'
        END AS motivo
    FROM cells WHERE metrica <> 'populacao' AND length(texto) > 0
)
WHERE motivo IS NOT NULL
"""

KPI_RECONCILIATION_SQL = EXPORTS_CTE + """
, routes AS (
    SELECT coalesce(sum(aih_aprovadas), 0) AS a, coalesce(sum(dias_permanencia), 0) AS d,
           coalesce(sum(valor_total), 0)::DOUBLE AS v, coalesce(sum(leitos_sus_total), 0) AS b,
           max(dias_no_periodo) AS days
    FROM annual
), monthly AS (
    SELECT sum(aih_aprovadas) AS a, sum(dias_permanencia) AS d, sum(leitos_sus_total * dias_no_mes) AS bd,
           sum(valor_total)::DOUBLE AS v
    FROM fact_ratios WHERE ano = 2025 AND NOT competencia_suspeita
), kpis AS (
    SELECT 'aih_aprovadas' AS kpi, r.a AS anual, m.a AS mensal FROM routes r, monthly m
    UNION ALL SELECT 'taxa_ocupacao_pct', r.d / nullif(r.b * r.days, 0) * 100, m.d / nullif(m.bd, 0) * 100
        FROM routes r, monthly m
    UNION ALL SELECT 'media_permanencia', r.d / nullif(r.a, 0), m.d / nullif(m.a, 0) FROM routes r, monthly m
    UNION ALL SELECT 'custo_medio_aih', r.v / nullif(r.a, 0), m.v / nullif(m.a, 0) FROM routes r, monthly m
)
SELECT kpi, 'anual' AS rota, anual AS valor, 0.0 AS diferenca_relativa FROM kpis
UNION ALL
SELECT kpi, 'mensal', mensal, (mensal - anual) / nullif(anual, 0) FROM kpis
"""

SUPERSEDED_FILES_SQL = EXPORTS_CTE + """
, all_files AS (
    SELECT path, content FROM report_files UNION ALL SELECT path, content FROM population_files
), copies AS (
    SELECT path, count(*) OVER (PARTITION BY content) > 1 AS copia_identica FROM all_files
), judged AS (
    SELECT k.path, count(*) AS linhas, count(*) FILTER (WHERE w.path <> k.path) AS vencidas
    FROM kept k JOIN winners w ON k.metrica = w.metrica AND k.ent_cod = w.ent_cod AND k.ent_nome = w.ent_nome
    GROUP BY k.path
)
SELECT r.path, r.metrica, coalesce(j.linhas, 0)::BIGINT AS linhas, coalesce(j.vencidas, 0)::BIGINT AS vencidas,
       coalesce(c.copia_identica, false) AS copia_identica
FROM routed r LEFT JOIN judged j ON r.path = j.path LEFT JOIN copies c ON r.path = c.path
WHERE r.metrica IS NOT NULL AND r.metrica <> 'populacao'
"""

EXPORT_REVISIONS_SQL = EXPORTS_CTE + """
, previous AS (
    SELECT k.metrica, k.ent_cod, k.ent_nome, max(k.path) AS anterior
    FROM kept k JOIN winners w ON k.metrica = w.metrica AND k.ent_cod = w.ent_cod AND k.ent_nome = w.ent_nome
    WHERE k.path < w.path GROUP BY ALL
), sides AS (
    SELECT w.metrica, w.ent_cod, w.ent_nome, w.path, true AS venc
    FROM winners w JOIN previous p ON w.metrica = p.metrica AND w.ent_cod = p.ent_cod AND w.ent_nome = p.ent_nome
    UNION ALL
    SELECT metrica, ent_cod, ent_nome, anterior, false FROM previous
), side_cells AS (
    SELECT s.metrica, s.ent_cod, s.ent_nome, s.venc,
           printf('%04d-%02d', substr(k.header[p.pos], 1, 4)::INTEGER,
                  list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'],
                                substr(k.header[p.pos], 6, 3))) AS competencia,
           CASE WHEN p.pos <= len(k.celulas) AND regexp_matches(k.celulas[p.pos], '^-?[0-9]+(,[0-9]+)?$')
                THEN replace(k.celulas[p.pos], ',', '.')::DOUBLE END AS valor
    FROM sides s
    JOIN kept k ON k.metrica = s.metrica AND k.ent_cod = s.ent_cod AND k.ent_nome = s.ent_nome AND k.path = s.path,
    LATERAL (SELECT unnest(range(1, len(k.header) + 1)) AS pos) p
    WHERE regexp_matches(k.header[p.pos], '""" + MONTHS_PATTERN + """')
)
SELECT metrica, competencia, count(DISTINCT ent_cod::VARCHAR || '|' || ent_nome) AS entidades,
       sum(valor) FILTER (WHERE venc) AS soma_vencedora, sum(valor) FILTER (WHERE NOT venc) AS soma_anterior,
       sum(valor) FILTER (WHERE venc) - sum(valor) FILTER (WHERE NOT venc) AS diferenca
FROM side_cells GROUP BY metrica, competencia
"""

LATE_ARRIVALS_SQL = EXPORTS_CTE + """
, landing_times AS (SELECT path, modified FROM report_files)
SELECT k.path, k.metrica, t.modified, count(*) AS linhas_atrasadas
FROM kept k
JOIN winners w ON k.metrica = w.metrica AND k.ent_cod = w.ent_cod AND k.ent_nome = w.ent_nome
JOIN landing_times t ON t.path = k.path
JOIN landing_times tw ON tw.path = w.path
WHERE w.path <> k.path AND t.modified > tw.modified
GROUP BY k.path, k.metrica, t.modified
"""

MISSING_METRICS_SQL = EXPORTS_CTE + """
, found AS (SELECT DISTINCT metrica FROM routed WHERE metrica IS NOT NULL),
expected AS (
    SELECT unnest(['aih_aprovadas', 'internacoes', 'dias_permanencia', 'media_permanencia', 'valor_total', 'obitos',
                   'leitos_int_sus', 'leitos_int_exist', 'leitos_comp_sus', 'leitos_comp_exist', 'populacao']) AS metrica
),
entities AS (SELECT DISTINCT ent_cod, ent_nome FROM kept),
present AS (SELECT DISTINCT metrica, ent_cod, ent_nome FROM kept)
SELECT e.metrica, NULL::BIGINT AS ent_cod, NULL::VARCHAR AS ent_nome
FROM expected e WHERE e.metrica NOT IN (SELECT metrica FROM found)
UNION ALL
SELECT f.metrica, n.ent_cod, n.ent_nome
FROM expected f, entities n
WHERE f.metrica <> 'populacao'
  AND NOT EXISTS (SELECT 1 FROM present p
                  WHERE p.metrica = f.metrica AND p.ent_cod = n.ent_cod AND p.ent_nome = n.ent_nome)
UNION ALL
SELECT 'populacao', n.ent_cod, n.ent_nome
FROM entities n
WHERE NOT EXISTS (SELECT 1 FROM population_rows r WHERE r.ent_cod = n.ent_cod)
"""
