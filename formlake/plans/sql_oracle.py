"""DuckDB SQL restating what the core queries return.

These statements are an independent statement of the rules, used to test
the Spark plans. They run over the lake tables registered as views under
their table names; text helpers are spelled out inline.
"""

from __future__ import annotations

from formlake import layout
from formlake.functions.months import MONTHS

# Python's white space for trimming: ASCII space, tab, line breaks and the
# Unicode spaces.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean_sql(x: str) -> str:
    return f"nullif({trim_sql(x)}, '')"


def exact_sql(x: str, scale: int) -> str:
    t = trim_sql(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUM}') "
        f"AND TRY_CAST({t} AS DECIMAL(38,18)) = TRY_CAST({t} AS DECIMAL(18,{scale})) "
        f"THEN TRY_CAST({t} AS DECIMAL(18,{scale})) END"
    )


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(values) -> str:
    return "[" + ", ".join(_lit(v) for v in values) + "]"


def _silver_cte() -> str:
    cols = "ABCDEFGHIJKLMN"
    picks = ",\n    ".join(f"max(CASE WHEN cell_col = '{c}' THEN v END) AS {c.lower()}" for c in cols)
    qtd = f"CASE WHEN l IS NULL OR l = '' THEN NULL ELSE {exact_sql('l', 3)} END"
    unit = f"CASE WHEN m IS NULL OR m = '' THEN NULL ELSE {exact_sql('m', 2)} END"
    total = f"CASE WHEN n IS NULL OR n = '' THEN NULL ELSE {exact_sql('n', 2)} END"
    months = _list(MONTHS)
    return f"""
cls AS (
  SELECT cell_row, cell_col, CASE WHEN coalesce(kind, '') <> 'empty' THEN value END AS v
  FROM workbook_cells
  WHERE path = {_lit(layout.CLASSIFIED_PATH)} AND sheet = {_lit(layout.CLASSIFIED_SHEET)}
),
hdr AS (
  SELECT list(v ORDER BY length(cell_col), cell_col) AS names
  FROM (SELECT cell_col, max(v) AS v FROM cls WHERE cell_row = 1 GROUP BY cell_col)
),
raw AS (
  SELECT cell_row AS row_number,
    {picks}
  FROM cls WHERE cell_row > 1 GROUP BY cell_row
  HAVING (SELECT names FROM hdr) = {_list(layout.CLASSIFIED_HEADER)}
),
typed AS (
  SELECT row_number,
    {clean_sql('b')} AS formulario_os,
    CAST(2022 AS SMALLINT) AS ano,
    CAST(list_position({months}, {clean_sql('a')}) AS TINYINT) AS mes_numero,
    {clean_sql('a')} AS mes,
    {clean_sql('h')} AS setor,
    {clean_sql('c')} AS prestador_solicitado,
    {clean_sql('d')} AS tipo,
    {clean_sql('e')} AS numero_controle,
    {clean_sql('f')} AS descricao_defeito,
    {clean_sql('g')} AS area_equipamento,
    {clean_sql('i')} AS local,
    {clean_sql('j')} AS descricao_servico_realizado,
    {clean_sql('k')} AS pecas_equipamentos_necessarios,
    {qtd} AS qtd, {unit} AS valor_unitario_brl, {total} AS valor_total_brl,
    (l IS NOT NULL AND l <> '' AND {qtd} IS NULL) AS bad_q,
    (m IS NOT NULL AND m <> '' AND {unit} IS NULL) AS bad_u
  FROM raw
),
silver AS (
  SELECT formulario_os, ano, mes_numero, mes, setor, prestador_solicitado, tipo, numero_controle,
         descricao_defeito, area_equipamento, local, descricao_servico_realizado,
         pecas_equipamentos_necessarios, qtd, valor_unitario_brl, valor_total_brl
  FROM typed
  WHERE formulario_os IS NOT NULL
    AND regexp_full_match(formulario_os, '(?i)OSM\\.MQ/EQ-\\d+F2')
    AND formulario_os IN (SELECT formulario_os FROM typed GROUP BY formulario_os HAVING count(*) = 1)
    AND mes IN (SELECT unnest({months}))
    AND setor IN ({", ".join(_lit(s) for s in layout.SECTORS)})
    AND NOT bad_q AND NOT bad_u AND valor_total_brl IS NOT NULL
    AND ((qtd IS NULL) = (valor_unitario_brl IS NULL))
    AND (qtd IS NULL OR abs(qtd * valor_unitario_brl - valor_total_brl) <= 0.005)
)"""


SILVER_CTE = _silver_cte()

BUILD_SILVER_SQL = f"WITH {SILVER_CTE}\nSELECT * FROM silver"

BUILD_GOLD_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(ano AS BIGINT) AS ano, CAST(mes_numero AS BIGINT) AS mes_numero, mes, tipo, setor,
       count(*) AS os_registradas, CAST(sum(valor_total_brl) AS DECIMAL(18,2)) AS valor_registrado_brl
FROM silver GROUP BY ALL"""


def _half_up(num: str, den: str, places: int = 2, out: str = "DECIMAL(18,2)") -> str:
    """num / den rounded half up (num, den >= 0), on exact integers."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(((2 * CAST(({num}) * {scale} AS HUGEINT) + CAST({den} AS HUGEINT))"
        f" // (2 * CAST({den} AS HUGEINT))) AS DECIMAL(38,0)) / {scale} END::{out}"
    )


ORDERS_CTE = SILVER_CTE + """,
orders AS (
  SELECT formulario_os, ano, mes_numero, mes AS mes_nome, setor, tipo, prestador_solicitado,
         area_equipamento AS area_equipamento_original, local, numero_controle, descricao_defeito,
         descricao_servico_realizado, pecas_equipamentos_necessarios, qtd, valor_unitario_brl, valor_total_brl
  FROM silver
  WHERE setor IS NOT NULL AND tipo IS NOT NULL AND prestador_solicitado IS NOT NULL AND area_equipamento IS NOT NULL
),
maint AS (SELECT * EXCLUDE (tipo) FROM orders WHERE tipo = 'MANUTENÇÃO' AND ano = 2022)"""

KPIS_BY_MONTH_SQL = f"""WITH {ORDERS_CTE}
SELECT ano, mes_numero, mes_nome, count(*) AS os_registradas,
       CAST(sum(valor_total_brl) AS DECIMAL(28,2)) AS valor_registrado_brl,
       {_half_up('sum(valor_total_brl)', 'count(*)')} AS valor_medio_os_brl,
       count(*) FILTER (WHERE tipo = 'MANUTENÇÃO') AS os_manutencao,
       CAST(coalesce(sum(valor_total_brl) FILTER (WHERE tipo = 'MANUTENÇÃO'), 0) AS DECIMAL(28,2)) AS valor_manutencao_brl
FROM orders GROUP BY ALL"""

KPIS_BY_TYPE_SECTOR_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT tipo, setor, count(*) AS n, sum(valor_total_brl) AS v FROM orders GROUP BY ALL)
SELECT tipo, setor, n AS os_registradas, CAST(v AS DECIMAL(28,2)) AS valor_registrado_brl,
       {_half_up('v', 'n')} AS valor_medio_os_brl,
       {_half_up('100 * n', '(SELECT sum(n) FROM g)', out='DECIMAL(9,2)')} AS participacao_os_pct_total,
       {_half_up('100 * v', '(SELECT sum(v) FROM g)', out='DECIMAL(9,2)')} AS participacao_valor_pct_total
FROM g"""

MAINTENANCE_LABEL_KPIS_SQL = f"""WITH {ORDERS_CTE}
SELECT setor, area_equipamento_original, count(*) AS os_registradas,
       CAST(sum(valor_total_brl) AS DECIMAL(28,2)) AS valor_registrado_brl,
       {_half_up('sum(valor_total_brl)', 'count(*)')} AS media_os_brl,
       max(valor_total_brl) AS maior_os_brl,
       count(DISTINCT (ano, mes_numero)) AS meses_com_os
FROM maint GROUP BY ALL"""

MAINTENANCE_MONTH_SECTOR_SQL = f"""WITH {ORDERS_CTE}
SELECT ano, mes_numero, mes_nome, setor, count(*) AS os_registradas,
       CAST(sum(valor_total_brl) AS DECIMAL(28,2)) AS valor_registrado_brl
FROM maint GROUP BY ALL"""

TAG_NATURE_SQL = f"""WITH {ORDERS_CTE},
tags AS (
  SELECT {trim_sql('formulario_os')} AS k, tag, tagged_at,
         coalesce(nullif(list_position({_list(layout.NATURES)}, tag), 0), 99) AS pr
  FROM order_tags WHERE tag_kind = 'natureza'
),
pick AS (SELECT k, arg_max(tag, (tagged_at, -pr)) AS tag FROM tags GROUP BY k)
SELECT m.formulario_os, m.setor, m.mes_numero, m.area_equipamento_original, m.valor_total_brl,
       coalesce(p.tag, 'NAO_AVALIADA') AS natureza_intervencao_avaliada
FROM maint m LEFT JOIN pick p ON p.k = m.formulario_os"""

SCAN_LAKE_FILES_SQL = f"""
WITH f AS (
  SELECT path, length, content,
         substr(path, {len(layout.LANDING_PREFIX) + 1}) AS rest,
         regexp_extract(path, '[^/]*$') AS name
  FROM lake_files WHERE starts_with(path, {_lit(layout.LANDING_PREFIX)})
)
SELECT path,
       CASE WHEN strpos(rest, '/') > 0 THEN split_part(rest, '/', 1) END AS folder,
       name,
       lower(regexp_extract(name, '\\.([^./]*)$', 1)) AS extension,
       CASE WHEN strpos(rest, '/') > 0 AND regexp_full_match(substr(rest, 1, 2), '[0-9]{{2}}')
             AND CAST(substr(rest, 1, 2) AS INT) BETWEEN 1 AND 12 THEN CAST(substr(rest, 1, 2) AS INT) END AS month,
       CASE WHEN starts_with(name, '~$') THEN 'temporary'
            WHEN content IS NULL OR NOT starts_with(hex(content), '504B0304') THEN 'invalid'
            ELSE 'valid' END AS file_class,
       length
FROM f WHERE lower(regexp_extract(name, '\\.([^./]*)$', 1)) IN ('xlsx', 'xlsm')"""

FILE_MANIFEST_SQL = """
SELECT path, length AS bytes, sha256(content) AS sha256, (length > 0 AND length < 104857600) AS accepted
FROM lake_files WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '~$')"""


def _parse_sql(x: str) -> str:
    t = f"replace({trim_sql(x)}, ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DECIMAL(20,8)) END"


def _forms_cte() -> str:
    n = len(layout.LANDING_PREFIX)
    fields = ",\n    ".join(
        f"max(CASE WHEN sheet = 'OSM' AND cell_col = '{c}' AND cell_row = {r} AND coalesce(kind, '') <> 'empty' THEN value END) AS {name}"
        for name, (c, r) in layout.FORM_HEADER_CELLS.items()
    )
    return f"""
land AS (SELECT * FROM workbook_cells WHERE starts_with(path, {_lit(layout.LANDING_PREFIX)})),
paths AS (
  SELECT path,
    bool_or(error IS NOT NULL) AS has_error,
    coalesce(bool_or(sheet = 'OSM'), false) AS has_osm,
    max(CASE WHEN sheet = 'OSM' AND cell_col = 'H' AND cell_row = 2 AND coalesce(kind, '') <> 'empty' THEN value END) AS h2,
    {fields}
  FROM land GROUP BY path
),
elig AS (
  SELECT *, CAST(substr(path, {n + 1}, 2) AS INT) AS month_n,
         CASE WHEN regexp_matches(h2, '(?i)OSM\\.MQ/EQ-(\\d+)F2')
              THEN 'OSM.MQ/EQ-' || regexp_extract(h2, '(?i)OSM\\.MQ/EQ-(\\d+)F2', 1) || 'F2' END AS codigo
  FROM paths
  WHERE strpos(substr(path, {n + 1}), '/') > 0
    AND regexp_full_match(substr(path, {n + 1}, 2), '[0-9]{{2}}')
    AND CAST(substr(path, {n + 1}, 2) AS INT) BETWEEN 1 AND 12
    AND lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\\.([^.]*)$', 1)) IN ('xlsx', 'xlsm')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~$')
),
cellv AS (
  SELECT path, cell_row, cell_col, kind, CASE WHEN coalesce(kind, '') <> 'empty' THEN value END AS v
  FROM land WHERE sheet = 'OSM' AND cell_row BETWEEN 36 AND 60 AND cell_col IN ('A', 'B', 'H', 'J')
),
items AS (
  SELECT path, cell_row,
    max(CASE WHEN cell_col = 'A' THEN v END) AS qa, max(CASE WHEN cell_col = 'B' THEN v END) AS part,
    max(CASE WHEN cell_col = 'H' THEN v END) AS uh, max(CASE WHEN cell_col = 'J' THEN v END) AS tj,
    max(CASE WHEN cell_col = 'J' THEN kind END) AS kj
  FROM cellv GROUP BY path, cell_row
),
priced AS (
  SELECT *, {_parse_sql('qa')} AS q, {_parse_sql('uh')} AS u, {_parse_sql('tj')} AS t
  FROM items WHERE tj IS NOT NULL AND NOT (coalesce(kj = 'number', false) AND TRY_CAST(tj AS DECIMAL(38,18)) = 0)
),
fails AS (
  SELECT path, arg_min(CASE WHEN q IS NULL OR u IS NULL OR t IS NULL THEN 'NUMERO_INVALIDO' ELSE 'PRODUTO_DIVERGENTE' END, cell_row) AS why,
         min(cell_row) AS row
  FROM priced WHERE q IS NULL OR u IS NULL OR t IS NULL OR abs(q * u - t) > 0.005 GROUP BY path
),
counted AS (SELECT path, count(*) AS n FROM priced GROUP BY path),
verdict AS (
  SELECT e.*, CASE
      WHEN e.has_error THEN 'LEITURA'
      WHEN NOT e.has_osm THEN 'SEM_ABA_OSM'
      WHEN e.codigo IS NULL THEN 'SEM_CODIGO_H2'
      WHEN f.why IS NOT NULL THEN f.why
      WHEN coalesce(c.n, 0) = 0 THEN 'SEM_ITEM' END AS reason,
    f.row AS fail_row
  FROM elig e LEFT JOIN fails f USING (path) LEFT JOIN counted c USING (path)
)"""


FORMS_CTE = _forms_cte()

REJECT_INVALID_FORMS_SQL = f"""WITH {FORMS_CTE}
SELECT path, reason, CAST(CASE WHEN reason IN ('NUMERO_INVALIDO', 'PRODUTO_DIVERGENTE') THEN fail_row END AS INT) AS row
FROM verdict WHERE reason IS NOT NULL"""

EXTRACT_LANDING_ORDERS_SQL = f"""WITH {FORMS_CTE},
acc AS (SELECT * FROM verdict WHERE reason IS NULL),
per AS (
  SELECT path, count(*) AS n, sum(t) AS total,
         string_agg(coalesce(nullif(part, ''), 'ITEM LINHA ' || cell_row), ' | ' ORDER BY cell_row) AS parts,
         arg_min(part, cell_row) AS part1, arg_min(q, cell_row) AS q1, arg_min(u, cell_row) AS u1
  FROM priced GROUP BY path
)
SELECT a.path, {_list(MONTHS)}[a.month_n] AS mes, a.codigo AS formulario,
       a.prestador AS prestador_solicitado, a.tipo, a.controle AS numero_controle,
       a.defeito AS descricao_defeito, a.equipamento AS area_equipamento, a.local,
       a.servico AS descricao_servico_realizado,
       CASE WHEN p.n = 1 THEN p.part1 ELSE p.parts END AS pecas_equipamentos_necessarios,
       CAST(CASE WHEN p.n = 1 THEN p.q1 END AS DECIMAL(20,6)) AS qtd,
       CAST(CASE WHEN p.n = 1 THEN p.u1 END AS DECIMAL(20,6)) AS valor_unit,
       CAST(p.total AS DECIMAL(20,6)) AS valor_total
FROM acc a JOIN per p USING (path)"""


PARETO_LABELS_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT setor, area_equipamento_original, count(*) AS n, sum(valor_total_brl) AS v FROM maint GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER w AS pos, sum(v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc
  FROM g WINDOW w AS (ORDER BY v DESC, setor, area_equipamento_original)
)
SELECT pos AS posicao, setor, area_equipamento_original, n AS os_registradas,
       CAST(v AS DECIMAL(28,2)) AS valor_registrado_brl,
       {_half_up('100 * acc', '(SELECT sum(v) FROM g)', out='DECIMAL(9,2)')} AS valor_acumulado_pct
FROM r"""

MAINTENANCE_NATURE_KPIS_SQL = f"""WITH {ORDERS_CTE},
tags AS (
  SELECT {trim_sql('formulario_os')} AS k, tag, tagged_at,
         coalesce(nullif(list_position({_list(layout.NATURES)}, tag), 0), 99) AS pr
  FROM order_tags WHERE tag_kind = 'natureza'
),
pick AS (SELECT k, arg_max(tag, (tagged_at, -pr)) AS tag FROM tags GROUP BY k),
nat AS (
  SELECT m.setor, m.valor_total_brl, coalesce(p.tag, 'NAO_AVALIADA') AS c
  FROM maint m LEFT JOIN pick p ON p.k = m.formulario_os
),
agg AS (
  SELECT coalesce(setor, 'TODOS_OS_SETORES') AS setor_analise, count(*) AS os_total,
         CAST(coalesce(sum(valor_total_brl), 0) AS DECIMAL(28,2)) AS valor_total_brl,
         count(*) FILTER (WHERE c = 'CORRETIVA_CONFIRMADA') AS os_corretivas_confirmadas,
         CAST(coalesce(sum(valor_total_brl) FILTER (WHERE c = 'CORRETIVA_CONFIRMADA'), 0) AS DECIMAL(28,2)) AS valor_corretivas_brl,
         count(*) FILTER (WHERE c = 'PREVENTIVA_CONFIRMADA') AS os_preventivas_confirmadas,
         CAST(coalesce(sum(valor_total_brl) FILTER (WHERE c = 'PREVENTIVA_CONFIRMADA'), 0) AS DECIMAL(28,2)) AS valor_preventivas_brl,
         count(*) FILTER (WHERE c = 'PREVENTIVA_PROVAVEL_NAO_CONFIRMADA') AS os_preventivas_provaveis,
         count(*) FILTER (WHERE c = 'NAO_AVALIADA') AS os_nao_avaliadas
  FROM nat GROUP BY GROUPING SETS ((setor), ())
)
SELECT *, os_corretivas_confirmadas + os_preventivas_confirmadas AS os_natureza_confirmada,
       {_half_up('100 * os_corretivas_confirmadas', 'os_corretivas_confirmadas + os_preventivas_confirmadas', out='DECIMAL(6,2)')}
         AS pct_corretivas_entre_confirmadas
FROM agg"""

CASE_COVERAGE_SQL = f"""WITH {ORDERS_CTE},
tags AS (
  SELECT {trim_sql('formulario_os')} AS k, tag, tagged_at,
         coalesce(nullif(list_position({_list(layout.CASES)}, tag), 0), 99) AS pr
  FROM order_tags WHERE tag_kind = 'caso'
),
pick AS (SELECT k, arg_max(tag, (tagged_at, -pr)) AS tag FROM tags GROUP BY k),
c AS (SELECT m.formulario_os, m.valor_total_brl, coalesce(p.tag, 'SEM_VINCULO_DOCUMENTADO') AS caso
      FROM maint m LEFT JOIN pick p ON p.k = m.formulario_os)
SELECT count(*) AS os_registradas, count(DISTINCT formulario_os) AS formularios_distintos,
       CAST(sum(valor_total_brl) AS DECIMAL(28,2)) AS valor_registrado_brl,
       count(*) FILTER (WHERE caso <> 'SEM_VINCULO_DOCUMENTADO') AS os_com_caso,
       CAST(coalesce(sum(valor_total_brl) FILTER (WHERE caso <> 'SEM_VINCULO_DOCUMENTADO'), 0) AS DECIMAL(28,2)) AS valor_com_caso
FROM c"""


CHECK_FILENAME_CODE_SQL = f"""WITH {FORMS_CTE},
coded AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS name,
         regexp_extract(h2, '(?i)OSM\\.MQ/EQ-(\\d+)F2', 1) AS h2_digits
  FROM paths WHERE NOT has_error AND has_osm AND regexp_matches(h2, '(?i)OSM\\.MQ/EQ-(\\d+)F2')
),
named AS (
  SELECT path, h2_digits,
         regexp_matches(name, '(?i)OSMMQEQ\\s*[-_. ]?\\s*(\\d+)\\s*F\\s*(\\d+)') AS loose,
         CASE WHEN regexp_matches(name, '(?i)OSMMQEQ(\\d+)F2') THEN regexp_extract(name, '(?i)OSMMQEQ(\\d+)F2', 1) END AS name_digits
  FROM coded
)
SELECT path,
       CASE WHEN NOT loose THEN 'SEM_CODIGO_NOME'
            WHEN name_digits IS NOT NULL AND name_digits <> h2_digits THEN 'CODIGO_DIVERGENTE' END AS rule,
       name_digits, h2_digits
FROM named
WHERE NOT loose OR (name_digits IS NOT NULL AND name_digits <> h2_digits)"""

LANDING_INVENTORY_SQL = f"""WITH scan AS ({SCAN_LAKE_FILES_SQL}),
legacy_cells AS (
  SELECT cell_row, value FROM workbook_cells
  WHERE path = {_lit(layout.LEGACY_PATH)} AND sheet = {_lit(layout.LEGACY_SHEET)} AND cell_row > 1
),
legacy AS (
  SELECT count(*) AS n FROM (
    SELECT cell_row FROM legacy_cells GROUP BY cell_row
    HAVING bool_or(coalesce({trim_sql('value')} <> '', false))
  )
),
g AS (
  SELECT folder,
         count(*) FILTER (WHERE file_class = 'valid' AND extension = 'xlsx') AS xlsx,
         count(*) FILTER (WHERE file_class = 'valid' AND extension = 'xlsm') AS xlsm,
         count(*) FILTER (WHERE file_class = 'temporary') AS temporary,
         count(*) FILTER (WHERE file_class = 'invalid') AS invalid,
         grouping(folder) AS total_row
  FROM scan WHERE folder IS NOT NULL
  GROUP BY ROLLUP (folder)
)
SELECT folder, xlsx, xlsm, xlsx + xlsm AS total_valid, temporary, invalid,
       CASE WHEN total_row = 1 THEN (SELECT n FROM legacy) END AS legacy_rows,
       CASE WHEN total_row = 1 THEN xlsx + xlsm - (SELECT n FROM legacy) END AS difference
FROM g"""


SILVER_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT CASE WHEN grouping(setor) = 0 THEN 'setor' WHEN grouping(mes) = 0 THEN 'mes' ELSE 'total' END AS grain,
       coalesce(CASE WHEN grouping(setor) = 0 THEN setor END, CASE WHEN grouping(mes) = 0 THEN mes END) AS value,
       count(*) AS rows, count(DISTINCT formulario_os) AS distinct_keys,
       CAST(sum(valor_total_brl) AS DECIMAL(28,2)) AS valor_total_brl
FROM silver GROUP BY GROUPING SETS ((setor), (mes), ())"""

DENSE_MONTH_SECTOR_SQL = f"""WITH {ORDERS_CTE},
grid AS (
  SELECT CAST(2022 AS SMALLINT) AS ano, CAST(m AS TINYINT) AS mes_numero, {_list(MONTHS)}[m] AS mes_nome, s AS setor
  FROM range(1, 13) t(m), (SELECT unnest({_list(layout.SECTORS)}) AS s)
),
agg AS (SELECT mes_numero, setor, count(*) AS n, sum(valor_total_brl) AS v FROM maint WHERE ano = 2022 GROUP BY ALL)
SELECT g.ano, g.mes_numero, g.mes_nome, g.setor, coalesce(a.n, 0) AS os_registradas,
       CAST(coalesce(a.v, 0) AS DECIMAL(28,2)) AS valor_registrado_brl
FROM grid g LEFT JOIN agg a ON a.mes_numero = g.mes_numero AND a.setor = g.setor"""
