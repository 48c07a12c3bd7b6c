"""Silver: the hand-classified sheet typed into one validated row per order.

Every rule is evaluated as a column over the sheet's rows in one pass; a
row carries the list of rules it breaks. Passing rows form Silver, the
others are quarantined with their rules. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.codes import is_order_key
from formlake.functions.months import MONTHS, month_number
from formlake.functions.numbers import TOLERANCE, exact_decimal
from formlake.functions.text import clean_text
from formlake.sources.sheets import header_list, sheet_rows

# Sheet columns of the classified table, A to N, by header name.
CLASSIFIED_COLUMNS = dict(zip("ABCDEFGHIJKLMN", layout.CLASSIFIED_HEADER))

SILVER_COLUMNS = (
    "formulario_os", "ano", "mes_numero", "mes", "setor", "prestador_solicitado",
    "tipo", "numero_controle", "descricao_defeito", "area_equipamento", "local",
    "descricao_servico_realizado", "pecas_equipamentos_necessarios", "qtd",
    "valor_unitario_brl", "valor_total_brl",
)
SILVER_SCHEMA = (
    "formulario_os string, ano smallint, mes_numero tinyint, mes string, setor string, "
    "prestador_solicitado string, tipo string, numero_controle string, "
    "descricao_defeito string, area_equipamento string, local string, "
    "descricao_servico_realizado string, pecas_equipamentos_necessarios string, "
    "qtd decimal(18,3), valor_unitario_brl decimal(18,2), valor_total_brl decimal(18,2)"
)


def header_matches(cells: DataFrame, path: str, sheet: str, expected: tuple[str, ...]) -> DataFrame:
    """Zero or one row: present when the sheet's header equals ``expected``."""
    want = F.array(*[F.lit(n) for n in expected])
    return header_list(cells, path, sheet).filter(F.col("names") == want).select(
        F.lit(1).alias("_gate")
    )


def classified_rows(
    cells: DataFrame,
    path: str = layout.CLASSIFIED_PATH,
    sheet: str = layout.CLASSIFIED_SHEET,
    require_header: bool = True,
) -> DataFrame:
    """Data rows of the classified sheet, wide, columns ``v_A``..``v_N``.

    With ``require_header`` the rows are returned only when the header is
    exactly the expected 14 names; the gate is a one-row broadcast.
    """
    rows = sheet_rows(cells, path, sheet, list(CLASSIFIED_COLUMNS))
    if not require_header:
        return rows
    gate = header_matches(cells, path, sheet, layout.CLASSIFIED_HEADER)
    return rows.withColumn("_gate", F.lit(1)).join(
        F.broadcast(gate), "_gate", "left_semi"
    ).drop("_gate")


def _number(raw: str, scale: int):
    """(value, invalid) for a numeric cell: null when absent or empty text."""
    r = F.col(raw)
    absent = r.isNull() | (r == F.lit(""))
    val = exact_decimal(r, scale)
    return F.when(~absent, val), (~absent) & val.isNull()


def typed_candidates(rows: DataFrame, year: int = layout.REPORT_YEAR) -> DataFrame:
    """Typed Silver columns plus ``rules``: the rules each row breaks."""
    key = clean_text("v_B")
    mes = clean_text("v_A")
    setor = clean_text("v_H")
    qtd, qtd_bad = _number("v_L", 3)
    unit, unit_bad = _number("v_M", 2)
    total, total_bad = _number("v_N", 2)
    typed = rows.select(
        "row_number",
        key.alias("formulario_os"),
        F.lit(year).cast("smallint").alias("ano"),
        month_number(mes).cast("tinyint").alias("mes_numero"),
        mes.alias("mes"),
        setor.alias("setor"),
        clean_text("v_C").alias("prestador_solicitado"),
        clean_text("v_D").alias("tipo"),
        clean_text("v_E").alias("numero_controle"),
        clean_text("v_F").alias("descricao_defeito"),
        clean_text("v_G").alias("area_equipamento"),
        clean_text("v_I").alias("local"),
        clean_text("v_J").alias("descricao_servico_realizado"),
        clean_text("v_K").alias("pecas_equipamentos_necessarios"),
        qtd.alias("qtd"),
        unit.alias("valor_unitario_brl"),
        total.alias("valor_total_brl"),
        qtd_bad.alias("_qtd_bad"),
        unit_bad.alias("_unit_bad"),
        total_bad.alias("_total_bad"),
    )
    # Repeated keys: counted once per key with a partial aggregate, then
    # joined back; adaptive execution splits a hot key on the join.
    repeated = (
        typed.filter(F.col("formulario_os").isNotNull())
        .groupBy("formulario_os")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("formulario_os", F.lit(True).alias("_dup"))
    )
    t = typed.join(repeated, "formulario_os", "left")
    q, u, tot = F.col("qtd"), F.col("valor_unitario_brl"), F.col("valor_total_brl")
    checks = [
        ("FORMULARIO_INVALIDO", ~is_order_key(F.col("formulario_os"))),
        ("FORMULARIO_DUPLICADO", F.coalesce(F.col("_dup"), F.lit(False))),
        ("MES_INVALIDO", ~F.coalesce(F.col("mes").isin(list(MONTHS)), F.lit(False))),
        ("SETOR_INVALIDO", ~F.coalesce(F.col("setor").isin(list(layout.SECTORS)), F.lit(False))),
        ("QTD_INVALIDA", F.col("_qtd_bad")),
        ("VALOR_UNIT_INVALIDO", F.col("_unit_bad")),
        ("VALOR_TOTAL_INVALIDO", F.col("_total_bad") | tot.isNull()),
        ("QTD_PRECO_PARCIAL", q.isNull() != u.isNull()),
        (
            "PRODUTO_DIVERGENTE",
            F.coalesce(F.abs(q * u - tot) > F.lit(TOLERANCE), F.lit(False)),
        ),
    ]
    rules = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    )
    return t.withColumn("rules", rules).drop("_dup", "_qtd_bad", "_unit_bad", "_total_bad")


def silver_from_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.filter(F.size("rules") == 0).select(*SILVER_COLUMNS)


def quarantine_from_candidates(candidates: DataFrame) -> DataFrame:
    """Rows that break at least one rule, with the first rule and all rules."""
    return candidates.filter(F.size("rules") > 0).select(
        "row_number",
        "formulario_os",
        F.col("rules")[0].alias("rule"),
        "rules",
    )


def build_silver(
    cells: DataFrame,
    path: str = layout.CLASSIFIED_PATH,
    sheet: str = layout.CLASSIFIED_SHEET,
    year: int = layout.REPORT_YEAR,
) -> DataFrame:
    """Silver rows: one validated, typed row per work order."""
    return silver_from_candidates(typed_candidates(classified_rows(cells, path, sheet), year))
