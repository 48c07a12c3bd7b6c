"""Validation rules over the classified sheet and Silver.

Every check returns findings as rows; an empty result means the check
passed. A separate gate turns findings into a verdict, so one pass reports
every problem instead of stopping at the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.codes import is_order_key
from formlake.functions.months import MONTHS
from formlake.functions.numbers import TOLERANCE
from formlake.functions.text import casefold, clean_text, strip_ws
from formlake.operators.silver import SILVER_COLUMNS
from formlake.sources.sheets import header_list, sheet_records

# Aliases for the classified sheet's columns, with their header names.
CLASSIFIED_ALIASES = {
    "mes": "mês",
    "formulario": "formulário",
    "prestador": "prestador solicitado",
    "tipo": "tipo",
    "controle": "número de controle",
    "defeito": "descrição do defeito",
    "equipamento": "área/equipamento",
    "setor": "setor",
    "local": "local",
    "servico": "descrição do serviço realizado",
    "pecas": "peças e equipamentos necessários",
    "qtd": "qtd",
    "valor_unit": "valor unit",
    "valor_total": "valor total",
}
REQUIRED_FIELDS = (
    "formulario_os", "ano", "mes_numero", "mes", "setor", "tipo", "prestador_solicitado",
    "area_equipamento", "local", "valor_total_brl",
)


def classified_records(
    cells: DataFrame, path: str = layout.CLASSIFIED_PATH, sheet: str = layout.CLASSIFIED_SHEET
) -> DataFrame:
    """Classified sheet rows with one column per header name (raw values)."""
    records = sheet_records(cells, path, sheet, {a: (n,) for a, n in CLASSIFIED_ALIASES.items()})
    # Counting distinct cells would group the whole sheet by cell before it is grouped by row.
    return records.drop("n_cells")


def check_key_format(records: DataFrame) -> DataFrame:
    key = clean_text("formulario")
    return records.select("row_number", key.alias("formulario")).filter(
        ~is_order_key(F.col("formulario"))
    )


def check_domains(records: DataFrame) -> DataFrame:
    mes = clean_text("mes")
    setor = clean_text("setor")
    month_ok = F.coalesce(mes.isin(list(MONTHS)), F.lit(False))
    strict_ok = F.coalesce(setor.isin(list(layout.SECTORS)), F.lit(False))
    folded_ok = F.coalesce(casefold(setor).isin(list(layout.SECTORS)), F.lit(False))
    entries = F.array(
        F.struct(F.lit("mes").alias("field"), F.lit("strict").alias("mode"), mes.alias("value"), month_ok.alias("ok")),
        F.struct(F.lit("setor").alias("field"), F.lit("strict").alias("mode"), setor.alias("value"), strict_ok.alias("ok")),
        F.struct(F.lit("setor").alias("field"), F.lit("folded").alias("mode"), setor.alias("value"), folded_ok.alias("ok")),
    )
    return (
        records.select("row_number", F.inline(entries))
        .filter(~F.col("ok"))
        .select("row_number", "field", "mode", "value")
    )


def check_sheet_header(cells: DataFrame, path: str = layout.CLASSIFIED_PATH,
                       expected_sheets: tuple[str, ...] = (layout.CLASSIFIED_SHEET,),
                       sheet: str = layout.CLASSIFIED_SHEET,
                       expected: tuple[str, ...] = layout.CLASSIFIED_HEADER) -> DataFrame:
    """Sheet set, header order and the single added ``setor`` column."""
    sheets = (
        cells.filter((F.col("path") == path) & F.col("sheet").isNotNull())
        .agg(F.array_sort(F.collect_set("sheet")).alias("s"))
    )
    want_sheets = F.array(*[F.lit(s) for s in sorted(expected_sheets)])
    sheet_finding = sheets.filter(F.col("s") != want_sheets).select(
        F.lit("SHEETS").alias("rule"),
        F.lit(", ".join(sorted(expected_sheets))).alias("expected"),
        F.array_join("s", ", ").alias("actual"),
    )
    # A global aggregate always gives one row; a sheet with no header row
    # compares as an empty header.
    header = header_list(cells, path, sheet).agg(
        F.coalesce(F.first("names"), F.array().cast("array<string>")).alias("names")
    )
    want = F.array(*[F.lit(n) for n in expected])
    order_finding = header.filter(F.col("names") != want).select(
        F.lit("HEADER_ORDER").alias("rule"), F.lit(" | ".join(expected)).alias("expected"),
        F.array_join(F.transform("names", lambda x: F.coalesce(x, F.lit(""))), " | ").alias("actual"),
    )
    setor_count = F.size(F.filter("names", lambda x: x == F.lit("setor")))
    setor_finding = header.select(setor_count.alias("n")).filter(F.col("n") != 1).select(
        F.lit("SETOR_COUNT").alias("rule"), F.lit("1").alias("expected"),
        F.col("n").cast("string").alias("actual"),
    )
    return sheet_finding.unionByName(order_finding).unionByName(setor_finding)


def check_required_fields(silver: DataFrame) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).isNull().alias("missing")) for f in REQUIRED_FIELDS
    ])
    return (
        silver.select("formulario_os", F.inline(entries))
        .filter(F.col("missing"))
        .select("formulario_os", "field")
    )


def check_paired_nulls(records: DataFrame) -> DataFrame:
    q = clean_text("qtd")
    u = clean_text("valor_unit")
    return records.select(
        "row_number", clean_text("formulario").alias("formulario"), q.alias("qtd"), u.alias("valor_unit")
    ).filter(F.col("qtd").isNull() != F.col("valor_unit").isNull())


def check_line_totals(silver: DataFrame) -> DataFrame:
    product = (F.col("qtd") * F.col("valor_unitario_brl")).cast("decimal(38,5)")
    rows = silver.filter(F.col("qtd").isNotNull()).select(
        "formulario_os", product.alias("product"), "valor_total_brl"
    )
    entries = F.array(
        F.struct(F.lit("silver").alias("mode"),
                 (F.abs(F.col("product") - F.col("valor_total_brl")) > F.lit(TOLERANCE)).alias("bad")),
        F.struct(F.lit("load").alias("mode"),
                 (F.bround(F.col("product"), 2) != F.col("valor_total_brl")).alias("bad")),
    )
    return (
        rows.select("*", F.inline(entries))
        .filter(F.coalesce(F.col("bad"), F.lit(False)))
        .select("formulario_os", "mode", "product", "valor_total_brl")
    )


def silver_summary(silver: DataFrame) -> DataFrame:
    """Rows, keys and value by sector and by month, and a total row that is
    there for an empty Silver as well."""
    figures = [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("formulario_os").cast("bigint").alias("distinct_keys"),
        F.sum("valor_total_brl").cast("decimal(28,2)").alias("valor_total_brl"),
    ]
    by_label = silver.groupingSets([["setor"], ["mes"]], "setor", "mes").agg(*figures, F.grouping("mes").alias("_by_sector"))
    labels = by_label.select(
        F.when(F.col("_by_sector") == 1, "setor").otherwise("mes").alias("grain"),
        F.when(F.col("_by_sector") == 1, F.col("setor")).otherwise(F.col("mes")).alias("value"),
        "rows", "distinct_keys", "valor_total_brl",
    )
    total = silver.agg(*figures).select(F.lit("total").alias("grain"), F.lit(None).cast("string").alias("value"), "*")
    return labels.unionAll(total)


def control_totals(df: DataFrame, key: str = "formulario_os", value: str = "valor_total_brl",
                   expected_rows: int | None = None, expected_value=None) -> DataFrame:
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(key).cast("bigint").alias("distinct_keys"),
        F.sum(value).cast("decimal(28,2)").alias("valor_total_brl"),
    )
    passed = F.col("rows") == F.col("distinct_keys")
    if expected_rows is not None:
        passed = passed & (F.col("rows") == F.lit(expected_rows))
    if expected_value is not None:
        passed = passed & (F.col("valor_total_brl") == F.lit(expected_value).cast("decimal(28,2)"))
    return agg.select("*", F.coalesce(passed, F.lit(False)).alias("passed"))


def assert_gate(report: DataFrame, flag: str = "passed", message: str = "control totals failed") -> DataFrame:
    """Raise at execution time unless every row of ``report`` has ``flag`` true."""
    held = F.assert_true(F.col(flag), F.lit(message)).isNull()
    return report.select(*[held.alias(c) if c == flag else F.col(c) for c in report.columns])


def profile_columns(silver: DataFrame) -> DataFrame:
    cols = list(SILVER_COLUMNS)
    agg = silver.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"), F.col(f"d_{i}").alias("distinct_values"))
        for i, c in enumerate(cols)
    ])
    return agg.select("_rows", F.inline(entries)).select(
        "column_name",
        F.col("nulls").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        (F.col("distinct_values") <= 1).alias("is_constant"),
        ((F.col("nulls") == 0) & (F.col("distinct_values") == F.col("_rows"))).alias("is_candidate_key"),
    )


def check_month_name_dependency(silver: DataFrame) -> DataFrame:
    n2n = (
        silver.groupBy("mes_numero")
        .agg(F.array_sort(F.collect_set("mes")).alias("names"))
        .filter(F.size("names") > 1)
        .select(F.lit("number_to_name").alias("direction"), F.col("mes_numero").cast("string").alias("value"), "names")
    )
    name2n = (
        silver.groupBy("mes")
        .agg(F.array_sort(F.collect_set(F.col("mes_numero").cast("string"))).alias("names"))
        .filter(F.size("names") > 1)
        .select(F.lit("name_to_number").alias("direction"), F.col("mes").alias("value"), "names")
    )
    return n2n.unionByName(name2n)


def blank_rows(records: DataFrame, path: str) -> DataFrame:
    return records.filter(F.col("all_blank")).select(
        F.lit(path).alias("path"), "row_number", F.col("n_cells").cast("bigint").alias("cells")
    )


def duplicate_keys(source: str, df: DataFrame, key: Column, where: Column) -> DataFrame:
    """Keys seen two or more times (trimmed, blanks skipped) with all locations."""
    k = strip_ws(key)
    return (
        df.select(k.alias("formulario"), where.cast("string").alias("_where"))
        .filter(F.col("formulario").isNotNull() & (F.col("formulario") != ""))
        .groupBy("formulario")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_list("_where")).alias("locations"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(source).alias("source"), "formulario", F.col("occurrences").cast("bigint"), "locations")
    )


FINDING = ("stage", "check_name", "rule", "formulario", "source", "row_number", "field", "expected", "actual")


def as_findings(found: DataFrame, stage: str, check: str, source: str | Column, **columns: str | Column) -> DataFrame:
    """The rows of a check in the columns of ``FINDING``.

    ``columns`` says where a column comes from if not from one of its own
    name. What the check doesn't tell is null.
    """
    known = {c: F.col(c) for c in FINDING if c in found.columns} | {c: F.col(x) if isinstance(x, str) else x for c, x in columns.items()}
    known |= {"stage": F.lit(stage), "check_name": F.lit(check), "source": F.lit(source) if isinstance(source, str) else source}
    return found.select(*[known.get(c, F.lit(None)).cast("int" if c == "row_number" else "string").alias(c) for c in FINDING])


def silver_findings(records: DataFrame, silver: DataFrame, source: str = layout.CLASSIFIED_PATH) -> DataFrame:
    """Every reason why rows of the classified sheet are not sound Silver rows."""
    stage = "AB04"
    repeated = duplicate_keys("classified", records, F.col("formulario"), F.col("row_number"))
    parts = [
        as_findings(check_key_format(records), stage, "check_key_format", source, rule=F.lit("CHAVE_INVALIDA"), actual="formulario"),
        as_findings(
            check_domains(records).filter(F.col("mode") == "strict"), stage, "check_domains", source, rule=F.lit("FORA_DO_DOMINIO"), actual="value"
        ),
        as_findings(
            check_paired_nulls(records), stage, "check_paired_nulls", source,
            rule=F.lit("QTD_PRECO_PARCIAL"), actual=F.to_json(F.struct("qtd", "valor_unit")),
        ),
        as_findings(
            check_line_totals(silver).filter(F.col("mode") == "silver"), stage, "check_line_totals", source,
            rule=F.lit("PRODUTO_DIVERGENTE"), formulario="formulario_os", expected="product", actual="valor_total_brl",
        ),
        as_findings(
            repeated, stage, "duplicate_keys", source, rule=F.lit("FORMULARIO_REPETIDO"), expected=F.lit("1"), actual=F.array_join("locations", ", ")
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


SILVER_CHECKS = ("check_key_format", "check_domains", "check_paired_nulls", "check_line_totals", "duplicate_keys")


def findings_gate(findings: DataFrame, checks: tuple[str, ...] = SILVER_CHECKS) -> DataFrame:
    """The number of ``findings`` of each check, and the verdict over all of them."""
    figures = [F.count_if(F.col("check_name") == c).cast("bigint").alias(c) for c in checks]
    counted = findings.agg(*figures)
    total = reduce(Column.__add__, [F.col(c) for c in checks])
    verdict = F.when(total == 0, F.lit(layout.PASSED)).otherwise(F.lit(layout.FAILED))
    rows = [F.struct(F.lit(c).alias("check"), F.col(c).alias("findings"), F.lit(None).cast("string").alias("verdict")) for c in checks]
    return counted.select(F.inline(F.array(*rows, F.struct(F.lit("ALL").alias("check"), total.alias("findings"), verdict.alias("verdict")))))


def sample_findings(findings: DataFrame, n: int = 100) -> DataFrame:
    order = [
        F.col("formulario").asc_nulls_first(), F.col("row_number").asc_nulls_first(),
        F.col("field").asc_nulls_first(), F.col("expected").asc_nulls_first(),
        F.col("actual").asc_nulls_first(), F.col("rule").asc_nulls_first(),
    ]
    top = findings.orderBy(*order).limit(n)
    total = findings.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "rule", "formulario", "row_number", "field", "expected", "actual",
        F.greatest(total - F.lit(n), F.lit(0)).cast("bigint").alias("restantes"),
    )

