"""Landing forms: the lake listing, form headers and item blocks.

A landing workbook is one work-order form. Its cells arrive in the long
``workbook_cells`` table. Header fields are a conditional pivot of eight
fixed cells per file; items are rows 36-60 of four columns. Both are
grouped by file (or file and row) after filtering to those cells, so a
group holds at most a few dozen rows whatever the size of the lake, and
the aggregates combine on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.codes import (
    filename_code,
    filename_has_loose_code,
    filename_strict_digits,
    order_code,
    order_code_digits,
)
from formlake.functions.months import month_name
from formlake.functions.numbers import PARSE_TYPE, TOLERANCE, parse_number
from formlake.functions.text import casefold, strip_ws
from formlake.sources.sheets import header_roles, present_value, sheet_cells

ZIP_MAGIC_HEX = "504B0304"  # the bytes PK\x03\x04 that open every zip file
WORKBOOK_EXTENSIONS = ("xlsx", "xlsm")
OUT_DECIMAL = "decimal(20,6)"


# -- path parts ---------------------------------------------------------------

def under(prefix: str, path="path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.startswith(prefix)


def relative_to(prefix: str, path="path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring(p, len(prefix) + 1, 1 << 30)


def file_name(path="path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def file_stem(path="path") -> Column:
    name = file_name(path)
    return F.when(
        F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    ).otherwise(name)


def file_extension(path="path") -> Column:
    """Lower-case extension without the dot; empty when there is none."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def top_folder(prefix: str, path="path") -> Column:
    """First folder below ``prefix``; null for a file directly in it."""
    rest = relative_to(prefix, path)
    return F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))


def folder_month(folder) -> Column:
    """Month 1-12 from a folder's first two characters, else null.

    Only string comparisons: this runs once per cell when the optimizer
    pushes a path filter below a per-file grouping.
    """
    f = F.col(folder) if isinstance(folder, str) else folder
    two = F.substring(f, 1, 2)
    second = F.substring(two, 2, 1)
    ok = (
        (F.length(two) == 2) & (two >= F.lit("01")) & (two <= F.lit("12"))
        & (second >= F.lit("0")) & (second <= F.lit("9"))
    )
    return F.when(ok, two.cast("int"))


def path_month(prefix: str, path="path") -> Column:
    """Month 1-12 of the top folder below ``prefix``, straight from the path
    (the folder's first two characters follow the prefix), else null."""
    p = F.col(path) if isinstance(path, str) else path
    start = len(prefix) + 1
    has_folder = F.locate("/", p, start) > 0
    return F.when(has_folder, folder_month(F.substring(p, start, 2)))


def folder_month_name(folder) -> Column:
    """Text between the first and the last underscore, upper-cased."""
    f = F.col(folder) if isinstance(folder, str) else folder
    return F.when(
        F.size(F.split(f, "_")) >= 3,
        F.upper(F.regexp_extract(f, r"^[^_]*_(.*)_[^_]*$", 1)),
    )


def is_workbook(path="path") -> Column:
    return file_extension(path).isin(*WORKBOOK_EXTENSIONS)


def is_temporary(path="path") -> Column:
    return file_name(path).startswith("~$")


# -- the lake listing -----------------------------------------------------------

def scan_lake_files(files: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """Landing workbooks with folder, name parts and class (valid,
    temporary or invalid); only the first four content bytes are used."""
    magic = F.hex(F.substring(F.col("content"), 1, 4)) == F.lit(ZIP_MAGIC_HEX)
    folder = top_folder(prefix)
    return files.filter(under(prefix) & is_workbook()).select(
        "path",
        folder.alias("folder"),
        file_name().alias("name"),
        file_extension().alias("extension"),
        folder_month(folder).alias("month"),
        F.when(is_temporary(), F.lit("temporary"))
        .when(~F.coalesce(magic, F.lit(False)), F.lit("invalid"))
        .otherwise(F.lit("valid"))
        .alias("file_class"),
        F.col("length").cast("bigint").alias("length"),
    )


def assign_period(files: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    folder = top_folder(prefix)
    month = path_month(prefix)
    return (
        files.select("path", folder.alias("folder"), month.alias("mes_numero"))
        .filter(under(prefix) & F.col("mes_numero").isNotNull())
        .select("path", "folder", "mes_numero", month_name("mes_numero").alias("mes"))
    )


def landing_inventory(scan: DataFrame, legacy_rows: Column | None = None) -> DataFrame:
    """Valid, temporary and invalid counts per top folder plus an overall row."""
    ext = F.col("extension")
    valid = F.col("file_class") == "valid"
    in_folders = scan.filter(F.col("folder").isNotNull())
    counts = [
        F.count_if(valid & (ext == "xlsx")).alias("xlsx"),
        F.count_if(valid & (ext == "xlsm")).alias("xlsm"),
        F.count_if(F.col("file_class") == "temporary").alias("temporary"),
        F.count_if(F.col("file_class") == "invalid").alias("invalid"),
    ]
    agg = (
        in_folders.groupBy("folder").agg(*counts, F.lit(0).alias("_total"))
        .unionAll(in_folders.agg(*counts, F.lit(1).alias("_total")).select(F.lit(None).cast("string").alias("folder"), "*"))
    )
    overall = F.col("_total") == 1
    legacy = F.when(overall, legacy_rows) if legacy_rows is not None else F.lit(None)
    total_valid = F.col("xlsx") + F.col("xlsm")
    return agg.select(
        "folder",
        F.col("xlsx").cast("bigint"),
        F.col("xlsm").cast("bigint"),
        total_valid.cast("bigint").alias("total_valid"),
        F.col("temporary").cast("bigint"),
        F.col("invalid").cast("bigint"),
        legacy.cast("bigint").alias("legacy_rows"),
        (total_valid - legacy).cast("bigint").alias("difference"),
    )


def duplicate_file_names(scan: DataFrame) -> DataFrame:
    """Valid workbook names (case-folded) found at two or more paths."""
    return (
        scan.filter(F.col("file_class") == "valid")
        .groupBy(casefold(F.col("name")).alias("name_folded"))
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .filter(F.col("files") > 1)
        .select("name_folded", F.col("files").cast("bigint"), "paths")
    )


def duplicate_file_codes(scan: DataFrame) -> DataFrame:
    """Order codes in two or more valid workbook names, copies included."""
    return (
        scan.filter(F.col("file_class") == "valid")
        .select("path", filename_code(file_stem("path")).alias("code"))
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .filter(F.col("files") > 1)
        .select("code", F.col("files").cast("bigint"), "paths")
    )


def files_without_code(scan: DataFrame) -> DataFrame:
    return scan.filter(
        (F.col("file_class") == "valid") & ~filename_has_loose_code(file_stem("path"))
    ).select("path")


# -- form headers and items -------------------------------------------------------

def _at(sheet: str, col: str, row: int) -> Column:
    return (F.col("sheet") == sheet) & (F.col("cell_col") == col) & (F.col("cell_row") == row)


def form_summary(cells: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """One row per landing workbook: error flag, OSM presence and the fixed
    header cells of sheet OSM.

    The flags are a hash aggregate of two booleans over every cell; the text
    fields are aggregated only over the eight header cells, so the costly
    string aggregate never sees the bulk of the table.
    """
    sheet = layout.FORM_SHEET
    landing = cells.filter(under(prefix))
    flags = landing.groupBy("path").agg(
        F.bool_or(F.col("error").isNotNull()).alias("has_error"),
        F.coalesce(F.bool_or(F.col("sheet") == sheet), F.lit(False)).alias("has_osm"),
    )
    wanted = [layout.FORM_CODE_CELL] + list(layout.FORM_HEADER_CELLS.values())
    is_wanted = F.lit(False)
    for col, row in wanted:
        is_wanted = is_wanted | ((F.col("cell_col") == col) & (F.col("cell_row") == row))
    value = present_value()
    code_col, code_row = layout.FORM_CODE_CELL
    fields = [
        F.max(F.when(_at(sheet, col, row), value)).alias(name)
        for name, (col, row) in layout.FORM_HEADER_CELLS.items()
    ]
    header = (
        landing.filter((F.col("sheet") == sheet) & is_wanted)
        .groupBy("path")
        .agg(F.max(F.when(_at(sheet, code_col, code_row), value)).alias("h2_raw"), *fields)
    )
    return flags.join(header, "path", "left").withColumn("codigo", order_code("h2_raw"))


HEADER_COLUMNS = (
    "path", "has_osm", "h2_raw", "codigo", "prestador", "defeito", "equipamento", "local",
    "tipo", "controle", "servico",
)


def headers_from_summary(summary: DataFrame) -> DataFrame:
    return summary.filter(~F.col("has_error")).select(*HEADER_COLUMNS)


def extract_form_headers(cells: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """One row per readable landing workbook: the OSM sheet's fixed cells."""
    return headers_from_summary(form_summary(cells, prefix))


def extract_form_items(cells: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """One row per (form, item row 36-60) with a non-empty A, B, H or J cell."""
    cols = layout.ITEM_COLUMNS
    block = cells.filter(
        under(prefix)
        & (F.col("sheet") == layout.FORM_SHEET)
        & F.col("cell_row").between(layout.ITEM_FIRST_ROW, layout.ITEM_LAST_ROW)
        & F.col("cell_col").isin(*cols.values())
    )
    value = present_value()

    def v(c):
        return F.max(F.when(F.col("cell_col") == c, value))

    def k(c):
        return F.max(F.when(F.col("cell_col") == c, F.col("kind")))

    return (
        block.groupBy("path", "cell_row")
        .agg(
            v(cols["qtd"]).alias("qtd_raw"),
            k(cols["qtd"]).alias("qtd_kind"),
            v(cols["part"]).alias("part"),
            v(cols["unit"]).alias("unit_raw"),
            k(cols["unit"]).alias("unit_kind"),
            v(cols["total"]).alias("total_raw"),
            k(cols["total"]).alias("total_kind"),
        )
        .filter(
            F.col("qtd_raw").isNotNull()
            | F.col("part").isNotNull()
            | F.col("unit_raw").isNotNull()
            | F.col("total_raw").isNotNull()
        )
        .select(
            "path",
            F.col("cell_row").cast("int").alias("cell_row"),
            "qtd_raw", "qtd_kind", "part", "unit_raw", "unit_kind", "total_raw", "total_kind",
        )
    )


def numeric_zero(raw, kind) -> Column:
    """True for a number cell whose value is zero (0, 0.0 ...)."""
    r = F.col(raw) if isinstance(raw, str) else raw
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.coalesce(
        (k == F.lit("number")) & (r.try_cast("decimal(38,18)") == F.lit(0)), F.lit(False)
    )


def is_priced(items: DataFrame | None = None) -> Column:
    return F.col("total_raw").isNotNull() & ~numeric_zero("total_raw", "total_kind")


def priced_items(items: DataFrame) -> DataFrame:
    """Item rows that carry a total: present, not empty, not the number 0."""
    return items.filter(is_priced())


def with_parsed_numbers(items: DataFrame) -> DataFrame:
    return items.select(
        "*",
        parse_number("qtd_raw").alias("q"),
        parse_number("unit_raw").alias("u"),
        parse_number("total_raw").alias("t"),
    )


def _parts_text(items: Column) -> Column:
    """Parts joined by ' | ' in row order; a blank part shows its row."""
    ordered = F.array_sort(items)
    named = F.transform(
        ordered,
        lambda i: F.coalesce(
            F.nullif(i["part"], F.lit("")), F.concat(F.lit("ITEM LINHA "), i["cell_row"].cast("string"))
        ),
    )
    return F.array_join(named, " | ")


def consolidate(forms: DataFrame, good_items: DataFrame) -> DataFrame:
    """One row per form from its parsed items (at most 25 per form).

    One item keeps its part, quantity and price; several join their parts
    and leave quantity and price null. ``valor_total`` sums the totals.
    """
    per_form = good_items.groupBy("path").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("t").alias("valor_total"),
        F.collect_list(F.struct("cell_row", "part", "q", "u")).alias("_items"),
        F.min("cell_row").alias("first_row"),
        F.max("cell_row").alias("last_row"),
    )
    single = F.col("items") == 1
    first = F.col("_items")[0]
    return forms.join(per_form, "path").select(
        forms["*"],
        F.col("items").cast("int").alias("items"),
        F.when(single, first["part"]).otherwise(_parts_text(F.col("_items"))).alias("pecas"),
        F.when(single, first["q"]).cast(OUT_DECIMAL).alias("qtd"),
        F.when(single, first["u"]).cast(OUT_DECIMAL).alias("valor_unit"),
        F.col("valor_total").cast(OUT_DECIMAL).alias("valor_total"),
        F.col("first_row").cast("int").alias("first_row"),
        F.col("last_row").cast("int").alias("last_row"),
    )


def coded_forms(headers: DataFrame) -> DataFrame:
    return headers.filter(F.col("has_osm") & F.col("codigo").isNotNull())


def consolidate_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Lenient consolidation over forms with an OSM sheet and a code."""
    forms = coded_forms(headers).select("path", F.col("codigo").alias("formulario"))
    good = with_parsed_numbers(priced_items(items)).filter(
        F.col("q").isNotNull() & F.col("u").isNotNull() & F.col("t").isNotNull()
    )
    return consolidate(forms, good)


def landing_forms(files_scope: DataFrame) -> DataFrame:
    """Paths eligible for extraction: month folder, workbook extension, not
    a lock file. ``files_scope`` holds one row per path."""
    month = path_month(layout.LANDING_PREFIX)
    return files_scope.filter(
        under(layout.LANDING_PREFIX) & month.isNotNull() & is_workbook() & ~is_temporary()
    ).select("path", month_name(month).alias("mes"))


# Columns of a form that extraction reads, and the sheet rows they are read in.
FORM_COLUMNS = tuple(sorted({*layout.ITEM_COLUMNS.values(), *(c for c, _ in layout.FORM_HEADER_CELLS.values()), layout.FORM_CODE_CELL[0]}))
FORM_ROWS = (
    *sorted({layout.FORM_CODE_CELL[1], *(r for _, r in layout.FORM_HEADER_CELLS.values())}),
    *range(layout.ITEM_FIRST_ROW, layout.ITEM_LAST_ROW + 1),
)
# A whole form as one row: the cells that extraction reads, by sheet row.
FORM_SCHEMA = "path string, has_error boolean, has_osm boolean, rows array<struct<cell_row: int, {}>>".format(
    ", ".join(f"{c}: string, {c}_kind: string" for c in FORM_COLUMNS)
)


def form_rows(cells: DataFrame, prefix: str = layout.LANDING_PREFIX) -> DataFrame:
    """Every landing workbook as one row (``FORM_SCHEMA``).

    The cells that extraction reads are shuffled once, by file; at most a few
    dozen rows of them belong to a form.
    """
    landing = cells.filter(under(prefix))
    flags = landing.groupBy("path").agg(
        F.bool_or(F.col("error").isNotNull()).alias("has_error"),
        F.coalesce(F.bool_or(F.col("sheet") == layout.FORM_SHEET), F.lit(False)).alias("has_osm"),
    )
    wanted = landing.filter(
        (F.col("sheet") == layout.FORM_SHEET) & F.col("cell_row").isin(*FORM_ROWS) & F.col("cell_col").isin(*FORM_COLUMNS)
    ).select("path", "cell_row", "cell_col", present_value().alias("value"), "kind")
    fields = []
    for c in FORM_COLUMNS:
        here = F.col("cell_col") == c
        fields += [F.max(F.when(here, F.col("value"))).alias(c), F.max(F.when(here, F.col("kind"))).alias(f"{c}_kind")]
    by_row = wanted.repartition("path").groupBy("path", "cell_row").agg(*fields)
    rows = F.array_sort(F.collect_list(F.struct("cell_row", *[n for c in FORM_COLUMNS for n in (c, f"{c}_kind")])))
    return flags.join(by_row.groupBy("path").agg(rows.alias("rows")), "path", "left")


def cell_of_form(column: str, row: int, field: str = "") -> Column:
    """The value of a cell of a form (``FORM_SCHEMA``), or its ``_kind``."""
    return F.try_element_at(F.filter("rows", lambda r: r["cell_row"] == row), F.lit(1))[column + field]


def headers_of_forms(forms: DataFrame) -> DataFrame:
    """What ``extract_form_headers`` gives, from whole forms (``FORM_SCHEMA``)."""
    fields = [cell_of_form(*cell).alias(name) for name, cell in layout.FORM_HEADER_CELLS.items()]
    read = forms.filter(~F.col("has_error")).select("path", "has_osm", cell_of_form(*layout.FORM_CODE_CELL).alias("h2_raw"), *fields)
    return read.withColumn("codigo", order_code("h2_raw")).select(*HEADER_COLUMNS)


def items_of_forms(forms: DataFrame) -> DataFrame:
    """What ``extract_form_items`` gives, from whole forms (``FORM_SCHEMA``)."""
    qtd, part, unit, total = (layout.ITEM_COLUMNS[name] for name in ("qtd", "part", "unit", "total"))
    block = F.filter("rows", lambda r: r["cell_row"].between(layout.ITEM_FIRST_ROW, layout.ITEM_LAST_ROW))
    return forms.select("path", F.inline(block)).filter(F.coalesce(qtd, part, unit, total).isNotNull()).select(
        "path", "cell_row",
        F.col(qtd).alias("qtd_raw"), F.col(f"{qtd}_kind").alias("qtd_kind"), F.col(part).alias("part"),
        F.col(unit).alias("unit_raw"), F.col(f"{unit}_kind").alias("unit_kind"),
        F.col(total).alias("total_raw"), F.col(f"{total}_kind").alias("total_kind"),
    )


def judge_forms(forms: DataFrame) -> DataFrame:
    """Strict extraction of every eligible form of ``forms`` (``FORM_SCHEMA``).

    Returns ``path, mes, codigo``, the header fields, ``zeros`` (those of them
    that are the number 0), ``items`` (the priced item rows with their
    numbers), and the ``reason`` for a rejection with the
    sheet ``row`` at fault; both are null for an accepted form. A form is
    judged from its own row alone.
    """
    month = path_month(layout.LANDING_PREFIX)
    wanted = month.isNotNull() & is_workbook() & ~is_temporary()
    # Tied to a column of the form, as a test of the path alone would run for each of its cells, before they are grouped.
    eligible = forms.filter(under(layout.LANDING_PREFIX)).filter(F.when(F.col("has_error").isNotNull(), wanted))
    qtd, part, unit, total = (layout.ITEM_COLUMNS[name] for name in ("qtd", "part", "unit", "total"))

    priced = F.filter(
        "rows",
        lambda r: r["cell_row"].between(layout.ITEM_FIRST_ROW, layout.ITEM_LAST_ROW)
        & r[total].isNotNull()
        & ~numeric_zero(r[total], r[f"{total}_kind"]),
    )
    numbers = F.transform(
        priced,
        lambda r: F.struct(
            r["cell_row"].alias("cell_row"), r[part].alias("part"),
            parse_number(r[qtd]).alias("q"), parse_number(r[unit]).alias("u"), parse_number(r[total]).alias("t"),
        ),
    )

    def unreadable(i: Column) -> Column:
        return i["q"].isNull() | i["u"].isNull() | i["t"].isNull()

    fault = F.try_element_at(
        F.filter("items", lambda i: unreadable(i) | (F.abs(i["q"] * i["u"] - i["t"]) > F.lit(TOLERANCE))), F.lit(1)
    )
    zeros = [F.when(numeric_zero(cell_of_form(c, r), cell_of_form(c, r, "_kind")), F.lit(name)) for name, (c, r) in layout.FORM_HEADER_CELLS.items()]
    read = eligible.select(
        "path", month_name(month).alias("mes"), "has_error", "has_osm",
        order_code(cell_of_form(*layout.FORM_CODE_CELL)).alias("codigo"),
        *[cell_of_form(*cell).alias(name) for name, cell in layout.FORM_HEADER_CELLS.items()],
        F.array_compact(F.array(*zeros)).alias("zeros"),
        F.coalesce(numbers, F.array().cast("array<struct<cell_row: int, part: string, q: {0}, u: {0}, t: {0}>>".format(PARSE_TYPE))).alias("items"),
    ).withColumn("fault", fault)
    reason = (
        F.when(F.col("has_error"), F.lit("LEITURA"))
        .when(~F.col("has_osm"), F.lit("SEM_ABA_OSM"))
        .when(F.col("codigo").isNull(), F.lit("SEM_CODIGO_H2"))
        .when(F.col("fault").isNotNull(), F.when(unreadable(F.col("fault")), F.lit("NUMERO_INVALIDO")).otherwise(F.lit("PRODUTO_DIVERGENTE")))
        .when(F.size("items") == 0, F.lit("SEM_ITEM"))
    )
    judged = read.withColumn("reason", reason)
    row = F.when(F.col("reason").isin("NUMERO_INVALIDO", "PRODUTO_DIVERGENTE"), F.col("fault")["cell_row"])
    return judged.withColumn("row", row).drop("has_error", "has_osm", "fault")


def rejections(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("path", "reason", "row")


def reject_invalid_forms(cells: DataFrame) -> DataFrame:
    return rejections(judge_forms(form_rows(cells)))


CANDIDATE_COLUMNS = (
    "path", "mes", "formulario", "prestador_solicitado", "tipo", "numero_controle",
    "descricao_defeito", "area_equipamento", "local", "descricao_servico_realizado",
    "pecas_equipamentos_necessarios", "qtd", "valor_unit", "valor_total",
)


def order_columns() -> dict[str, Column]:
    """The candidate columns of an accepted form, from ``judge_forms``.

    One item keeps its part, quantity and price; several join their parts and
    leave both null. The total sums the items.
    """
    single, first = F.size("items") == 1, F.try_element_at("items", F.lit(1))
    total = F.aggregate("items", F.lit(0).cast("decimal(38,16)"), lambda total, i: (total + i["t"]).cast("decimal(38,16)"))
    parts = F.when(single, first["part"]).otherwise(_parts_text(F.col("items")))
    return dict(zip(CANDIDATE_COLUMNS, (
        *map(F.col, ("path", "mes", "codigo", "prestador", "tipo", "controle", "defeito", "equipamento", "local", "servico")),
        parts,
        F.when(single, first["q"]).cast(OUT_DECIMAL),
        F.when(single, first["u"]).cast(OUT_DECIMAL),
        total.cast(OUT_DECIMAL),
    )))


def accepted_orders(judged: DataFrame, *more: str) -> DataFrame:
    """The orders of the accepted forms of ``judge_forms``, with ``more`` of its columns."""
    return judged.filter(F.col("reason").isNull()).select(*[c.alias(name) for name, c in order_columns().items()], *more)


def extract_landing_orders(cells: DataFrame) -> DataFrame:
    """Candidate order table: one row per accepted landing form (strict)."""
    return accepted_orders(judge_forms(form_rows(cells)))


def form_outcomes(forms: DataFrame) -> DataFrame:
    """One row per eligible form of ``forms`` (``FORM_SCHEMA``): the columns of
    its order if it is accepted, else the ``reason`` and ``item_row`` at fault."""
    order = order_columns()
    return judge_forms(forms).select(
        order.pop("path"), "reason", F.col("row").alias("item_row"),
        *[F.when(F.col("reason").isNull(), c).alias(name) for name, c in order.items()],
    )


def extraction_lineage(cells: DataFrame) -> DataFrame:
    """For each accepted order: its file and the item rows it sums."""
    return judge_forms(form_rows(cells)).filter(F.col("reason").isNull()).select(
        "path", F.col("codigo").alias("formulario"), F.transform("items", lambda i: i["cell_row"]).alias("item_rows")
    )


def audit_form_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Lenient audit findings: one per suspicious item row, plus SEM_ITEM."""
    forms = coded_forms(headers).select("path", F.col("codigo").alias("formulario"))
    parsed = with_parsed_numbers(items.join(forms.select("path"), "path", "left_semi"))
    total_set = is_priced()
    price_without_total = (~total_set) & (
        F.col("unit_raw").isNotNull() | F.coalesce(F.col("qtd_kind") == F.lit("number"), F.lit(False))
    )
    all_parse = F.col("q").isNotNull() & F.col("u").isNotNull() & F.col("t").isNotNull()
    rule = (
        F.when(price_without_total, F.lit("PRECO_SEM_TOTAL"))
        .when(total_set & ~all_parse, F.lit("NUMERO_INVALIDO"))
        .when(
            total_set & all_parse & (F.abs(F.col("q") * F.col("u") - F.col("t")) > F.lit(TOLERANCE)),
            F.lit("PRODUTO_DIVERGENTE"),
        )
    )
    flagged = parsed.select("path", F.col("cell_row").alias("row"), rule.alias("rule"), (total_set & all_parse).alias("_ok"))
    row_findings = flagged.filter(F.col("rule").isNotNull()).join(forms, "path").select(
        "path", "formulario", F.col("row").cast("int"), "rule"
    )
    parsed_forms = flagged.filter(F.col("_ok")).select("path").distinct()
    no_item = forms.join(parsed_forms, "path", "left_anti").select(
        "path", "formulario", F.lit(None).cast("int").alias("row"), F.lit("SEM_ITEM").alias("rule")
    )
    return row_findings.unionByName(no_item)


def check_filename_code(headers: DataFrame) -> DataFrame:
    """File names with no order code, or whose code differs from H2."""
    forms = coded_forms(headers).select(
        "path", file_name("path").alias("_name"), order_code_digits("h2_raw").alias("h2_digits")
    )
    strict = filename_strict_digits(F.col("_name"))
    rule = F.when(~filename_has_loose_code(F.col("_name")), F.lit("SEM_CODIGO_NOME")).when(
        strict.isNotNull() & (strict != F.col("h2_digits")), F.lit("CODIGO_DIVERGENTE")
    )
    return forms.select("path", rule.alias("rule"), strict.alias("name_digits"), "h2_digits").filter(
        F.col("rule").isNotNull()
    )


# -- the legacy annual table -------------------------------------------------------

def legacy_rows(cells: DataFrame, path: str = layout.LEGACY_PATH, sheet: str = layout.LEGACY_SHEET) -> DataFrame:
    """Data rows of the legacy table (a non-blank cell) with key, month and value.

    The key column is the one headed ``formulário`` and the month column the
    one headed ``mês`` or ``mes`` (trimmed, case folded), the value column that
    headed ``valor total``; the header-to-role
    map has at most one row per column and is broadcast.
    """
    roles = header_roles(cells, path, sheet, {"key": ("formulário",), "month": ("mês", "mes"), "value": ("valor total",)})
    sc = sheet_cells(cells, path, sheet).filter(F.col("cell_row") > 1)
    tagged = sc.join(F.broadcast(roles), "cell_col", "left")
    value = present_value()
    return (
        tagged.groupBy("cell_row")
        .agg(
            F.bool_or(F.coalesce(strip_ws(value) != F.lit(""), F.lit(False))).alias("_any"),
            F.max(F.when(F.col("role") == "key", value)).alias("key_raw"),
            F.max(F.when(F.col("role") == "month", value)).alias("month_raw"),
            F.max(F.when(F.col("role") == "value", value)).alias("value_raw"),
        )
        .filter(F.col("_any"))
        .select(F.col("cell_row").alias("row_number"), "key_raw", "month_raw", "value_raw")
    )


def legacy_month_label(raw="month_raw") -> Column:
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.upper(strip_ws(r)), F.lit("NONE"))


def profile_legacy(rows: DataFrame) -> DataFrame:
    key = F.upper(strip_ws("key_raw"))
    blank = F.coalesce(key == F.lit(""), F.lit(True))
    labelled = rows.select(legacy_month_label().alias("month_label"), key.alias("_key"), blank.alias("_blank"))
    per_month = labelled.groupBy("month_label").agg(F.count(F.lit(1)).alias("rows"))
    totals = labelled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.when(~F.col("_blank"), F.col("_key"))).alias("distinct_keys"),
        F.count_if(F.col("_blank")).alias("blank_keys"),
    )
    return per_month.select(
        "month_label",
        F.col("rows").cast("bigint"),
        totals.select("total_rows").scalar().cast("bigint").alias("total_rows"),
        totals.select("distinct_keys").scalar().cast("bigint").alias("distinct_keys"),
        totals.select("blank_keys").scalar().cast("bigint").alias("blank_keys"),
    )


def compare_landing_to_legacy(scan: DataFrame, legacy: DataFrame) -> DataFrame:
    """Valid documents per folder against legacy rows for that month."""
    docs = (
        scan.filter((F.col("file_class") == "valid") & F.col("folder").isNotNull())
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("month_name", folder_month_name("folder"))
    )
    per_month = legacy.groupBy(legacy_month_label().alias("month_name")).agg(
        F.count(F.lit(1)).alias("legacy_rows")
    )
    rows = docs.join(per_month, "month_name", "left").select(
        "folder", "month_name", "documents", "legacy_rows"
    )
    overall = docs.agg(F.sum("documents").alias("documents")).select(
        F.lit(None).cast("string").alias("folder"),
        F.lit(None).cast("string").alias("month_name"),
        F.coalesce(F.col("documents"), F.lit(0)).alias("documents"),
        legacy.agg(F.count(F.lit(1))).scalar().alias("legacy_rows"),
    )
    both = rows.unionByName(overall)
    return both.select(
        "folder",
        "month_name",
        F.col("documents").cast("bigint"),
        F.col("legacy_rows").cast("bigint"),
        (F.col("documents") - F.col("legacy_rows")).cast("bigint").alias("difference"),
    )


def extraction_summary(cells: DataFrame, scan: DataFrame) -> DataFrame:
    """Per month folder and for the year: accepted forms, value, multi-item
    forms, repeated codes, failed and ignored files.

    A month without an accepted form has no row; the year always has one.
    """
    accepted = F.col("reason").isNull()
    judged = judge_forms(form_rows(cells)).select(
        "mes",
        F.when(accepted, F.col("codigo")).alias("code"),
        accepted.cast("int").alias("forms"),
        F.when(accepted, order_columns()["valor_total"]).alias("value"),
        (accepted & (F.size("items") > 1)).cast("int").alias("multi"),
        (~accepted).cast("int").alias("failed"),
        F.lit(0).alias("ignored"),
    )
    left_out = scan.filter(F.col("month").isNotNull() & F.col("file_class").isin("temporary", "invalid"))
    ignored = left_out.select(month_name("month").alias("mes"), F.lit(1).alias("ignored"))
    measures = ("forms", "value", "multi", "failed", "ignored")
    sums = [F.sum(m).alias(m) for m in measures]
    by_code = judged.unionByName(ignored, allowMissingColumns=True).groupBy("mes", "code").agg(*sums)

    def summed(codes: DataFrame, *scope: str) -> DataFrame:
        return codes.groupBy(*scope).agg(*sums, F.count_if(F.col("code").isNotNull() & (F.col("forms") > 1)).alias("repeated"))

    year = summed(by_code.groupBy("code").agg(*sums)).withColumn("mes", F.lit(None).cast("string"))
    return summed(by_code, "mes").filter(F.col("forms") > 0).unionByName(year).select(
        "mes",
        F.coalesce("forms", F.lit(0)).cast("bigint").alias("forms"),
        F.bround("value", 2).cast("decimal(20,2)").alias("valor_total"),
        F.coalesce("multi", F.lit(0)).cast("bigint").alias("multi_item"),
        F.col("repeated").cast("bigint").alias("repeated_codes"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("ignored", F.lit(0)).cast("bigint").alias("ignored"),
    )
