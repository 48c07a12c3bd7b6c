"""Sheet tables read from the long table of workbook cells.

A sheet is a set of ``(cell_row, cell_col, value, kind)`` cells. Row 1 is
the header; later rows are records. The header of one sheet is bounded by
the sheet's column count, so it is safe to broadcast; records are grouped
by their row number, never by path, so a very large sheet spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.text import fold_label, strip_ws


def column_index(c) -> Column:
    """1-based index of a column letter (A=1, Z=26, AA=27 ...)."""
    col = F.col(c) if isinstance(c, str) else c
    letters = F.split(F.upper(col), "")
    return F.aggregate(
        letters,
        F.lit(0),
        lambda acc, ch: acc * 26 + (F.ascii(ch) - F.lit(64)),
    )


def present_value(value="value", kind="kind") -> Column:
    """Cell value, null when the cell is empty."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.when(F.coalesce(k, F.lit("")) != F.lit("empty"), v)


def sheet_cells(cells: DataFrame, path: str, sheet: str) -> DataFrame:
    """The cells of one sheet of one workbook."""
    return cells.filter((F.col("path") == path) & (F.col("sheet") == sheet)).select(
        "cell_row", "cell_col", "value", "kind"
    )


def sheet_header(cells: DataFrame, path: str, sheet: str) -> DataFrame:
    """One row per header column with a value: cell_col, col_idx, column_name."""
    return (
        sheet_cells(cells, path, sheet)
        .filter((F.col("cell_row") == 1) & present_value().isNotNull())
        .groupBy("cell_col")
        .agg(F.max("value").alias("column_name"))
        .withColumn("col_idx", column_index("cell_col"))
    )


def header_list(cells: DataFrame, path: str, sheet: str) -> DataFrame:
    """One row per sheet (zero when absent) with its row-1 values in column order.

    ``names`` holds every row-1 value in column order, empty cells as null;
    the array is bounded by the sheet's column count.
    """
    return (
        sheet_cells(cells, path, sheet)
        .filter(F.col("cell_row") == 1)
        .groupBy("cell_col")
        .agg(F.max(present_value()).alias("name"))
        .withColumn("col_idx", column_index("cell_col"))
        .agg(F.array_sort(F.collect_list(F.struct("col_idx", "name"))).alias("h"))
        .filter(F.size("h") > 0)
        .select(F.transform("h", lambda x: x["name"]).alias("names"))
    )


def read_sheet_table(cells: DataFrame, path: str, sheet: str) -> DataFrame:
    """Long form of a sheet table: row_number, column_name, value, kind.

    One output row per (data row, header column); a data row is any row
    below the header with at least one cell. Values are kept as written.
    """
    sc = sheet_cells(cells, path, sheet)
    header = (
        sheet_header(cells, path, sheet)
        .agg(F.collect_list(F.struct("cell_col", "column_name")).alias("header"))
        .withColumn("_sheet", F.lit(1))
    )
    rows = (
        sc.filter(F.col("cell_row") > 1)
        .groupBy("cell_row")
        .agg(F.collect_list(F.struct("cell_col", "value", "kind")).alias("cells"))
        .withColumn("_sheet", F.lit(1))
    )
    # The header is one row of at most one entry per column: broadcasting it
    # keeps the records where they are.
    joined = rows.join(F.broadcast(header), "_sheet")
    exploded = joined.select(
        F.col("cell_row").alias("row_number"),
        F.col("cells"),
        F.explode("header").alias("h"),
    )
    cell = F.filter("cells", lambda c: c["cell_col"] == F.col("h")["cell_col"])
    first = F.try_element_at(cell, F.lit(1))
    value = first["value"]
    kind = first["kind"]
    empty = F.coalesce(kind, F.lit("empty")) == F.lit("empty")
    return exploded.select(
        F.col("row_number").cast("int").alias("row_number"),
        F.col("h")["column_name"].alias("column_name"),
        F.when(~empty, value).alias("value"),
        F.when(~empty, kind).alias("kind"),
    )


def sheet_rows(cells: DataFrame, path: str, sheet: str, columns: list[str]) -> DataFrame:
    """Wide form: one row per data row with ``v_<col>`` and ``k_<col>``.

    Values of empty cells are null. Identical copies of a cell collapse,
    since each column takes the maximum of its values.
    """
    sc = sheet_cells(cells, path, sheet).filter(F.col("cell_row") > 1)
    aggs = []
    for c in columns:
        hit = F.col("cell_col") == c
        aggs.append(F.max(F.when(hit, present_value())).alias(f"v_{c}"))
        aggs.append(F.max(F.when(hit, F.col("kind"))).alias(f"k_{c}"))
    aggs.append(F.count_distinct("cell_col").alias("n_cells"))
    aggs.append(
        F.bool_and(F.coalesce(strip_ws(F.col("value")) == F.lit(""), F.lit(True))).alias(
            "all_blank"
        )
    )
    return sc.groupBy("cell_row").agg(*aggs).withColumnRenamed("cell_row", "row_number")


def header_roles(cells: DataFrame, path: str, sheet: str, roles: dict[str, tuple[str, ...]]) -> DataFrame:
    """Map header columns to roles by folded header name.

    ``roles`` maps a role to the folded names that select it; the first
    column (leftmost) matching a role wins. Returns ``cell_col, role``.
    """
    h = sheet_header(cells, path, sheet).withColumn("folded", fold_label("column_name"))
    parts = []
    for role, names in roles.items():
        parts.append(
            h.filter(F.col("folded").isin(list(names)))
            .agg(F.min_by("cell_col", "col_idx").alias("cell_col"))
            .filter(F.col("cell_col").isNotNull())
            .withColumn("role", F.lit(role))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sheet_records(
    cells: DataFrame,
    path: str,
    sheet: str,
    names: dict[str, tuple[str, ...]],
    folded: bool = False,
) -> DataFrame:
    """Data rows with the columns picked by header name.

    ``names`` maps an output alias to the header names that select it
    (compared as written, or trimmed and case folded with ``folded``); the
    leftmost matching column wins. Each alias gives ``<alias>`` (value,
    null when empty or absent) and ``<alias>_kind``. Every row below the
    header with at least one cell is returned, with ``all_blank`` telling
    whether all its cells are blank after trimming.
    """
    h = sheet_header(cells, path, sheet)
    label = fold_label("column_name") if folded else F.col("column_name")
    wanted = cells.sparkSession.createDataFrame(
        [(alias, n) for alias, ns in names.items() for n in ns], "role string, _name string"
    )
    roles = (
        h.withColumn("_name", label)
        .join(F.broadcast(wanted), "_name")
        .groupBy("role")
        .agg(F.min_by("cell_col", "col_idx").alias("cell_col"))
    )
    sc = sheet_cells(cells, path, sheet).filter(F.col("cell_row") > 1)
    # One row per selected column: a proven bound, broadcast to the cells.
    tagged = sc.join(F.broadcast(roles), "cell_col", "left")
    aggs = []
    for alias in names:
        hit = F.col("role") == alias
        aggs.append(F.max(F.when(hit, present_value())).alias(alias))
        aggs.append(F.max(F.when(hit, F.col("kind"))).alias(f"{alias}_kind"))
    aggs.append(
        F.bool_and(F.coalesce(strip_ws(F.col("value")) == F.lit(""), F.lit(True))).alias("all_blank")
    )
    aggs.append(F.count_distinct("cell_col").alias("n_cells"))
    return (
        tagged.groupBy("cell_row")
        .agg(*aggs)
        .withColumnRenamed("cell_row", "row_number")
        .withColumn("row_number", F.col("row_number").cast("int"))
    )
