"""The sheet in which people give every order its sector.

It is written as CSV files, which spreadsheet programs open, and read back
once it is filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import layout
from formlake.functions.text import comparison_text, fold_label, is_blank, strip_ws
from formlake.operators.ordering import running_totals
from formlake.operators.quality import CLASSIFIED_ALIASES
from formlake.operators.reconcile import SHARED_FIELDS

# A null is an empty field, an empty text a quoted one; quotes are doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def prepare_sector_sheet(orders: DataFrame, earlier: DataFrame) -> DataFrame:
    """``orders`` with the ``setor`` that people gave them in ``earlier``, the
    records of the last classified sheet, and what is left to do.

    - ``A_CLASSIFICAR``: no earlier row of the order has a valid sector.
    - ``CONFLITO``: its earlier rows have different ones.
    - ``MANTIDO``: one sector, given to the same equipment.
    - ``REVISAR``: one sector, but the equipment has changed since.

    ``setor`` is set for the last two only.
    """
    given = earlier.select(
        strip_ws("formulario").alias("formulario"), fold_label("setor").alias("_sector"), comparison_text("equipamento").alias("_label")
    ).filter(F.col("_sector").isin(*layout.SECTORS))
    sectors = given.groupBy("formulario").agg(F.min("_sector").alias("_sector"), F.max("_sector").alias("_other"))
    labels = given.select("formulario", "_label").distinct().withColumn("_same", F.lit(True))
    known = (
        orders.withColumn("_label", comparison_text("area_equipamento"))
        .join(sectors, "formulario", "left")
        .join(labels, ["formulario", "_label"], "left")
    )
    situation = (
        F.when(F.col("_sector").isNull(), "A_CLASSIFICAR")
        .when(F.col("_sector") != F.col("_other"), "CONFLITO")
        .when(F.col("_same"), "MANTIDO")
        .otherwise("REVISAR")
    )
    settled = F.when(F.col("_sector") == F.col("_other"), F.col("_sector"))
    return known.select(*orders.columns, settled.alias("setor"), situation.alias("situacao"))


def write_sector_sheet(prepared: DataFrame, folder: str) -> None:
    """Write the sheet to a new folder, sorted by form file, with the columns
    of the classified sheet. An existing folder is refused."""
    source = {header: column for header, column, _, _ in SHARED_FIELDS} | {"setor": "setor"}
    columns = [F.col(source[header]).alias(header) for header in layout.CLASSIFIED_HEADER]
    prepared.orderBy("path").select(*columns).write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_sector_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a written sheet, as the sector check takes them.

    Rows are numbered from 2 in the order of their keys and other fields.
    """
    schema = ", ".join(f"`{header}` string" for header in layout.CLASSIFIED_HEADER)
    sheet = spark.read.options(multiLine=True, **CSV_OPTIONS).schema(schema).csv(folder)
    records = sheet.select(*[F.col(f"`{header}`").alias(alias) for alias, header in CLASSIFIED_ALIASES.items()])
    blank = F.lit(True)
    for column in records.columns:
        blank = blank & is_blank(column)
    order = [F.col("formulario"), *[F.col(c) for c in records.columns if c != "formulario"]]
    return running_totals(records.withColumn("all_blank", blank), order, position="_at").select(
        (F.col("_at") + 1).cast("int").alias("row_number"), *records.columns, "all_blank"
    )
