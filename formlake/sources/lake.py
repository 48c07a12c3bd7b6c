"""Readers for the lake tables.

Each table is one Parquet dataset under a root folder. Readers only name
the columns they need so the scan prunes the rest, and filters written
after them are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORKBOOK_CELLS = "workbook_cells"
LAKE_FILES = "lake_files"
RUN_EVIDENCE = "run_evidence"
MIRROR_OBJECTS = "mirror_objects"
ORDER_TAGS = "order_tags"
LABEL_ALIASES = "label_aliases"
EARLIER_ORDERS = "earlier_orders"
FORM_WORKBOOKS = "form_workbooks"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def cells(spark: SparkSession, root: str) -> DataFrame:
    """Decoded workbook cells: path, sheet, cell_row, cell_col, value, kind, error."""
    return read_table(spark, root, WORKBOOK_CELLS)


def lake_files(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    cols = ["path", "modification_time", "length"] + (["content"] if with_content else [])
    return read_table(spark, root, LAKE_FILES, *cols)


def run_evidence(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_EVIDENCE)


def mirror_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MIRROR_OBJECTS)


def order_tags(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_TAGS)


def label_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LABEL_ALIASES)


def earlier_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EARLIER_ORDERS)


def form_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Form workbook files with their bytes: path, content."""
    return read_table(spark, root, FORM_WORKBOOKS)
