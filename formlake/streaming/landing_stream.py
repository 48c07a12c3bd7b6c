"""Keep the candidate order table current while form cells arrive.

The cells table is read as a file stream, whether it is one file or a folder
of part files. All files that are there when a run starts are one micro-batch,
however many they are, so a form's cells are never divided between two. A
batch's accepted forms are extracted with the same operators as the batch job
and upserted by path: every batch writes its rows to a folder named by its
batch id, replacing only that folder, so a batch replayed after a restart rewrites the same
rows. Readers take, for each path, the row of the latest batch. The
stream's checkpoint records which input files were consumed, so a restart
resumes without loss or duplication.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formlake.operators.forms import CANDIDATE_COLUMNS, extract_landing_orders
from formlake.sources.lake import WORKBOOK_CELLS

CELLS_SCHEMA = (
    "path string, sheet string, cell_row int, cell_col string, value string, kind string, error string"
)


def cells_stream(spark: SparkSession, root: str) -> DataFrame:
    return spark.readStream.schema(CELLS_SCHEMA).parquet(f"{root}/{WORKBOOK_CELLS}*.parquet")


def upsert_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        orders = extract_landing_orders(batch)
        folder = f"{output.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        orders.write.mode("errorifexists").parquet(folder)

    return write


def start(spark: SparkSession, root: str, output: str, checkpoint: str):
    """Start the stream; returns the running query."""
    return (
        cells_stream(spark, root)
        .writeStream.foreachBatch(upsert_batch(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_orders(spark: SparkSession, output: str) -> DataFrame:
    """The candidate table as of the latest batch of each path."""
    rows = spark.read.parquet(output)
    # Rows per path: one per batch attempt that saw the file, a small number.
    w = Window.partitionBy("path").orderBy(F.col("batch").desc(), F.col("attempt").asc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*CANDIDATE_COLUMNS)
