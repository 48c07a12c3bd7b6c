"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.session import materialize

#: Rows that a table may have to be sent whole to every executor.
BROADCAST_ROWS = 200_000

FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(key: Column) -> Column:
    """A stable fold from 0 to 4 of a row's key; a missing key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    A larger table is left to a shuffled join. ``df`` should be cheap to
    count, as a stored table is.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def sample_labelled(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled rows outside fold 0: (row_id, label, fold).

    Rows are taken in the order of a hash of their key, so the sample does
    not depend on how the table is stored. Rows without key or label are
    left out.
    """
    rows = labels.select(
        F.col(id_col).alias("row_id"), F.col(label_col).cast("int").alias("label"), fold_of(F.col(id_col)).alias("fold")
    ).where("row_id is not null and label is not null and fold > 0")
    return materialize(rows.orderBy(F.xxhash64("row_id"), "row_id", "label").limit(max_rows))


def sum_vectors(df: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of a column of equally long float64 vectors stored as bytes.

    The vectors are added up in a tree on the executors; the caller gets
    one vector, whatever the number of rows.
    """
    parts = df.select(column).rdd.map(lambda row: np.frombuffer(row[0], dtype=np.float64))
    if parts.getNumPartitions() == 0:
        return np.zeros(size)
    return parts.treeAggregate(np.zeros(size), lambda a, b: a + b, lambda a, b: a + b, depth=3)


def chunks(values: np.ndarray, size: int = 1 << 20) -> Iterator[np.ndarray]:
    """Consecutive slices, so that work on one very long text stays small."""
    for start in range(0, len(values), size):
        yield values[start : start + size]


def blank_slices(raw: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Consecutive parts of about ``size`` bytes of a text, cut before blanks only."""
    start = 0
    while start < len(raw):
        stop = raw.find(b" ", start + size) if len(raw) - start > size else -1
        stop = len(raw) if stop < 0 else stop
        yield raw[start:stop]
        start = stop
