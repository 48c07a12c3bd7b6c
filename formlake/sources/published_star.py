"""A star schema that is published in one step.

Every load writes its six tables below a folder of its own. Readers follow the
newest manifest, which names such a folder and is written last and at once: a
load that stops, or is refused, changes nothing for them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators.warehouse import LABEL_DIMENSIONS, Star
from formlake.sources import snapshots

# Warehouse tables of the label dimensions, by dimension.
LABEL_TABLES = {name: f"dim_{column}" for name, column, _, _ in LABEL_DIMENSIONS}
STAR_TABLES = ("dim_tempo", *LABEL_TABLES.values(), "fato_os")


def write_tables(star: Star, target: str, run_id: str) -> str:
    """Write all tables, the fact last, to a new folder and return it."""
    folder = f"{target}/loads/{run_id}-{uuid.uuid4().hex}"
    star.time.write.parquet(f"{folder}/dim_tempo")
    for name, table in LABEL_TABLES.items():
        star.dimension(name).write.parquet(f"{folder}/{table}")
    star.fact.write.parquet(f"{folder}/fato_os")
    return folder


def read_tables(spark: SparkSession, folder: str) -> Star:
    """The star whose tables lie in ``folder``."""
    def labels(name: str, key: str, label: str) -> DataFrame:
        written = spark.read.parquet(f"{folder}/{LABEL_TABLES[name]}")
        return written.select(F.lit(name).alias("dimension"), F.col(key).alias("label_key"), F.col(label).alias("label"))

    dims = reduce(DataFrame.unionByName, [labels(name, key, label) for name, _, key, label in LABEL_DIMENSIONS])
    return Star(spark.read.parquet(f"{folder}/dim_tempo"), dims, spark.read.parquet(f"{folder}/fato_os"))


def _manifests(spark: SparkSession, target: str) -> list[str]:
    """Paths of all manifests, oldest first."""
    fs, folder = snapshots._fs_path(spark, f"{target}/published")
    if not fs.exists(folder):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))


def published_folder(spark: SparkSession, target: str) -> str | None:
    """The folder of the published star, if there is one."""
    manifests = _manifests(spark, target)
    return f"{target}/{json.loads(snapshots.read_text(spark, manifests[-1]))['folder']}" if manifests else None


def read_star(spark: SparkSession, target: str) -> Star | None:
    """The published star, if there is one."""
    folder = published_folder(spark, target)
    return None if folder is None else read_tables(spark, folder)


def holds_rows(spark: SparkSession, target: str) -> bool:
    """Whether any table of the published star has a row."""
    folder = published_folder(spark, target)
    return folder is not None and any(not spark.read.parquet(f"{folder}/{t}").isEmpty() for t in STAR_TABLES)


def publish(spark: SparkSession, target: str, folder: str, after: str | None) -> bool:
    """Let readers follow ``folder``, unless another load than ``after`` has
    been published meanwhile. Tells whether they do."""
    manifests = _manifests(spark, target)
    if published_folder(spark, target) != after:
        return False
    text = json.dumps({"folder": folder.removeprefix(f"{target}/")})
    return snapshots.write_once(spark, f"{target}/published/{len(manifests) + 1:09d}.json", text)
