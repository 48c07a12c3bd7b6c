"""Session helpers: a configured local session and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "formlake") -> SparkSession:
    """A local session for command-line runs and tests (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    Only a local session with neither gets a fresh folder of its own; on a
    cluster the shared folder must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="formlake-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used where one intermediate feeds many branches of a plan, so it is
    computed once and its lineage is cut; a lost executor re-reads the
    checkpoint instead of recomputing from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached first, so writing the checkpoint does not compute ``df`` again.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint folder.

    Round trips and snapshot checks write here; on a cluster the checkpoint
    folder is shared storage, so every executor sees the same files.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/formlake-scratch/{name}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again, if ``spark.checkpoint.dir`` is set.

    Otherwise it lasts as long as the session's own checkpoint folder.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/formlake-runs/{name}"
