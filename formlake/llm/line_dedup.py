"""Line deduplication against everything seen before.

The hashes of known lines are kept in sorted runs, each hash in one run
only, with the smallest id of the batch that brought it. A new batch is
merge-joined with the runs, and what is new in it becomes a run of its own.
When a level holds ``fanout`` runs, they are merged into one run of the next
level, so a hash is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake.session import materialize, scratch_folder

#: White space that is stripped from both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
MIN_LENGTH = 10


def line_key(line: str) -> bytes | None:
    """128 bits that stand for a line, blind to outer white space and to the
    case of A-Z; None for a line too short to be compared."""
    bare = line.strip(BLANKS)
    return hashlib.md5(bare.encode("utf-8", "surrogatepass").lower()).digest() if len(bare) >= MIN_LENGTH else None


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def line_keys(texts: pd.Series) -> pd.Series:
    """The distinct keys of each text."""
    return pd.Series([sorted({k for line in (text or "").split("\n") if (k := line_key(line))}) for text in texts])


@F.pandas_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Each text without the lines whose keys are in ``dropped``."""
    rows = []
    for text, keys in zip(texts, dropped, strict=True):
        lines = (text or "").split("\n")
        gone = set() if keys is None else {bytes(k) for k in keys}
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


# Else a filter on the result would cut every text a second time, in a second Python worker for each task.
without_lines = without_lines.asNondeterministic()


class LineRuns:
    """Levelled sorted runs of (line, owner), stored in the checkpoint folder."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.folder = scratch_folder(spark, "line-runs")
        self.levels: dict[int, list[str]] = defaultdict(list)
        self.written = 0

    def read(self) -> DataFrame:
        """All known lines."""
        paths = [path for runs in self.levels.values() for path in runs]
        return self.spark.read.schema("line binary, owner long").parquet(*paths) if paths else self.spark.createDataFrame([], "line binary, owner long")

    def store(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        run.repartition("line").sortWithinPartitions("line").write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self.spark.read.parquet(*self.levels.pop(level))
            self.store(merged, level + 1)

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of (row_id, line); return those of its rows that
        repeat a line of an earlier batch or of a smaller id of this one."""
        own = lines.groupBy("line").agg(F.min("row_id").alias("owner"))
        known = self.read().withColumnRenamed("owner", "earlier")
        met = materialize(own.join(known, "line", "left"))
        self.store(met.where("earlier is null").select("line", "owner"), 0)
        owners = met.select("line", F.coalesce("earlier", "owner").alias("owner"))
        return lines.join(owners, "line").where("row_id <> owner").select("row_id", "line")


def dedupe_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 4) -> DataFrame:
    """Drop every repeated line but those of the smallest id that holds it.

    Documents are taken in by ascending ranges of ids, so a line that an
    earlier batch knows has a smaller owner. Returns the columns of
    ``documents`` with the text that is left, and ``n_lines`` and
    ``n_dropped``. Lines repeated only within one document stay, as do lines
    of fewer than ten characters. A null text counts as one empty line and
    comes back empty. Rows that share an id count as one document. Rows
    without an id keep all their lines and take none from others.
    """
    spark = documents.sparkSession
    row_id = F.col(f"`{id_col}`").cast("long")
    lines = materialize(
        documents.where(row_id.isNotNull()).select(row_id.alias("row_id"), F.explode(line_keys(F.col(f"`{text_col}`"))).alias("line"))
    )
    cuts = lines.approxQuantile("row_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    edges = [None, *sorted({int(c) for c in cuts}), None]
    runs = LineRuns(spark)
    dropped = []
    for low, high in zip(edges, edges[1:], strict=False):
        inside: Column = F.lit(True)
        if low is not None:
            inside &= F.col("row_id") > low
        if high is not None:
            inside &= F.col("row_id") <= high
        dropped.append(materialize(runs.add(lines.where(inside))))
    repeats = dropped[0]
    for more in dropped[1:]:
        repeats = repeats.unionAll(more)
    repeats = repeats.groupBy("row_id").agg(F.collect_list("line").alias("_dropped_lines")).withColumnRenamed("row_id", "_row_id")
    left = documents.join(repeats, row_id == F.col("_row_id"), "left")
    cut = without_lines(F.col(f"`{text_col}`"), F.col("_dropped_lines"))
    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return left.select(*[F.col(f"`{c}`") for c in columns if c != text_col], cut.alias("_cut")).select(
        *[F.col("_cut.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in columns], "_cut.n_lines", "_cut.n_dropped"
    )
