"""From raw documents to a training mixture.

Five stages, each over everything that the one before has kept: drop
documents of low quality, drop lines that other documents have, keep one of
each group of near duplicates, drop documents with benchmark passages, and
plan how often each source is read. ``run`` writes every stage's result to
shared storage, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.common import broadcast_if_small, sample_labelled, table
from formlake.llm.decontamination import judge_contamination
from formlake.llm.line_dedup import dedupe_lines
from formlake.llm.near_duplicates import BROADCAST_IDS, near_duplicates
from formlake.llm.quality_classifier import fit_quality, text_statistics
from formlake.llm.queries import GOOD, QUALITY_SAMPLE
from formlake.llm.source_mixing import plan_mixture
from formlake.llm.token_counts import count_tokens
from formlake.session import materialize, scratch_folder

#: Share of a document that must be left once its repeated lines are gone.
LEAST_LEFT = 0.1


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not in ``ids``; documents without an id stay."""
    return docs.join(broadcast_if_small(materialize(ids.select("doc_id")), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on labelled ones, accepts."""
    labelled = sample_labelled(table(spark, sf_dir, "labels"), "doc_id", "quality", QUALITY_SAMPLE)
    known = docs.join(F.broadcast(labelled.select(F.col("row_id").alias("doc_id")).distinct()), "doc_id")
    statistics = materialize(known.select(F.col("doc_id").alias("row_id"), text_statistics("text").alias("statistics")))
    model = fit_quality(statistics, labelled)
    return docs.where(model.score(text_statistics("text")) >= GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that a document of smaller id has.

    A document that loses nearly all of its text this way goes as a whole:
    what it said stays elsewhere, and a remnant would no longer be recognised
    as a copy.
    """
    cut = dedupe_lines(docs.withColumn("_length", F.length("text")))
    left = cut.where((F.col("n_dropped") == 0) | (F.length(F.trim("text")) >= LEAST_LEFT * F.col("_length"))).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id in each group of near duplicates."""
    groups = near_duplicates(docs)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made up of benchmark passages."""
    judged = judge_contamination(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, judged.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every use of a document in the mixture, with its pass and position.

    Each document is used at least once and those of small sources up to
    twice. Rows that share an id and a source are used together.
    """
    counts = count_tokens(spark, docs.select(F.struct("doc_id", "source").alias("key"), "text"), id_col="key")
    plan = plan_mixture(counts.select("key.doc_id", "key.source", "n_tokens")).dropDuplicates(["doc_id", "source", "pass"])
    uses = plan.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "pass", "position")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.drop("pass", "position").join(uses, same).drop("_id", "_source")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture made from the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
