"""The corpus jobs over a folder of tables, one function for each.

Each function takes a session and the folder, runs its operator over the
whole table and returns one row for each document, page or result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.common import fold_of, sample_labelled, table
from formlake.llm.decontamination import judge_contamination
from formlake.llm.language_id import fit_languages, identify_languages
from formlake.llm.line_dedup import dedupe_lines
from formlake.llm.merkle_manifest import lowered, merkle_manifest
from formlake.llm.near_duplicates import near_duplicates
from formlake.llm.nearest_vectors import nearest_vectors
from formlake.llm.quality_classifier import fit_quality, text_statistics
from formlake.llm.ranked_search import ranked_search
from formlake.llm.repetition import judge_repetition
from formlake.llm.source_mixing import plan_mixture
from formlake.llm.token_counts import count_tokens
from formlake.llm.toxicity import fit_toxicity, score_toxicity
from formlake.llm.web_archives import PAGE, read_archives, write_archives
from formlake.session import materialize, scratch_folder

#: Labelled documents that the quality classifier is fitted on at most.
QUALITY_SAMPLE = 50_000
#: A document of at least this quality score is kept.
GOOD = 0.3


def held_out(df: DataFrame) -> DataFrame:
    return df.withColumn("held_out", fold_of(F.col("doc_id")) == 0)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece tokens and words of every document."""
    return count_tokens(spark, table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order,
    with small sources repeated up to twice."""
    documents = table(spark, folder, "documents")
    counts = count_tokens(spark, documents.select(F.struct("doc_id", "source").alias("key"), "text"), id_col="key")
    return plan_mixture(counts.select("key.doc_id", "key.source", "n_tokens"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that a smaller doc_id has, as a digest."""
    left = dedupe_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those outside fold 0."""
    documents = table(spark, folder, "documents")
    model = fit_languages(documents.where(fold_of(F.col("doc_id")) > 0))
    return held_out(identify_languages(documents, model)).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with the examples it rests on."""
    documents = table(spark, folder, "documents")
    index = fit_toxicity(documents, table(spark, folder, "labels"))
    scored = held_out(score_toxicity(documents, index))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from statistics of its text."""
    statistics = materialize(
        table(spark, folder, "documents").select(F.col("doc_id").alias("row_id"), text_statistics("text").alias("statistics"))
    )
    model = fit_quality(statistics, sample_labelled(table(spark, folder, "labels"), "doc_id", "quality", QUALITY_SAMPLE))
    scored = held_out(statistics.select(F.col("row_id").alias("doc_id"), model.score(F.col("statistics")).alias("score")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share of words that come from benchmark items."""
    judged = judge_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_number(uri: str) -> Column:
    found = F.regexp_extract(uri, f"{PAGE}(-?[0-9]+)", 1)
    return F.when(found != "", found.cast("long"))


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in the written archives tells it."""
    path = scratch_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    return records.select(
        page_number("record_id").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        page_number("refers_to").alias("refers_to"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share 85 percent of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    return judge_repetition(table(spark, folder, "documents"))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every
    third text has lost its capitals."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, lowered(F.col("text"))).otherwise(F.col("text"))
    return merkle_manifest(table(spark, folder, "documents"), found={"text": found})


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
