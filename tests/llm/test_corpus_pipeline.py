"""Each stage from raw documents to the mixture, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages
from formlake.session import scratch_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string"


def sentences(seed, n=12):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioubcdrst", k=rng.randint(2, 9))) for _ in range(400)]
    return ["the " + " ".join(rng.choices(vocabulary, k=9)) + "." for _ in range(n)]


def frame(spark, texts):
    rows = [(i, text, None, "hot" if i % 3 else None, len(text or ""), "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.fixture
def folder(spark):
    """Labels and benchmark items of a small corpus."""
    path = scratch_folder(spark, "stage-tests")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(sentences(500)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_stage_keeps_what_looks_like_good_documents(spark, folder):
    texts = {i: "\n".join(sentences(i)) if i % 2 else "$$ 1 | " * (i + 9) for i in range(240)}
    docs = frame(spark, texts)
    kept = stages.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == {i for i in texts if i % 2}


def test_line_stage_drops_lines_and_what_is_nearly_empty_without_them(spark, folder):
    lines, own = sentences(1), sentences(2)
    texts = {1: "\n".join(lines), 2: "\n".join(lines), 3: "\n".join([*lines, "tiny"]), 4: "\n".join([*own, lines[0]]), 5: "", 6: None, 7: "short"}
    left = {row.doc_id: row for row in stages.drop_repeated_lines(spark, frame(spark, texts), folder).collect()}
    assert {i: row.text for i, row in left.items()} == {1: texts[1], 4: "\n".join(own), 5: "", 6: "", 7: "short"}
    assert left[4].n_chars == len(left[4].text)


def test_line_stage_cuts_each_text_once(spark, folder, capsys):
    left = stages.drop_repeated_lines(spark, frame(spark, {1: "\n".join(sentences(1)), 2: "\n".join(sentences(1))}), folder)
    capsys.readouterr()
    left.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_one_document_of_each_group_stays(spark, folder):
    words = " ".join(sentences(3, 20)).split()
    near = [*words[:90], "changed", *words[91:]]
    texts = {5: " ".join(words), 7: " ".join(near), 9: " ".join(words), 11: " ".join(sentences(4)), 12: None, 13: None}
    docs = frame(spark, texts)
    assert ids(stages.keep_one_of_each_group(spark, docs, folder)) == {5, 11, 12, 13}
    without_id = docs.withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id")))
    assert ids(stages.keep_one_of_each_group(spark, without_id, folder)) == {None, 7, 11, 12, 13}


def test_contaminated_documents_go(spark, folder):
    item, clean = " ".join(sentences(500)), " ".join(sentences(6, 400))
    texts = {1: item, 2: clean, 3: clean + " " + " ".join(item.split()[:14]), 4: None, 5: clean[:300] + " " + item}
    assert ids(stages.drop_contaminated(spark, frame(spark, texts), folder)) == {2, 3, 4}


def test_mixture_uses_every_document_and_run_chains_the_stages(spark, folder):
    texts = {i: "\n".join(sentences(i)) if i % 2 else "$$ 1 | " * (i + 9) for i in range(240)}
    texts[301] = texts[1]
    docs = frame(spark, texts)
    mixed = stages.mix_sources(spark, docs, folder)
    assert ids(mixed) == set(texts) and mixed.where("pass is null or position is null").count() == 0
    docs.write.parquet(f"{folder}/documents.parquet")
    assert ids(stages.run(spark, folder)) == {i for i in range(240) if i % 2}


def test_stages_of_an_empty_corpus(spark, folder):
    docs = frame(spark, {1: "x"}).where("false")
    for _, stage in stages.STAGES:
        assert stage(spark, docs, folder).count() == 0
