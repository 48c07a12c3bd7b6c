"""Corpus jobs that learn or write files, on rows made up for the tests."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formlake.llm.common import fold_of, sample_labelled
from formlake.llm.language_id import fit_languages, identify_languages
from formlake.llm.nearest_vectors import nearest_vectors
from formlake.llm.quality_classifier import fit_quality, text_statistics
from formlake.llm.toxicity import ExampleIndex, fit_toxicity, score_toxicity
from formlake.llm.web_archives import read_archives, write_archives
from formlake.session import scratch_folder


def invented(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ba", "ko", "mi"], "bb": ["zu", "ter", "ein"], "cc": ["ción", "ll", "ez"]}
    rows = [(i, lang, invented(rng, parts[lang], 40)) for i, lang in enumerate(sorted(parts) * 40)] + [(900, None, "ko mi ba komi"), (901, "aa", None), (902, "bb", " 12 ½ ² Ⅷ!"), (903, "aa", "ba" * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = fit_languages(docs.where(fold_of(F.col("doc_id")) > 0))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, lang, _ in rows[:120])
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["aa", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_nearest_examples_equal_a_full_comparison():
    rng = random.Random(2)
    importance = np.array([0.0, *(rng.uniform(1, 5) for _ in range(7))])
    terms = {t: i for i, t in enumerate("abcdefgh")}

    def weighted(counts):
        raw = {t: (1 + np.log(n)) * importance[terms[t]] for t, n in counts.items() if importance[terms[t]]}
        return {t: w / np.sqrt(sum(x * x for x in raw.values())) for t, w in raw.items()}

    counts = [{t: rng.randint(1, 4) for t in rng.sample("abcdefgh", rng.randint(0, 4))} for _ in range(700)]
    index = ExampleIndex.build(terms, importance, [(i, i % 2, [terms[t] for t in own], list(own.values())) for i, own in enumerate(counts)])
    for _ in range(50):
        query = {t: rng.randint(1, 3) for t in rng.sample("abcdefghz", 3)}
        own = weighted({t: n for t, n in query.items() if t != "z"})
        full = sorted((round(sum(own.get(t, 0) * w for t, w in weighted(c).items()), 12) for c in counts), reverse=True)[:25]
        assert [score for score, _ in index.nearest(query, 25)] == pytest.approx([score for score in full if score])


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, ["na", "so", "li", "pe"], 60) + (" grumbleword" if i % 4 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(400))
    assert got[900].score == got[901].score < 0.5 and got[900].evidence == []
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, ["na", "so", "li"], 50).replace(" ", " ### " if i % 5 == 0 else " ")) for i in range(600)] + [(900, None), (901, ""), (902, "word " * 50_000)]
    statistics = spark.createDataFrame(rows, "row_id long, text string").select("row_id", text_statistics("text").alias("statistics"))
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(600)], "doc_id long, quality int")
    model = fit_quality(statistics, sample_labelled(labels, "doc_id", "quality", 10_000))
    got = {r.row_id: r.score for r in statistics.select("row_id", model.score(F.col("statistics")).alias("score")).collect()}
    assert len(got) == 603 and all(0 <= score <= 1 for score in got.values())
    assert np.mean([(got[i] >= 0.3) == (i % 5 != 0) for i in range(600)]) > 0.98
    unlearnt = fit_quality(statistics, sample_labelled(labels.limit(0), "doc_id", "quality", 10))
    assert {r[0] for r in statistics.select(unlearnt.score(F.col("statistics"))).collect()} == {0.5}


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_round_trip(spark, compression):
    fake = "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    payloads = [None, "", fake, "é" * 50, "é" * 50, "WARC/1.0\r\n" * 7, "z", "long " * 40_000] * 6
    pages = spark.createDataFrame([(i, f"http://a/{i}\nb", html) for i, html in enumerate(payloads)], "page_id long, url string, html string")
    path = scratch_folder(spark, "test-archives")
    write_archives(pages.coalesce(1), path, compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        got = {int(r.record_id.strip("<>").rpartition(":")[2]): r for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(payloads)
    for i, html in enumerate(payloads):
        raw = (html or "").encode()
        first = next(j for j, other in enumerate(payloads) if (other or "") == (html or ""))
        assert (got[i].bytes, got[i].digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (got[i].kind, got[i].refers_to) == (("response", None) if i == first else ("revisit", f"<urn:page:{first}>"))


def test_nearest_vectors(spark):
    random_vectors = np.random.default_rng(0).normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random_vectors)]
    rows += [(2000 + i, rows[40][1]) for i in range(60)]
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [1.0]), (3080, [None] * 16), (None, rows[1][1])]
    got = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).toPandas()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = []
    for query in ids[ids % 20 == 0]:
        scores = matrix @ matrix[np.flatnonzero(ids == query)[0]]
        best = [i for i in ids[np.lexsort((ids, -scores.round(12)))] if i != query][:20]
        own = got[got["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        found.append(len(set(best) & set(own["vec_id"])) / 20)
    assert np.mean(found) > 0.95 and got["query_id"].nunique() == len(found)
    few = nearest_vectors(spark.createDataFrame(rows[:4], "vec_id long, embedding array<float>"))
    assert few.count() == 3
