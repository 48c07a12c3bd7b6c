"""Corpus jobs on documents, against plain versions of the same rules.

All texts are made up for the tests.
"""

import random
import re
import string
from collections import defaultdict

import pytest

from formlake.llm.decontamination import judge_contamination
from formlake.llm.line_dedup import dedupe_lines
from formlake.llm.near_duplicates import near_duplicates, verified
from formlake.llm.source_mixing import plan_mixture
from formlake.llm.token_counts import WORDS, PieceCounter, count_tokens, load_pieces

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, shingle string"


def frame(spark, texts, first=1):
    """Documents with an extra column whose name the jobs use themselves."""
    return spark.createDataFrame([(first + i, text, "x") for i, text in enumerate(texts)], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=5)) for _ in range(n)]


def greedy(word, pieces):
    """Longest match from the left, piece by piece."""
    raw, at, n = word.encode(), 0, 0
    while at < len(raw):
        stop = next((s for s in range(len(raw), at, -1) if (raw[at:s], s == len(raw)) in pieces), None)
        if stop is None:
            return 0
        at, n = stop, n + 1
    return n


def test_piece_counts_equal_longest_match():
    rng = random.Random(3)
    pieces = {("".join(rng.choices("ab", k=rng.randint(1, 5))).encode(), rng.random() < 0.5) for _ in range(25)} | {(b"a", False), (b"b", True)}
    counter = PieceCounter.build(pieces)
    for _ in range(2000):
        word = "".join(rng.choices("abc" if rng.random() < 0.1 else "ab", k=rng.randint(1, 12)))
        assert counter.count(word) == greedy(word, pieces), word


def test_token_counts_with_a_vocabulary_file(spark):
    import os

    pieces = set(load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    texts = [None, "", "   ", "Hello, World! é 123", "z" * 5000, "the cat " * 3000]
    got = {r.doc_id: (r.n_tokens, r.n_words, r.n_unknown) for r in count_tokens(spark, frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = WORDS.findall((text or "").lower())
        assert got[i + 1] == (sum(greedy(w, pieces) for w in found), len(found), 0)


def plain_line_dedup(rows):
    key = lambda line: bare.translate(LOWER) if len(bare := line.strip(" \t\n\x0b\x0c\r")) >= 10 else None
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    return {i: [x for x in (text or "").split("\n") if key(x) is None or min(holders[key(x)]) == i] for i, text in rows}


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup(spark, batches):
    rng = random.Random(5)
    lines = ["A long Line of text", " a long line of TEXT\t", "short", "", "ÉCOLE primaire longue", "école primaire longue", *[f"number {i} of the lines" for i in range(12)]]
    texts = [None, "", *["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]]
    docs = frame(spark, texts)
    got = dedupe_lines(docs, batches=batches)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = plain_line_dedup(list(enumerate(texts, 1)))
    for row in got.collect():
        kept = expected[row.doc_id]
        assert row.text == "\n".join(kept)
        assert (row.n_lines, row.n_dropped) == (len((texts[row.doc_id - 1] or "").split("\n")), row.n_lines - len(kept))


def plain_contamination(texts, items):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item_id, text in items:
        own = split(text)
        size = min(13, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[at : at + size])].add(item_id)
    for text in texts:
        own, hit, ids = split(text), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= of
        yield len(own), len(hit), sorted(str(i) for i in ids if i is not None), bool(hit) and 20 * len(hit) >= len(own)


def test_contamination(spark):
    item, other, filler = words(20, 1), words(30, 2), words(400, 3)
    items = [(1, " ".join(item)), (10, " ".join(item).upper().replace("É", "é")), (2, " ".join(other)), (3, "tiny item"), (4, "solo"), (5, None), (6, ""), (None, "nobody knows this id")]
    texts = [
        None, "", "solo", " ".join(item), "-".join(item[2:15]), " ".join(item[:12]), " ".join(filler + item[:13]), " ".join(filler[:100] + item + other + item),
        "a tiny item here", " ".join(item[:13] + item[1:14]), " ".join(filler), "so nobody knows this id", "x " * 3000,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in judge_contamination(frame(spark, texts), benchmark).collect()}
    assert got == dict(enumerate(plain_contamination(texts, items), 1))


def plain_groups(texts, size, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if group[a] != group[b] and x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i + 1: (len(x), group[i] + 1) for i, x in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates(spark, size, percent):
    rng = random.Random(7)
    passage = words(40, 99)
    texts = [None, None, "", "  ", "one two", "One\ttwo", "two one"]
    for seed, copies in ((1, 60), (2, 8), (3, 3), (4, 1), (5, 1)):
        base = words(rng.randint(60, 160), seed) + passage
        texts.append(" ".join(base))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=6))
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts), size=size, percent=percent).collect()}
    assert got == plain_groups(texts, size, percent)


def test_mixture_uses_everything_and_repeats_small_sources(spark):
    rows = [(i, "big" if i % 10 else None, 100 + i % 7) for i in range(2000)] + [(5000, "empty", 0), (5001, "empty", None)]
    uses = plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, n_tokens long"), max_passes=3.0).toPandas()
    assert set(uses["doc_id"]) == {row[0] for row in rows}
    assert uses["position"].between(0, 1).all()
    tokens = {row[0]: row[2] or 0 for row in rows}
    small = uses[uses["source"].isna()]["doc_id"].map(tokens).sum() / sum(row[2] for row in rows if row[1] is None)
    assert small == pytest.approx(3, abs=0.02)
    assert len(uses[uses["source"] == "big"]) == 1800


def test_mixture_with_a_budget_and_target_entropy(spark):
    rows = [(i, "a" if i % 5 else "b", 10) for i in range(5000)]
    uses = plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, n_tokens long"), target_entropy=0.6, budget=20_000, max_passes=9.0).toPandas()
    shares = uses["source"].value_counts(normalize=True)
    import numpy as np

    assert -(shares * np.log(shares)).sum() == pytest.approx(0.6, abs=0.01)
    assert len(uses) == pytest.approx(2000, abs=3)


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == dedupe_lines(none).count() == judge_contamination(none, items).count() == 0
    assert judge_contamination(frame(spark, ["some text"]), items).first().contaminated is False
    assert plan_mixture(spark.createDataFrame([], "doc_id long, source string, n_tokens long")).count() == 0




def test_texts_around_one_passage_are_told_apart(spark):
    """Many texts that share a passage, of which only a few are near copies."""
    passage = words(60, 1)
    texts = [" ".join(words(30, seed) + passage + words(30 + seed % 7, 1000 + seed)) for seed in range(150)]
    texts += [text + " end" for text in texts[:20]] + [" ".join(passage)] * 3
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == plain_groups(texts, 5, 80)


def test_texts_that_share_many_passages_seldom_become_pairs(spark, monkeypatch):
    """Selections from one stock of passages are half alike, each with each."""
    rng = random.Random(3)
    passages = [" ".join(words(20, seed)) for seed in range(20)]
    texts = [" ".join(passages[i] for i in sorted(rng.sample(range(20), 14))) for _ in range(120)]
    texts += [text + " end" for text in texts[:10]]
    compared = []

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr("formlake.llm.near_duplicates.verified", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == plain_groups(texts, 5, 80)
    assert sum(compared) < 3 * len(texts)
