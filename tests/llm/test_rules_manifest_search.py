"""Repetition rules, the manifest and ranked search against plain versions.

All texts are made up for the tests.
"""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from formlake.llm.merkle_manifest import FIELDS, merkle_manifest
from formlake.llm.ranked_search import Heap, Searcher, build_shard, contribution, ranked_search
from formlake.llm.repetition import WINDOW, judge_repetition

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def invented(rng, n, vocabulary=40):
    return " ".join(f"w{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}é" for _ in range(n))


def plain_repetition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(WINDOW)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_repetition(spark):
    rng = random.Random(4)
    passage = invented(rng, 30, 900)
    texts = [
        None, "", " \n\t\n ", "one", "a b c d e a b c d e f g h", "same line here\nsame line here \nsame line here\n\n\n", "x " * 40, "#a &b <c> " * 9,
        invented(rng, 400, 5000), passage + "\n" + invented(rng, 300, 900) + "\n" + passage, *[invented(rng, rng.randint(5, 80), 9) for _ in range(40)],
        "long" * 80_000 + " " + invented(rng, 250_000, 10**7),
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    rows = judge_repetition(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: plain_repetition(text) for i, text in enumerate(texts)}
    kept = {r.doc_id for r in rows if r.kept}
    assert {8, len(texts) - 1} <= kept and not kept & {r.doc_id for r in rows if r.base_failed}


def test_texts_with_repeated_passages_lines_or_symbols_are_not_kept(spark):
    rng = random.Random(5)
    passage, line = invented(rng, 9, 10**6), "Subscribe yesterday everywhere nevertheless"
    rest = [invented(rng, 20, 10**6) for _ in range(10)]
    texts = [" ".join(rest), "\n".join(f"{line}\n{part[:60]}" for part in rest[:6]), " ".join(rest) + " ###" * 30, " ".join([*rest[:4], passage, rest[5], passage])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in judge_repetition(docs).orderBy("doc_id").collect()] == [True, False, False, True]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_path(levels, at):
    for nodes in levels[:-1]:
        start = at - at % 8
        yield nodes[start:at], nodes[at + 1 : start + 8]
        at //= 8


def plain_manifest(rows, changed):
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0], plain_leaf(row))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([plain_leaf(row) for row in groups[name]]) for name in names]
    top = plain_tree([tree[-1][0] for tree in trees])
    for place, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for at, row in enumerate(groups[name]):
            path = [*plain_path(tree, at), *plain_path(top, place)]
            node = plain_leaf([*row[:4], changed(row)])
            for left, right in path:
                node = digest([*left, node, *right])
            proof = digest(part for left, right in path for part in left + right)
            yield row[0], tree[0][at], tree[-1][0], top[-1][0], proof, node, node == top[-1][0]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, slot long"


def test_manifest(spark):
    rng = random.Random(6)
    ids = [*range(4200), *(rng.randrange(-(2**62), 2**62) for _ in range(60)), 70_000, 70_000, 2**63 - 1, -(2**63)]
    rows = [(i, rng.choice(["a", None]), "en" if n < 4200 else rng.choice([None, "", "de", "é"]), rng.choice([None, 3]), rng.choice([None, "", "Ü A:", "b"])) for n, i in enumerate(ids)]
    rows += [rows[-1]] * 2
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = merkle_manifest(docs, found={"text": F.when(F.col("doc_id") % 3 == 0, F.translate("text", "AÜ", "aÜ")).otherwise(F.col("text"))})
    changed = lambda row: row[4].translate(LOWER) if row[4] and row[0] % 3 == 0 else row[4]
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_manifest(rows, changed))


def test_manifest_of_few_rows(spark):
    row = (1, "a", None, 2, "hi", "x", 1)
    only = merkle_manifest(spark.createDataFrame([row, (None, *row[1:])], SCHEMA)).collect()
    covered = next(r for r in only if r.doc_id == 1)
    assert covered.leaf == covered.root == covered.subroot == plain_leaf(row[: len(FIELDS)]) and covered.verified
    outside = next(r for r in only if r.doc_id is None)
    assert outside.leaf and outside.root is None and not outside.verified
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs, queries, k=10):
    found = [(i, Counter(own), len(own)) for i, text in docs if (own := terms(text))]
    n_docs, n_terms = len(found), sum(n for *_, n in found)
    df = Counter(t for _, counts, _ in found for t in counts)
    for query_id, text in set(queries):
        scores = []
        for i, counts, n in found:
            m = 25 + 75 * n * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts), i))
        yield from ((query_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1))


def test_ranked_search(spark):
    rng = random.Random(8)
    docs = [(i, invented(rng, rng.randint(0, 60))) for i in range(600)]
    docs += [(900 - i, "tied words") for i in range(30)] + [(1000, None), (1001, ""), (1002, "?!"), (1003, "W1É w1é_W1é " * 30_000)]
    queries = [(i, invented(rng, rng.randint(1, 12))) for i in range(12)] + [(20, "TIED"), (21, None), (22, "-"), (23, "nowhere"), (None, "w1é w1é w3é"), (20, "TIED")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search(table, asked)
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect()), key=key) == sorted(plain_search(docs, queries), key=key)
    assert ranked_search(table.limit(0), asked).count() == ranked_search(table, asked.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_skipped_blocks_change_nothing(seed):
    """A shard of many blocks, searched with and without a heap from earlier shards."""
    rng = random.Random(seed)
    found = [{t: rng.choice([1, 1, 2, 9]) for t in rng.sample(range(12), rng.randint(0, 6)) if rng.random() < 1 / (1 + t / 3)} for _ in range(3000)]
    lengths = [sum(f.values()) + rng.randint(1, 200) for f in found]
    shard = build_shard(list(range(3000)), lengths, found)
    searcher = Searcher(weights=Heap(1).ids, n_docs=3000, n_terms=sum(lengths))
    searcher.weights = [100 * (t + 1) for t in range(12)]
    query = {t: 1 + t % 2 for t in rng.sample(range(12), 5)}
    scores = [(-sum(query[t] * 100 * (t + 1) * int(contribution(n, length, 3000, sum(lengths))) for t, n in f.items() if t in query), i) for i, (f, length) in enumerate(zip(found, lengths, strict=True))]
    heap = Heap(10)
    searcher.search(shard, query, heap)
    assert list(zip((-heap.scores).tolist(), heap.ids.tolist(), strict=True)) == sorted(scores)[:10]
    searcher.search(shard, query, heap)
    assert (-heap.scores).tolist() == [score for score, _ in sorted(scores + scores)[:10]]
