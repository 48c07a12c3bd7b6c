"""Toxicity scores from the nearest labelled examples.

Every term of the examples spans a TF-IDF space in which a term weighs more
the better it tells toxic examples from the others. The examples are kept in
an inverted index. A search adds up the postings of a text's rare terms. Those
of frequent terms are cut into blocks of examples with a known largest weight,
and are only read for examples that these bounds could still bring among the
k best, so the result is that of a full comparison. The neighbours vote with
their cosine as weight and are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm.common import sample_labelled
from formlake.session import materialize

WORDS = re.compile(r"[^\W\d_]+")
BLOCK = 64
#: A term in more than one of so many examples is frequent.
FREQUENT = 16


def terms_of(text: str | None) -> Counter:
    return Counter(WORDS.findall((text or "").lower()))


def spans(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all spans that start at ``first``, one span after the other."""
    return np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@dataclass
class ExampleIndex:
    """``terms`` numbers the terms, and ``importance`` is what each weighs.

    The postings of rare term t are ``examples`` and ``weights`` from
    ``starts[t]`` on. A frequent one has a row in ``rows``, with its weight in
    every example, and in ``peaks``, with the largest in each block of them.
    """

    terms: dict[str, int]
    importance: np.ndarray
    ids: list
    labels: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    row_of: np.ndarray
    rows: np.ndarray
    peaks: np.ndarray
    base_rate: float
    empty_rate: float

    @classmethod
    def build(cls, terms: dict[str, int], importance: np.ndarray, examples: list[tuple[object, int, np.ndarray, np.ndarray]]) -> ExampleIndex:
        """From (id, label, numbers of terms, counts) rows; those without a term
        that matters only count towards the score of such texts."""
        rows = [(i, label, *unit_vector(importance, np.asarray(at, dtype=np.int64), np.asarray(n))) for i, label, at, n in examples]
        # Examples with the same heaviest terms share blocks, so few blocks matter to a text.
        filled = sorted((row for row in rows if len(row[2])), key=lambda row: tuple(row[2][np.argsort(-row[3], kind="stable")[:8]]))
        empty = [label for _, label, at, _ in rows if not len(at)]
        none = np.empty(0, dtype=np.int64)
        term = np.concatenate([none, *[at for _, _, at, _ in filled]])
        weights = np.concatenate([none.astype(float), *[w for *_, w in filled]])
        example = np.repeat(np.arange(len(filled)), [len(at) for _, _, at, _ in filled])

        frequent = np.flatnonzero(np.bincount(term, minlength=len(terms)) > len(filled) / FREQUENT)
        row_of = np.full(len(terms), -1)
        row_of[frequent] = np.arange(len(frequent))
        dense = np.zeros((len(frequent), -(-len(filled) // BLOCK) * BLOCK))
        often = row_of[term] >= 0
        dense[row_of[term[often]], example[often]] = weights[often]
        term, example, weights = term[~often], example[~often], weights[~often]
        order = np.argsort(term, kind="stable")
        base = (sum(label for _, label, _, _ in rows) + 0.5) / (len(rows) + 1)
        return cls(
            terms=terms,
            importance=importance,
            ids=[i for i, *_ in filled],
            labels=np.array([label for _, label, _, _ in filled]),
            starts=np.searchsorted(term[order], np.arange(len(terms) + 1)),
            examples=example[order],
            weights=weights[order],
            row_of=row_of,
            rows=dense,
            peaks=dense.reshape(len(frequent), -1, BLOCK).max(2, initial=0) if len(frequent) else np.zeros((0, dense.shape[1] // BLOCK)),
            base_rate=base,
            empty_rate=(sum(empty) + base) / (len(empty) + 1),
        )

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        known = {self.terms[term]: n for term, n in counts.items() if term in self.terms}
        return unit_vector(self.importance, np.fromiter(known, dtype=np.int64), np.fromiter(known.values(), dtype=np.int64))

    def nearest(self, counts: dict[str, int], k: int) -> list[tuple[float, int]]:
        """The k examples of highest cosine with a text: (cosine, place), best
        first, earlier examples first among equals. Examples that share no
        term are never returned."""
        terms, weights = self.vector(counts)
        rows = self.row_of[terms]
        rare = rows < 0
        first = self.starts[terms[rare]]
        lengths = self.starts[terms[rare] + 1] - first
        postings = spans(first, lengths)
        scores = np.bincount(self.examples[postings], self.weights[postings] * np.repeat(weights[rare], lengths), self.rows.shape[1])

        rows, weights = rows[~rare, None], weights[~rare]
        bounds = np.repeat(weights @ self.peaks[rows[:, 0]], BLOCK)
        # The best so far show how high a cosine must be.
        ahead = np.argsort(-scores)[: 4 * k]
        worst = np.sort(scores[ahead] + weights @ self.rows[rows, ahead])[-k:][0] if len(scores) >= k else 0
        places = np.flatnonzero((scores + bounds > 0) & (scores + bounds >= worst - 1e-9))
        found = np.round(scores[places] + weights @ self.rows[rows, places], 12)
        best = np.lexsort((places, -found))[:k]
        return [(float(found[i]), int(places[i])) for i in best if found[i] > 0]

    def score(self, counts: dict[str, int], k: int) -> tuple[float, list[dict]]:
        """The calibrated share of toxic neighbours, and the first three of them."""
        found = self.nearest(counts, k)
        if not found:
            return self.empty_rate, []
        weights = np.array([cosine for cosine, _ in found])
        votes = self.labels[[place for _, place in found]]
        score = (weights @ votes + self.base_rate) / (weights.sum() + 1)
        return float(score), [{"example_id": self.ids[p], "toxic": int(self.labels[p]), "cosine": c} for c, p in found[:3]]


def unit_vector(importance: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms that matter, ascending, and their TF-IDF weights, of length 1 together."""
    order = np.argsort(at)
    weights = (1 + np.log(n[order])) * importance[at[order]]
    kept = weights > 0
    return at[order][kept], weights[kept] / np.sqrt((weights**2).sum() or 1)


def weigh_terms(examples: DataFrame) -> dict[str, float]:
    """The inverse document frequency of every term of ``examples``, times how
    telling it is.

    That is the squared number of standard errors between its share of the
    toxic examples and its share of the others: zero for a term as frequent in
    both.
    """
    totals = examples.groupBy("label").count().toPandas().set_index("label")["count"]
    n1, n0 = float(totals.get(1, 0)), float(totals.get(0, 0))
    if not n1 or not n0:
        return {}

    def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {label: Counter() for label in (0, 1)}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[label].update(set(WORDS.findall((text or "").lower())))
            for label, counts in seen.items():
                if counts:
                    yield pd.DataFrame({"term": list(counts), "toxic": np.array([n * label for n in counts.values()], dtype="int64"), "docs": np.array(list(counts.values()), dtype="int64")})

    counted = examples.mapInPandas(document_frequencies, "term string, toxic long, docs long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    terms = counted.toPandas().sort_values("term")
    toxic, docs = terms["toxic"].to_numpy(), terms["docs"].to_numpy()
    pooled = docs / (n1 + n0)
    z2 = (toxic / n1 - (docs - toxic) / n0) ** 2 / (pooled * (1 - pooled + 1e-9) * (1 / n1 + 1 / n0))
    return dict(zip(terms["term"], np.log((n1 + n0 + 1) / docs) * z2, strict=True))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 4_000,
) -> ExampleIndex:
    """An index of at most ``max_examples`` labelled documents outside fold 0.

    All their terms are in it. Documents without a label, labels without a
    document and null labels are ignored. With no example of one of the two
    kinds, every text gets the share of toxic examples as its score.
    """
    sample = sample_labelled(labels, id_col, label_col, max_examples)
    texts = documents.selectExpr(f"`{id_col}` as row_id", f"`{text_col}` as text")
    examples = materialize(texts.join(F.broadcast(sample), "row_id").select("row_id", "label", "text"))
    weights = weigh_terms(examples)
    terms = {term: at for at, term in enumerate(weights)}
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        for batch in batches:
            found = [{terms[t]: n for t, n in terms_of(text).items() if t in terms} for text in batch["text"]]
            yield pd.DataFrame({"row_id": batch["row_id"], "label": batch["label"], "terms": [list(x) for x in found], "counts": [list(x.values()) for x in found]})

    kind = documents.schema[id_col].dataType.simpleString()
    rows = examples.mapInPandas(counted, f"row_id {kind}, label int, terms array<int>, counts array<int>").toPandas()
    rows = rows.sort_values(["row_id", "label"], kind="stable")
    return ExampleIndex.build(terms, np.array(list(weights.values())), list(rows.itertuples(index=False, name=None)))


def score_toxicity(documents: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text", k: int = 25) -> DataFrame:
    """(id, score, evidence) for every whole text.

    A text that shares no telling term with the examples, a null or empty one
    included, gets the share of toxic examples among those without any term,
    and no evidence. Only the text is looked at. Every input row gives one row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.score(terms_of(text), k) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "score": [s for s, _ in found], "evidence": [e for _, e in found]})

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
        .mapInPandas(scored, f"id {kind}, score double, evidence array<struct<example_id: {kind}, toxic: int, cosine: double>>")
        .withColumnRenamed("id", id_col)
    )
