"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier on
character trigrams tells the languages with a 1 there from those with a 0.
A text is given the language whose codeword its bit margins contradict
least, each bit's loss weighted by how well that bit separates the
languages; a narrow win is flagged.

All classifiers come from one table of trigram counts by language, which is
summed over every training text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.llm.common import chunks

#: Trigrams are hashed to this many buckets.
BUCKETS = 1 << 15
NO_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
#: Winning by less than this share of the probability is ambiguous.
CLEAR = 0.2


def trigrams(text: str | None) -> np.ndarray:
    """The buckets of the UTF-8 byte trigrams of a text's words; none if it has no letter."""
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, dtype=np.int64)
    raw = np.frombuffer(f" {words} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(65599) + raw[1:-1]) * np.uint32(65599) + raw[2:]
    return ((mixed * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def codewords(n_languages: int, tries: int = 200, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 for each language, far apart from the others.

    Of ``tries`` random codes, the one whose closest rows differ most. Every
    column has both signs as soon as there are two languages.
    """
    random = np.random.default_rng(seed)
    length = 6 + int(np.ceil(6 * np.log2(max(n_languages, 2))))
    best, most = None, -1
    for _ in range(tries):
        code = random.choice([-1, 1], size=(n_languages, length))
        if n_languages > 1:
            same = np.abs(code.sum(0)) == n_languages
            code[0, same] *= -1
        apart = (length - code @ code.T) // 2 + np.eye(n_languages, dtype=int) * length
        if apart.min() > most:
            best, most = code, apart.min()
    return best


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log odds of each trigram bucket for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence (0 to 1) and whether the choice is ambiguous."""
        found = trigrams(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0, True
        margins = sum(self.weights[part].sum(0) for part in chunks(found)) / np.sqrt(len(found))
        losses = np.logaddexp(0, -self.code * margins) @ self.trust
        likely = np.exp(losses.min() - losses)
        likely /= likely.sum()
        first = int(np.argmax(likely))
        second = float(np.delete(likely, first).max(initial=0.0))
        return self.languages[first], float(likely[first]), bool(likely[first] - second < CLEAR)


def count_trigrams(training: DataFrame) -> DataFrame:
    """(lang, bucket, n) over every text of ``training`` (lang, text)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for part in chunks(trigrams(text)):
                    np.add.at(total, part, 1) if len(part) < BUCKETS else np.add(total, np.bincount(part, minlength=BUCKETS), out=total)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen.astype("int32"), "n": total[seen]})

    rows = training.mapInPandas(counted, "lang string, bucket int, n long")
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit_languages(documents: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from every row with a language and a text with letters.

    The driver gets the summed counts: at most ``BUCKETS`` numbers for each
    language.
    """
    training = documents.selectExpr(f"`{lang_col}` as lang", f"`{text_col}` as text").where("lang is not null and text is not null")
    counts = count_trigrams(training).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[pd.Categorical(counts["lang"], categories=languages).codes, counts["bucket"]] = counts["n"]
    code = codewords(len(languages)) if languages else np.zeros((0, 1))
    # Each language weighs the same in a bit, however many texts it has.
    shares = (table + 0.5) / (table + 0.5).sum(1, keepdims=True)
    ones = np.stack([shares[column > 0].mean(0) if (column > 0).any() else np.full(BUCKETS, 1 / BUCKETS) for column in code.T], 1)
    zeros = np.stack([shares[column < 0].mean(0) if (column < 0).any() else np.full(BUCKETS, 1 / BUCKETS) for column in code.T], 1)
    weights = np.log(ones) - np.log(zeros)
    # How far the bit's weakest language lies on its own side, on average.
    trust = np.clip((code * (shares @ weights)).min(0), 0.01, None) if languages else np.ones(1)
    return LanguageModel(languages, code, weights.astype(np.float32), trust / trust.sum() * len(trust))


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) for every whole text.

    ``und`` with score 0 for a text that is null or has no letter. Only the
    text is looked at. Every input row gives one row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            out = pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous"])
            out.insert(0, "id", batch["id"].array)
            yield out

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
        .mapInPandas(predicted, f"id {kind}, lang_pred string, score double, ambiguous boolean")
        .withColumnRenamed("id", id_col)
    )
