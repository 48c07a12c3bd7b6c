"""Quality scores of documents from statistics of their whole text.

Each text is reduced to a few statistics (shares of character classes, word
and line repetition, lengths). Random Fourier features of the standardised
statistics approximate a Gaussian kernel, so a linear fit on them is a
kernel fit. The normal equations of the ridge fit are summed by partition;
what reaches the driver has a fixed size. Scores are calibrated by isotonic
regression on predictions for rows that the fit had left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formlake.llm.common import FOLDS, broadcast_if_small, sum_vectors

LOWER, UPPER, DIGIT, SPACE, BREAK, STOP, SYMBOL, OTHER = range(8)


def character_classes() -> np.ndarray:
    """The class of each byte of UTF-8 text."""
    kinds = np.full(256, SYMBOL, dtype=np.uint8)
    kinds[128:] = OTHER
    for members, kind in (
        (range(ord("a"), ord("z") + 1), LOWER),
        (range(ord("A"), ord("Z") + 1), UPPER),
        (range(ord("0"), ord("9") + 1), DIGIT),
        (b" \t", SPACE),
        (b"\r\n", BREAK),
        (b".,;:?'\"()-", STOP),
    ):
        kinds[list(members)] = kind
    return kinds


KINDS = character_classes()
STATISTICS = 14


def statistics_of(text: str | None) -> list[float]:
    """The statistics of one text; a null text counts as an empty one."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(KINDS[np.frombuffer(raw, dtype=np.uint8)], minlength=8).astype(float)
    words = (text or "").split()
    lines = (text or "").split("\n")
    letters = counts[LOWER] + counts[UPPER] + counts[OTHER]
    n_words, n_bytes = len(words), max(len(raw), 1)
    return [
        *(counts / n_bytes),
        counts[UPPER] / max(letters, 1),
        counts[SYMBOL] / max(n_words, 1),
        np.log1p(n_words),
        np.log1p(len(set(words))) / np.log1p(max(n_words, 1)),
        len(set(lines)) / len(lines),
        letters / max(n_words, 1) / 10,
    ]


@F.pandas_udf(T.ArrayType(T.FloatType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics_of(text) for text in texts])


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; every part has a size set by parameters."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps_at: np.ndarray
    steps: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale, self.directions, self.phases)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.clip(np.interp(raw, self.steps_at, self.steps), 0.0, 1.0)

    def score(self, statistics: Column) -> Column:
        """The calibrated score (0 to 1) of a column of text statistics."""

        @F.pandas_udf("double")
        def scored(values: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.stack(values.to_numpy())) if len(values) else [], dtype=float)

        return scored(statistics)


def fourier_features(points: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Random Fourier features and a constant one."""
    waves = np.cos(np.clip(points, -6, 6) @ directions + phases) * np.sqrt(2 / len(phases))
    return np.hstack([waves, np.ones((len(points), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing means of ``labels`` over ascending ``scores`` (pooling
    adjacent violators): for each pool its mean score and its mean label."""
    pools: list[list[float]] = []
    for at, label, weight in zip(scores, labels, weights, strict=True):
        pools.append([at, label, weight])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            a, b = pools[-2], pools.pop()
            total = a[2] + b[2]
            pools[-1] = [(x * a[2] + y * b[2]) / total for x, y in zip(a[:2], b[:2], strict=True)] + [total]
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


def fit_quality(
    statistics: DataFrame, labelled: DataFrame, n_features: int = 200, width: float = 4.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel:
    """Fit on ``labelled`` (row_id, label 0/1, fold) and ``statistics``
    (row_id, statistics) of a stored table.

    Labelled rows without statistics are ignored. With no labelled row at
    all, every text scores 0.5. ``width`` is the kernel's width in standard
    deviations; ``ridge`` is the penalty for each labelled row.
    """
    rows = statistics.join(broadcast_if_small(labelled), "row_id").select("statistics", "label", "fold")
    k = STATISTICS

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * k + 1)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["statistics"].to_numpy()).astype(float)
                total += np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = sum_vectors(rows.mapInPandas(moments, "sums binary"), "sums", 2 * k + 1)
    n = max(sums[0], 1.0)
    mean = sums[1 : k + 1] / n
    scale = np.sqrt(np.maximum(sums[k + 1 :] / n - mean**2, 0)) + 1e-3
    random = np.random.default_rng(seed)
    directions = random.normal(size=(k, n_features)) / width
    phases = random.uniform(0, 2 * np.pi, n_features)
    d = n_features + 1

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, d, d + 1))
        for batch in batches:
            if len(batch):
                x = fourier_features((np.stack(batch["statistics"].to_numpy()) - mean) / scale, directions, phases)
                for fold in range(FOLDS):
                    own = batch["fold"].to_numpy() == fold
                    total[fold] += x[own].T @ np.column_stack([x[own], batch["label"].to_numpy()[own]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    by_fold = sum_vectors(rows.mapInPandas(equations, "sums binary"), "sums", FOLDS * d * (d + 1)).reshape(FOLDS, d, d + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        penalty = np.eye(d) * (ridge * max(total[-1, -2], 1.0) + 1e-9)
        penalty[-1, -1] = 1e-9
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    everything = by_fold.sum(0)
    if not everything[-1, -2]:
        flat = np.zeros(d)
        return QualityModel(mean, scale, directions, phases, flat, np.array([0.0]), np.array([0.5]))
    weights = solve(everything)
    left_out = np.column_stack([solve(everything - part) for part in by_fold])

    @F.pandas_udf("double")
    def unseen(values: pd.Series, folds: pd.Series) -> pd.Series:
        x = fourier_features((np.stack(values.to_numpy()) - mean) / scale, directions, phases)
        return pd.Series((x @ left_out)[np.arange(len(x)), folds.to_numpy()])

    # At most 1,201 bins of scores, whatever the number of rows.
    bins = (
        rows.select(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), unseen("statistics", "fold"))) * 400).alias("bin"), "label")
        .groupBy("bin")
        .agg(F.avg("label").alias("label"), F.count("*").alias("n"))
        .orderBy("bin")
        .toPandas()
    )
    at, steps = isotonic(bins["bin"].to_numpy() / 400, bins["label"].to_numpy(), bins["n"].to_numpy(dtype=float))
    return QualityModel(mean, scale, directions, phases, weights, at, steps)
