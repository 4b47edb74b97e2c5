"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and the model is one table of additions per feature plus
small tables for pairs of features. Boosting fits them in turn: round after round, every table gets a
shrunken step from a shallow tree over its bins, so correlated features share their effect evenly. A
score adds up table entries, for a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "upper_case", "digits",
    "symbols", "exclamations", "punctuation", "line_words", "distinct_lines", "distinct_pairs",
)
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
LEARNING_RATE = 0.1
#: Added to the second derivatives, so that bins with few rows move little.
SMOOTHING = 5.0


def _byte_set(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), dtype=np.uint8)


UPPER = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = np.concatenate([UPPER, UPPER + 32])
DIGITS = _byte_set("0123456789")
SYMBOLS = _byte_set("#*$%&|<>{}[]~^\\_=")
PUNCTUATION = _byte_set(".,;:?'\"()-")
EXCLAMATION = ord("!")


def text_features(text: str) -> list[float]:
    """The features of one text, in the order of ``FEATURES``; an empty text has zeros."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    found = text.split()
    lines = [line for line in text.split("\n") if line]
    n, size = max(len(found), 1), max(len(data), 1)
    return [
        float(np.log1p(len(found))),
        len(text) / n,
        len(set(found)) / n,
        sum(map(eq, found, found[1:])) / n,
        counts[UPPER].sum() / max(counts[LETTERS].sum(), 1),
        counts[DIGITS].sum() / size,
        counts[SYMBOLS].sum() / n,
        counts[EXCLAMATION] / n,
        counts[PUNCTUATION].sum() / n,
        len(found) / max(len(lines), 1),
        len(set(lines)) / max(len(lines), 1),
        len(set(zip(found, found[1:]))) / n,
    ]


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.intercept)
        for i, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, features[:, i], side="right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            a = np.searchsorted(self.pair_cuts[i], features[:, i], side="right")
            b = np.searchsorted(self.pair_cuts[j], features[:, j], side="right")
            total += table[a, b]
        return 1 / (1 + np.exp(-total))


def _quantile_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut between bins; place 0 means no cut."""
    if len(gradient) < 2:
        return 0.0, 0
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    value = lambda a, b: a * a / (b + SMOOTHING)
    gain = value(g, w) + value(gradient.sum() - g, weight.sum() - w) - value(gradient.sum(), weight.sum())
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree_step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The additions per bin of a tree with up to ``leaves`` leaves."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        gains = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(gains)
        if gain <= 1e-9 or not at:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    step = np.zeros(len(gradient))
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return step


def _quadrant_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree of one cut per feature over a table of bin pairs: its gain and additions."""
    # Summed-area tables give the four quadrants of every pair of cuts at once.
    total_g, total_w = gradient.sum(), weight.sum()
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quadrants = lambda t, total: (t, t[:, -1:] - t, t[-1:, :] - t, total - t[:, -1:] - t[-1:, :] + t)
    gain = sum(a * a / (b + SMOOTHING) for a, b in zip(quadrants(g, total_g), quadrants(w, total_w)))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    step = np.zeros(gradient.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            step[rows, columns] = gradient[rows, columns].sum() / (weight[rows, columns].sum() + SMOOTHING)
    return float(gain[i, j]), step


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on a bounded training set; without rows or with one class, a constant."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(rate / (1 - rate)))
    if len(labels) == 0 or labels.min() == labels.max():
        return AdditiveModel(intercept, [], [], [], [], [])
    columns = range(features.shape[1])
    cuts = [_quantile_cuts(features[:, i], BINS) for i in columns]
    bins = [np.searchsorted(cuts[i], features[:, i], side="right") for i in columns]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(len(labels), intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in columns:
            gradient, weight = slopes()
            size = len(tables[i])
            step = LEARNING_RATE * _tree_step(np.bincount(bins[i], gradient, size), np.bincount(bins[i], weight, size))
            tables[i] += step
            total += step[bins[i]]

    pair_cuts = [_quantile_cuts(features[:, i], PAIR_BINS) for i in columns]
    coarse = [np.searchsorted(pair_cuts[i], features[:, i], side="right") for i in columns]

    def pair_step(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = (len(pair_cuts[i]) + 1, len(pair_cuts[j]) + 1)
        flat, (gradient, weight) = coarse[i] * shape[1] + coarse[j], slopes()
        size = shape[0] * shape[1]
        return _quadrant_step(np.bincount(flat, gradient, size).reshape(shape), np.bincount(flat, weight, size).reshape(shape))

    pairs = sorted(combinations(columns, 2), key=lambda pair: -pair_step(*pair)[0])[:PAIRS]
    pair_tables = [np.zeros((len(pair_cuts[i]) + 1, len(pair_cuts[j]) + 1)) for i, j in pairs]
    for _ in range(ROUNDS // 2):
        for k, (i, j) in enumerate(pairs):
            step = LEARNING_RATE * pair_step(i, j)[1]
            pair_tables[k] += step
            total += step[coarse[i], coarse[j]]
    return AdditiveModel(intercept, cuts, tables, pair_cuts, pairs, pair_tables)


def learn(training: DataFrame) -> AdditiveModel:
    """Fit on ``training`` (text, label 0 or 1), a bounded table whose features fit on the driver."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [text_features(text or "") for text in batch["text"]], "label": batch["label"]})

    rows = training.select("text", "label").mapInPandas(measured, "features array<double>, label int").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(dtype=float))


def quality(model: AdditiveModel, text: Column) -> Column:
    """Probability of good quality per text; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(value or "") for value in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(model.probability(features))

    return scored(text)
