"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and the mean of those of the lines
beside it give its log-odds; a chain weight rewards neighbours with equal
labels. Forward-backward gives each line's marginal probability of being good,
and the mean of these, weighted by the lines' lengths, is taken for the
document. A logistic curve fitted to the labels turns it into the probability
that the document is good.

``fit`` learns from documents with a known label, which all their lines take.
Null and empty texts count as one empty line.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.llm.labelled import logistic

#: Labelled documents to fit on, at most, and the lines of the longest of them.
TRAINING_DOCUMENTS = 6_000
TRAINING_LINES = 100

STEPS = 300
RATE = 0.05
RIDGE = 1e-3

SYMBOLS = "#*$%&|<>!{}=_~^"
FEATURES = 8


def line_features(lines: list[str]) -> np.ndarray:
    """One row of features a line: length, symbols, capitals, distinct words,
    repetition of an earlier line, word length and digits."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        n = len(words)
        again = n > 0 and line in seen
        seen.add(line)
        if not n:
            rows.append((1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0))
            continue
        distinct = len(set(words))
        rows.append((
            1.0,
            min(2.0, sum(map(line.count, SYMBOLS)) / n),
            sum(map(str.isupper, words)) / n,
            # long lines repeat short words, so the expected share falls with length
            min(1.5, distinct / n ** 0.9),
            float(again),
            min(3.0, len(line) / n / 6),
            min(1.0, sum(map(str.isdigit, words)) / n),
            1 / (1 + n),
        ))
    own = np.array(rows)
    beside = np.zeros_like(own)
    beside[1:] += own[:-1]
    beside[:-1] += own[1:]
    beside /= np.maximum(1, beside[:, :1])
    return np.concatenate([own, beside], axis=1)


def carry(x, stay: float):
    """Log-odds that a line's neighbour with log-odds ``x`` hands on."""
    return np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)


class QualityModel(NamedTuple):
    weights: np.ndarray
    stay: float
    intercept: float = 0.0
    slope: float = 1.0

    def marginals(self, lines: list[str]) -> np.ndarray:
        """Each line's probability of being good."""
        own = (line_features(lines) @ self.weights).tolist()
        stay, last = self.stay, len(own) - 1
        forward, backward = own[:], [0.0] * len(own)
        for at in range(1, len(own)):
            forward[at] += handed(forward[at - 1], stay)
        for at in range(last - 1, -1, -1):
            backward[at] = handed(own[at + 1] + backward[at + 1], stay)
        return 1 / (1 + np.exp(-np.clip(np.add(forward, backward), -50, 50)))

    def log_odds(self, text: str | None) -> float:
        """Log-odds of the length-weighted mean of the marginals."""
        lines = (text or "").split("\n")
        lengths = np.array([len(line) + 1 for line in lines], float)
        mean = float(self.marginals(lines) @ lengths / lengths.sum())
        return math.log((mean + 1e-6) / (1 - mean + 1e-6))

    def quality(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * self.log_odds(text)))))


def handed(x: float, stay: float) -> float:
    """``carry`` of one number."""
    if x > 40:
        return stay
    if x < -40:
        return -stay
    e, s = math.exp(x), math.exp(stay)
    return math.log((e * s + 1) / (e + s))


def fit(sample: DataFrame, label: str = "quality") -> QualityModel:
    """Fit on a bounded sample with ``text`` and a 0/1 ``label`` by gradient
    ascent of the chains' likelihood. Documents above ``TRAINING_LINES`` lines
    are left out of the fit. An empty sample gives 0.5 to every text."""

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([line_features(t.split("\n")).ravel() for t in batch], dtype=object)

    short = sample.where(F.size(F.split("text", "\n")) <= TRAINING_LINES)
    rows = short.select("doc_id", "text", features("text").alias("x"), F.col(label).alias("y")).orderBy("doc_id").toPandas()
    if rows.empty:
        return QualityModel(np.zeros(2 * FEATURES), 0.0)
    docs = [np.reshape(x, (-1, 2 * FEATURES)) for x in rows["x"]]
    sizes = np.array([len(d) for d in docs])
    x = np.zeros((sizes.max(), len(docs), 2 * FEATURES))
    for k, d in enumerate(docs):
        x[: len(d), k] = d
    real = np.arange(len(x))[:, None] < sizes
    y = rows["y"].to_numpy(float)
    model = train(x, y, real)
    intercept, slope = logistic(rows["text"].map(model.log_odds).to_numpy(float), y)
    return model._replace(intercept=intercept, slope=slope)


def train(x: np.ndarray, y: np.ndarray, real: np.ndarray) -> QualityModel:
    """x: lines by documents by features; real: which lines exist. A document
    counts once, however many lines it has."""
    share = real / real.sum(axis=0)
    both = real[1:] & real[:-1]
    theta = np.zeros(x.shape[2] + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        weights, stay = theta[:-1], theta[-1]
        own = np.where(real, x @ weights, 0)
        forward, backward = own.copy(), np.zeros_like(own)
        for at in range(1, len(x)):
            forward[at] += carry(forward[at - 1], stay)
        for at in range(len(x) - 2, -1, -1):
            backward[at] = np.where(real[at + 1], carry(own[at + 1] + backward[at + 1], stay), 0)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        left, right = forward[:-1], (own + backward)[1:]
        equal = np.logaddexp(left + right, 0) + stay
        together = np.exp(equal - np.logaddexp(equal, np.logaddexp(left, right)))
        slope = np.append(
            np.einsum("ld,ldf->f", share * (y - good), x),
            (both * share[1:] * (1 - together)).sum()) / len(y) - RIDGE * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta = theta + RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(theta[:-1], float(theta[-1]))


def score(text: Column, model: QualityModel) -> Column:
    """Quality of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.quality(t) for t in batch], dtype=float)

    return quality(text)
