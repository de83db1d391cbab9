"""Toxic passages by maximum-scoring segments.

Tokens are words and the beginnings of longer words, so that inflected and
compound forms share the evidence of their stem. ``fit`` counts in how many toxic and other labelled
documents each token occurs and turns the counts into log-odds with a Dirichlet
prior that is proportional to the token's overall frequency. A word scores the
log-odds of its most significant token, or a small negative number if it
has none.

``score`` then finds, in one pass over a text, every maximal segment of
positive total score: the toxic passages. A harmless text has such segments by
chance, and the best one grows with the logarithm of the text's length. ``fit``
learns the extreme-value distribution of this maximum on the harmless labelled
texts, so the strongest passage of a text gets the chance that a harmless text
of that length has one like it. A logistic curve fitted to the labelled
documents turns this into a probability.

Null and empty texts have no passages and get the base probability, as do
texts without any significant word. Texts are scored whole, one map over the
rows.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.llm.labelled import logistic

#: Labelled documents to fit on, at most.
TRAINING_DOCUMENTS = 10_000
#: Letters of the beginnings of words that serve as tokens.
STEMS = (3, 4, 5, 6, 7, 8)
#: Significant tokens kept, at most: those with the largest standard score.
VOCABULARY = 20_000
#: Weight of the prior, in documents.
PRIOR = 10.0
#: Least deviation from chance, in standard deviations, for a token to count.
SIGNIFICANT = 5.0
#: Score of a word that tells nothing.
BACKGROUND = -0.05
#: Evidence above this counts as this much: a chance of 1 in 400 is rarer than a wrong label.
CERTAIN = 6.0

WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 300_000


class Passage(NamedTuple):
    """Words ``first`` to ``last`` of a text, counted from 0, and their score."""

    first: int
    last: int
    score: float


class WordScores(dict):
    """word -> score, from token -> (log-odds, standard score)."""

    def __init__(self, tokens: dict[str, tuple[float, float]]):
        super().__init__()
        self.tokens = tokens

    def __missing__(self, word: str) -> float:
        tokens = [word] + [word[:k] + "-" for k in STEMS if len(word) > k]
        known = [self.tokens[t] for t in tokens if t in self.tokens]
        found = max(known, key=lambda x: x[1])[0] if known else BACKGROUND
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def __reduce__(self):
        return WordScores, (self.tokens,)


class Chance(NamedTuple):
    """Extreme-value distribution of the best segment of a harmless text of n
    words: its location is ``base + growth * log(1 + n)``."""

    base: float = 0.0
    growth: float = 0.2
    scale: float = 1.0

    def evidence(self, best: float, words: int) -> float:
        """Minus the log of the chance that the best segment scores this much."""
        excess = (best - self.base - self.growth * math.log1p(words)) / self.scale
        return min(CERTAIN, excess if excess > 30 else -math.log(-math.expm1(-math.exp(-max(excess, -5.0)))))


class ToxicityModel(NamedTuple):
    words: WordScores
    chance: Chance = Chance()
    intercept: float = 0.0
    slope: float = 1.0

    def _scores(self, text: str | None) -> list[float]:
        return list(map(self.words.__getitem__, WORD.findall((text or "").lower())))

    def passages(self, text: str | None) -> list[Passage]:
        """Every maximal scoring segment with a positive score, by text order."""
        scores = self._scores(text)
        return maximal_segments(scores) if scores and max(scores) > 0 else []

    def strongest(self, text: str | None) -> tuple[float, int]:
        """The score of the strongest passage (0 without one) and the number of words."""
        scores = self._scores(text)
        found = maximal_segments(scores) if scores and max(scores) > 0 else []
        return max((p.score for p in found), default=0.0), len(scores)

    def probability(self, text: str | None) -> float:
        evidence = self.chance.evidence(*self.strongest(text))
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * evidence))))


def maximal_segments(scores: list[float]) -> list[Passage]:
    """All maximal scoring segments in linear time: each new positive score is
    a candidate that merges with earlier ones while that makes a better whole."""
    held: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low, high = at, before, total
        while True:
            k = len(held) - 1
            while k >= 0 and held[k][2] >= low:
                k -= 1
            if k < 0 or held[k][3] >= high:
                break
            first, low = held[k][0], held[k][2]
            del held[k:]
        held.append((first, at, low, high))
    return [Passage(first, last, high - low) for first, last, low, high in held]


def token_scores(sample: DataFrame, label: str) -> dict[str, tuple[float, float]]:
    """Significant tokens with their log-odds of standing in a toxic document
    and their deviation from chance."""
    toxic = F.col(label) == 1
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    tokens = F.array_distinct(F.flatten(F.array(*(
        "words", *(F.expr(f"transform(filter(words, w -> char_length(w) > {k}), w -> left(w, {k}) || '-')")
                   for k in STEMS)))))
    counts = (
        # explode() would add a filter that computes the tokens twice
        sample.select(label, words.alias("words")).select(label, F.explode_outer(tokens).alias("token"))
        .groupBy("token").agg(F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good"))
        .where("bad + good >= 3")
    )
    sizes = sample.agg(F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good")).first()
    if not sizes["bad"] or not sizes["good"]:
        return {}
    share = (F.col("bad") + F.col("good")) / (sizes["bad"] + sizes["good"])
    bad, good = F.col("bad") + PRIOR * share, F.col("good") + PRIOR * share
    odds = F.log(bad / (sizes["bad"] + PRIOR + 1 - bad)) - F.log(good / (sizes["good"] + PRIOR + 1 - good))
    # root of the likelihood ratio: it also trusts tokens that no harmless document has
    all_bad, all_good = (sizes[c] / (sizes["bad"] + sizes["good"]) for c in ("bad", "good"))
    parts = [F.coalesce(F.col(c) * F.log(F.col(c) / ((F.col("bad") + F.col("good")) * part)), F.lit(0.0))
             for c, part in (("bad", all_bad), ("good", all_good))]
    deviation = F.sqrt(2 * F.greatest(F.lit(0.0), parts[0] + parts[1]))
    kept = (
        counts.select("token", odds.alias("odds"), deviation.alias("deviation"))
        .where(F.col("deviation") >= SIGNIFICANT)
        .orderBy(F.desc("deviation"), "token").limit(VOCABULARY)
    )
    return {r["token"]: (r["odds"], r["deviation"]) for r in kept.collect()}


def fit_chance(best: np.ndarray, words: np.ndarray) -> Chance:
    """Fit to the best segments of harmless texts. The highest twentieth is left
    out, as some of these texts may be labelled wrongly."""
    if len(best) < 100:
        return Chance()
    length = np.log1p(words)
    usual = best <= np.quantile(best, 0.95)
    growth, base = np.polyfit(length[usual], best[usual], 1) if np.ptp(length[usual]) else (0.0, 0.0)
    middle, high = np.quantile(best - base - growth * length, [0.5, 0.95])
    # quantiles of the standard distribution
    at_middle, at_high = -np.log(-np.log([0.5, 0.95]))
    scale = max(0.1, (high - middle) / (at_high - at_middle))
    return Chance(float(base + middle - scale * at_middle), float(growth), float(scale))


def fit(sample: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample with ``text`` and a 0/1 ``label``. Without rows
    of both labels, the model gives every text the share of toxic rows."""
    sample = sample.checkpoint()
    plain = ToxicityModel(WordScores(token_scores(sample, label)))

    @F.pandas_udf("best double, words long")
    def strongest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([plain.strongest(t) for t in batch], columns=["best", "words"])

    rows = sample.select(strongest("text").alias("x"), F.col(label).cast("double").alias("y")).select("x.*", "y").toPandas()
    harmless = rows[rows["y"] == 0]
    chance = fit_chance(harmless["best"].to_numpy(), harmless["words"].to_numpy())
    evidence = np.array([chance.evidence(best, words) for best, words in zip(rows["best"], rows["words"])])
    intercept, slope = logistic(evidence, rows["y"].to_numpy())
    return plain._replace(chance=chance, intercept=intercept, slope=slope)


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that each text is toxic."""

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.probability(t) for t in batch], dtype=float)

    return probability(text)


def passages(text: Column, model: ToxicityModel) -> Column:
    """The toxic passages of each text: first word, last word and score."""

    @F.pandas_udf("array<struct<first:int,last:int,score:double>>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[p._asdict() for p in model.passages(t)] for t in batch], dtype=object)

    return found(text)
