"""What the classifiers share: a bounded labelled sample and a logistic fit."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int,
                    alike: int = 1) -> DataFrame:
    """doc_id, text and ``label`` of at most ``limit`` rows of ``labels`` that
    are ``usable``, drawn by a hash of their id.

    Near copies would count one text, and one wrong label, many times: of
    documents that share the ``alike`` smallest hashes over their word triples,
    only the one with the smallest id is returned. With ``alike`` above 1, a
    shared phrase doesn't pass for a copy, and copies with different labels
    both stay. Rows without text or label are left out."""
    drawn = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias(label))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    # at most ``limit`` short rows
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    triples = "transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
    least = F.expr(f"array_min({triples})") if alike == 1 else F.struct(
        F.expr(f"slice(array_sort(array_distinct({triples})), 1, {alike})"), label)
    return (
        rows.withColumn("words", F.split(F.lower("text"), r"\s+")).withColumn("family", least).drop("words")
        .groupBy("family").agg(F.min_by(F.struct("doc_id", "text", label), "doc_id").alias("row"))
        .select("row.*")
    )


def logistic(x: np.ndarray, y: np.ndarray, count: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Intercept and slope of P(y = 1 | x), by Newton steps with a weak ridge;
    ``count`` tells how many cases each row stands for."""
    if not len(y):
        return -3.0, 1.0
    features = np.stack([np.ones(len(x)), x], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        slope = features.T @ (count * (y - p)) - 0.1 * weights
        curve = (features * (count * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return float(weights[0]), float(weights[1])
