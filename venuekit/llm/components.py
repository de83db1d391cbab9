"""Connected components of links between rows, at any size and skew."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_ids(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b);
    component is the smallest node of its component.

    Every node takes the smallest label among its own and its neighbours', then
    the label of its label, until no label changes. Labels are only joined and
    reduced to minima, so a node with very many links is spread over tasks.
    Each step is checkpointed: a lost executor costs one step."""
    links = links.where("a != b").select("a", "b")
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")).checkpoint()
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:  # labels only fall
            return labels
        total = now
        near = both.join(labels, both["a"] == labels["node"]).groupBy(F.col("b").alias("node")).agg(
            F.min("component").alias("component"))
        labels = near.union(labels).groupBy("node").agg(F.min("component").alias("component")).checkpoint()
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = labels.join(up, "component").select("node", F.col("above").alias("component")).checkpoint()


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest id in its
    component; ``ids`` must ascend."""
    root = np.full(len(ids), -1)
    for start in range(len(ids)):
        if root[start] >= 0:
            continue
        front = np.array([start])
        root[start] = start
        while len(front):
            reached = linked[front].any(axis=0) & (root < 0)
            root[reached] = start
            front = np.flatnonzero(reached)
    return ids[root]
