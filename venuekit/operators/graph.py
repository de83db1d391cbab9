"""Graph operators over the combined-room relation.

Nodes are (property, room) pairs and edges never cross properties, so the
property is part of every join key and a large property's graph is spread
over many tasks by its room ids.

Both algorithms iterate joins until a fixed point. Each round's result is
checkpointed to the shared checkpoint folder, which cuts the lineage so a
lost executor recomputes at most one round, and keeps plans small.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partitions of all reached pairs, for each core.
PARTITIONS_A_CORE = 2


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (g, lo, hi) with lo < hi, without repeats."""
    return edges.where(F.col("a") != F.col("b")).select(
        "g", F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")
    ).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """True when two (g, lo, hi) edge sets are equal, decided by one job: a
    full outer join keeping the edges found on one side only."""
    keys = ["g", "lo", "hi"]
    one_sided = a.select(*keys, F.lit(True).alias("_a")).join(
        b.select(*keys, F.lit(True).alias("_b")), keys, "full_outer").where(
        F.col("_a").isNull() | F.col("_b").isNull())
    return one_sided.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (g, a, b).

    ``g`` is a partition key (components never span two values of it). The
    result has one row per node that has an edge to a different node:
    (g, node, component), where component is the smallest node of its
    component. Uses the alternating large-star / small-star rounds of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    every round emits at most one edge per input edge, so no step builds all
    pairs of a component, and the number of rounds grows with the log of the
    component size."""
    e = _checkpointed(_normalised(edges))
    while True:
        # large star: every node links its larger neighbours to its smallest
        # neighbour (or itself)
        both = e.select("g", F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
            e.select("g", F.col("hi").alias("u"), F.col("lo").alias("v"))
        )
        low = both.groupBy("g", "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, ["g", "u"]).where(F.col("v") > F.col("u")).select(
            "g", F.col("v").alias("a"), F.col("m").alias("b")
        )
        e1 = _normalised(large)
        # small star: every node links itself and its smaller neighbours to the
        # smallest of them
        smin = e1.groupBy("g", "hi").agg(F.min("lo").alias("m"))
        small = e1.join(smin, ["g", "hi"]).select("g", F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
            smin.select("g", F.col("hi").alias("a"), F.col("m").alias("b"))
        )
        e2 = _checkpointed(_normalised(small))
        converged = _same_edges(e, e2)
        e = e2
        if converged:
            break
    # converged: every component is a star around its smallest node
    centres = e.groupBy("g", "lo").agg(F.lit(1).alias("_"))
    return e.select("g", F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        centres.select("g", F.col("lo").alias("node"), F.col("lo").alias("component"))
    )


def _together(rounds: list[DataFrame]) -> DataFrame:
    """The rows of all rounds in as many partitions as the cluster has use for,
    however many rounds there were."""
    cores = rounds[0].sparkSession.sparkContext.defaultParallelism
    return functools.reduce(DataFrame.unionByName, rounds).coalesce(PARTITIONS_A_CORE * cores)


def reachability(edges: DataFrame) -> DataFrame:
    """All (g, src, dst, depth) with dst reachable from src along directed
    edges (g, src, dst), dst != src, depth the least number of edges.

    Breadth-first: each round extends only the pairs first reached in the
    previous round, so every pair is produced once and cycles end when no new
    pair appears. Each round's new pairs are checkpointed; the pairs reached
    so far are the union of those checkpoints, so no round rewrites them. The
    joins are merge joins: a broadcast would pass through Spark's driver anew in
    every round."""
    step = edges.where(F.col("src") != F.col("dst")).select("g", "src", "dst").distinct()
    step = _checkpointed(step)
    frontier = step.withColumn("depth", F.lit(1))
    rounds = [frontier]
    depth = 1
    while True:
        depth += 1
        reached = _together(rounds).select("g", "src", "dst")
        nxt = (
            frontier.select("g", "src", F.col("dst").alias("via"))
            .join(step.select("g", F.col("src").alias("via"), F.col("dst").alias("dst")).hint("merge"), ["g", "via"])
            .where(F.col("dst") != F.col("src"))
            .select("g", "src", "dst")
            .distinct()
            .join(reached.hint("merge"), ["g", "src", "dst"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = _checkpointed(nxt)
        if nxt.limit(1).count() == 0:
            break
        rounds.append(nxt)
        frontier = nxt
    return _together(rounds)
