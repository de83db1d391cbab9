"""Unbroken periods from overlapping and touching ones.

Periods are closed intervals at one-second resolution, ``first`` to ``last``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row (keys, first, last) per key and maximal unbroken period: periods
    that overlap, or of which one starts the second after the other ends, are
    one. Repeats are dropped before the shuffle."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > F.col("_reached") + F.expr("interval 1 second"), F.lit(True))
    return (
        periods.select(*keys, "first", "last").distinct()
        .withColumn("_reached", reached).withColumn("_period", F.count_if(starts).over(order))
        .groupBy(*keys, "_period").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_period")
    )


def spread_periods(own: DataFrame, parts: DataFrame) -> DataFrame:
    """Periods (g, node, first, last) of every node and of all nodes that it
    contains, at any depth, merged.

    ``own`` has each node's own periods, ``parts`` the direct containment (g,
    node, part), which may have cycles. In each round, only periods that are
    new or have grown pass on to the nodes around them, and they are merged on
    arrival. So a node never holds more than its unbroken periods, however many
    others it contains, and a cycle ends once its periods no longer grow."""
    keys, fields = ["g", "node"], ["g", "node", "first", "last"]
    parts = parts.select("g", "node", "part").distinct().checkpoint()
    covered = merge_periods(own, keys).select(fields).checkpoint()
    grown = covered
    while not grown.isEmpty():
        received = parts.join(grown.withColumnRenamed("node", "part"), ["g", "part"]).select(fields)
        merged = merge_periods(covered.union(received), keys).select(fields).checkpoint()
        grown = merged.join(covered, fields, "left_anti")
        covered = merged
    return covered
