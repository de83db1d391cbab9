"""Nesting child feeds under their parent rows.

Children are packed as structs, grouped into one sorted array per parent key
and left-joined to the parents. Grouping and joining use the same keys, so the
aggregated children come out hash-partitioned the way the join needs them and
the join adds no extra shuffle on that side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.functions import casts

PART_ELEMENT = "functionRoomParts"
SETUP_ELEMENT = "functionRoomSetupTypes"


def part_struct() -> Column:
    """{functionRoomId, functionRoomName} of a cleaned part line."""
    return F.struct(
        F.col("basefunctionroomid").alias("functionRoomId"),
        F.col("basefunctionroomname").alias("functionRoomName"),
    )


def setup_struct() -> Column:
    """{name, description, integer capacity} of a cleaned setup line."""
    return F.struct(
        F.col("functionroomsetuptypename").alias("functionRoomSetupTypeName"),
        F.col("functionroomdescription").alias("functionRoomSetupTypeDescription"),
        casts.to_int(F.col("setuptypecapacity")).alias("setUpTypeCapacity"),
    )


def struct_parts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parent key plus one part element per cleaned part line."""
    return df.select(*keys, part_struct().alias(PART_ELEMENT))


def struct_setups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parent key plus one setup element per cleaned setup line."""
    return df.select(*keys, setup_struct().alias(SETUP_ELEMENT))


def collect_children(
    df: DataFrame, keys: Sequence[str], element: str, count: str | None = None
) -> DataFrame:
    """One row per parent key with all its elements, repeats kept.

    The array is sorted (fields in order, NULL first, strings by code point)
    so the result does not depend on how rows were shuffled. A single parent's
    children must fit in one row; the grouping itself is distributed."""
    aggs = [F.sort_array(F.collect_list(element)).alias(element)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def attach(parent: DataFrame, children: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join on ``keys``: parents without children get NULL, children
    without a parent vanish, NULL keys never match."""
    return parent.join(children, list(keys), "left")


def consolidate(
    headers: DataFrame,
    children: Sequence[DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Fold of left joins of already grouped child arrays onto the headers.

    Each child is aggregated to one row per key before joining, so children of
    different feeds never multiply each other."""
    out = headers
    for child in children:
        out = attach(out, child, keys)
    return out
