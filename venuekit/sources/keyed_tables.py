"""Persistent tables with one row per key, merged bucket by bucket.

The bucket of a row follows from some of its key columns, such as the property.
A merge reads and writes only the buckets that its rows fall in; all others stay
where earlier merges wrote them. Layout below a root:

* ``<root>/data/attempt=<token>/merge_bucket=<b>/``: what one merge wrote of a bucket;
* ``<root>/_writes/``: for each bucket that a completed merge wrote, its attempt
  and the earlier attempts that this replaces.

A bucket's rows are those of all attempts that no other has replaced. A merge
replaces only what it has read, so of merges at the same time none is lost: both
stand until a later merge reads and replaces both. Nothing is rewritten or
deleted, and a failed merge leaves only folders that no reader sees.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.sources.tables import read_if_exists, read_latest

BUCKET = "merge_bucket"


def standing_writes(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """Bucket -> the attempts that hold its rows."""
    writes = read_if_exists(spark, f"{root.rstrip('/')}/_writes")
    if writes is None:
        return {}
    replaced = writes.select("bucket", F.explode("replaces").alias("attempt"))
    standing = writes.join(replaced, ["bucket", "attempt"], "left_anti")
    return {row["bucket"]: row["attempts"] for row in standing.groupBy("bucket").agg(
        F.sort_array(F.collect_set("attempt")).alias("attempts")).collect()}


def read_buckets(spark: SparkSession, root: str, writes: dict[int, list[str]], buckets: Iterable[int]) -> DataFrame | None:
    """Rows of ``buckets``, or None if none of them was ever written."""
    folders = [f"{root}/data/attempt={attempt}/{BUCKET}={b}" for b in buckets for attempt in writes.get(b, [])]
    return spark.read.parquet(*folders) if folders else None


def merge_into(
    spark: SparkSession, root: str, updates: DataFrame, by: Sequence[str], reduce: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` and return all its rows.

    ``by`` names the key columns that choose the bucket; ``buckets`` must stay
    the same for a table. ``reduce`` brings rows to one per key and must not
    depend on their order, nor on how often it is applied. A table that was
    written as a whole is taken over."""
    root = root.rstrip("/")
    bucket = F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")
    before = standing_writes(spark, root)
    if before:
        touched = [row[0] for row in updates.select(bucket).distinct().collect()]
        current = read_buckets(spark, root, before, touched)
    else:
        current = read_latest(spark, root)
    rows = reduce(updates if current is None else updates.unionByName(current)).withColumn(BUCKET, bucket)
    # a letter first keeps the token a string when folder names are read back
    attempt = f"a{uuid.uuid4().hex}"
    folder = f"{root}/data/attempt={attempt}"
    rows.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(BUCKET).distinct().collect()
    if written:
        log = [(b, attempt, before.get(b, [])) for (b,) in written]
        spark.createDataFrame(log, "bucket int, attempt string, replaces array<string>").coalesce(1).write.mode(
            "append").parquet(f"{root}/_writes")
    after = standing_writes(spark, root)
    merged = read_buckets(spark, root, after, after)
    if merged is None:
        return rows.drop(BUCKET)
    return reduce(merged) if any(len(attempts) > 1 for attempts in after.values()) else merged
