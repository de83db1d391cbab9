"""Exactly-once output of ``foreachBatch`` sinks that never overwrites or
removes anything.

Layout below an output root:

* ``<root>/data/batch_id=<n>/attempt=<token>/``: one folder per write attempt;
* ``<root>/_commits/``: one row (batch_id, attempt) per completed write.

A batch is written to a fresh attempt folder, and only after that write has
committed is its row appended to the commit table. A batch replayed after a
restart finds its commit and skips the write. An attempt that failed is never
recorded, so readers never see its files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.sources.tables import read_if_exists


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root.rstrip('/')}/_commits")


def committed_folder(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder of the committed write of ``batch_id``, or None."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = commits.where(F.col("batch_id") == F.lit(batch_id)).agg(F.min("attempt").alias("a")).first()
    if row is None or row["a"] is None:
        return None
    return f"{root.rstrip('/')}/data/batch_id={batch_id}/attempt={row['a']}"


def write_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's rows exactly once; returns the folder that
    holds them (the earlier folder when the batch was already written)."""
    done = committed_folder(spark, root, batch_id)
    if done is not None:
        return done
    # a letter first keeps the token a string when folder names are read back
    attempt = f"a{uuid.uuid4().hex}"
    folder = f"{root.rstrip('/')}/data/batch_id={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").write.mode("append").parquet(
        f"{root.rstrip('/')}/_commits")
    return folder


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of every committed batch with their ``batch_id``; None before the
    first commit. Uncommitted attempts are excluded by a semi-join on the
    partition columns, which Spark can use to skip their files."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    data = spark.read.parquet(f"{root.rstrip('/')}/data")
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")
