"""Landed tables: one parquet dataset per table name inside a folder."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Column pruning and filters applied later reach the parquet scan. With
    ``spread``, an input that the scan splits into fewer partitions than the
    cluster's default parallelism (a small table in one file or row group)
    is spread round-robin over that many partitions, so the CPU-heavy
    per-row cleaning runs on every core. Inputs that already yield enough
    splits, as large tables do, are returned as scanned: no shuffle."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if there is no such path. Any
    other failure to read it is raised: it must not pass for an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# Persistent tables kept as versioned parquet folders. Layout below a root:
#   <root>/data/version=<n>/attempt=<token>/   one folder per write attempt
#   <root>/_versions/                         (version, attempt) of each completed write
# A new version goes to a fresh attempt folder and is recorded in the version
# table only after the write has committed. Nothing is rewritten or deleted: a
# failed write leaves an unrecorded folder that no reader sees, and the next
# write uses a new attempt folder. Two writes of one version at the same time
# are both recorded; readers take the rows of both. Finding the
# newest version reads the small version table, not the data.


def _latest(spark: SparkSession, root: str) -> tuple[int, list[str]] | None:
    """The newest version and its writes, one for each writer at that time."""
    versions = read_if_exists(spark, f"{root.rstrip('/')}/_versions")
    if versions is None:
        return None
    row = versions.groupBy("version").agg(F.sort_array(F.collect_set("attempt")).alias("attempts")).orderBy(
        F.desc("version")).first()
    return None if row is None else (int(row["version"]), row["attempts"])


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version, or None for a new table."""
    newest = _latest(spark, root)
    return None if newest is None else newest[0]


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of a versioned table, or None if it has none."""
    newest = _latest(spark, root)
    if newest is None:
        return None
    version, attempts = newest
    return spark.read.parquet(*(f"{root.rstrip('/')}/data/version={version}/attempt={a}" for a in attempts))


def write_next_version(spark: SparkSession, root: str, df: DataFrame, version: int | None = None) -> int:
    """Write ``df`` as the next version of the table (or as ``version``) and
    return its number."""
    if version is None:
        version = (latest_version(spark, root) or 0) + 1
    # a letter first keeps the token a string when folder names are read back
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/data/version={version}/attempt={attempt}")
    spark.createDataFrame([(version, attempt)], "version long, attempt string").write.mode("append").parquet(
        f"{root.rstrip('/')}/_versions")
    return version
