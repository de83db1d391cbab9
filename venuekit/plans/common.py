"""Table access shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.operators.runs import assign_runs
from venuekit.sources.tables import read_table


def headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_headers")


def parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_parts")


def setups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_setups")


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run settings, read as scanned: one row per run, no per-row work worth
    spreading, and usually broadcast into the joins that use it (spreading a
    small table would only add a shuffle to every plan that reads it)."""
    return read_table(spark, data_dir, "run_settings", spread=False)


def source_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_docs")


def feeds_of_all_runs(spark: SparkSession, data_dir: str):
    """(headers, parts, setups, settings), feed rows tagged with their run."""
    s = settings(spark, data_dir)
    return (
        assign_runs(headers(spark, data_dir), s, "header"),
        assign_runs(parts(spark, data_dir), s, "parts"),
        assign_runs(setups(spark, data_dir), s, "setup"),
        s,
    )


def busiest_run(spark: SparkSession, data_dir: str) -> int | None:
    """Default run for single-run jobs: the run whose header file has the most
    rows (ties: smallest run id), or None without any run. Only one row reaches
    the driver."""
    counts = headers(spark, data_dir).groupBy("feed_file").count()
    s = settings(spark, data_dir)
    row = (
        s.join(counts, s["header_path"] == counts["feed_file"], "inner")
        .orderBy(F.desc("count"), F.asc("run_id"))
        .select("run_id")
        .first()
    )
    if row is None:
        row = s.agg(F.min("run_id").alias("run_id")).first()
    return row["run_id"]


def run_settings_row(spark: SparkSession, data_dir: str, run_id: int):
    """The settings row of one run (one row to the driver)."""
    row = settings(spark, data_dir).where(F.col("run_id") == F.lit(run_id)).first()
    if row is None:
        raise ValueError(f"no run with id {run_id}")
    return row


def feeds_of_run(spark: SparkSession, data_dir: str, run_id: int | None):
    """(headers, parts, setups, settings) of one run; without a run, no rows.

    The file filters are literals, so they reach the parquet scans as pushed
    filters and other runs' row groups can be skipped."""
    paths = ("header_path", "parts_path", "setup_path")
    row = dict.fromkeys(paths) if run_id is None else run_settings_row(spark, data_dir, run_id)
    tag = F.lit(run_id).cast("bigint").alias("run_id")

    def rows(df: DataFrame, path: str) -> DataFrame:
        return df.where(F.col("feed_file") == F.lit(path)).select(tag, "*")

    s = settings(spark, data_dir).where(F.col("run_id") == F.lit(run_id))
    return (
        rows(headers(spark, data_dir), row["header_path"]),
        rows(parts(spark, data_dir), row["parts_path"]),
        rows(setups(spark, data_dir), row["setup_path"]),
        s,
    )
