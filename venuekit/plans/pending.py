"""The recurring export: each call exports the runs whose files have landed
since the last one.

A ledger below the output root lists what was exported. A run's inputs count
as consumed once its row is in the ledger, which is written after the load
folders are. So a call that fails is made up for by the next one, and a call
without new files changes nothing. Inputs are never deleted.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuekit.operators import envelope
from venuekit.plans import common
from venuekit.plans.export import export_runs, output_folder_names
from venuekit.sources.scratch import checkpoint_root, fresh_folder
from venuekit.sources.tables import read_if_exists

LEDGER = "run_id long, header_path string, called_at timestamp_ntz, output string, records long"
CALLS = (_dt.datetime(2025, 7, 1), _dt.datetime(2026, 1, 1), _dt.datetime(9999, 1, 1))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The exports so far; a forced one adds a row to that of the first."""
    ledger = read_if_exists(spark, f"{root}/ledger")
    return spark.createDataFrame([], LEDGER) if ledger is None else ledger


def run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run settings with ``ready_at``, the time when the run had been requested
    and all of its files that have rows had landed, and ``chosen``: whether
    it is the first run of its header file."""
    runs = common.settings(spark, data_dir)
    times = [F.col("requested_at").cast("timestamp_ntz")]
    for kind, feed in (("header", common.headers), ("parts", common.parts), ("setup", common.setups)):
        landed = feed(spark, data_dir).groupBy(F.col("feed_file").alias(f"{kind}_path")).agg(
            F.max("loaded_at").cast("timestamp_ntz").alias(f"_{kind}_landed"))
        runs = runs.join(landed, f"{kind}_path", "left")
        times.append(F.col(f"_{kind}_landed"))
    first = F.row_number().over(Window.partitionBy("header_path").orderBy("ready_at", "run_id")) == 1
    return runs.withColumn("ready_at", F.greatest(*times)).withColumn("chosen", first).drop(
        "_header_landed", "_parts_landed", "_setup_landed")


def _export(spark: SparkSession, data_dir: str, root: str, runs: DataFrame, now: _dt.datetime, label: str) -> dict[int, str]:
    """Export ``runs``, note them in the ledger, and return the errors of those that failed."""
    checkpoint_root(spark)
    runs = runs.checkpoint()
    if runs.isEmpty():
        return {}
    names = output_folder_names(common.settings(spark, data_dir))
    records, failed = export_runs(common.headers(spark, data_dir), common.parts(spark, data_dir),
                                  common.setups(spark, data_dir), runs, names, f"{root}/output", label)
    done = runs.where(~F.col("run_id").isin([*failed]))
    if records is not None:
        written = records.groupBy(F.col("RUN_ID").alias("run_id")).agg(F.count(F.lit(1)).alias("records"))
        done.join(written, "run_id", "left").join(names, F.col("run_id") == F.col("_run")).select(
            "run_id", "header_path", F.lit(now).cast("timestamp_ntz").alias("called_at"), "output",
            F.coalesce("records", F.lit(0)).alias("records"),
        ).write.mode("append").parquet(f"{root}/ledger")
    return failed


def export_pending(spark: SparkSession, data_dir: str, root: str, now: _dt.datetime,
                   label: str = envelope.DEFAULT_LABEL) -> dict[int, str]:
    """Export every run that was ready at ``now`` and whose header file no
    earlier call has consumed. If several runs name one header file, only the
    first to be ready is exported. Returns the errors of runs that failed; the
    next call tries them again."""
    runs = run_readiness(spark, data_dir).where(F.col("chosen") & (F.col("ready_at") <= F.lit(now).cast("timestamp_ntz")))
    consumed = read_ledger(spark, root).select("header_path")
    return _export(spark, data_dir, root, runs.join(consumed, "header_path", "left_anti"), now, label)


def export_again(spark: SparkSession, data_dir: str, root: str, run_id: int, now: _dt.datetime, force: bool = False,
                 label: str = envelope.DEFAULT_LABEL) -> None:
    """Export one run. If its header file was consumed before, this is refused
    unless ``force`` is set; then the run's earlier load folder makes way for
    the new one, and no other folder is touched."""
    runs = common.settings(spark, data_dir).where(F.col("run_id") == run_id)
    if not force and not runs.join(read_ledger(spark, root), "header_path", "left_semi").isEmpty():
        raise ValueError(f"the files of run {run_id} were exported before; set force to export them again")
    failed = _export(spark, data_dir, root, runs, now, label)
    if failed:
        raise RuntimeError(f"runs not exported: {failed}")


def export_pending_runs(spark: SparkSession, data_dir: str, calls: tuple[_dt.datetime, ...] = CALLS,
                        output_root: str | None = None) -> DataFrame:
    """Call the export at each of the ascending times ``calls``, and report for
    each run the position of the call that exported it and the number of its
    load records (none: NULL and 0)."""
    root = output_root or fresh_folder(spark, "export_pending_runs")
    for now in calls:
        failed = export_pending(spark, data_dir, root, now)
        if failed:
            raise RuntimeError(f"runs not exported: {failed}")
    ledger = read_ledger(spark, root).groupBy("run_id").agg(
        F.min("called_at").alias("called_at"), F.max_by("records", "called_at").alias("records"))
    position = F.array_position(F.array(*(F.lit(now).cast("timestamp_ntz") for now in calls)), F.col("called_at"))
    return common.settings(spark, data_dir).select("run_id").join(ledger, "run_id", "left").select(
        "run_id", position.cast("int").alias("call_no"), F.coalesce("records", F.lit(0)).alias("records"))
