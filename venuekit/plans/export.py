"""Envelope steps and the room export jobs."""

import datetime as _dt
import functools

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.operators import conform, envelope
from venuekit.operators.export import (
    clean_headers,
    consolidated_rooms,
    export_records,
    typed_headers,
)
from venuekit.operators.runs import assign_runs
from venuekit.plans import common
from venuekit.sources import delimited
from venuekit.sources.publish import publish_partitions, writing_folder
from venuekit.sources.scratch import checkpoint_root, fresh_folder
from venuekit.sources.tables import read_if_exists

LOAD_NAMES = tuple(t for _, t in conform.LOAD_COLUMNS)


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and property code, uuid and sync type zipped by position."""
    return envelope.run_parameters(common.settings(spark, data_dir)).select(
        "run_id", "property_code", "uuid", "sync_type"
    )


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header row of a run with its tenant's sync type and uuid."""
    h, _, _, s = common.feeds_of_all_runs(spark, data_dir)
    typed = typed_headers(h)
    out = envelope.lookup_with_default(typed, envelope.run_parameters(s))
    return out.select("run_id", "propertycode", "functionRoomId", "sync_type", "uuid")


def json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consolidated room serialised as its JSON document."""
    h, p, s, _ = common.feeds_of_all_runs(spark, data_dir)
    rooms = consolidated_rooms(h, p, s)
    return rooms.select("run_id", "propertycode", "functionRoomId", envelope.json_document().alias("json"))


def stamp_constants(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Load constants stamped on every header row."""
    typed = conform.conform(clean_headers(common.headers(spark, data_dir)), conform.ROOM_FIELDS, ("feed_file",))
    return envelope.stamp_constants(typed, label).select(
        "feed_file", "functionRoomId", "status", "json_type", "create_id", "update_id"
    )


def build_envelope(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Each room document wrapped in its load envelope."""
    h, p, s, settings = common.feeds_of_all_runs(spark, data_dir)
    env = envelope.build_envelope(consolidated_rooms(h, p, s), envelope.run_parameters(settings), label)
    return env.select("run_id", "sync_type", "json_blob", "propertycode", "functionRoomId", "status",
                      "create_id", "update_id", "json_type", "uuid")


def rename_for_load(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Envelope columns renamed to the nine load columns (run_id in front)."""
    h, p, s, settings = common.feeds_of_all_runs(spark, data_dir)
    return export_records(h, p, s, settings, label)


def output_folder_names(settings: DataFrame) -> DataFrame:
    """Per run, the load folder name function_<first uuid>_<Mon-dd-yy>, dated
    by the run's request. Runs that would share a name get _<run_id> appended."""
    name = F.concat(F.lit("function_"), F.split("uuid", ",").getItem(0), F.lit("_"),
                    F.date_format(F.to_date("requested_at"), "MMM-dd-yy"))
    runs = settings.select(F.col("run_id").alias("_run"), name.alias("output"))
    shared = runs.groupBy("output").count().where("count > 1").select("output", F.lit(True).alias("_shared"))
    return runs.join(shared, "output", "left").select(
        "_run", F.when(F.col("_shared"), F.concat_ws("_", "output", "_run")).otherwise(F.col("output")).alias("output"))


# Rows per load file when a run's folder is split into several files.
ROWS_PER_FILE = 1_000_000


def write_run_folders(records: DataFrame, names: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write load records as one headed caret-delimited folder per run
    (``<root>/<load folder name>/``) in one distributed write. ``names`` has
    the runs' folder names (``output_folder_names`` of all run settings).

    Rows are shuffled on (run, slice): a run gets one slice per
    ``rows_per_file`` rows, so a small run is one file written by one task
    and a very large run is split over several tasks and files instead of
    landing in a single task. The folders take their names once all are
    written; a folder of an earlier export makes way."""
    spark = records.sparkSession
    sizes = records.groupBy("RUN_ID").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_slices"))
    runs = sizes.join(names, sizes["RUN_ID"] == names["_run"]).select("RUN_ID", "_slices", "output")
    named = records.join(runs, "RUN_ID").withColumn(
        "_slice", F.pmod(F.xxhash64(*records.columns), F.col("_slices")))
    written = writing_folder(f"{root}/runs")
    delimited.write_folders(named.drop("RUN_ID", "_slices"), "output", written, delimited.LOAD_SEPARATOR, "\\", part="_slice")
    publish_partitions(spark, written, "output", root)


def export_runs(
    headers: DataFrame, parts: DataFrame, setups: DataFrame, settings: DataFrame, names: DataFrame, root: str,
    label: str = envelope.DEFAULT_LABEL,
) -> tuple[DataFrame | None, dict[int, str]]:
    """Export the runs of ``settings`` from raw feed rows, one load folder each.

    Returns the written records (RUN_ID first), or None if there are none, and
    the error of each run that failed. All runs are exported together. Should
    that fail, each half is exported by itself, and so on, until the runs that
    cannot be exported stand alone: they don't block the others."""
    feeds = [assign_runs(feed, settings, kind) for feed, kind in ((headers, "header"), (parts, "parts"), (setups, "setup"))]
    try:
        # computed once: the checkpoint in the shared folder feeds both the
        # load folders and the returned rows
        records = export_records(*feeds, settings, label).withColumnRenamed("run_id", "RUN_ID").checkpoint()
        write_run_folders(records, names, root)
        return records, {}
    except (PySparkException, Py4JJavaError) as error:
        bounds = settings.agg(F.min("run_id"), F.max("run_id"), F.percentile_approx("run_id", 0.5)).first()
        if bounds[0] == bounds[1]:
            return None, {bounds[0]: str(error).splitlines()[0]}
        middle = min(bounds[2], bounds[1] - 1)
    halves = [export_runs(headers, parts, setups, settings.where(side), names, root, label)
              for side in (F.col("run_id") <= middle, F.col("run_id") > middle)]
    written = [records for records, _ in halves if records is not None]
    return functools.reduce(DataFrame.union, written) if written else None, halves[0][1] | halves[1][1]


def with_file_slices(df: DataFrame, folder_col: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Adds ``_slice``: each folder gets one slice per ``rows_per_file`` rows,
    and a row's slice comes from a hash of the row. Shuffling on (folder,
    slice) writes a small folder as one file from one task and spreads a very
    large folder over several tasks and files. ``df`` is read twice (sizes,
    then rows), so pass a checkpointed or cheap DataFrame."""
    sizes = df.groupBy(folder_col).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_slices"))
    return df.join(sizes, folder_col).withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), F.col("_slices"))).drop("_slices")


def room_export_all_runs(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL,
                         output_root: str | None = None) -> DataFrame:
    """Load records of every run at once, each row enriched by its own run,
    written as one caret-delimited folder per run below ``<output_root>/output``;
    returns the records written (RUN_ID first). A run that fails is named in an
    error after all others are written."""
    checkpoint_root(spark)
    s = common.settings(spark, data_dir)
    root = output_root or fresh_folder(spark, "room_export_all_runs")
    records, failed = export_runs(common.headers(spark, data_dir), common.parts(spark, data_dir),
                                  common.setups(spark, data_dir), s, output_folder_names(s), f"{root}/output", label)
    if failed:
        raise RuntimeError(f"runs not exported: {failed}")
    return records


def all_run_records(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Load records of every run (RUN_ID first), without writing them."""
    h, p, s, settings = common.feeds_of_all_runs(spark, data_dir)
    return export_records(h, p, s, settings, label).withColumnRenamed("run_id", "RUN_ID")


def room_export_strict(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Load records of every run (RUN_ID first) with corrected windows: an
    always-available room has no window, an open-start room gets the window
    after its end, and a window past the calendar's end is dropped.
    Everything else equals the room export."""
    h, p, s, settings = common.feeds_of_all_runs(spark, data_dir)
    return export_records(h, p, s, settings, label, strict_windows=True).withColumnRenamed("run_id", "RUN_ID")


def room_export_records(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    label: str = envelope.DEFAULT_LABEL,
    legacy: bool = False,
) -> DataFrame:
    """Load records of one run (default: the run with the largest header
    file), read only from that run's three files."""
    rid = common.busiest_run(spark, data_dir) if run_id is None else run_id
    h, p, s, settings = common.feeds_of_run(spark, data_dir, rid)
    return export_records(h, p, s, settings, label, legacy=legacy).drop("run_id")


def room_export_legacy(
    spark: SparkSession, data_dir: str, run_id: int | None = None, label: str = envelope.DEFAULT_LABEL,
    output_root: str | None = None,
) -> DataFrame:
    """One run exported with the original joins on room id alone, written as
    one headed caret-delimited file like the room export; returns the
    written records."""
    rid = common.busiest_run(spark, data_dir) if run_id is None else run_id
    if rid is None:
        return room_export_records(spark, data_dir, label=label, legacy=True)
    row = common.run_settings_row(spark, data_dir, rid)
    records = room_export_records(spark, data_dir, rid, label, legacy=True)
    root = output_root or fresh_folder(spark, "room_export_legacy")
    target = f"{root}/output/{output_name(row['uuid'].split(',')[0], row['requested_at'].date())}"
    delimited.sink_delimited(records, target)
    return delimited.read_load_file(spark, target, LOAD_NAMES)


def output_name(first_uuid: str, run_date: _dt.date) -> str:
    """Load folder name: function_<first uuid>_<Mon-dd-yy>."""
    return f"function_{first_uuid}_{run_date.strftime('%b-%d-%y')}"


def sink_delimited(spark: SparkSession, data_dir: str, run_id: int | None = None,
                   label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Write one run's load records as one caret-delimited file and read the
    file back with the writer's dialect."""
    records = room_export_records(spark, data_dir, run_id, label)
    target = fresh_folder(spark, "sink_delimited")
    delimited.sink_delimited(records, target)
    return delimited.read_load_file(spark, target, LOAD_NAMES)


def export_per_property(
    spark: SparkSession, data_dir: str, run_id: int | None = None, label: str = envelope.DEFAULT_LABEL,
    output_root: str | None = None,
) -> DataFrame:
    """One run's load records written as one folder per property (the folder
    name holds the property's uuid); returns the record count per property."""
    rid = common.busiest_run(spark, data_dir) if run_id is None else run_id
    h, p, s, settings = common.feeds_of_run(spark, data_dir, rid)
    root = output_root or fresh_folder(spark, "export_per_property")
    # read twice below (folder sizes, then rows): computed once and
    # checkpointed to the shared folder
    records = export_records(h, p, s, settings, label).drop("run_id").checkpoint(eager=True)
    tenants = records.withColumn("tenant", F.concat_ws("_", F.coalesce("PROPERTY_CODE", F.lit("none")), "UUID"))
    files = with_file_slices(tenants, "tenant").repartition("tenant", "_slice").drop("_slice")
    delimited.load_writer(files).partitionBy("tenant").csv(root)
    written = delimited.read_load_file(spark, root, LOAD_NAMES)
    return written.groupBy("PROPERTY_CODE", "UUID").agg(F.count(F.lit(1)).alias("records")).select(
        "PROPERTY_CODE", "UUID", "records"
    )


def export_run_files(
    spark: SparkSession,
    header_file: str,
    parts_file: str,
    setup_file: str,
    property_code: str,
    uuid: str,
    sync_type: str,
    output_root: str,
    run_date: _dt.date,
    label: str = envelope.DEFAULT_LABEL,
    run_id: int = 0,
    rerun: bool = False,
) -> DataFrame:
    """The export job over files: read the run's three headed pipe-delimited
    feeds as strings, export them, write one headed caret-delimited file to
    ``<output_root>/output/function_<first uuid>_<Mon-dd-yy>``, and append the
    three inputs to the consumed-inputs table ``<output_root>/consumed_inputs``.
    Inputs are never deleted. An earlier load folder of that name makes way
    once the new one is complete. Inputs that the table lists as consumed are
    refused unless ``rerun`` is set.

    ``property_code``, ``uuid`` and ``sync_type`` are the run's comma lists.
    Returns the written load records, read back."""
    tag = F.lit(run_id).cast("bigint").alias("run_id")
    consumed_inputs = f"{output_root.rstrip('/')}/consumed_inputs"
    before = read_if_exists(spark, consumed_inputs)
    if before is not None and not rerun:
        again = before.where(F.col("path").isin(header_file, parts_file, setup_file)).select("path").first()
        if again is not None:
            raise ValueError(f"{again['path']} was exported before; set rerun to export it again")

    def feed(path: str) -> DataFrame:
        return delimited.scan_delimited(spark, path).select(tag, "*", F.lit(path).alias("feed_file"))

    settings = spark.createDataFrame(
        [(run_id, property_code, uuid, sync_type)], "run_id long, property_code string, uuid string, sync_type string")
    records = export_records(feed(header_file), feed(parts_file), feed(setup_file), settings, label).drop("run_id")
    target = f"{output_root.rstrip('/')}/output/{output_name(uuid.split(',')[0], run_date)}"
    delimited.sink_delimited(records, target, replace=True)
    consumed = spark.createDataFrame(
        [(run_id, kind, path, run_date) for kind, path in
         (("header", header_file), ("parts", parts_file), ("setup", setup_file))],
        "run_id long, kind string, path string, run_date date")
    consumed.write.mode("append").parquet(consumed_inputs)
    return delimited.read_load_file(spark, target, LOAD_NAMES)
