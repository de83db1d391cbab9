"""Room state jobs: current rooms, version history, changes between
extractions, delta exports and keyed merges of load records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuekit.operators import conform, envelope, state
from venuekit.operators.export import clean_headers, export_records, typed_headers
from venuekit.plans import common
from venuekit.sources.scratch import checkpoint_root, fresh_folder
from venuekit.sources.keyed_tables import merge_into
from venuekit.sources.tables import read_latest, write_next_version

ROOM_KEY = ("propertycode", "functionRoomId")

# Typed columns that make up a room's state (everything but lineage).
STATE_COLUMNS = tuple(f.target for f in conform.ROOM_FIELDS if f.target not in ROOM_KEY)


def typed_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed header rows with non-NULL keys and their landing times."""
    typed = conform.conform(
        clean_headers(common.headers(spark, data_dir)), conform.ROOM_FIELDS, ("feed_file",),
        ("extracted_at", "loaded_at"),
    )
    return typed.where(F.col("propertycode").isNotNull() & F.col("functionRoomId").isNotNull())


def current_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest typed row per room (greatest extracted_at, then loaded_at, then
    values). A late file never replaces a later extraction."""
    rows = typed_rooms(spark, data_dir).select(*ROOM_KEY, "extracted_at", "loaded_at", "feed_file",
                                               *STATE_COLUMNS)
    return state.latest_per_key(rows, ROOM_KEY, ("extracted_at", "loaded_at"))


CURRENT_COLUMNS = ("propertycode", "functionRoomId", "functionRoomName", "areaInSquareFeet",
                   "maximumOccupancy", "status", "statusCode", "startdatetime", "enddatetime", "extracted_at")


def room_current(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every header row into the persistent current-room table and
    return it. Rerunning with the same rows leaves the table unchanged."""
    root = table or fresh_folder(spark, "room_current")
    rows = typed_rooms(spark, data_dir).select(*ROOM_KEY, "extracted_at", "loaded_at", "feed_file",
                                               *STATE_COLUMNS)
    merged = state.upsert_latest(spark, root, rows, ROOM_KEY, ("extracted_at", "loaded_at"))
    return merged.select(*CURRENT_COLUMNS)


def _extraction_states(rooms: DataFrame) -> DataFrame:
    """One state per room and extraction; differing rows of one extraction
    resolve to the greatest state."""
    return rooms.groupBy(*ROOM_KEY, "extracted_at").agg(
        F.max(F.struct(*STATE_COLUMNS)).alias("state")
    )


def room_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Versioned history of each room.

    The extraction-state log is merged into a persistent table (new
    extractions, including late files, slot in by extracted_at), and the
    history version is rebuilt from it: each version's valid_to closes at
    the next version's start."""
    root = table or fresh_folder(spark, "room_history")
    new_states = _extraction_states(typed_rooms(spark, data_dir))
    log_root = f"{root}/extraction_states"
    # the greatest state wins for a room and extraction, as within one batch,
    # so merging in any order equals recomputing from all rows
    log = merge_into(spark, log_root, new_states, ROOM_KEY[:1], lambda rows: rows.groupBy(*ROOM_KEY, "extracted_at").agg(
        F.max("state").alias("state")))
    versions = state.state_changes(log, ROOM_KEY, "extracted_at")
    write_next_version(spark, f"{root}/versions", versions)
    out = read_latest(spark, f"{root}/versions")
    return out.select(*ROOM_KEY, "version", "valid_from", "valid_to", "state.status",
                      "state.maximumOccupancy", "state.areaInSquareFeet")


def room_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms added, removed or changed between consecutive FULL extractions
    of each property."""
    h, _, _, s = common.feeds_of_all_runs(spark, data_dir)
    typed = typed_headers(h, ("run_id",), ("extracted_at",))
    looked = envelope.lookup_with_default(typed, envelope.run_parameters(s))
    full = looked.where((F.col("sync_type") == "FULL") & F.col("propertycode").isNotNull())
    # a file whose rows all lack a room id is an extraction too: all rooms are gone
    extractions = full.select("propertycode", "extracted_at").distinct()
    states = _extraction_states(full.where(F.col("functionRoomId").isNotNull()))
    w = Window.partitionBy("propertycode").orderBy("extracted_at")
    steps = extractions.select("propertycode", F.col("extracted_at"),
                               F.lag("extracted_at").over(w).alias("previous"))
    later = states.join(steps.where(F.col("previous").isNotNull()), ["propertycode", "extracted_at"])
    earlier = states.join(steps.where(F.col("previous").isNotNull()).select(
        "propertycode", F.col("extracted_at").alias("next"), F.col("previous").alias("extracted_at")),
        ["propertycode", "extracted_at"]).select(
        "propertycode", F.col("next").alias("extracted_at"), "functionRoomId", F.col("state").alias("before"))
    keys = ["propertycode", "extracted_at", "functionRoomId"]
    both = later.select(*keys, F.col("state").alias("after")).join(earlier, keys, "full_outer")
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("changed"))
    )
    return both.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def export_with_extraction(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Load records of all runs with the run's extraction time."""
    h, p, s, settings = common.feeds_of_all_runs(spark, data_dir)
    return export_records(h, p, s, settings, label, carry=("extracted_at",)).withColumnRenamed("run_id", "RUN_ID")


def delta_export(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Records whose document differs from every document of the previous run
    that named the room ('changed'), or whose room no earlier run named
    ('new'). Repeated identical records of one run count once.

    Documents are compared by SHA-256. The distinct documents of each room
    and run are computed once and checkpointed to the shared folder; that is
    the only shuffle that carries document text. Run order and the
    comparison with the previous run work on hashes, and the final join reads
    the checkpoint in the partitioning it was written with."""
    checkpoint_root(spark)
    room = ["PROPERTY_CODE", "JSON_ID"]
    rec = export_with_extraction(spark, data_dir, label).where(
        F.col("PROPERTY_CODE").isNotNull() & F.col("JSON_ID").isNotNull()
    ).select(*room, "RUN_ID", "extracted_at", F.sha2("JSON_CONTENT", 256).alias("_h"), "JSON_CONTENT")
    docs = rec.dropDuplicates([*room, "RUN_ID", "_h"]).checkpoint(eager=True)
    keys = docs.select(*room, "RUN_ID", "extracted_at", "_h")
    runs = keys.select(*room, "RUN_ID", "extracted_at").distinct()
    w = Window.partitionBy(*room).orderBy("extracted_at", "RUN_ID")
    runs = runs.select(*room, "RUN_ID", F.lag("RUN_ID").over(w).alias("prev_run"))
    tagged = keys.join(runs, [*room, "RUN_ID"])
    previous = keys.select(*room, F.col("RUN_ID").alias("prev_run"), "_h")
    fresh = tagged.join(previous, [*room, "prev_run", "_h"], "left_anti").select(*room, "RUN_ID", "_h", "prev_run")
    return docs.join(fresh, [*room, "RUN_ID", "_h"]).select(
        "RUN_ID", "PROPERTY_CODE", "JSON_ID",
        F.when(F.col("prev_run").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        "JSON_CONTENT",
    )


MERGE_COLUMNS = ("PROPERTY_CODE", "JSON_ID", "RUN_ID", "SYNC_TYPE", "JSON_CONTENT", "UUID", "extracted_at")


def export_load_merge(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL,
                      table: str | None = None) -> DataFrame:
    """Upsert load records of all runs into a target keyed by property and
    room: the record of the latest extraction wins (then run id, then the
    greatest document). Nothing is deleted; rerunning changes nothing."""
    root = table or fresh_folder(spark, "export_load_merge")
    rec = export_with_extraction(spark, data_dir, label).where(
        F.col("PROPERTY_CODE").isNotNull() & F.col("JSON_ID").isNotNull()
    ).select("PROPERTY_CODE", "JSON_ID", "extracted_at", "RUN_ID", "JSON_CONTENT", "SYNC_TYPE", "UUID")
    merged = state.upsert_latest(spark, root, rec, ("PROPERTY_CODE", "JSON_ID"),
                                 ("extracted_at", "RUN_ID", "JSON_CONTENT"))
    return merged.select(*MERGE_COLUMNS)


def export_volume_by_property(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Load records and document bytes per property and month of extraction."""
    rec = export_with_extraction(spark, data_dir, label)
    return rec.groupBy("PROPERTY_CODE", F.trunc(F.to_date("extracted_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("JSON_CONTENT")).cast("bigint").alias("bytes"),
    )


def document_schema() -> T.StructType:
    """Schema of a room document, in field order."""
    window = T.StructType([T.StructField("startDateTime", T.StringType()),
                           T.StructField("endDateTime", T.StringType())])
    setup = T.StructType([T.StructField("functionRoomSetupTypeName", T.StringType()),
                          T.StructField("functionRoomSetupTypeDescription", T.StringType()),
                          T.StructField("setUpTypeCapacity", T.IntegerType())])
    part = T.StructType([T.StructField("functionRoomId", T.StringType()),
                         T.StructField("functionRoomName", T.StringType())])
    types = {"float": T.FloatType(), "float_or_zero": T.FloatType(), "int": T.IntegerType(),
             "boolean": T.BooleanType()}
    by_name = {f.target: types.get(f.kind, T.StringType()) for f in conform.ROOM_FIELDS}
    fields = []
    for name in envelope.DOCUMENT_FIELDS:
        if name == "functionRoomSetupTypes":
            fields.append(T.StructField(name, T.ArrayType(setup)))
        elif name == "functionRoomParts":
            fields.append(T.StructField(name, T.ArrayType(part)))
        elif name == "functionRoomOOO":
            fields.append(T.StructField(name, T.ArrayType(window)))
        else:
            fields.append(T.StructField(name, by_name[name]))
    return T.StructType(fields)


def json_roundtrip_check(spark: SparkSession, data_dir: str, label: str = envelope.DEFAULT_LABEL) -> DataFrame:
    """Per run: records, documents that do not parse back to the document
    schema, and documents whose re-serialisation differs."""
    rec = export_with_extraction(spark, data_dir, label)
    parsed = rec.select("RUN_ID", "JSON_CONTENT",
                        F.from_json("JSON_CONTENT", document_schema(), {"mode": "PERMISSIVE"}).alias("doc"))
    again = F.to_json("doc")
    failed = F.col("doc").isNull() | ((again == "{}") & (F.col("JSON_CONTENT") != "{}"))
    return parsed.groupBy("RUN_ID").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(failed).alias("parse_failures"),
        F.count_if(~failed & ~again.eqNullSafe(F.col("JSON_CONTENT"))).alias("mismatches"),
    )
