"""Child structs, child arrays and their attachment to header rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.operators import intervals, nest
from venuekit.operators.export import (
    ROOM_KEYS,
    clean_parts,
    clean_setups,
    part_arrays,
    setup_arrays,
    typed_headers,
)
from venuekit.plans import common

_FLAT = ["run_id", "propertycode", "functionRoomId"]


def struct_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned part line as an element beside its parent key, flat."""
    df = nest.struct_parts(clean_parts(common.parts(spark, data_dir), ("feed_file",)),
                           ["feed_file", "propertycode", "functionRoomId"])
    return df.select("feed_file", "propertycode", "functionRoomId",
                     F.col("functionRoomParts.functionRoomId").alias("part_id"),
                     F.col("functionRoomParts.functionRoomName").alias("part_name"))


def struct_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned setup line as an element beside its parent key, flat."""
    df = nest.struct_setups(clean_setups(common.setups(spark, data_dir), ("feed_file",)),
                            ["feed_file", "propertycode", "functionRoomId"])
    return df.select("feed_file", "propertycode", "functionRoomId", "functionRoomSetupTypes.*")


def _collected(df: DataFrame, element: str, count: str, name: str) -> DataFrame:
    return df.select(*_FLAT, F.col(count), F.to_json(element).alias(name))


def collect_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted part array per (run, property, room); a NULL property is
    its own group."""
    _, p, _, _ = common.feeds_of_all_runs(spark, data_dir)
    arrays = nest.collect_children(
        nest.struct_parts(clean_parts(p, ("run_id",)).where(F.col("functionRoomId").isNotNull()), ROOM_KEYS),
        ROOM_KEYS, nest.PART_ELEMENT, "n_parts",
    )
    return _collected(arrays, nest.PART_ELEMENT, "n_parts", "parts")


def collect_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted setup array per (run, property, room)."""
    _, _, s, _ = common.feeds_of_all_runs(spark, data_dir)
    arrays = nest.collect_children(
        nest.struct_setups(clean_setups(s, ("run_id",)).where(F.col("functionRoomId").isNotNull()), ROOM_KEYS),
        ROOM_KEYS, nest.SETUP_ELEMENT, "n_setups",
    )
    return _collected(arrays, nest.SETUP_ELEMENT, "n_setups", "setups")


def _attached(parent: DataFrame, arrays: DataFrame, element: str, count: str, name: str) -> DataFrame:
    joined = nest.attach(parent, arrays, ROOM_KEYS)
    return joined.select(*_FLAT, F.coalesce(F.col(count), F.lit(0)).alias(count), F.to_json(element).alias(name))


def attach_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header row of a run with its room's part array (NULL if none)."""
    h, p, _, _ = common.feeds_of_all_runs(spark, data_dir)
    return _attached(typed_headers(h), part_arrays(p, count="n_parts"), nest.PART_ELEMENT, "n_parts", "parts")


def attach_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header row of a run with its room's setup array (NULL if none)."""
    h, _, s, _ = common.feeds_of_all_runs(spark, data_dir)
    return _attached(typed_headers(h), setup_arrays(s, count="n_setups"), nest.SETUP_ELEMENT, "n_setups",
                     "setups")


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per header row of a run: parts, setups and windows."""
    h, p, s, _ = common.feeds_of_all_runs(spark, data_dir)
    typed = intervals.with_windows(typed_headers(h))
    rooms = nest.consolidate(typed, [part_arrays(p, count="n_parts"), setup_arrays(s, count="n_setups")],
                             ROOM_KEYS)
    return rooms.select(
        *_FLAT, "statusCode",
        F.coalesce("n_parts", F.lit(0)).alias("n_parts"), F.to_json(nest.PART_ELEMENT).alias("parts"),
        F.coalesce("n_setups", F.lit(0)).alias("n_setups"), F.to_json(nest.SETUP_ELEMENT).alias("setups"),
        F.to_json("functionRoomOOO").alias("windows"),
    )
