"""Unavailability windows of header rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.operators import conform, intervals
from venuekit.operators.export import clean_headers
from venuekit.plans import common

_KEEP = ["feed_file", "propertycode", "functionRoomId"]


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform(clean_headers(common.headers(spark, data_dir)), conform.ROOM_FIELDS, ("feed_file",))


def _branch(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_branch", intervals.outage_branch(F.col("startdatetime"), F.col("enddatetime"), F.col("statusCode"))
    )


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per window of each header row, with its position n."""
    return intervals.explode_windows(intervals.with_windows(_typed(spark, data_dir)), _KEEP)


def outage_windows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected windows: none for always-available rooms, the after-end
    window for open-start rooms."""
    return intervals.explode_windows(intervals.with_windows(_typed(spark, data_dir), strict=True), _KEEP)


def outage_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available rooms with a real start and end: the two windows around it."""
    df = intervals.with_windows(_branch(_typed(spark, data_dir))).where(F.col("_branch") == 1)
    return intervals.explode_windows(df, _KEEP)


def _single(spark: SparkSession, data_dir: str, branch: int) -> DataFrame:
    df = intervals.with_windows(_branch(_typed(spark, data_dir))).where(F.col("_branch") == branch)
    return df.select(*_KEEP, F.col("functionRoomOOO")[0]["startDateTime"].alias("startDateTime"),
                     F.col("functionRoomOOO")[0]["endDateTime"].alias("endDateTime"))


def outage_open_ended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available rooms with an open end: everything before the start day."""
    return _single(spark, data_dir, 2)


def outage_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other room: its own interval up to the end day's last second."""
    return _single(spark, data_dir, 3)


def attach_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header row with the JSON text of its own window array."""
    df = intervals.with_windows(_typed(spark, data_dir))
    return df.select(*_KEEP, F.to_json("functionRoomOOO").alias("windows"))
