"""Assigning landed feed rows to export runs.

A run names its three feed files by path; a feed row belongs to the run whose
path equals the row's ``feed_file``. The settings table has one row per run,
orders of magnitude smaller than the feeds; Catalyst and AQE pick a broadcast
only when its measured size is under the broadcast limit and fall back to a
shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_COLUMNS = {"header": "header_path", "parts": "parts_path", "setup": "setup_path"}


def assign_runs(feed: DataFrame, settings: DataFrame, kind: str) -> DataFrame:
    """Inner join of feed rows to their run: adds ``run_id`` in front; rows
    whose file names no run are dropped."""
    paths = settings.select("run_id", F.col(PATH_COLUMNS[kind]).alias("_path"))
    joined = feed.join(paths, feed["feed_file"] == paths["_path"], "inner")
    return joined.select("run_id", *[feed[c] for c in feed.columns])


def first_uuid(settings: DataFrame) -> DataFrame:
    """The first element of each run's uuid list, as written (no trimming)."""
    return settings.select("run_id", F.split("uuid", ",").getItem(0).alias("first_uuid"))
