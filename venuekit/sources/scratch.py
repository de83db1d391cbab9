"""Shared working folders.

Jobs that must cut lineage or keep tables between runs write below the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be shared by
all executors (HDFS, object store or a network mount); the library never
falls back to a machine-local temporary folder.
"""

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path below the checkpoint root (not yet created)."""
    stamp = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}"
    return "/".join([checkpoint_root(spark), "venuekit", *parts, stamp])
