"""Looking up files of folders that hold very many."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Tasks for each core that list folders.
TASKS_A_CORE = 4


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders with a few tasks for each core. By default Spark starts one
    for each folder, up to 10,000, and starting it takes much longer than listing."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), TASKS_A_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def local_path(spark: SparkSession, name: str) -> str | None:
    """The plain path of a folder on a local or mounted disk; None for other storage."""
    path, files = _path(spark, name)
    return path.toUri().getPath() if files.getUri().getScheme() == "file" else None


def first_file(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """One file with content in ``paths`` or below, as a path that Spark reads;
    hidden files don't count."""
    for name in paths:
        path, files = _path(spark, name)
        for start in files.globStatus(path) or ():
            found = files.listFiles(start.getPath(), True)
            while found.hasNext():
                file = found.next()
                below = file.getPath().toString().removeprefix(start.getPath().toString())
                if file.getLen() and not re.search(r"/[._]", below):
                    return re.sub(r"([\[\]{}*?\\])", r"\\\1", file.getPath().toString())
    return None
