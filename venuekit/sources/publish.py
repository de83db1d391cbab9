"""Putting finished output folders in their place.

Output is written to a folder of its own first. Only when the write has
succeeded does it take its final name. If a folder has that name already, it is
moved aside into ``_replaced`` beside it, which Spark's readers skip; nothing
is deleted, and a failed write leaves the earlier output as it was.
"""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from venuekit.sources.listing import local_path

#: Folders moved at the same time.
MOVES = 16


def _path(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)


def _files(spark: SparkSession, name: str):
    return _path(spark, name).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def writing_folder(target: str) -> str:
    """A new name beside ``target`` to write to first."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_writing/{name}-{uuid.uuid4().hex}"


def names_in(spark: SparkSession, parent: str) -> list[str]:
    """Names of the files and folders right below ``parent``."""
    return [s.getPath().getName() for s in _files(spark, parent).listStatus(_path(spark, parent))]


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Give the finished folder ``written`` the name ``target``."""
    files = _files(spark, target)
    parent, _, name = target.rstrip("/").rpartition("/")

    def move(source: str, to: str) -> None:
        files.mkdirs(_path(spark, to.rpartition("/")[0]))
        if not files.rename(_path(spark, source), _path(spark, to)):
            raise OSError(f"cannot move {source} to {to}")

    if files.exists(_path(spark, target)):
        move(target, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
    move(written, target)


def publish_partitions(spark: SparkSession, written: str, column: str, parent: str) -> None:
    """Give each folder ``<column>=<name>`` of the finished write ``written`` the name
    ``<parent>/<name>``. Many are moved at a time, each with a single call unless
    an earlier folder has to make way."""
    files, path = _files(spark, parent), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    taken = set(names_in(spark, parent))
    # on a mounted folder the system's own call is many times faster
    mounted = local_path(spark, written), local_path(spark, parent)

    def move(folder: str) -> None:
        name = folder.removeprefix(f"{column}=")
        source, target = f"{written}/{folder}", f"{parent}/{name}"
        if name in taken:
            publish(spark, source, target)
        elif None not in mounted:
            os.rename(f"{mounted[0]}/{folder}", f"{mounted[1]}/{name}")
        elif not files.rename(path(source), path(target)):
            raise OSError(f"cannot move {source} to {target}")

    with ThreadPoolExecutor(MOVES) as pool:
        list(pool.map(move, (f for f in names_in(spark, written) if f.startswith(f"{column}="))))
