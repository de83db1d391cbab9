"""Micro-batch output, versioned tables and load files are written once and never
overwritten; files of an attempt that did not commit are not read."""

from venuekit.sources.tables import latest_version, read_latest, write_next_version
from venuekit.streaming.batches import read_batches, write_batch


def test_batches_are_written_once_and_failed_attempts_stay_unread(spark, tmp_path):
    root = str(tmp_path / "out")
    assert read_batches(spark, root) is None
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    folder = write_batch(spark, first, root, 0)
    # a replay of batch 0 with other rows keeps the committed rows
    again = write_batch(spark, spark.createDataFrame([(9, "z")], "k long, v string"), root, 0)
    assert again == folder
    # files left by an attempt of batch 1 that never committed
    spark.createDataFrame([(7, "lost")], "k long, v string").write.parquet(
        f"{root}/data/batch_id=1/attempt=afailed")
    write_batch(spark, spark.createDataFrame([(3, "c")], "k long, v string"), root, 1)
    rows = sorted(tuple(r) for r in read_batches(spark, root).select("batch_id", "k", "v").collect())
    assert rows == [(0, 1, "a"), (0, 2, "b"), (1, 3, "c")]


def test_versioned_table_ignores_a_failed_write(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_latest(spark, root) is None
    assert write_next_version(spark, root, spark.createDataFrame([(1,)], "k long")) == 1
    # files left by a write of version 2 that never committed
    spark.createDataFrame([(99,)], "k long").write.parquet(f"{root}/data/version=2/attempt=afailed")
    assert latest_version(spark, root) == 1
    assert [r.k for r in read_latest(spark, root).collect()] == [1]
    assert write_next_version(spark, root, spark.createDataFrame([(2,), (3,)], "k long")) == 2
    assert sorted(r.k for r in read_latest(spark, root).collect()) == [2, 3]
