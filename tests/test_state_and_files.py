"""Persistent merges, graph rounds, entities and spaces in load files."""
from pyspark.sql import functions as F

from venuekit.operators import graph, state
from venuekit.plans import export
from venuekit.sources import publish
from venuekit.sources.keyed_tables import merge_into, standing_writes
from venuekit.sources.scratch import fresh_folder
from venuekit.sources.tables import write_next_version


def test_reachability_follows_chains_to_their_end(spark):
    edges = spark.createDataFrame([("p", i, i + 1) for i in range(12)], "g string, src int, dst int")
    reached = graph.reachability(edges)
    assert reached.agg(F.max("depth")).first()[0] == 12
    assert reached.count() == 12 * 13 // 2


def test_merges_at_the_same_time_both_survive(spark):
    root = fresh_folder(spark, "merge-test")
    rows = lambda *keys: spark.createDataFrame([(k, 1) for k in keys], "k string, at int")
    keep_latest = lambda found: state.latest_per_key(found, ["k"], ["at"])
    during = iter("bc")

    def reduce_late(found):
        """Before this merge is written, another one starts and ends."""
        if key := next(during, None):
            merge_into(spark, root, rows(key), ["k"], reduce_late, buckets=1)
        return keep_latest(found)

    merge_into(spark, root, rows("base"), ["k"], keep_latest, buckets=1)
    merged = merge_into(spark, root, rows("a"), ["k"], reduce_late, buckets=1)
    assert sorted(r.k for r in merged.collect()) == ["a", "b", "base", "c"]
    assert len(standing_writes(spark, root)[0]) == 3
    merged = merge_into(spark, root, rows("d"), ["k"], keep_latest, buckets=1)
    assert sorted(r.k for r in merged.collect()) == ["a", "b", "base", "c", "d"]
    assert len(standing_writes(spark, root)[0]) == 1


def test_merges_write_only_the_buckets_of_their_rows(spark):
    root = fresh_folder(spark, "merge-test")
    rows = lambda at, *keys: spark.createDataFrame([(k, i, at) for k in keys for i in range(3)], "k string, i int, at int")
    none = state.upsert_latest(spark, root, rows(1), ["k", "i"], ["at"])
    assert none.count() == 0 and none.columns == ["k", "i", "at"]
    state.upsert_latest(spark, root, rows(1, *"abcdefgh", None), ["k", "i"], ["at"])
    before = standing_writes(spark, root)
    merged = state.upsert_latest(spark, root, rows(2, "c"), ["k", "i"], ["at"])
    after = standing_writes(spark, root)
    assert len(before) > 3 and sum(before[b] != after[b] for b in before) == 1
    assert {(r.k, r.i): r.at for r in merged.collect()} == {
        (k, i): 2 if k == "c" else 1 for k in [*"abcdefgh", None] for i in range(3)}


def test_merges_take_over_a_table_written_as_a_whole(spark):
    root = fresh_folder(spark, "merge-test")
    write_next_version(spark, root, spark.createDataFrame([("a", 1), ("b", 1)], "k string, at int"))
    merged = state.upsert_latest(spark, root, spark.createDataFrame([("b", 2)], "k string, at int"), ["k"], ["at"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 2)]


def test_original_joins_write_one_load_file(spark, data_root, tmp_path):
    records = export.room_export_legacy(spark, f"{data_root}/sf0.001", output_root=str(tmp_path))
    (file,) = tmp_path.glob("output/function_*/part-*.csv")
    assert file.read_text().split("\n")[0] == "^".join(export.LOAD_NAMES)
    assert records.count() > 0


def test_run_folders_are_moved_with_one_call_each(spark, tmp_path, monkeypatch):
    """Only a folder that takes the place of an earlier one is published by itself."""
    replaced = []
    publish_one = publish.publish
    monkeypatch.setattr(publish, "publish", lambda spark, written, target: (
        replaced.append(target.rpartition("/")[2]), publish_one(spark, written, target)))
    (tmp_path / "b").mkdir()
    written = publish.writing_folder(f"{tmp_path}/runs")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "output string, n int")
    rows.write.partitionBy("output").parquet(written)
    publish.publish_partitions(spark, written, "output", str(tmp_path))
    assert replaced == ["b"]
    found = {name: [row.n for row in spark.read.parquet(f"{tmp_path}/{name}").collect()] for name in ("a", "b", "c")}
    assert found == {"a": [1], "b": [2], "c": [3]}


def test_reached_pairs_stay_in_few_partitions(spark):
    """The partitions of all rounds together don't grow with their number."""
    many = graph._together([spark.range(3, numPartitions=3)] * 40)
    assert many.count() == 120
    assert many.rdd.getNumPartitions() <= graph.PARTITIONS_A_CORE * spark.sparkContext.defaultParallelism


def test_load_folders_hold_nothing_but_load_files(spark, tmp_path):
    """Each further file, such as a checksum, would cost more than the writing."""
    records = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "RUN_ID long, x string")
    names = spark.createDataFrame([(1, "one"), (2, "two")], "_run long, output string")
    export.write_run_folders(records, names, str(tmp_path))
    files = sorted((f.parent.name, sorted(f.read_text().split())) for f in tmp_path.glob("[!_]*/*"))
    assert files == [("one", ["a", "x"]), ("two", ["b", "c", "x"])]
