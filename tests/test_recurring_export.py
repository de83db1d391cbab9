"""Recurring export, load files read back, and passages."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from venuekit.plans import common, export, load_files, nesting


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def load_folders(tmp_path):
    return {p.name: sorted(f.name for f in p.glob("part-*")) for p in (tmp_path / "output").glob("function_*")}


def test_a_failing_run_does_not_block_others(spark, folder, tmp_path):
    settings = common.settings(spark, folder).orderBy("run_id").limit(6).checkpoint()
    broken = settings.collect()[2]
    headers = common.headers(spark, folder).withColumn("status", F.when(
        F.col("feed_file") == broken.header_path, F.raise_error(F.lit("unreadable"))).otherwise(F.col("status")))
    names = export.output_folder_names(settings)
    records, failed = export.export_runs(headers, common.parts(spark, folder), common.setups(spark, folder), settings,
                                         names, str(tmp_path / "output"))
    assert list(failed) == [broken.run_id]
    named = {r._run: r.output for r in names.collect()}
    exported = {r.RUN_ID for r in records.select("RUN_ID").distinct().collect()}
    assert len(exported) >= 3 and set(load_folders(tmp_path)) == {named[i] for i in exported}


def test_runs_that_would_share_a_folder_get_their_own(spark):
    rows = [(1, "u,v", dt.datetime(2025, 3, 4, 5)), (2, "u", dt.datetime(2025, 3, 4)), (3, "u", dt.datetime(2025, 3, 5))]
    settings = spark.createDataFrame(rows, "run_id long, uuid string, requested_at timestamp_ntz")
    assert {r._run: r.output for r in export.output_folder_names(settings).collect()} == {
        1: "function_u_Mar-04-25_1", 2: "function_u_Mar-04-25_2", 3: "function_u_Mar-05-25"}


def test_import_gives_every_element_back(spark, folder, tmp_path):
    export.room_export_all_runs(spark, folder, output_root=str(tmp_path))
    names = export.output_folder_names(common.settings(spark, folder))
    records = load_files.read_records(spark, f"{tmp_path}/output", names)
    tables = load_files.split_records(records, str(tmp_path / "tables"))
    assert tables["rejected"].count() == 0
    assert tables["room"].count() == records.count() == export.all_run_records(spark, folder).count()
    counts = Counter()
    for r in nesting.consolidate(spark, folder).select("run_id", "n_parts", "n_setups").collect():
        counts[r.run_id, "part"] += r.n_parts or 0
        counts[r.run_id, "setup"] += r.n_setups or 0
    rows = load_files.elements(tables)
    found = rows.where("kind != 'outage'").groupBy("RUN_ID", "kind").count().collect()
    assert {(r.RUN_ID, r.kind): r["count"] for r in found} == {k: n for k, n in counts.items() if n}
