"""Jobs that write files return no rows when nothing has landed."""

import pytest

from venuekit.plans import checks, export, listings, rooms

JOBS = (checks.feed_quarantine, export.sink_delimited, export.export_per_property, export.room_export_legacy,
        rooms.room_current, rooms.room_history, listings.room_lifespans, listings.repaired_room_measures)


@pytest.fixture(scope="module")
def nothing_landed(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("room_headers", "room_parts", "room_setups", "run_settings"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_without_feeds(spark, nothing_landed, job):
    assert job(spark, nothing_landed).count() == 0
