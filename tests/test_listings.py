"""Room listings that full and partial extractions open and close."""

from datetime import datetime

from pyspark.sql import functions as F

from venuekit.operators.feeds import HEADER_COLUMNS
from venuekit.plans import listings


def landed(spark, folder, files, rows):
    """``files``: day -> sync type; ``rows``: (day, room, values). Made up for the tests."""
    text = ", ".join(f"{c} string" for c in HEADER_COLUMNS)
    headers = [
        (f"f{day}", datetime(2025, 1, day), datetime(2025, 2, 1), *(
            {"propertycode": "P", "functionroomid": room, **values}.get(c) for c in HEADER_COLUMNS))
        for day, room, values in rows]
    spark.createDataFrame(headers, f"feed_file string, extracted_at timestamp_ntz, loaded_at timestamp_ntz, {text}").write.parquet(
        f"{folder}/room_headers.parquet")
    runs = [(day, "P", "u", sync, f"f{day}") for day, sync in files.items()]
    spark.createDataFrame(runs, "run_id long, property_code string, uuid string, sync_type string, header_path string").write.parquet(
        f"{folder}/run_settings.parquet")
    return str(folder)


def test_full_extractions_withdraw_and_later_ones_list_again(spark, tmp_path):
    files = {1: "FULL", 2: "DELTA", 3: "FULL", 4: "full", 5: "FULL", 6: "FULL"}
    seen = {"a": [1, 2, 3, 4, 5, 6], "b": [1, 3], "c": [1, 5], "d": [4], "e": [2, 2, 3, 6]}
    folder = landed(spark, tmp_path, files, [(day, room, {}) for room, days in seen.items() for day in days])
    found = {tuple(r) for r in listings.room_lifespans(spark, folder).select("functionRoomId", *(
        F.dayofmonth(c) for c in ("listed_from", "last_seen", "withdrawn_at"))).collect()}
    assert found == {("a", 1, 6, None), ("b", 1, 3, 5), ("c", 1, 1, 3), ("c", 5, 5, 6), ("d", 4, 4, 5),
                     ("e", 2, 3, 5), ("e", 6, 6, None)}


def test_measures_come_from_the_current_row_first(spark, tmp_path):
    rows = [(1, "a", {"areainsquarefeet": "50", "lengthinfeet": "9", "widthinmeters": "3.048"}),
            (2, "a", {"lengthinfeet": "8", "lengthinmeters": "1"}),
            (3, "a", {"areainsquarefeet": "junk", "lengthinfeet": "0", "widthinfeet": "-1", "lengthinmeters": "30.48"})]
    folder = landed(spark, tmp_path, {}, rows + [(1, "b", {})])
    found = {(r.functionRoomId, r.measure): (r.value and round(r.value, 4), r.unit, r.read_at and r.read_at.day)
             for r in listings.repaired_room_measures(spark, folder).collect()}
    assert found == {("a", "area"): (50, "imperial", 1), ("a", "length"): (100, "metric", 3), ("a", "width"): (10, "metric", 1),
                     **{("b", m): (None, None, None) for m in ("area", "length", "width")}}
