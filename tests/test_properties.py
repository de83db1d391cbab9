"""Properties of the export that must hold for any input: cleaning, integer
casts and the zipping of run parameters follow their rules on generated
input, every header row gives exactly one load record, results do not depend
on input partitioning, the session's ANSI mode or time zone, strict windows
and the valid span tile the timeline, and the export plan runs no Python and
scans each feed once.

Generated values are made up for the tests."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuekit.functions import casts
from venuekit.functions.dates import MAX_BOUND, MIN_BOUND
from venuekit.operators import cleanse, intervals
from venuekit.operators.export import export_records
from venuekit.plans import common

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# ------------------------------------------------------------------ cleaning

# The unsafe characters, and the rule for backslashes: only a backslash that
# does not follow another backslash is hit.
UNSAFE_RULE = re.compile(r"(?<!\\)\\|[{}\[\]|;<>?/^]")
PLACEHOLDERS = ("", "(null)")


def rule_clean(value, key=False, tenant=None):
    if value is None:
        return None
    v = value
    if key and tenant == "CHAMP" and v == " SS8":
        v = "XSS8"
    v = v.replace("\r", "").replace("\n", "")
    v = UNSAFE_RULE.sub("%" if key else "", v)
    v = v.strip(" ")
    return None if v in PLACEHOLDERS else v


_ALPHABET = "ab Z9\\\t\r\n{}[]|;<>?/^()nul.é "
feed_text = st.one_of(
    st.none(),
    st.sampled_from([" SS8", "SS8", "(null)", " (null) ", "[]", "", " ", "\\\\\\", "(NULL)"]),
    st.text(alphabet=_ALPHABET, max_size=12),
)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["CHAMP", "ALPHA", None]), feed_text, feed_text), min_size=1,
                max_size=60))
def test_cleaning_follows_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "propertycode string, functionroomid string, description string")
    got = cleanse.clean_feed(df, ["functionroomid", "description"]).collect()
    for (tenant, room, desc), out in zip(rows, got):
        assert out["functionroomid"] == rule_clean(room, key=True, tenant=tenant), (tenant, room)
        assert out["description"] == rule_clean(desc), desc


# --------------------------------------------------------------------- casts

_DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def rule_int(text):
    """Plain decimals truncate toward zero; anything else, or a value beyond
    32 bits, is NULL."""
    if text is None or not _DECIMAL.fullmatch(text):
        return None
    value = int(Decimal(text))
    return value if -2**31 <= value < 2**31 else None


number_text = st.one_of(
    st.none(),
    st.sampled_from(["12.7", "-3.9", "1e3", "1,200", "ten", "2147483647", "2147483648", "-2147483648",
                     "-2147483649", ".5", "5.", "+7", "-0.9", "", " 4", "00012"]),
    st.text(alphabet="0123456789.+-e ", max_size=14),
)


@SLOW
@given(st.lists(number_text, min_size=1, max_size=80))
def test_int_cast_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["i"] for r in df.select(casts.to_int(F.col("v")).alias("i")).collect()]
    assert got == [rule_int(v) for v in values]


# ------------------------------------------------------------------- windows

def _seconds(text):
    return dt.datetime.fromisoformat(text)


def _span(start, end):
    """The room's valid span in whole days, with open ends at the sentinels."""
    lo = MIN_BOUND if start == MIN_BOUND else f"{start[:10]}T00:00:00"
    hi = MAX_BOUND if end == MAX_BOUND else f"{end[:10]}T23:59:59"
    return lo, hi


day = st.dates(min_value=dt.date(1901, 1, 2), max_value=dt.date(9998, 12, 30))
validity = st.one_of(
    st.tuples(day, day).map(lambda d: tuple(sorted(d))).map(
        lambda d: (f"{d[0]} 10:15:00", f"{d[1]} 08:00:00")),
    day.map(lambda d: (MIN_BOUND, f"{d} 00:00:00")),
    day.map(lambda d: (f"{d} 00:00:00", MAX_BOUND)),
    st.just((MIN_BOUND, MAX_BOUND)),
)


@SLOW
@given(st.lists(validity, min_size=1, max_size=40))
def test_strict_windows_and_valid_span_tile_the_timeline(spark, rows):
    df = spark.createDataFrame([(s, e, "AV") for s, e in rows], "startdatetime string, enddatetime string, "
                               "statusCode string")
    got = intervals.with_windows(df, strict=True).collect()
    for (start, end), r in zip(rows, got):
        pieces = sorted([(w["startDateTime"], w["endDateTime"]) for w in r["functionRoomOOO"]]
                        + [_span(start, end)])
        assert pieces[0][0] == MIN_BOUND and pieces[-1][1] == MAX_BOUND, (start, end, pieces)
        for (_, a_end), (b_start, _) in zip(pieces, pieces[1:]):
            assert _seconds(b_start) - _seconds(a_end) == dt.timedelta(seconds=1), (start, end, pieces)


def test_windows_keep_wall_clock_times_across_daylight_saving(spark):
    # 02:30 on 2024-03-10 does not exist in New York; the window keeps it as written
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-12 00:00:00", "OO")],
                                   "startdatetime string, enddatetime string, statusCode string")
        w = intervals.with_windows(df).collect()[0]["functionRoomOOO"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(x["startDateTime"], x["endDateTime"]) for x in w] == [("2024-03-10T02:30:00", "2024-03-12T23:59:59")]


# -------------------------------------------------------------------- export

def _records(spark, folder, repartition=None):
    h, p, s, settings_ = common.feeds_of_all_runs(spark, folder)
    if repartition:
        h, p, s = h.repartition(repartition[0]), p.repartition(repartition[1]), s.repartition(repartition[2])
    return export_records(h, p, s, settings_)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_one_record_per_header_row(spark, folder):
    rec = _records(spark, folder)
    per_run = {r.run_id: r["n"] for r in rec.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    h, _, _, _ = common.feeds_of_all_runs(spark, folder)
    want = {r.run_id: r["n"] for r in h.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_run == want


def test_records_do_not_depend_on_partitioning(spark, folder):
    assert _bag(_records(spark, folder, (7, 3, 11))) == _bag(_records(spark, folder))


def test_records_do_not_depend_on_ansi_mode_or_time_zone(spark, folder):
    base = _bag(_records(spark, folder))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _bag(_records(spark, folder))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert other == base


def test_export_plan_runs_no_python_and_scans_each_feed_once(spark, folder):
    plan = _records(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for table in ("room_headers", "room_parts", "room_setups"):
        assert plan.count(f"{table}.parquet") == 1, table


# ------------------------------------------------------------ run parameters

def rule_parameters(run_id, codes, uuids, syncs):
    """Lists zip by position; beyond a shorter list a setting is missing; a
    repeated code keeps, per setting, the value at its last position that has
    one."""
    us, ss = uuids.split(","), syncs.split(",")
    out = {}
    for i, code in enumerate(codes.split(",")):
        u = us[i] if i < len(us) else None
        s = ss[i] if i < len(ss) else None
        before = out.get(code, (None, None))
        out[code] = (before[0] if u is None else u, before[1] if s is None else s)
    return {(run_id, c): v for c, v in out.items()}


comma_list = st.lists(st.sampled_from(["A", "B", "a", " B", "", "CHAMP", "u1", "FULL", "delta"]), min_size=1,
                      max_size=6).map(",".join)


@SLOW
@given(st.lists(st.tuples(comma_list, comma_list, comma_list), min_size=1, max_size=20))
def test_run_parameters_follow_the_rule(spark, runs):
    from venuekit.operators import envelope
    rows = [(i, c, u, s) for i, (c, u, s) in enumerate(runs)]
    df = spark.createDataFrame(rows, "run_id long, property_code string, uuid string, sync_type string")
    got = {(r.run_id, r.property_code): (r.uuid, r.sync_type) for r in envelope.run_parameters(df).collect()}
    want = {}
    for row in rows:
        want.update(rule_parameters(*row))
    assert got == want
