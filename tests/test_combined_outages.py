"""Unbroken periods over contained rooms, second by second."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from venuekit.operators.periods import merge_periods, spread_periods
from venuekit.plans import analytics, rooms

ORIGIN = "timestamp_ntz '2025-01-01 00:00:00'"


def timed(df):
    """Seconds in the columns a and b as the period ``first`` to ``last``."""
    at = {name: F.expr(f"{ORIGIN} + make_interval(0, 0, 0, 0, 0, 0, {c})") for name, c in (("first", "a"), ("last", "b"))}
    return df.withColumns(at).drop("a", "b")


def seconds(df):
    count = [F.expr(f"timestampdiff(second, {ORIGIN}, {c})") for c in ("first", "last")]
    return sorted(map(tuple, df.select("g", "node", *count).collect()))


def runs_of(covered):
    """Maximal runs of whole numbers."""
    return [(s, next(e for e in range(s, 10**6) if e + 1 not in covered)) for s in sorted(covered) if s - 1 not in covered]


@pytest.mark.parametrize("seed", [1, 2])
def test_periods_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    own, parts = [], []
    for g in "pq":
        for node in range(14):
            for _ in range(draw.randint(0, 3)):
                start = draw.randint(0, 120)
                own.append((g, str(node), start, start + draw.randint(0, 12)))
        parts += [(g, str(draw.randrange(14)), str(draw.randrange(16))) for _ in range(12)]
        parts += [(g, "1", "2"), (g, "2", "3"), (g, "3", "1"), (g, "1", "2")]  # a cycle and a repeated line
    own += own[:5]
    inside = defaultdict(set)
    for g, node, part in parts:
        inside[g, node].add(part)
    expected = []
    for g in "pq":
        for node in map(str, range(16)):
            reached, front = {node}, [node]
            while front:
                new = inside[g, front.pop()] - reached
                reached |= new
                front += new
            covered = {s for h, n, a, b in own if h == g and n in reached for s in range(a, b + 1)}
            expected += [(g, node, *run) for run in runs_of(covered)]
    periods = timed(spark.createDataFrame(own, "g string, node string, a int, b int"))
    contained = spark.createDataFrame(parts, "g string, node string, part string")
    assert seconds(spread_periods(periods, contained)) == sorted(expected)


def test_touching_periods_are_one(spark):
    rows = [("g", "n", 0, 9), ("g", "n", 10, 19), ("g", "n", 21, 30), ("g", "n", 2, 3), ("g", "m", 5, 5)]
    periods = timed(spark.createDataFrame(rows, "g string, node string, a int, b int"))
    assert seconds(merge_periods(periods, ["g", "node"])) == [("g", "m", 5, 5), ("g", "n", 0, 19), ("g", "n", 21, 30)]
    assert merge_periods(periods.where("false"), ["g", "node"]).count() == 0


def test_current_rooms_cover_their_parts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    outages = analytics.combined_room_outages(spark, folder).cache()
    keys = ["propertycode", "functionRoomId"]
    assert outages.join(rooms.current_rooms(spark, folder), keys, "left_anti").isEmpty()
    parts = analytics._current_parts(spark, folder)
    inner = outages.select("propertycode", F.col("functionRoomId").alias("part"), F.col("startDateTime").alias("s"),
                           F.col("endDateTime").alias("e")).join(parts, ["propertycode", "part"])
    around = outages.select(*keys, "startDateTime", "endDateTime")
    covered = (F.col("startDateTime") <= F.col("s")) & (F.col("e") <= F.col("endDateTime"))
    held = inner.join(around, keys, "left").groupBy(*keys, "part", "s", "e").agg(F.bool_or(covered).alias("ok"))
    assert held.count() > 0 and held.where("ok is null or not ok").isEmpty()


def test_property_fact_sheet(spark, data_root):
    folder = f"{data_root}/sf0.01"
    held = defaultdict(list)
    for r in rooms.current_rooms(spark, folder).collect():
        held[r.propertycode].append(r)
    seats = {r.propertycode: r.c for r in analytics._current_setups(spark, folder, named=False).groupBy("propertycode").agg(
        F.max("setUpTypeCapacity").alias("c")).collect()}
    facts = {r.propertycode: r for r in analytics.property_fact_sheet(spark, folder).collect()}
    assert set(facts) == set(held)
    for code, rows in held.items():
        sized = [r for r in rows if r.areaInSquareFeet is not None and abs(r.areaInSquareFeet) < float("inf")]
        single = [r.areaInSquareFeet for r in sized if not r.combinationFunctionRoom]
        best = min(sized, key=lambda r: (-r.areaInSquareFeet, r.functionRoomId), default=None)
        fact = facts[code]
        assert fact.rooms == len(rows) and fact.max_capacity == seats.get(code)
        assert fact.total_area == (pytest.approx(sum(single)) if single else None)
        assert (fact.largest_room, fact.largest_area) == ((best.functionRoomId, best.areaInSquareFeet) if best else (None, None))


def test_incomplete_dates_give_no_bound(spark):
    from venuekit.functions.dates import render_timestamp
    rows = spark.createDataFrame([("2024",), ("1224",), ("2024-05",), ("2024-05-06",), ("2024-05-06 07:08:09",)], "t string")
    assert [r[0] for r in rows.select(render_timestamp(F.col("t"))).collect()] == [
        None, None, None, "2024-05-06T00:00:00", "2024-05-06T07:08:09"]
