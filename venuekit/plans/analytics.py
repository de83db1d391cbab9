"""Reports over current rooms, their setups, parts and unavailability."""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuekit.functions.dates import leading_date, render_timestamp
from venuekit.operators import graph, intervals, nest, periods
from venuekit.operators.export import clean_parts, clean_setups
from venuekit.operators.runs import assign_runs
from venuekit.plans import common
from venuekit.plans.rooms import current_rooms

# Default planning horizon of the daily unavailability reports.
HORIZON = (_dt.date(2026, 1, 1), _dt.date(2026, 3, 31))

# Salt buckets used to pre-rank rooms of a property before the final ranking,
# so a property holding a large share of all rooms is ranked by many tasks.
RANK_SALT = 64


def _current_with_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rooms with the run of their chosen header row (NULL when the
    row's file names no run)."""
    cur = current_rooms(spark, data_dir)
    s = common.settings(spark, data_dir).select("run_id", F.col("header_path").alias("feed_file"))
    return cur.join(s, "feed_file", "left")


def _strict_days(rooms: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(propertycode, functionRoomId, day) for each horizon day touched by a
    strict window of the room; NULL bounds and inverted windows are skipped.

    The days of one room are built and de-duplicated inside its own row
    (windows of a room sit in one array), so no shuffle is needed."""
    h0, h1 = F.lit(first), F.lit(last)
    windowed = intervals.with_windows(rooms, "w", strict=True)

    def days(w):
        s_ts = w["startDateTime"].try_cast("timestamp_ntz")
        e_ts = w["endDateTime"].try_cast("timestamp_ntz")
        lo = F.greatest(leading_date(w["startDateTime"]), h0)
        hi = F.least(leading_date(w["endDateTime"]), h1)
        ok = s_ts.isNotNull() & e_ts.isNotNull() & (s_ts <= e_ts) & (lo <= hi)
        return F.when(ok, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))

    all_days = F.array_distinct(F.flatten(F.transform("w", days)))
    days_of_room = windowed.select("propertycode", "functionRoomId", F.explode_outer(all_days).alias("day"))
    return days_of_room.where(F.col("day").isNotNull())


def outage_days(spark: SparkSession, data_dir: str, first: _dt.date = HORIZON[0],
                last: _dt.date = HORIZON[1]) -> DataFrame:
    """Calendar days inside the horizon on which each current room is
    unavailable, from its strict windows."""
    return _strict_days(current_rooms(spark, data_dir), first, last)


def unavailable_rooms_daily(spark: SparkSession, data_dir: str, first: _dt.date = HORIZON[0],
                            last: _dt.date = HORIZON[1]) -> DataFrame:
    """Per property and horizon day: current rooms and unavailable rooms."""
    cur = current_rooms(spark, data_dir)
    rooms = cur.groupBy("propertycode").agg(F.count(F.lit(1)).alias("rooms"))
    grid = rooms.select("propertycode", "rooms", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    busy = _strict_days(cur, first, last).groupBy("propertycode", "day").agg(
        F.count(F.lit(1)).alias("unavailable"))
    return grid.join(busy, ["propertycode", "day"], "left").select(
        "propertycode", "day", "rooms", F.coalesce("unavailable", F.lit(0)).cast("bigint").alias("unavailable"))


def _current_setups(spark: SparkSession, data_dir: str, named: bool = True) -> DataFrame:
    """Distinct setup lines attached to each current room by its run, with a
    normalised (trimmed, lower-case) setup name; with ``named`` only those that
    have a name."""
    cur = _current_with_run(spark, data_dir).where(F.col("run_id").isNotNull())
    s = assign_runs(common.setups(spark, data_dir), common.settings(spark, data_dir), "setup")
    lines = nest.struct_setups(clean_setups(s, ("run_id",)), ["run_id", "propertycode", "functionRoomId"])
    lines = lines.select("run_id", "propertycode", "functionRoomId", "functionRoomSetupTypes.*").distinct()
    joined = cur.select("run_id", "propertycode", "functionRoomId", "statusCode").join(
        lines, ["run_id", "propertycode", "functionRoomId"])
    lines = joined.withColumn("setup", F.lower(F.trim("functionRoomSetupTypeName")))
    return lines.where(F.col("setup").isNotNull()) if named else lines


def setup_capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property and setup type: rooms offering it, largest and total
    capacity."""
    lines = _current_setups(spark, data_dir)
    return lines.groupBy("propertycode", "setup").agg(
        F.count_distinct("functionRoomId").alias("rooms"),
        F.max("setUpTypeCapacity").alias("max_capacity"),
        F.sum("setUpTypeCapacity").cast("bigint").alias("sum_capacity"),
    )


def room_search_by_capacity(spark: SparkSession, data_dir: str, setup: str = "theatre",
                            min_capacity: int = 100) -> DataFrame:
    """Current available rooms offering ``setup`` for at least
    ``min_capacity`` guests, with their largest matching capacity."""
    lines = _current_setups(spark, data_dir).where(
        (F.col("statusCode") == intervals.AVAILABLE) & (F.col("setup") == setup.strip().lower()))
    best = lines.groupBy("propertycode", "functionRoomId").agg(F.max("setUpTypeCapacity").alias("capacity"))
    return best.where(F.col("capacity") >= min_capacity)


def top_rooms_by_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest current rooms of each property by square feet (ties
    by room id). Ranked in two steps, first within salted sub-groups of a
    property, so no task ranks a whole large property."""
    cur = current_rooms(spark, data_dir).where(F.col("areaInSquareFeet").isNotNull()).select(
        "propertycode", "functionRoomId", "areaInSquareFeet")
    order = [F.desc("areaInSquareFeet"), F.asc("functionRoomId")]
    salted = cur.withColumn("_salt", F.pmod(F.xxhash64("functionRoomId"), F.lit(RANK_SALT)))
    pre = salted.withColumn("_r", F.row_number().over(Window.partitionBy("propertycode", "_salt").orderBy(*order)))
    pre = pre.where(F.col("_r") <= k)
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("propertycode").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "propertycode", F.col("rank").cast("int").alias("rank"), "functionRoomId", "areaInSquareFeet")


# Square feet per square metre.
SQFT_PER_SQM = 10.7639


def unit_mismatch_check(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Current rooms whose metric area is more than ``tolerance`` away from
    their imperial area converted to square metres."""
    cur = current_rooms(spark, data_dir).where(
        (F.col("areaInSquareFeet") > 0) & (F.col("arealnSquareMeters") > 0))
    expected = F.col("areaInSquareFeet").cast("double") / F.lit(SQFT_PER_SQM)
    sqm = F.col("arealnSquareMeters").cast("double")
    return cur.where(F.abs(sqm - expected) > F.lit(tolerance) * expected).select(
        "propertycode", "functionRoomId", "areaInSquareFeet", "arealnSquareMeters", (sqm / expected).alias("ratio"))


def combination_area_check(spark: SparkSession, data_dir: str, tolerance: float = 0.10) -> DataFrame:
    """Combined current rooms whose area differs from the sum of their parts'
    areas by more than ``tolerance``; rooms with a part that is not a current
    room are left out."""
    cur = _current_with_run(spark, data_dir)
    combined = cur.where(F.col("combinationFunctionRoom") & F.col("run_id").isNotNull()).select(
        "run_id", "propertycode", "functionRoomId", "areaInSquareFeet")
    p = assign_runs(common.parts(spark, data_dir), common.settings(spark, data_dir), "parts")
    lines = clean_parts(p, ("run_id",)).select(
        "run_id", "propertycode", "functionRoomId", F.col("basefunctionroomid").alias("part")).distinct()
    mine = combined.select("run_id", "propertycode", "functionRoomId").join(
        lines, ["run_id", "propertycode", "functionRoomId"]).where(
        ~F.col("part").eqNullSafe(F.col("functionRoomId")))
    areas = cur.select("propertycode", F.col("functionRoomId").alias("part"),
                       F.col("areaInSquareFeet").alias("part_area"))
    sized = mine.join(areas, ["propertycode", "part"], "left")
    summed = sized.groupBy("propertycode", "functionRoomId").agg(
        F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.count_if(F.col("part_area").isNull()).alias("_missing"),
        F.sum(F.col("part_area").cast("double")).alias("parts_area"),
    )
    out = combined.join(summed, ["propertycode", "functionRoomId"]).where(
        (F.col("_missing") == 0) & (F.col("n_parts") > 0)
        & (F.abs(F.col("areaInSquareFeet").cast("double") - F.col("parts_area"))
           > F.lit(tolerance) * F.col("parts_area")))
    return out.select("propertycode", "functionRoomId", "areaInSquareFeet", "n_parts", "parts_area")


def part_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part lines naming a base room that the same run's header file does not
    hold for that property (or naming none)."""
    h, p, _, _ = common.feeds_of_all_runs(spark, data_dir)
    from venuekit.operators.export import typed_headers
    rooms = typed_headers(h, ("run_id",), ()).select(
        "run_id", "propertycode", F.col("functionRoomId").alias("basefunctionroomid")).where(
        F.col("basefunctionroomid").isNotNull()).distinct()
    lines = clean_parts(p, ("run_id",)).where(
        F.col("propertycode").isNotNull() & F.col("functionRoomId").isNotNull()).select(
        "run_id", "propertycode", "functionRoomId", "basefunctionroomid").distinct()
    return lines.join(rooms, ["run_id", "propertycode", "basefunctionroomid"], "left_anti").select(
        "run_id", "propertycode", "functionRoomId", "basefunctionroomid")


def _part_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned (property, combined room, base room) links over all files."""
    lines = clean_parts(common.parts(spark, data_dir))
    return lines.where(F.col("propertycode").isNotNull() & F.col("functionRoomId").isNotNull()
                       & F.col("basefunctionroomid").isNotNull()).select(
        F.col("propertycode").alias("g"), F.col("functionRoomId").alias("src"),
        F.col("basefunctionroomid").alias("dst"))


def combination_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected sets of rooms linked by combination, per property: each
    linked room with its group (smallest room id) and the group's size."""
    edges = _part_edges(spark, data_dir).select("g", F.col("src").alias("a"), F.col("dst").alias("b"))
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("g", "component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, ["g", "component"]).select(
        F.col("g").alias("propertycode"), F.col("node").alias("functionRoomId"),
        F.col("component").alias("group_id"), "size")


def part_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room contained in a combined room directly or through nested
    combined rooms, with the least nesting depth."""
    closure = graph.reachability(_part_edges(spark, data_dir))
    return closure.select(F.col("g").alias("propertycode"), F.col("src").alias("functionRoomId"),
                          F.col("dst").alias("member"), F.col("depth").cast("int").alias("depth"))


def approx_distinct_rooms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cleaned room ids per property over all header
    files (HyperLogLog++, relative standard deviation ``rsd``)."""
    from venuekit.operators.export import clean_headers
    h = clean_headers(common.headers(spark, data_dir)).where(
        F.col("propertycode").isNotNull() & F.col("functionroomid").isNotNull())
    return h.groupBy("propertycode").agg(
        F.approx_count_distinct("functionroomid", rsd).cast("bigint").alias("rooms"))


def _setup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = nest.struct_setups(clean_setups(common.setups(spark, data_dir)), ["propertycode"])
    return lines.select(F.lower(F.trim("functionRoomSetupTypes.functionRoomSetupTypeName")).alias("setup"),
                        F.col("functionRoomSetupTypes.setUpTypeCapacity").alias("capacity"))


def approx_capacity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of capacity per setup type
    (rank error at most 1/accuracy of each type's count)."""
    lines = _setup_lines(spark, data_dir).where(F.col("setup").isNotNull() & F.col("capacity").isNotNull())
    q = F.percentile_approx("capacity", [0.5, 0.9], accuracy)
    return lines.groupBy("setup").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "setup", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_top_setup_names(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Setup names making up at least ``share`` of all named setup lines,
    with their counts.

    Counts come from a distributed hash aggregation with map-side partial
    counts, so they are exact; only the total reaches the driver."""
    lines = _setup_lines(spark, data_dir).where(F.col("setup").isNotNull())
    counts = lines.groupBy("setup").agg(F.count(F.lit(1)).alias("count"))
    total = lines.count()
    return counts.where(F.col("count") >= F.lit(share * total))


def _current_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(propertycode, functionRoomId, part) for the parts that the run of a
    current room's chosen header row lists, the room itself left out."""
    rooms = _current_with_run(spark, data_dir).where(F.col("run_id").isNotNull()).select(
        "run_id", "propertycode", "functionRoomId")
    lines = clean_parts(assign_runs(common.parts(spark, data_dir), common.settings(spark, data_dir), "parts"), ("run_id",))
    return rooms.join(lines, ["run_id", "propertycode", "functionRoomId"]).where(
        "basefunctionroomid != functionRoomId").select(
        "propertycode", "functionRoomId", F.col("basefunctionroomid").alias("part")).distinct()


def combined_room_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods in which each current room cannot be booked because it
    or any room that it contains, at any depth, is out. Windows are the strict
    ones; those with a missing bound or an end before the start are skipped."""
    windows = intervals.explode_windows(
        intervals.with_windows(current_rooms(spark, data_dir), strict=True), ["propertycode", "functionRoomId"])
    own = windows.select(
        F.col("propertycode").alias("g"), F.col("functionRoomId").alias("node"),
        F.col("startDateTime").try_cast("timestamp_ntz").alias("first"),
        F.col("endDateTime").try_cast("timestamp_ntz").alias("last")).where("first <= last")
    parts = _current_parts(spark, data_dir).toDF("g", "node", "part")
    return periods.spread_periods(own, parts).select(
        F.col("g").alias("propertycode"), F.col("node").alias("functionRoomId"),
        render_timestamp(F.col("first").cast("string")).alias("startDateTime"),
        render_timestamp(F.col("last").cast("string")).alias("endDateTime"))


def property_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting-space facts of each property: its rooms, its space with combined
    rooms left out (their space is that of their parts), its largest room and
    the greatest capacity of any setup."""
    rooms = current_rooms(spark, data_dir)
    area = F.col("areaInSquareFeet")
    # NaN compares as the largest number
    known = area.isNotNull() & (F.abs(area) < F.lit(float("inf")))
    single = known & ~F.coalesce("combinationFunctionRoom", F.lit(False))
    # the greatest area, then the smallest id: two plain aggregates, so that both are reduced before the shuffle
    facts = rooms.groupBy("propertycode").agg(
        F.count(F.lit(1)).alias("rooms"), F.sum(F.when(single, area.cast("double"))).alias("total_area"),
        F.max(F.when(known, area)).alias("largest_area"))
    largest = rooms.where(known).join(facts.select("propertycode", "largest_area"), "propertycode").where(
        area == F.col("largest_area")).groupBy("propertycode").agg(F.min("functionRoomId").alias("largest_room"))
    seats = _current_setups(spark, data_dir, named=False).groupBy("propertycode").agg(
        F.max("setUpTypeCapacity").alias("max_capacity"))
    return facts.join(largest, "propertycode", "left").join(seats, "propertycode", "left").select(
        "propertycode", "rooms", "total_area", "largest_room", "largest_area", "max_capacity")
