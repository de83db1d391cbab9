"""Unavailability windows derived from a room's status and validity.

A room is available when its status code is exactly 'AV'. With S and E the
validity start and end text (sentinels already substituted), the first
matching rule gives the windows:

1. available, S is not MIN and E is not MAX: everything before the start day
   and everything after the end day (two windows);
2. available and E is MAX: everything before the start day (for S = MIN this
   is the inverted window ending 1899-12-31T23:59:59);
3. otherwise: the interval itself, from S with its time of day to the last
   second of E's day.

``strict=True`` corrects two cases: an always-available room (MIN to MAX)
gets no window, and an available room with an open start and a real end gets
the after-end window instead of its own interval. Strict windows whose start
would fall after year 9999 are dropped; otherwise such bounds are left open
(NULL).

Windows are closed intervals at one-second resolution, rendered
yyyy-MM-ddTHH:mm:ss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.functions.dates import MAX_BOUND, MIN_BOUND, at_time, leading_date, render_timestamp

AVAILABLE = "AV"

WINDOW_FIELDS = ("startDateTime", "endDateTime")
WINDOW_TYPE = "array<struct<startDateTime:string,endDateTime:string>>"


def _window(start: Column, end: Column) -> Column:
    return F.struct(start.alias("startDateTime"), end.alias("endDateTime"))


def outage_branch(start: Column, end: Column, status_code: Column) -> Column:
    """1, 2 or 3: the rule that applies to a row (see module doc)."""
    available = status_code == AVAILABLE
    return (
        F.when(available & (start != MIN_BOUND) & (end != MAX_BOUND), F.lit(1))
        .when(available & (end == MAX_BOUND), F.lit(2))
        .otherwise(F.lit(3))
    )


def outage_windows(
    start: Column, end: Column, status_code: Column, strict: bool = False,
    start_day: Column | None = None, end_day: Column | None = None, start_text: Column | None = None,
) -> Column:
    """array<struct<startDateTime, endDateTime>> for one header row.

    ``start_day``, ``end_day`` and ``start_text`` may name columns that
    already hold the parsed start date, end date and rendered start."""
    available = status_code == AVAILABLE
    start_day = leading_date(start) if start_day is None else start_day
    end_day = leading_date(end) if end_day is None else end_day
    start_text = render_timestamp(start) if start_text is None else start_text
    before_start = _window(F.lit(MIN_BOUND), at_time(F.date_sub(start_day, 1), "23:59:59"))
    after_end_start = at_time(F.date_add(end_day, 1), "00:00:00")
    after_end = _window(after_end_start, F.lit(MAX_BOUND))
    own = _window(start_text, at_time(end_day, "23:59:59"))

    if strict:
        none = F.array().cast(WINDOW_TYPE)
        beyond = F.year(F.date_add(end_day, 1)) > 9999
        after = F.when(beyond, none).otherwise(F.array(after_end))
        bounded = F.when(beyond, F.array(before_start)).otherwise(F.array(before_start, after_end))
        return (
            F.when(available & (start == MIN_BOUND) & (end == MAX_BOUND), none)
            .when(available & (start == MIN_BOUND), after)
            .when(available & (end != MAX_BOUND), bounded)
            .when(available, F.array(before_start))
            .otherwise(F.array(own))
        )
    return (
        F.when(available & (start != MIN_BOUND) & (end != MAX_BOUND), F.array(before_start, after_end))
        .when(available & (end == MAX_BOUND), F.array(before_start))
        .otherwise(F.array(own))
    )


def with_windows(
    df: DataFrame, name: str = "functionRoomOOO", strict: bool = False
) -> DataFrame:
    """Add the window array of each typed header row in place: one output row
    per input row, no join.

    The validity dates are parsed once in their own projection, so the window
    expression reads them as columns instead of repeating the parsing in
    every bound."""
    parsed = df.withColumns({
        "_start_day": leading_date(F.col("startdatetime")),
        "_end_day": leading_date(F.col("enddatetime")),
        "_start_text": render_timestamp(F.col("startdatetime")),
    })
    windows = outage_windows(F.col("startdatetime"), F.col("enddatetime"), F.col("statusCode"), strict,
                             F.col("_start_day"), F.col("_end_day"), F.col("_start_text"))
    return parsed.withColumn(name, windows).drop("_start_day", "_end_day", "_start_text")


def explode_windows(df: DataFrame, keep: list[str], name: str = "functionRoomOOO") -> DataFrame:
    """One row per window with its position ``n``.

    The outer form plus a filter on the position is used on purpose: a plain
    explode makes the optimizer infer a non-empty-array filter and push it
    below the projections, which would evaluate the whole window expression
    twice."""
    return df.select(*keep, F.posexplode_outer(name).alias("n", "w")).where(F.col("n").isNotNull()).select(
        *keep, F.col("n").cast("int").alias("n"), "w.startDateTime", "w.endDateTime"
    )
