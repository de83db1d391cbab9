"""Jobs on what successive extractions say about a room: when its property
listed it, and its best known measures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuekit.operators import envelope
from venuekit.plans import common
from venuekit.plans.rooms import ROOM_KEY, STATE_COLUMNS, typed_rooms

FOOT = 0.3048
#: Measure -> its imperial column, its metric column, and the metric size of its imperial unit.
MEASURES = {
    "area": ("areaInSquareFeet", "arealnSquareMeters", FOOT * FOOT),
    "length": ("lengthInFeet", "lengthInMeters", FOOT),
    "width": ("widthInFeet", "widthInMeters", FOOT),
}


def room_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room was listed, and when a full extraction withdrew it.

    A property's rows with one extraction time are one extraction. The first full
    one that does not name a listed room withdraws it; a later one that
    names it lists it again. Partial extractions withdraw nothing. A row is an
    unbroken listing; ``withdrawn_at`` is NULL while it lasts."""
    rows = typed_rooms(spark, data_dir).select(*ROOM_KEY, "extracted_at", "feed_file")
    settings = common.settings(spark, data_dir)
    full_files = (
        envelope.run_parameters(settings).where("sync_type = 'FULL'")
        .join(settings.select("run_id", F.col("header_path").alias("feed_file")), "run_id")
        .select("feed_file", F.col("property_code").alias("propertycode"), F.lit(True).alias("full")).distinct()
    )
    files = rows.select("propertycode", "extracted_at", "feed_file").distinct()
    extractions = files.join(full_files, ["feed_file", "propertycode"], "left").groupBy("propertycode", "extracted_at").agg(
        F.max("full").alias("full"))
    later = Window.partitionBy("propertycode").orderBy("extracted_at").rowsBetween(1, Window.unboundedFollowing)
    extractions = extractions.select(
        "propertycode", "extracted_at", F.min(F.when(F.col("full"), F.col("extracted_at"))).over(later).alias("next_full"))

    in_order = Window.partitionBy(*ROOM_KEY).orderBy("extracted_at")
    next_seen = F.lead("extracted_at").over(in_order)
    seen = rows.select(*ROOM_KEY, "extracted_at").distinct().join(extractions, ["propertycode", "extracted_at"])
    ended = seen.withColumn("withdrawn_at", F.when(
        next_seen.isNull() | (F.col("next_full") < next_seen), F.col("next_full")))
    listing = F.count("withdrawn_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return ended.withColumn("listing", listing).groupBy(*ROOM_KEY, "listing").agg(
        F.min("extracted_at").alias("listed_from"), F.max("extracted_at").alias("last_seen"),
        F.max("withdrawn_at").alias("withdrawn_at")).drop("listing")


def reading(row: str, measure: str) -> Column:
    """(imperial, value) of a measure in feet or square feet, the metric value
    standing in for an unusable imperial one; NULL without either."""
    imperial, metric, unit = MEASURES[measure]

    def when_usable(column: str, size: float, is_imperial: bool) -> Column:
        value = F.col(f"{row}{column}").cast("double")
        return F.when((value > 0) & (value < float("inf")), F.struct(
            F.lit(is_imperial).alias("imperial"), (value / size).alias("value")))

    return F.coalesce(when_usable(imperial, 1.0, True), when_usable(metric, unit, False))


def repaired_room_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, length and width of each current room, three rows per room.

    What the room's current row lacks comes from its latest row that has it.
    ``unit`` tells whether the imperial or the metric value was read and
    ``read_at`` when it was extracted. Everything is one aggregation per room."""
    rows = typed_rooms(spark, data_dir)
    latest = [F.max(F.when(reading("", m).isNotNull(), F.struct("extracted_at", reading("", m).alias("reading")))).alias(m)
              for m in MEASURES]
    # the order of columns decides between rows as it does for the current rooms
    current = F.max(F.struct("extracted_at", "loaded_at", "feed_file", *STATE_COLUMNS)).alias("current")
    chosen = [
        F.struct(F.lit(m).alias("measure"), F.when(reading("current.", m).isNotNull(), F.struct(
            F.col("current.extracted_at").alias("extracted_at"), reading("current.", m).alias("reading"),
        )).otherwise(F.col(m)).alias("found"))
        for m in MEASURES
    ]
    return rows.groupBy(*ROOM_KEY).agg(current, *latest).select(*ROOM_KEY, F.inline(F.array(*chosen))).select(
        *ROOM_KEY, "measure", F.col("found.reading.value").alias("value"),
        F.when(F.col("found.reading.imperial"), "imperial").when(~F.col("found.reading.imperial"), "metric").alias("unit"),
        F.col("found.extracted_at").alias("read_at"))
