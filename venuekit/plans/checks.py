"""Data quality jobs over the landed feeds and run settings."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.functions import casts
from venuekit.functions.dates import default_open_end, default_open_start, leading_date
from venuekit.operators import conform, envelope
from venuekit.operators.export import clean_headers, clean_parts, clean_setups, typed_headers
from venuekit.operators.feeds import HEADER_COLUMNS, LANDING_COLUMNS, PART_COLUMNS, SETUP_COLUMNS
from venuekit.plans import common
from venuekit.sources.scratch import fresh_folder
from venuekit.sources.tables import read_table

FEEDS = (("header", "room_headers", HEADER_COLUMNS), ("parts", "room_parts", PART_COLUMNS),
         ("setup", "room_setups", SETUP_COLUMNS))


def _any(conds: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a | b, conds)


def feed_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Remove exact repeated lines of each feed file, write the de-duplicated
    feeds, and report rows in, rows out and repeated lines per file."""
    root = output or fresh_folder(spark, "feed_dedup")
    reports = []
    for feed, table, columns in FEEDS:
        df = read_table(spark, data_dir, table)
        lines = df.groupBy(*columns, *LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
        lines.write.mode("errorifexists").parquet(f"{root}/{table}")
        kept = spark.read.parquet(f"{root}/{table}")
        reports.append(kept.groupBy("feed_file").agg(
            F.sum("_copies").cast("bigint").alias("rows_in"),
            F.count(F.lit(1)).alias("rows_out"),
            F.count_if(F.col("_copies") > 1).alias("repeated_lines"),
        ).select(F.lit(feed).alias("feed"), "feed_file", "rows_in", "rows_out", "repeated_lines"))
    return functools.reduce(DataFrame.unionByName, reports)


_MEASURES = ("areainsquarefeet", "lengthinfeet", "widthinfeet", "areainsquaremeters", "lengthinmeters",
             "widthinmeters")
_OCCUPANCIES = ("minimumoccupancy", "maxmumoccupancy", "optimaloccupancy")
_FLAGS = ("combinationfunctionroom", "shareable")


def _reasons(c: DataFrame) -> list[tuple[str, Column]]:
    start = leading_date(default_open_start(F.col("startdatetime")))
    end = leading_date(default_open_end(F.col("enddatetime")))
    return [
        ("no_property", F.col("propertycode").isNull()),
        ("no_room", F.col("functionroomid").isNull()),
        ("bad_number", _any([F.col(m).isNotNull() & ~F.col(m).rlike(casts.NUMBER) for m in _MEASURES]
                            + [F.col(o).isNotNull() & casts.to_int(F.col(o)).isNull() for o in _OCCUPANCIES])),
        ("bad_flag", _any([F.col(f).isNotNull() & casts.to_boolean(F.col(f)).isNull() for f in _FLAGS])),
        ("bad_date", start.isNull() | end.isNull()),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
    ]


def feed_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split cleaned header lines into valid rows and quarantined rows with
    every reason they failed; both are written, valid rows under
    ``valid=true`` and quarantined rows under ``valid=false``."""
    root = output or fresh_folder(spark, "feed_quarantine")
    cleaned = clean_headers(common.headers(spark, data_dir))
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in _reasons(cleaned)])
    flagged = cleaned.withColumn("reasons", F.when(reasons != "", reasons)).withColumn(
        "valid", F.col("reasons").isNull())
    flagged.write.mode("errorifexists").partitionBy("valid").parquet(root)
    # without any row there is no file to take the schema from
    out = spark.read.schema(flagged.schema).parquet(root)
    return out.select("feed_file", "propertycode", "functionroomid", F.col("valid").cast("boolean").alias("valid"),
                      "reasons")


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per header file and column: rows, raw NULLs, placeholders (raw values
    that cleaning turns NULL) and values that fail their type."""
    raw = common.headers(spark, data_dir)
    cleaned = clean_headers(raw.select("feed_file", *HEADER_COLUMNS, *[F.col(c).alias(f"_r_{c}") for c in
                                                                        HEADER_COLUMNS]))
    kinds = {f.source: f.kind for f in conform.ROOM_FIELDS}
    typers = {"float_or_zero": casts.to_float, "float": casts.to_float, "int": casts.to_int,
              "boolean": casts.to_boolean}
    sums = []
    for c in HEADER_COLUMNS:
        r, v = F.col(f"_r_{c}"), F.col(c)
        failed = F.lit(False)
        if kinds[c] in typers:
            failed = v.isNotNull() & typers[kinds[c]](v).isNull()
        sums += [F.count_if(r.isNull()).alias(f"{c}__n"), F.count_if(r.isNotNull() & v.isNull()).alias(f"{c}__p"),
                 F.count_if(failed).alias(f"{c}__f")]
    per_file = cleaned.groupBy("feed_file").agg(F.count(F.lit(1)).alias("rows"), *sums)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("raw_null"),
                 F.col(f"{c}__p").alias("placeholder"), F.col(f"{c}__f").alias("failed"))
        for c in HEADER_COLUMNS]))
    return per_file.select("feed_file", "rows", stacked.alias("s")).select(
        "feed_file", "s.column_name", "rows", "s.raw_null", "s.placeholder", "s.failed")


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part and setup lines whose room is not in the same run's header file;
    NULL keys are always orphans."""
    h, p, s, _ = common.feeds_of_all_runs(spark, data_dir)
    keys = ["run_id", "propertycode", "functionRoomId"]
    rooms = typed_headers(h, ("run_id",), ()).select(*keys).where(
        F.col("propertycode").isNotNull() & F.col("functionRoomId").isNotNull()).distinct()
    out = []
    for feed, lines in (("parts", clean_parts(p, ("run_id",))), ("setup", clean_setups(s, ("run_id",)))):
        orphans = lines.select(*keys).join(rooms, keys, "left_anti")
        out.append(orphans.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).select(
            "run_id", F.lit(feed).alias("feed"), "propertycode", "functionRoomId", "lines"))
    return out[0].unionByName(out[1])


def duplicate_room_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room keys on two or more header lines of a run, whether those lines
    are identical, and how many properties of the run use the same room id."""
    h, _, _, _ = common.feeds_of_all_runs(spark, data_dir)
    raw = F.struct(*[F.col(f"_r_{c}") for c in HEADER_COLUMNS])
    tagged = clean_headers(h.select("*", *[F.col(c).alias(f"_r_{c}") for c in HEADER_COLUMNS])).withColumn(
        "_raw", raw)
    keyed = tagged.where(F.col("propertycode").isNotNull() & F.col("functionroomid").isNotNull())
    dup = keyed.groupBy("run_id", "propertycode", F.col("functionroomid").alias("functionRoomId")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("_raw").eqNullSafe(F.max("_raw")).alias("identical"),
    ).where(F.col("lines") >= 2)
    props = keyed.groupBy("run_id", F.col("functionroomid").alias("functionRoomId")).agg(
        F.count_distinct("propertycode").alias("properties"))
    return dup.join(props, ["run_id", "functionRoomId"]).select(
        "run_id", "propertycode", "functionRoomId", "lines", "identical", "properties")


def run_parameter_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: list lengths, repeated codes, spaced elements, codes absent
    from the header file and header rows whose settings are unknown."""
    h, _, _, s = common.feeds_of_all_runs(spark, data_dir)
    lists = {k: F.split(k, ",") for k in ("property_code", "uuid", "sync_type")}
    spaced = _any([F.exists(v, lambda e: (e != F.trim(e))) for v in lists.values()])
    base = s.select(
        "run_id",
        F.size(lists["property_code"]).cast("int").alias("n_codes"),
        F.size(lists["uuid"]).cast("int").alias("n_uuids"),
        F.size(lists["sync_type"]).cast("int").alias("n_sync"),
        F.size(F.filter(F.array_distinct(lists["property_code"]),
                        lambda c: F.size(F.filter(lists["property_code"], lambda d: d == c)) > 1)).cast(
            "int").alias("repeated_codes"),
        spaced.alias("spaced"),
    )
    params = envelope.run_parameters(s)
    typed = typed_headers(h, ("run_id",), ())
    present = typed.select("run_id", F.col("propertycode").alias("property_code")).where(
        F.col("property_code").isNotNull()).distinct()
    missing = params.select("run_id", "property_code").join(present, ["run_id", "property_code"], "left_anti") \
        .groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("missing_properties"))
    looked = envelope.lookup_with_default(typed, params)
    unknown = looked.groupBy("run_id").agg(
        F.count_if((F.col("sync_type") == envelope.UNKNOWN) | (F.col("uuid") == envelope.UNKNOWN)).alias(
            "unknown_rows"))
    return base.join(missing, "run_id", "left").join(unknown, "run_id", "left").select(
        "run_id", "n_codes", "n_uuids", "n_sync", "repeated_codes", "spaced",
        F.coalesce("missing_properties", F.lit(0)).cast("int").alias("missing_properties"),
        F.coalesce("unknown_rows", F.lit(0)).cast("bigint").alias("unknown_rows"))


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header files that landed after a later extraction of one of their
    properties had already landed.

    File g overtakes file f when they share a property, g was extracted after
    f and landed before f. Candidates are found by equi-joins on (property,
    day), never by pairing all files of a property:

    * a file that lands after its extraction (the usual case) can only
      overtake f if its extraction falls inside f's landing delay, so it is
      matched on its extraction day against the days of f's delay;
    * a file stamped as landing before its extraction overtakes f exactly
      when its reversed interval (landing to extraction) overlaps f's, that
      is when f's extraction day lies in it or its landing day lies in f's
      delay; both are day joins.

    The exact condition is then applied to every candidate pair."""
    cleaned = clean_headers(common.headers(spark, data_dir)).where(F.col("propertycode").isNotNull())
    files = cleaned.select("feed_file", "propertycode", "extracted_at", "loaded_at").distinct()
    normal = files.where(F.col("loaded_at") >= F.col("extracted_at"))
    odd = files.where(F.col("loaded_at") < F.col("extracted_at"))
    f = files.select(F.col("feed_file").alias("f"), "propertycode", F.col("extracted_at").alias("fe"),
                     F.col("loaded_at").alias("fl"))
    f_days = f.withColumn("day", F.explode(F.sequence(F.to_date("fe"), F.to_date("fl"))))
    f_start = f.withColumn("day", F.to_date("fe"))
    g = {name: df.select(F.col("feed_file").alias("g"), "propertycode", F.col("extracted_at").alias("ge"),
                         F.col("loaded_at").alias("gl")) for name, df in (("normal", normal), ("odd", odd))}
    g_extracted = g["normal"].withColumn("day", F.to_date("ge"))
    g_reversed_days = g["odd"].withColumn("day", F.explode(F.sequence(F.to_date("gl"), F.to_date("ge"))))
    g_landed = g["odd"].withColumn("day", F.to_date("gl"))
    cond = (F.col("ge") > F.col("fe")) & (F.col("gl") < F.col("fl")) & (F.col("g") != F.col("f"))
    keys = ["propertycode", "day"]
    pairs = (
        f_days.join(g_extracted, keys).where(cond).select("f", "g")
        .unionByName(f_start.join(g_reversed_days, keys).where(cond).select("f", "g"))
        .unionByName(f_days.join(g_landed, keys).where(cond).select("f", "g"))
    )
    counts = pairs.distinct().groupBy("f").agg(F.count(F.lit(1)).alias("overtaken_by"))
    times = files.select(F.col("feed_file").alias("f"), "extracted_at", "loaded_at").distinct()
    return counts.join(times, "f").select(
        F.col("f").alias("feed_file"), "extracted_at", "loaded_at",
        F.expr("timestampdiff(SECOND, extracted_at, loaded_at)").alias("lag_seconds"),
        "overtaken_by")


def invalid_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed header lines whose validity cannot be read or ends before it
    starts."""
    typed = conform.conform(clean_headers(common.headers(spark, data_dir)), conform.ROOM_FIELDS, ("feed_file",))
    start, end = leading_date(F.col("startdatetime")), leading_date(F.col("enddatetime"))
    problem = (F.when(start.isNull(), F.lit("unreadable_start")).when(end.isNull(), F.lit("unreadable_end"))
               .when(end < start, F.lit("end_before_start")))
    return typed.select("feed_file", "propertycode", "functionRoomId", "startdatetime", "enddatetime",
                        problem.alias("problem")).where(F.col("problem").isNotNull())
