"""Jobs over single cleaning and typing steps of the header, parts and setup
feeds. Each returns one row per feed row (repeats kept)."""

from pyspark.sql import DataFrame, SparkSession

from venuekit.operators import cleanse, conform
from venuekit.operators.export import clean_headers as _clean_headers
from venuekit.operators.export import clean_parts as _clean_parts
from venuekit.operators.export import clean_setups as _clean_setups
from venuekit.operators.feeds import HEADER_COLUMNS
from venuekit.plans import common


def override_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenant-scoped raw value fix on room id and abbreviation."""
    df = cleanse.override_values(common.headers(spark, data_dir))
    return df.select("feed_file", "propertycode", "functionroomid", "abbreviation")


def strip_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """CR and LF deleted from every header feed value."""
    df = cleanse.strip_line_breaks(common.headers(spark, data_dir), HEADER_COLUMNS)
    return df.select("feed_file", "propertycode", "functionroomid", "description")


def mask_key_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsafe characters of raw room ids and abbreviations replaced by '%'."""
    df = cleanse.mask_key_chars(common.headers(spark, data_dir))
    return df.select("feed_file", "functionroomid", "abbreviation")


def strip_unsafe_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsafe characters deleted from raw non-key columns."""
    df = cleanse.strip_unsafe_chars(
        common.headers(spark, data_dir), [c for c in HEADER_COLUMNS if c not in cleanse.KEY_COLUMNS]
    )
    return df.select("feed_file", "description", "functionroomname", "startdatetime")


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values trimmed of U+0020 at both ends."""
    df = cleanse.trim_columns(common.headers(spark, data_dir), HEADER_COLUMNS)
    return df.select("feed_file", "propertycode", "functionroomid", "description", "statuscode")


def nullify_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw blank and '(null)' values turned NULL, others untouched."""
    df = cleanse.nullify_placeholders(common.headers(spark, data_dir), HEADER_COLUMNS)
    return df.select("feed_file", "description", "functionroomname", "startdatetime", "enddatetime")


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header feed fully cleaned."""
    return _clean_headers(common.headers(spark, data_dir)).select(
        "feed_file", "propertycode", "functionroomid", "abbreviation", "description",
        "functionroomname", "areainsquarefeet", "statuscode", "startdatetime", "enddatetime",
    )


def clean_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts feed cleaned: room id masked, base id and name stripped."""
    return _clean_parts(common.parts(spark, data_dir), ("feed_file",))


def clean_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The setups feed cleaned, capacity still text."""
    return _clean_setups(common.setups(spark, data_dir), ("feed_file",))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform(
        _clean_headers(common.headers(spark, data_dir)), conform.ROOM_FIELDS, ("feed_file",), ("extracted_at",)
    )


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed room table: 20 typed columns with feed_file and extracted_at."""
    return _typed(spark, data_dir)


def fallback_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room name, or the cleaned room id when the name is missing."""
    return _typed(spark, data_dir).select("feed_file", "functionRoomId", "functionRoomName")


def cast_float_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imperial measures as floats, missing as 0.0."""
    return _typed(spark, data_dir).select("feed_file", "areaInSquareFeet", "lengthInFeet", "widthInFeet")


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric measures as floats, missing as NULL."""
    return _typed(spark, data_dir).select("feed_file", "arealnSquareMeters", "lengthInMeters", "widthInMeters")


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancies as ints, fractions truncated."""
    return _typed(spark, data_dir).select("feed_file", "minimumOccupancy", "maximumOccupancy", "optimalOccupancy")


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two flags as booleans."""
    return _typed(spark, data_dir).select("feed_file", "combinationFunctionRoom", "shareable")


def default_open_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity start with the open-start sentinel."""
    return _typed(spark, data_dir).select("feed_file", "startdatetime")


def default_open_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity end with the open-end sentinel."""
    return _typed(spark, data_dir).select("feed_file", "enddatetime")


def drop_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed room table without validity start and end."""
    return conform.drop_validity(_typed(spark, data_dir)).select(
        "feed_file", "propertycode", "functionRoomId", "status"
    )


def project_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw part columns the export uses."""
    return conform.project(common.parts(spark, data_dir), conform.PART_FIELDS)


def project_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw setup columns the export uses."""
    return conform.project(common.setups(spark, data_dir), conform.SETUP_FIELDS)
