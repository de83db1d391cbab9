"""Run parameters, tenant settings lookup, JSON documents and the load envelope."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Default creator/updater label written on every load record; the original
# load records carry this text.
DEFAULT_LABEL = "aws glue fr job"

# Constants stamped on each load record.
PENDING = "PENDING"
JSON_TYPE = "F"

# Fields of a room document, in output order. 'arealnSquareMeters' (lower-case
# L) is the spelling the consumers expect.
DOCUMENT_FIELDS = (
    "functionRoomId",
    "abbreviation",
    "description",
    "functionRoomName",
    "areaInSquareFeet",
    "lengthInFeet",
    "widthInFeet",
    "arealnSquareMeters",
    "lengthInMeters",
    "widthInMeters",
    "minimumOccupancy",
    "maximumOccupancy",
    "optimalOccupancy",
    "status",
    "combinationFunctionRoom",
    "shareable",
    "functionRoomSetupTypes",
    "functionRoomParts",
    "functionRoomOOO",
)

SETTINGS = ("uuid", "sync_type")


def run_parameters(settings: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Zip the comma lists of each run by position.

    One row per (run, code) for each distinct code. Values are not trimmed.
    A list shorter than the codes gives NULL beyond its end. For a repeated
    code each setting is the value at the last position that has one, so a
    repeat never wipes another code's settings."""
    exploded = settings.select(
        *keys,
        F.posexplode(F.split("property_code", ",")).alias("pos", "property_code"),
        *[F.split(s, ",").alias(f"_{s}") for s in SETTINGS],
    ).select(
        *keys,
        "pos",
        "property_code",
        *[F.get(F.col(f"_{s}"), F.col("pos")).alias(s) for s in SETTINGS],
    )
    return exploded.groupBy(*keys, "property_code").agg(
        *[F.max_by(s, F.when(F.col(s).isNotNull(), F.col("pos"))).alias(s) for s in SETTINGS]
    )


def lookup_with_default(
    df: DataFrame,
    parameters: DataFrame,
    keys: Sequence[str] = ("run_id",),
    tenant: str = "propertycode",
) -> DataFrame:
    """Add uuid and sync_type by (run, tenant); missing gives 'Unknown'.

    The parameter table has one row per run and code, far smaller than the
    rows it enriches; the join strategy is left to Catalyst and AQE, which
    broadcast it only when its measured size is under the broadcast limit."""
    p = parameters.select(*keys, F.col("property_code").alias("_code"), *SETTINGS)
    cond = [df[k] == p[k] for k in keys] + [df[tenant] == p["_code"]]
    joined = df.join(p, cond, "left")
    return joined.select(
        *[df[c] for c in df.columns if c not in SETTINGS],
        *[F.coalesce(p[s], F.lit(UNKNOWN)).alias(s) for s in SETTINGS],
    )


def json_document(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Compact JSON of the room document; NULL fields are omitted."""
    return F.to_json(F.struct(*fields))


def stamp_constants(df: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """status PENDING, json_type F, creator and updater set to the label."""
    return df.withColumns(
        {
            "status": F.lit(PENDING),
            "json_type": F.lit(JSON_TYPE),
            "create_id": F.lit(label),
            "update_id": F.lit(label),
        }
    )


ENVELOPE_COLUMNS = (
    "sync_type",
    "json_blob",
    "propertycode",
    "functionRoomId",
    "status",
    "create_id",
    "update_id",
    "json_type",
    "uuid",
)


def build_envelope(
    consolidated: DataFrame,
    parameters: DataFrame,
    label: str = DEFAULT_LABEL,
    keys: Sequence[str] = ("run_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Document first (it keeps the room's own status), then the constants and
    the tenant settings. Lineage ``keys`` stay in front, ``carry`` behind."""
    with_doc = consolidated.select(*keys, "propertycode", "functionRoomId", *carry,
                                   json_document().alias("json_blob"))
    with_settings = lookup_with_default(with_doc, parameters, keys)
    return stamp_constants(with_settings, label).select(*keys, *ENVELOPE_COLUMNS, *carry)
