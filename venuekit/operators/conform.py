"""Typing, defaults and column selection, driven by field specs."""

from dataclasses import dataclass
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.functions import casts, dates


@dataclass(frozen=True)
class Field:
    """One output column: ``source`` feed column, ``target`` name and how the
    cleaned text is typed. ``fallback`` names a column used when the value is
    NULL (before typing)."""

    source: str
    target: str
    kind: str = "text"
    fallback: str | None = None


_TYPERS = {
    "text": lambda c: c,
    "float_or_zero": casts.to_float_or_zero,
    "float": casts.to_float,
    "int": casts.to_int,
    "boolean": casts.to_boolean,
    "open_start": dates.default_open_start,
    "open_end": dates.default_open_end,
}

# The typed room table. Output spellings ('arealnSquareMeters') and the feed's
# 'maxmumoccupancy' are part of the file contract.
ROOM_FIELDS = (
    Field("propertycode", "propertycode"),
    Field("functionroomid", "functionRoomId"),
    Field("abbreviation", "abbreviation"),
    Field("description", "description"),
    Field("functionroomname", "functionRoomName", fallback="functionroomid"),
    Field("areainsquarefeet", "areaInSquareFeet", "float_or_zero"),
    Field("lengthinfeet", "lengthInFeet", "float_or_zero"),
    Field("widthinfeet", "widthInFeet", "float_or_zero"),
    Field("areainsquaremeters", "arealnSquareMeters", "float"),
    Field("lengthinmeters", "lengthInMeters", "float"),
    Field("widthinmeters", "widthInMeters", "float"),
    Field("minimumoccupancy", "minimumOccupancy", "int"),
    Field("maxmumoccupancy", "maximumOccupancy", "int"),
    Field("optimaloccupancy", "optimalOccupancy", "int"),
    Field("status", "status"),
    Field("statuscode", "statusCode"),
    Field("combinationfunctionroom", "combinationFunctionRoom", "boolean"),
    Field("shareable", "shareable", "boolean"),
    Field("startdatetime", "startdatetime", "open_start"),
    Field("enddatetime", "enddatetime", "open_end"),
)

PART_FIELDS = (
    Field("propertycode", "propertycode"),
    Field("functionroomid", "functionRoomId"),
    Field("basefunctionroomid", "basefunctionroomid"),
    Field("basefunctionroomname", "basefunctionroomname"),
)

SETUP_FIELDS = (
    Field("propertycode", "propertycode"),
    Field("functionroomid", "functionRoomId"),
    Field("functionroomsetuptypename", "functionroomsetuptypename"),
    Field("functionroomdescription", "functionroomdescription"),
    Field("setuptypecapacity", "setuptypecapacity"),
)

VALIDITY_COLUMNS = ("startdatetime", "enddatetime")


def typed(field: Field) -> Column:
    value = F.col(field.source)
    if field.fallback:
        value = F.coalesce(value, F.col(field.fallback))
    return _TYPERS[field.kind](value).alias(field.target)


def conform(
    df: DataFrame,
    fields: Sequence[Field] = ROOM_FIELDS,
    before: Iterable[str] = (),
    after: Iterable[str] = (),
) -> DataFrame:
    """Select, rename and type ``fields`` of a cleaned feed.

    ``before`` and ``after`` name lineage columns kept unchanged around them;
    every other column is dropped."""
    return df.select(*before, *[typed(f) for f in fields], *after)


def project(df: DataFrame, fields: Sequence[Field], before: Iterable[str] = ()) -> DataFrame:
    """Keep and rename the raw columns of ``fields`` without typing them."""
    return df.select(*before, *[F.col(f.source).alias(f.target) for f in fields])


def drop_validity(df: DataFrame) -> DataFrame:
    """The typed table without its validity start and end."""
    return df.drop(*VALIDITY_COLUMNS)


# Envelope columns renamed for the load table, in load order.
LOAD_COLUMNS = (
    ("json_type", "JSON_TYPE"),
    ("sync_type", "SYNC_TYPE"),
    ("propertycode", "PROPERTY_CODE"),
    ("functionRoomId", "JSON_ID"),
    ("json_blob", "JSON_CONTENT"),
    ("status", "STATUS"),
    ("create_id", "CREATE_ID"),
    ("update_id", "UPDATE_ID"),
    ("uuid", "UUID"),
)


def rename_for_load(df: DataFrame, before: Iterable[str] = (), after: Iterable[str] = ()) -> DataFrame:
    """Reorder and rename envelope columns to the nine load columns."""
    return df.select(*before, *[F.col(s).alias(t) for s, t in LOAD_COLUMNS], *after)
