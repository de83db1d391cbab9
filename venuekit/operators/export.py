"""The room export: three landed feeds to nine-column load records.

headers -> clean -> type -> windows (in place) ----------------------+
parts   -> clean -> drop NULL keys -> struct -> group by room -------+- left joins -> JSON -> envelope -> rename
setups  -> clean -> drop NULL keys -> struct -> group by room -------+

Parts and setups are grouped and joined on the same key, so the grouped
children arrive partitioned for the join; headers are shuffled once. Windows
are computed per header row in the projection instead of being joined back.
Children with a NULL key can never attach, so they are dropped before the
grouping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuekit.operators import cleanse, conform, envelope, intervals, nest
from venuekit.operators.feeds import HEADER_COLUMNS, PART_COLUMNS, SETUP_COLUMNS

# Children attach on the run, the tenant and the room, so rooms that share an
# id in different properties keep their own children.
ROOM_KEYS = ("run_id", "propertycode", "functionRoomId")

# The original joins: room id alone within a run, across properties.
LEGACY_KEYS = ("run_id", "functionRoomId")


def clean_headers(headers: DataFrame) -> DataFrame:
    return cleanse.clean_feed(headers, HEADER_COLUMNS)


def clean_parts(parts: DataFrame, before: Sequence[str] = ()) -> DataFrame:
    """Cleaned part lines with the room id renamed ``functionRoomId``."""
    cleaned = cleanse.clean_feed(parts, PART_COLUMNS)
    return conform.project(cleaned, conform.PART_FIELDS, before)


def clean_setups(setups: DataFrame, before: Sequence[str] = ()) -> DataFrame:
    """Cleaned setup lines with the room id renamed ``functionRoomId``."""
    cleaned = cleanse.clean_feed(setups, SETUP_COLUMNS)
    return conform.project(cleaned, conform.SETUP_FIELDS, before)


def typed_headers(headers: DataFrame, before: Sequence[str] = ("run_id", "feed_file"),
                  after: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Cleaned and typed header rows (the typed room table)."""
    return conform.conform(clean_headers(headers), conform.ROOM_FIELDS, before, after)


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def part_arrays(parts: DataFrame, keys: Sequence[str] = ROOM_KEYS, count: str | None = None) -> DataFrame:
    """One sorted part array per key, from raw part lines with ``run_id``."""
    cleaned = _non_null(clean_parts(parts, ("run_id",)), keys)
    return nest.collect_children(nest.struct_parts(cleaned, keys), keys, nest.PART_ELEMENT, count)


def setup_arrays(setups: DataFrame, keys: Sequence[str] = ROOM_KEYS, count: str | None = None) -> DataFrame:
    """One sorted setup array per key, from raw setup lines with ``run_id``."""
    cleaned = _non_null(clean_setups(setups, ("run_id",)), keys)
    return nest.collect_children(nest.struct_setups(cleaned, keys), keys, nest.SETUP_ELEMENT, count)


def consolidated_rooms(
    headers: DataFrame,
    parts: DataFrame,
    setups: DataFrame,
    strict_windows: bool = False,
) -> DataFrame:
    """One wide nested row per header row: typed room, windows, part array
    and setup array. Inputs are raw feed rows carrying ``run_id``."""
    after = [c for c in ("extracted_at",) if c in headers.columns]
    typed = intervals.with_windows(typed_headers(headers, after=after), strict=strict_windows)
    return nest.consolidate(typed, [part_arrays(parts), setup_arrays(setups)], ROOM_KEYS)


def legacy_consolidated_rooms(headers: DataFrame, parts: DataFrame, setups: DataFrame) -> DataFrame:
    """The original joins: children grouped by room id alone across the run's
    properties, and window arrays joined back by room id, so a room id on n
    header rows yields n rows per header row. A NULL id matches nothing.

    The output grows with the square of repeated ids; it exists to reproduce
    earlier load files, not as the default."""
    typed = typed_headers(headers, after=[c for c in ("extracted_at",) if c in headers.columns])
    windows = intervals.with_windows(typed).where(F.col("functionRoomId").isNotNull()).select(
        *LEGACY_KEYS, "functionRoomOOO"
    )
    out = nest.attach(typed, windows, LEGACY_KEYS)
    return nest.consolidate(out, [part_arrays(parts, LEGACY_KEYS), setup_arrays(setups, LEGACY_KEYS)],
                            LEGACY_KEYS)


def export_records(
    headers: DataFrame,
    parts: DataFrame,
    setups: DataFrame,
    settings: DataFrame,
    label: str = envelope.DEFAULT_LABEL,
    legacy: bool = False,
    strict_windows: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Load records (``run_id`` then the nine load columns), one per header row
    (with ``legacy``, one per joined combination). ``carry`` names typed
    header columns kept after the load columns (e.g. ``extracted_at``)."""
    if legacy:
        rooms = legacy_consolidated_rooms(headers, parts, setups)
    else:
        rooms = consolidated_rooms(headers, parts, setups, strict_windows)
    params = envelope.run_parameters(settings)
    env = envelope.build_envelope(rooms, params, label, carry=carry)
    return conform.rename_for_load(env, before=("run_id",), after=carry)
