"""Cleansing of raw feed text.

The full cleaning of one value is, in this order:

1. tenant-scoped value overrides on the raw text,
2. delete CR and LF,
3. mask unsafe characters with '%' in key columns, delete them elsewhere,
4. trim U+0020 at both ends,
5. NULL for blank and '(null)'.

The order matters: an override must see the raw leading space, and '[]'
becomes '' before it becomes NULL. ``clean_feed`` applies all of it in one
projection; the single steps are exposed for callers that need only one.
"""

from dataclasses import dataclass
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.functions import text
from venuekit.operators.feeds import KEY_COLUMNS, TENANT


@dataclass(frozen=True)
class Override:
    """Replace ``old`` by ``new`` in ``columns`` where ``scope_column`` equals
    ``scope_value``. Comparisons are exact on the raw text."""

    scope_column: str
    scope_value: str
    columns: tuple[str, ...]
    old: str
    new: str


# The known raw-value fix of the room feeds: property CHAMP sends room ' SS8'
# (with a leading space) that the target system knows as 'XSS8'.
ROOM_OVERRIDES = (Override(TENANT, "CHAMP", ("functionroomid", "abbreviation"), " SS8", "XSS8"),)


def _present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


def _override(df: DataFrame, column: str, value: Column, rules: Sequence[Override]) -> Column:
    for rule in rules:
        if column in rule.columns and rule.scope_column in df.columns:
            value = F.when(
                (F.col(rule.scope_column) == rule.scope_value) & (value == rule.old),
                F.lit(rule.new),
            ).otherwise(value)
    return value


def override_values(df: DataFrame, rules: Sequence[Override] = ROOM_OVERRIDES) -> DataFrame:
    """Apply the tenant-scoped raw value fixes to the columns that exist."""
    targets = sorted({c for r in rules for c in r.columns if c in df.columns})
    return df.withColumns({c: _override(df, c, F.col(c), rules) for c in targets})


def strip_line_breaks(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: text.strip_line_breaks(F.col(c)) for c in _present(df, columns)})


def mask_key_chars(df: DataFrame, columns: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    return df.withColumns({c: text.mask_unsafe(F.col(c)) for c in _present(df, columns)})


def strip_unsafe_chars(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: text.strip_unsafe(F.col(c)) for c in _present(df, columns)})


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: text.trim_spaces(F.col(c)) for c in _present(df, columns)})


def nullify_placeholders(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: text.nullify_placeholder(F.col(c)) for c in _present(df, columns)})


def pre_clean_value(
    df: DataFrame,
    column: str,
    key_columns: Iterable[str] = KEY_COLUMNS,
    rules: Sequence[Override] = ROOM_OVERRIDES,
) -> Column:
    """Steps 1-4 of the cleaning of one column of ``df`` (raw columns in scope)."""
    value = _override(df, column, F.col(column), rules)
    value = text.strip_line_breaks(value)
    value = text.mask_unsafe(value) if column in set(key_columns) else text.strip_unsafe(value)
    return text.trim_spaces(value)


def clean_feed(
    df: DataFrame,
    columns: Iterable[str],
    key_columns: Iterable[str] = KEY_COLUMNS,
    rules: Sequence[Override] = ROOM_OVERRIDES,
) -> DataFrame:
    """Clean ``columns``; other columns pass unchanged.

    Overrides read the raw tenant column, so every value is derived from the
    raw row rather than from partly cleaned neighbours. The placeholder test
    runs in a second projection over the trimmed values: each expensive
    expression is then evaluated once per value instead of being inlined into
    every place that reads it."""
    targets = set(_present(df, columns))
    trimmed = df.select(
        *[
            pre_clean_value(df, c, key_columns, rules).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )
    return trimmed.select(
        *[
            F.when(~F.col(c).isin(*text.PLACEHOLDERS), F.col(c)).alias(c) if c in targets else F.col(c)
            for c in trimmed.columns
        ]
    )
