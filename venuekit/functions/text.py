"""Text cleaning rules for feed values.

All rules are built-in Spark expressions so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the downstream loader cannot take in a value:
#   { } [ ] \ | ; < > ? / ^
# A backslash that directly follows another backslash is spared, so in a run
# of backslashes only the first one counts. The pattern matches either a
# backslash together with the rest of its run (captured as group 1) or one of
# the other unsafe characters; the replacement keeps group 1.
UNSAFE_RUN = r"\\(\\*)|[{}\[\]|;<>?/^]"

# Cleaned values that stand for "no value".
PLACEHOLDERS = ("", "(null)")


def strip_line_breaks(c: Column) -> Column:
    """Delete every CR and LF; nothing is inserted in their place."""
    return F.translate(c, "\r\n", "")


def mask_unsafe(c: Column) -> Column:
    """Replace each unsafe character with '%' (key columns)."""
    return F.regexp_replace(c, UNSAFE_RUN, "%$1")


def strip_unsafe(c: Column) -> Column:
    """Delete each unsafe character (all non-key columns)."""
    return F.regexp_replace(c, UNSAFE_RUN, "$1")


def trim_spaces(c: Column) -> Column:
    """Trim U+0020 at both ends; tabs and no-break spaces stay."""
    return F.trim(c)


def nullify_placeholder(c: Column) -> Column:
    """NULL when the space-trimmed value is empty or exactly '(null)'.

    Other values pass unchanged (untrimmed)."""
    return F.when(~F.trim(c).isin(*PLACEHOLDERS), c)
