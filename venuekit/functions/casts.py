"""Lenient typing of cleaned text.

Every cast here returns NULL for text it cannot read and never raises, whatever
the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional point, or a point
# followed by digits. No exponent, no separators.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# A decimal with an optional exponent, e.g. '12.7', '-3.9', '1e2'.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Words read as booleans (compared lower-cased).
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def to_float(c: Column) -> Column:
    """Nearest 32-bit float of a decimal number; NULL otherwise."""
    return F.when(c.rlike(NUMBER), c.try_cast("float"))


def to_float_or_zero(c: Column) -> Column:
    """As ``to_float`` but a missing value reads as 0.0.

    The default applies before the cast, so unreadable text still gives NULL."""
    return to_float(F.coalesce(c, F.lit("0")))


def to_int(c: Column) -> Column:
    """32-bit int of a plain decimal, truncated toward zero.

    Truncation is done on the text (the digits before the point), so it is
    exact for any length; values that do not fit an int give NULL."""
    digits = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    sign = F.when(c.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    value = F.when(digits == "", F.lit(0)).otherwise(
        F.concat(sign, digits).try_cast("int")
    )
    return F.when(c.rlike(DECIMAL), value)


def to_boolean(c: Column) -> Column:
    """true/false from the accepted words in any case; NULL otherwise."""
    lowered = F.lower(c)
    return F.when(lowered.isin(*TRUE_WORDS), F.lit(True)).when(
        lowered.isin(*FALSE_WORDS), F.lit(False)
    )
