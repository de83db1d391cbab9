"""Validity-date rules.

Feed dates are wall-clock text. They are read through ``DateType`` and
``TIMESTAMP_NTZ`` and rendered by casting to string, so results never depend on
the session time zone (``date_format`` would shift times inside a
daylight-saving gap).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for an open start and an open end of a validity interval.
MIN_BOUND = "1900-01-01T00:00:00"
MAX_BOUND = "9999-12-31T23:59:59"

# End values that also mean "open end" (compared as exact text).
OPEN_END_TOKENS = ("2099-12-31", "2199-12-31")

_LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def default_open_start(c: Column) -> Column:
    """A missing start becomes the MIN sentinel; any other text passes."""
    return F.coalesce(c, F.lit(MIN_BOUND))


def default_open_end(c: Column) -> Column:
    """A missing or open-end end becomes the MAX sentinel."""
    return F.when(c.isNull() | c.isin(*OPEN_END_TOKENS), F.lit(MAX_BOUND)).otherwise(c)


def leading_date(c: Column) -> Column:
    """The leading yyyy-MM-dd of the text as a date; NULL if it is not a
    valid calendar date."""
    text = F.regexp_extract(c, _LEADING_DATE, 1)
    return F.when(text != "", text.try_cast("date"))


def at_time(d: Column, hms: str) -> Column:
    """Render a date with a fixed time of day as yyyy-MM-ddTHH:mm:ss.

    Dates beyond year 9999 cannot be written in that form and give NULL."""
    return F.when(F.year(d) <= 9999, F.concat(d.cast("string"), F.lit("T" + hms)))


def render_timestamp(c: Column) -> Column:
    """Render date-time text as yyyy-MM-ddTHH:mm:ss with its time of day
    (00:00:00 when it has none); NULL when it doesn't start with a full date
    or is unreadable."""
    ts = F.when(c.rlike(_LEADING_DATE), c).try_cast("timestamp_ntz")
    text = F.substring(ts.cast("string"), 1, 19)
    full = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.when(F.year(ts).between(1, 9999), F.regexp_replace(full, " ", "T"))
