"""Date parsing for month/day/year texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional leading white space, then 1-2 digit month and day and a 4-digit year.
MDY_PREFIX = r"^\s*(\d{1,2}/\d{1,2}/\d{4})"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_date(c, data_type=None) -> Column:
    """Parse a month/day/year text into a date.

    Only the leading month/day/year token counts; any later text (a time of
    day, say) is ignored. Texts that do not start with such a token, and
    tokens that do not name a real calendar day, give null rather than an
    error, whatever the session's ANSI setting. A column that is already a
    date passes through unchanged.
    """
    if isinstance(data_type, T.DateType):
        return _col(c)
    token = F.regexp_extract(_col(c), MDY_PREFIX, 1)
    return F.try_to_date(F.when(token != "", token), "M/d/yyyy")


def length_of_stay(start, end) -> Column:
    """Whole days from start to end; negative when end precedes start."""
    return F.datediff(_col(end), _col(start)).cast("int")


def admission_midnight(c) -> Column:
    """Widen a date to midnight of that day, without a time zone."""
    return _col(c).cast("timestamp_ntz")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
