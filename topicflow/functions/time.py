"""Time columns. All conversions are explicit about UTC, so the session time
zone never changes a result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The serving text form of a timestamp: millisecond precision, numeric UTC offset.
SERVING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXX"
_SERVING_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{4})\z"
# Seconds that a timestamp can hold on either side of 1970.
_MAX_SECONDS = 9_223_372_036_854

# Candidate widths of an automatic time histogram, in seconds, smallest first:
# 1s, 10s, 1m, 5m, 10m, 30m, 1h, 3h, 12h, 1d, 7d, 30d, 365d.
AUTO_INTERVALS = [1, 10, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(col) -> Column:
    """Epoch seconds (double) to a UTC instant, truncating the fraction toward zero.

    NULL, NaN, infinities and times that no timestamp can hold give NULL.
    """
    seconds = _col(col).try_cast("long")
    return F.timestamp_seconds(F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), seconds))


def format_timestamp(col) -> Column:
    """Format an instant as yyyy-MM-dd'T'HH:mm:ss.SSS+0000 in UTC."""
    micros = F.unix_micros(_col(col))
    utc_wall = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+0000"))


def parse_timestamp(col) -> Column:
    """Parse the serving time text: the serving format (offset or literal Z), else a
    string of digits as epoch milliseconds; anything else, NULL, and a time that no
    timestamp can hold give NULL."""
    c = _col(col)
    formatted = F.when(c.rlike(_SERVING_TIME_SHAPE), F.try_to_timestamp(c, F.lit(SERVING_TIME_FORMAT)))
    number = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))
    millis = F.timestamp_millis(F.when(number <= _MAX_SECONDS * 1000, number))
    return F.coalesce(formatted, millis)


def utc_date(col) -> Column:
    """The UTC calendar day of an instant, in any year."""
    micros, day = F.unix_micros(_col(col)), 86_400_000_000
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def epoch_seconds(col) -> Column:
    """Whole epoch seconds of an instant (floor)."""
    return F.floor(F.unix_micros(_col(col)) / F.lit(1_000_000)).cast("long")


def bucket_start(seconds, width_seconds) -> Column:
    """Start of the epoch-aligned bucket holding `seconds`, as a UTC instant."""
    w = _col(width_seconds) if not isinstance(width_seconds, int) else F.lit(width_seconds)
    return F.timestamp_seconds((F.floor(_col(seconds) / w) * w).cast("long"))
