"""UTC time arithmetic that doesn't depend on the session's time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime.date(1970, 1, 1)
_ISO_8601_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def period_start(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))
    )


def periods_between(
    first: Column | str, last: Column | str, period_seconds: int
) -> Column:
    """Return the start, in epoch seconds, of every period that overlaps ``[first, last]``."""
    start, stop = (
        F.unix_seconds(period_start(timestamp, period_seconds))
        for timestamp in (first, last)
    )
    return F.sequence(start, stop, F.lit(period_seconds))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def start_of_day(day: datetime.date) -> Column:
    """Return the timestamp for 00:00 UTC on ``day``."""
    return F.timestamp_seconds(F.lit((day - _EPOCH).days * DAY))


def is_on_day(column: str, day: datetime.date | None) -> Column:
    """Match timestamps on a UTC day, using a range filter for predicate pushdown. ``None`` matches null timestamps."""
    timestamp = F.col(column)
    if day is None:
        return timestamp.isNull()
    return (timestamp >= start_of_day(day)) & (
        timestamp < add_seconds(start_of_day(day), DAY)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 instant such as ``2025-03-10T08:15:00.250Z``; null for any other input."""
    return F.when(text.rlike(_ISO_8601_PATTERN), text.try_cast("timestamp"))
