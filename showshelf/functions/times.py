"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_OFFSET_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d\z"
)


def parse_timestamp(column: str) -> Column:
    """The instant named by text like ``2013-04-07T00:30:00+09:00``; null for any other text.

    A plain cast would also accept bare dates and read them in the session's time zone.
    """
    local_seconds = f"unix_seconds(try_cast(left({column}, 19) || 'Z' AS timestamp))"
    sign = f"if(substr({column}, 20, 1) = '-', -1, 1)"
    offset_seconds = (
        f"3600 * int(substr({column}, 21, 2)) + 60 * int(substr({column}, 24, 2))"
    )
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_OFFSET_TIMESTAMP_PATTERN}' "
        f"THEN timestamp_seconds({local_seconds} - {sign} * ({offset_seconds})) END"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)
