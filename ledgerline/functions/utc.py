"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# These options let timestamps round-trip through JSON without loss.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _periods_since_epoch(timestamp: Column | str, seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(_periods_since_epoch(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return pmod(_periods_since_epoch(timestamp, HOUR), lit(24))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(_periods_since_epoch(timestamp, seconds) * seconds)


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to the timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format the timestamp in UTC. Uses `to_csv` because `date_format` has no time zone option."""
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})
