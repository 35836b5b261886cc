"""UTC time bucketing and timestamp formatting, based on epoch seconds to be independent of session settings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_like,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from quotelake.functions import ColumnOrName

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods of `period_seconds` between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_timestamp(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss` in `zone`, truncated to seconds."""
    local_timestamp = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("timestamp_ntz'1970-01-01'")
    )
    if zone != "UTC":
        local_timestamp = convert_timezone(lit("UTC"), lit(zone), local_timestamp)
    return local_timestamp.cast("string")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` as UTC. Return null for other formats and invalid timestamps."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(regexp_like(text, lit(_TIMESTAMP_PATTERN)), timestamp)
