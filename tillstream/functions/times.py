"""Timestamp parsing, bucketing and formatting.

All functions use UTC, regardless of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 date-time components, with optional separators.
_DATE = r"(\d{4})(-?)(\d\d)\2(\d\d)"
_TIME = r"(\d\d)(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_8601 = rf"^{_DATE}(?:[T ]{_TIME}({_ZONE})?)?\z"
_RFC_3339 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_micros(dt - EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    return F.timestamp_micros(bucket_index.cast("bigint") * to_micros(width))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-width bucket."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - F.expr("timestamp_ntz '1970-01-01'")
    seconds = since_epoch.cast("interval second").cast("decimal(19,6)")
    return F.timestamp_seconds(seconds)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 date or date-time to a timestamp, returning null for any other input.

    The time defaults to midnight and the time zone to UTC. The format is validated first
    because a plain cast also accepts a bare year or a bare time of day.
    """
    # Normalize to the extended format, then fill in defaults for missing components.
    normalized = F.regexp_replace(text, _ISO_8601, r"$1-$3-$4T$5:$7:$8.$9\0$10")
    for pattern, replacement in (
        ("T::", "T00:00:"),
        (r":\.", ":00."),
        (r"\.\d+\z", "$0Z"),
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    timestamp_str = F.when(text.rlike(_RFC_3339), text).when(
        text.rlike(_ISO_8601), normalized
    )
    return timestamp_str.try_cast("timestamp")


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 date-time (time zone required), returning null for any other input."""
    return F.when(text.rlike(f"(?i){_RFC_3339}"), F.upper(text).try_cast("timestamp"))


def format_clock_time(timestamp: Column | str) -> Column:
    """Format the time of day as ``HH:MM:SS``, truncating fractional seconds."""
    hour, minute, second = (
        F.lpad(
            F.pmod(time_bucket_index(timestamp, unit), F.lit(modulus)).cast("string"),
            2,
            "0",
        )
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    )
    return F.concat(hour, F.lit(":"), minute, F.lit(":"), second)


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-01-31T08:05:09.120000+00:00``, omitting a zero fraction."""
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    fraction_str = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit("T"),
        format_clock_time(timestamp),
        F.when(fraction == 0, "").otherwise(fraction_str),
        F.lit("+00:00"),
    )
