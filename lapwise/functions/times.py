"""Date and time expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    regexp_like,
    substring,
    try_add,
    try_multiply,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _parse_local_timestamp(text: Column | str, pattern: str) -> Column:
    """Validate the format, then cast; a plain cast accepts partial dates, fractions and offsets."""
    well_formed = regexp_like(text, lit(rf"\A{pattern}\z"))
    return when(well_formed, substring(text, 1, 19)).try_cast("timestamp_ntz")


def parse_service_timestamp(text: Column | str = "start_date_local") -> Column:
    """Parse the service's ``yyyy-MM-ddTHH:mm:ss`` as local time, ignoring its spurious ``Z``."""
    return _parse_local_timestamp(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z?")


def parse_device_timestamp(text: Column | str = "start_time_local") -> Column:
    """Parse the watch vendor's ``yyyy-MM-dd HH:mm:ss`` as local time."""
    return _parse_local_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def start_date() -> Column:
    """Return an activity's local start date."""
    return parse_service_timestamp().cast("date")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def wall_clock_seconds(column: str) -> Column:
    """Convert a local timestamp to seconds, for differences that ignore daylight saving."""
    return expr(f"bigint(unix_date(date({column}))) * 86400") + expr(
        f"hour({column}) * 3600 + minute({column}) * 60 + second({column})"
    )


def parse_duration_seconds(text: str) -> Column:
    """Parse a watch's ``m:ss`` duration (any number of minutes) to seconds; null if malformed."""
    pattern = r"\A([0-9]+):([0-5][0-9])\z"
    minutes, seconds = (
        regexp_extract(text, pattern, n).try_cast("bigint") for n in (1, 2)
    )
    return try_add(try_multiply(minutes, lit(60)), seconds)
