"""Parsing and formatting of numbers and timestamps in feed files and messages.

Spark's casts accept whitespace, signs and decimals, so each parser first validates the exact
format. Malformed values and invalid dates become null; the parsers never raise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylink.functions.times import (
    HOUR,
    MINUTE,
    timestamp_to_digits,
    shift_time,
    utc_date,
)

_YEAR = "(?!0000)[0-9]{4}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_WEEKDAY = "(Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_MONTH = "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_OFFSET = "[+-]([01][0-9]|2[0-3])[0-5][0-9]"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def _parse_utc_timestamp(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{fmt}X"))


def parse_number(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits, which always fit a 64-bit integer."""
    return F.when(matches_pattern(text, "-?[0-9]{1,18}"), text.try_cast("long"))


def parse_day(text: Column) -> Column:
    """Parse a date such as ``20150830``."""
    return F.when(
        matches_pattern(text, _YEAR + "[0-9]{4}"),
        utc_date(_parse_utc_timestamp(text, "yyyyMMdd")),
    )


def parse_stamp(text: Column) -> Column:
    """Parse a UTC timestamp such as ``20150830090500``."""
    return F.when(
        matches_pattern(text, _YEAR + "[0-9]{10}"),
        _parse_utc_timestamp(text, "yyyyMMddHHmmss"),
    )


def parse_feed_time(text: Column) -> Column:
    """A time written as ``Sun Aug 30 09:05:00 +0000 2015``. The weekday need not be right."""
    pattern = f"{_WEEKDAY} {_MONTH} [0-9]{{2}} {_CLOCK} {_OFFSET} {_YEAR}"
    local_ts = _parse_utc_timestamp(
        F.concat(text.substr(5, 16), text.substr(27, 4)), "MMM dd HH:mm:ss yyyy"
    )
    # Apply the UTC offset manually because Java's parser rejects offsets beyond 18 hours.
    hours = text.substr(22, 2).try_cast("int")
    minutes = text.substr(24, 2).try_cast("int")
    sign = F.when(text.substr(21, 1) == "-", 1).otherwise(-1)
    utc_ts = shift_time(local_ts, sign * (hours * HOUR + minutes * MINUTE))
    return F.when(matches_pattern(text, pattern), utc_ts)


def parse_message_time(text: Column) -> Column:
    """Parse a UTC timestamp such as ``20150830 09:05:00``."""
    return F.when(
        matches_pattern(text, f"{_YEAR}[0-9]{{4}} {_CLOCK}"),
        _parse_utc_timestamp(text, "yyyyMMdd HH:mm:ss"),
    )


def format_message_time(time: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd HH:mm:ss`` in UTC; the inverse of ``parse_message_time``."""
    digits = F.lpad(timestamp_to_digits(time).cast("string"), 14, "0")
    return F.regexp_replace(digits, r"\A(.{8})(..)(..)(..)", "$1 $2:$3:$4")
