"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def truncating_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def floor_time(time: Column | str, unit: int) -> Column:
    """Round a timestamp down to the start of its UTC minute, quarter hour, hour or day."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / unit) * unit)


def shift_time(time: Column | str, seconds: Column | int) -> Column:
    """Shift a timestamp by a number of seconds."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * 1_000_000
    )


def elapsed(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the signed number of whole units from ``start`` to ``end``, truncated toward zero."""
    return truncating_divide(
        F.unix_micros(end) - F.unix_micros(start), unit * 1_000_000
    )


def timestamp_to_digits(time: Column | str) -> Column:
    """Encode a timestamp as the integer ``yyyyMMddHHmmss``, in UTC."""
    date = utc_date(time)
    second_of_day = F.pmod(F.unix_seconds(time), F.lit(DAY))
    date_part = (
        F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )
    time_part = (
        truncating_divide(second_of_day, HOUR) * 10_000
        + truncating_divide(second_of_day % HOUR, MINUTE) * 100
    )
    return date_part * 1_000_000 + time_part + second_of_day % MINUTE
