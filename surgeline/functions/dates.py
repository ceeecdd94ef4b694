"""Conversions between serial day numbers, strings and timezone-naive timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, rint, timestamp_add, when

from surgeline.functions.numbers import as_column

# The serial day number of 1970-01-01.
EPOCH_SERIAL_DAY = 719_529
# Limit on days from the Unix epoch, so that microsecond timestamps do not overflow 64 bits.
_MAX_DAYS = 100_000_000


def datenum_to_timestamp(serial_day: Column | str) -> Column:
    """Convert a fractional serial day to the nearest microsecond timestamp, or null if invalid.

    Days, seconds and microseconds are extracted in turn, which keeps each product exact in double
    precision. Timestamps are not rounded to the hour.
    """
    days = as_column(serial_day) - EPOCH_SERIAL_DAY
    whole_days = floor(days)
    seconds = (days - whole_days) * 86_400
    whole_seconds = floor(seconds)
    micros = rint((seconds - whole_seconds) * 1_000_000).cast("bigint")
    epoch_micros = (whole_days * 86_400 + whole_seconds) * 1_000_000 + micros
    timestamp = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return when(F.abs(days) < _MAX_DAYS, timestamp)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def interval_sql(duration: timedelta) -> str:
    """Return the SQL interval expression for a duration."""
    return f"make_dt_interval(0, 0, 0, {duration.total_seconds()})"
