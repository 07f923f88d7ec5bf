"""Conversions between timestamps and UTC dates that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketscope.functions.numeric import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
# Limit of 64-bit nanosecond timestamps (years 1677 to 2262). Larger values are milliseconds sent by mistake.
MAX_EPOCH_SECONDS = 9_223_372_036


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    seconds = as_column(seconds)
    return F.when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between two timestamps. ``datediff`` would count calendar day boundaries instead."""
    return F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / SECONDS_PER_DAY)
