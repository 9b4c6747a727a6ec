"""Helpers for UTC times stored as TIMESTAMP_NTZ. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def epoch_to_time(seconds: Column) -> Column:
    """Convert epoch seconds to a microsecond-precision UTC timestamp; null outside years 1-9999."""
    micros = F.rint(_null_if_out_of_range(seconds) * 1e6).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def epoch_bucket(seconds: Column, bucket_seconds: int) -> Column:
    """Return the bucket index: the number of whole `bucket_seconds` intervals since the epoch."""
    return F.floor(F.floor(_null_if_out_of_range(seconds)) / bucket_seconds)


def epoch_to_hour(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp truncated to the hour."""
    return F.timestamp_add("HOUR", epoch_bucket(seconds, 3_600), _epoch())


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_bucket(seconds, 86_400).cast("int"))


def time_to_epoch(time: Column) -> Column:
    """Convert a UTC timestamp to epoch seconds, including fractional seconds."""
    return (time - _epoch()).cast("decimal(20, 6)").cast("double")


def time_to_stamp(time: Column) -> Column:
    """Format a UTC timestamp as yyyyMMdd_HHmmss, as used in landing file names."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")
