"""Validation result shared by all EEG formats: validity, rate, channels, duration and error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.catalog import RECORDING_FIELDS
from zonelake.schemas import to_ddl

_VALIDATION_RESULT_TYPE = f"struct<{to_ddl(RECORDING_FIELDS)}>"


def build_invalid_result(error_msg: Column) -> Column:
    """Build the validation result for an invalid file."""
    null = F.lit(None)
    return F.struct(F.lit(False), null, null, null, error_msg).cast(
        _VALIDATION_RESULT_TYPE
    )


def build_validation_result(
    error_msg: Column, rate: Column, num_channels: Column, num_samples: Column
) -> Column:
    """Build a result that is valid if `error_msg` is null. Duration runs to the last sample."""
    duration = F.try_divide(num_samples - 1, rate)
    valid_result = F.struct(
        F.lit(True), rate, num_channels, duration, F.lit(None)
    ).cast(_VALIDATION_RESULT_TYPE)
    return F.when(F.isnull(error_msg), valid_result).otherwise(
        build_invalid_result(error_msg)
    )


def not_positive(number: Column) -> Column:
    """Check whether a header value is null, zero or negative."""
    return F.isnull(number) | (number <= 0)
