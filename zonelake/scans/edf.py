"""Parsing and validation of EDF and BDF recordings, whose headers are fixed-width ASCII fields."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import expand_struct, let
from zonelake.functions.cells import parse_decimal, parse_integer
from zonelake.functions.paths import has_extension
from zonelake.scans.verdicts import not_positive, build_validation_result

EXTENSIONS = (".edf", ".bdf")

# The header has one block for the file and one per signal. Fields are (offset, width).
_HEADER_BLOCK_BYTES = 256
_RECORD_COUNT = (236, 8)
_RECORD_SECONDS = (244, 8)
_SIGNAL_COUNT = (252, 4)
# Bytes per signal preceding the limits and samples-per-record arrays, and the width of each entry.
_BEFORE_LIMITS = 104
_BEFORE_SAMPLES = 216
_ENTRY_WIDTH = 8


def validate_file(path: Column, payload: Column) -> Column:
    """Validate that a file's header counts and duration are positive and its data is complete."""
    return let(
        let(payload, _read_header),
        lambda header: _validate_header(header, _bytes_per_sample(path)),
    )


def read_layout(path: Column, payload: Column) -> Column:
    """Return a struct describing the sample layout of a valid file.

    `limits` lists all signals' physical minima, then their physical maxima, digital minima and
    digital maxima.
    """

    def build_layout(content: Column, header: Column) -> Column:
        def read_limit(offset: Column, index: Column) -> Column:
            return parse_decimal(
                _read_field(content, offset + index * _ENTRY_WIDTH, _ENTRY_WIDTH)
            )

        signal_count = header["signals"]
        offset = signal_count * _BEFORE_LIMITS + _HEADER_BLOCK_BYTES
        return F.struct(
            ((signal_count + 1) * _HEADER_BLOCK_BYTES).alias("header_bytes"),
            _bytes_per_sample(path).alias("sample_bytes"),
            *(header[name].alias(name) for name in ("records", "samples")),
            F.transform(F.array_repeat(offset, 4 * signal_count), read_limit).alias(
                "limits"
            ),
        )

    return let(
        payload,
        lambda content: let(_read_header(content), partial(build_layout, content)),
    )


def validate(scan_files: DataFrame) -> DataFrame:
    """Return the validation result for each EDF and BDF file."""
    recordings = scan_files.filter(has_extension("file_path", EXTENSIONS))
    return recordings.select(
        "file_path", expand_struct(validate_file(F.col("file_path"), F.col("payload")))
    )


def _bytes_per_sample(path: Column) -> Column:
    return F.when(path.endswith(".bdf"), 3).otherwise(2)


def _read_field(content: Column, offset: Column | int, width: int) -> Column:
    return F.substring(content, offset + 1, width).cast("string")


def _read_header(content: Column) -> Column:
    get_field = partial(_read_field, content)

    def read_sample_count(offset: Column, index: Column) -> Column:
        return parse_integer(get_field(offset + index * _ENTRY_WIDTH, _ENTRY_WIDTH))

    def build_header(signal_count: Column) -> Column:
        offset = signal_count * _BEFORE_SAMPLES + _HEADER_BLOCK_BYTES
        sample_counts = F.transform(
            F.array_repeat(offset, signal_count), read_sample_count
        )
        return F.struct(
            parse_integer(get_field(*_RECORD_COUNT)).alias("records"),
            parse_decimal(get_field(*_RECORD_SECONDS)).alias("seconds"),
            signal_count.alias("signals"),
            sample_counts.alias("samples"),
            F.length(content).alias("size"),
        )

    return let(parse_integer(get_field(*_SIGNAL_COUNT)), build_header)


def _validate_header(header: Column, sample_bytes: Column) -> Column:
    record_count = header["records"].cast("bigint")
    record_seconds = header["seconds"]
    signal_count = header["signals"]
    sample_counts = header["samples"]
    record_bytes = (
        F.aggregate(sample_counts, F.lit(0.0), lambda acc, n: acc + n) * sample_bytes
    )
    expected_bytes = (
        signal_count + 1
    ) * _HEADER_BLOCK_BYTES + record_count * record_bytes
    error_msg = (
        F.when(not_positive(record_count), "the record count is not a positive integer")
        .when(
            not_positive(record_seconds), "the record duration is not a positive number"
        )
        .when(not_positive(signal_count), "the signal count is not a positive integer")
        .when(
            F.exists(sample_counts, not_positive),
            "a signal has no positive sample count",
        )
        .when(header["size"] < expected_bytes, "the file is cut off")
    )
    max_samples = F.array_max(sample_counts)
    return build_validation_result(
        error_msg,
        F.try_divide(max_samples, record_seconds),
        signal_count,
        record_count * max_samples,
    )
