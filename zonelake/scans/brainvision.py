"""BrainVision recordings, stored as a `.vhdr` text header and a separate `.eeg` sample file."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import paths
from zonelake.functions.binding import expand_struct, let
from zonelake.functions.cells import parse_decimal, parse_integer
from zonelake.operators.joins import skew_safe_lookup
from zonelake.operators.ranking import keep_greatest
from zonelake.scans.verdicts import not_positive, build_validation_result

EXTENSION = ".vhdr"

# NumPy dtype for each BinaryFormat. The dtype's last character is its size in bytes.
VALUE_TYPES = {"INT_16": "<i2", "INT_32": "<i4", "IEEE_FLOAT_32": "<f4"}
VALUE_BYTES = {name: int(dtype[-1]) for name, dtype in VALUE_TYPES.items()}

_SAMPLE_FILE_PATTERN = rf"(?s)\A[^_]*_(.*)_{paths.TIMESTAMP_PATTERN}\.eeg\z"
_JOIN_KEYS = ["directory", "data_file"]


def with_validation_results(files: DataFrame, scan_files: DataFrame) -> DataFrame:
    """Replace `payload` in `files` with `data_path` and `verdict`, both null for non-header files.

    Each header is joined to the latest landed version of the sample file it references. Only the
    path and size of sample files are read.
    """
    is_header = F.col("file_path").endswith(EXTENSION)
    header = F.when(is_header, let(F.make_valid_utf8("payload"), _read_header))
    # Avoid null-key skew: files that reference no sample file get a unique key that cannot match.
    data_file = F.coalesce("header.data_file", F.concat(F.lit("/"), "file_path"))
    keyed_files = (
        files.withColumn("header", header)
        .drop("payload")
        .withColumns(
            {"directory": paths.parent_directory("file_path"), "data_file": data_file}
        )
    )
    return (
        skew_safe_lookup(keyed_files, _get_latest_sample_files(scan_files), _JOIN_KEYS)
        .withColumn(
            "verdict",
            F.when(is_header, _validate_header(F.col("header"), F.col("data_bytes"))),
        )
        .drop("header", "data_bytes", *_JOIN_KEYS)
    )


def validate(scan_files: DataFrame) -> DataFrame:
    """Return the sample file path and validation result for each header file."""
    headers = scan_files.filter(F.col("file_path").endswith(EXTENSION))
    validated = with_validation_results(
        headers.select("file_path", "payload"), scan_files
    )
    return validated.select("file_path", "data_path", expand_struct(F.col("verdict")))


def read_layouts(scan_files: DataFrame) -> DataFrame:
    """Return the `file_path`, `data_path` and sample `layout` for each valid header.

    A channel's resolution defaults to 1 if missing, and is null if it is not numeric.
    """
    headers = scan_files.filter(F.col("file_path").endswith(EXTENSION))
    headers = headers.select(
        "file_path", "payload", F.make_valid_utf8("payload").alias("text")
    )
    valid_df = with_validation_results(headers, scan_files).filter("verdict.is_valid")
    text = F.col("text")

    def parse_resolution(channel_number: Column) -> Column:
        raw_value = F.get(
            F.split(_extract_setting(text, F.concat(F.lit("Ch"), channel_number)), ","),
            2,
        )
        return F.when(F.trim(raw_value) != "", parse_decimal(raw_value)).otherwise(1.0)

    channel_numbers = F.sequence(F.lit(1), "verdict.channel_count")
    layout = F.struct(
        _extract_setting(text, "BinaryFormat").alias("binary_format"),
        _extract_setting(text, "DataOrientation")
        .eqNullSafe("VECTORIZED")
        .alias("is_vectorized"),
        F.transform(channel_numbers, parse_resolution).alias("resolutions"),
    )
    return valid_df.select("file_path", "data_path", layout.alias("layout"))


def _get_latest_sample_files(scan_files: DataFrame) -> DataFrame:
    file_name = paths.file_name("file_path")
    versions = scan_files.filter(file_name.rlike(_SAMPLE_FILE_PATTERN)).select(
        paths.parent_directory("file_path").alias("directory"),
        F.regexp_extract(file_name, _SAMPLE_FILE_PATTERN, 1).alias("data_file"),
        F.col("file_path").alias("data_path"),
        F.col("size_bytes").alias("data_bytes"),
    )
    return keep_greatest(versions, _JOIN_KEYS, ["data_path"])


def _extract_setting(text: Column, key: Column | str) -> Column:
    pattern = F.concat(F.lit("(?md)^"), F.lit(key), F.lit(r"=(.*?)\r?$"))
    return F.get(F.regexp_extract_all(text, pattern, 1), 0)


def _read_header(text: Column) -> Column:
    get_setting = partial(_extract_setting, text)
    bytes_by_format = F.map_from_arrays(
        F.lit(list(VALUE_BYTES)), F.lit(list(VALUE_BYTES.values()))
    )
    return F.struct(
        get_setting("DataFile").alias("data_file"),
        F.try_element_at(bytes_by_format, get_setting("BinaryFormat")).alias(
            "value_bytes"
        ),
        parse_integer(get_setting("NumberOfChannels")).alias("channels"),
        parse_decimal(get_setting("SamplingInterval")).alias("interval_micros"),
    )


def _validate_header(header: Column, data_bytes: Column) -> Column:
    channel_count = header["channels"]
    interval = header["interval_micros"]
    frame_bytes = channel_count.cast("bigint") * header["value_bytes"]
    is_truncated = (data_bytes <= 0) | (F.try_mod(data_bytes, frame_bytes) != 0)
    error_msg = (
        F.when(F.isnull(data_bytes), "the sample file is not landed")
        .when(F.isnull(header["value_bytes"]), "BinaryFormat is not supported")
        .when(not_positive(channel_count), "NumberOfChannels is not a positive integer")
        .when(not_positive(interval), "SamplingInterval is not a positive number")
        .when(is_truncated, "the sample file is empty or cut off")
    )
    sampling_rate = F.try_divide(F.lit(1e6), interval)
    return build_validation_result(
        error_msg, sampling_rate, channel_count, F.try_divide(data_bytes, frame_bytes)
    )
