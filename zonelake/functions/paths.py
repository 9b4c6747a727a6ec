"""Extract metadata from object keys like `data/<folder>/<dataset>/<source>_<name>_<time>.<ext>`."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.functions.text import percent_decode

# A file's ingestion timestamp, formatted as yyyyMMdd_HHmmss.
TIMESTAMP_PATTERN = r"\d{8}_\d{6}"

# File extensions of MRI volumes and of the files that make up an EEG recording.
MRI_EXTENSION = ".nii.gz"
EEG_EXTENSIONS = (".edf", ".bdf", ".set", ".vhdr", ".vmrk", ".eeg", ".mat")


def build_alternation_regex(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the given literal strings."""
    return "(?:" + "|".join(map(re.escape, literals)) + ")"


def has_extension(path: Column | str, extensions: Iterable[str]) -> Column:
    """Check whether the path ends with one of the extensions (case-sensitive)."""
    return F.regexp_like(path, F.lit(build_alternation_regex(extensions) + r"\z"))


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def parent_directory(path: Column | str) -> Column:
    """Return the path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def extract_prefixes(text: Column | str, delimiter_pattern: str) -> Column:
    """Return every prefix of the text that ends with a match of `delimiter_pattern`."""
    return let(
        F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?{delimiter_pattern}"), 0),
        lambda parts: F.transform(
            parts, lambda _, index: F.array_join(F.slice(parts, 1, index + 1), "")
        ),
    )


def ancestors(path: Column | str) -> Column:
    """Return all ancestor directories of a path, each with a trailing slash."""
    return extract_prefixes(path, "/")


def in_dataset_folder(path: Column | str, folder: str | None = None) -> Column:
    """Check whether the path is exactly `data/<folder>/<dataset>/<name>` (any folder by default).

    The prefix filter can be pushed down to Parquet statistics to skip other folders' files.
    """
    prefix = f"data/{folder}/" if folder else "data/"
    has_four_parts = F.regexp_like(path, F.lit(r"\A[^/]+(?:/[^/]+){3}\z"))
    return F.startswith(path, F.lit(prefix)) & has_four_parts


def extract_folder(path: Column | str) -> Column:
    """Extract `<folder>` from a `data/<folder>/<dataset>/<name>` path."""
    return F.substring_index(F.substring_index(path, "/", 2), "/", -1)


def extract_dataset(path: Column | str) -> Column:
    """Extract `<dataset>` from a `data/<folder>/<dataset>/<name>` path."""
    return F.substring_index(F.substring_index(path, "/", 3), "/", -1)


def dataset_directory(folder: Column | str, dataset: Column | str) -> Column:
    """Build a dataset's landing directory path, `data/<folder>/<dataset>/`."""
    return F.concat(F.lit("data/"), folder, F.lit("/"), dataset, F.lit("/"))


def subject_of(path: Column | str) -> Column:
    """Extract the alphanumeric subject ID after the first 'sub-' in the file name, or ''."""
    return F.regexp_extract(file_name(path), r"sub-([A-Za-z0-9]*)", 1)


def first_stamp(path: Column | str) -> Column:
    """Extract the first timestamp that follows an underscore in the file name, or ''."""
    return F.regexp_extract(file_name(path), f"_({TIMESTAMP_PATTERN})", 1)


def extract_timestamp_suffix(path: Column | str, extension: str) -> Column:
    """Extract the timestamp just before the extension, or '', which sorts before any timestamp."""
    suffix = F.right(path, F.lit(len("yyyyMMdd_HHmmss") + len(extension)))
    return F.regexp_extract(suffix, rf"({TIMESTAMP_PATTERN}){re.escape(extension)}", 1)


def search_keyword(path: Column | str) -> Column:
    """Extract the decoded keyword from the name of a paper search results file, or ''."""
    return percent_decode(
        F.regexp_extract(file_name(path), r"(?s)semantic_scholar_(.*?)_\d{8}", 1)
    )


def to_safe_partition_value(value: Column) -> Column:
    """Return a partition value that is safe on any file system: the value itself or its MD5 hash.

    Free text can be empty, too long for a directory name or contain unsupported characters.
    """
    return F.when(value.rlike(r"\A[ -~]{1,80}\z"), value).otherwise(F.md5(value))
