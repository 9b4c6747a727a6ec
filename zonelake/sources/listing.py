"""Distributed file listing, so no single process has to hold every path in memory."""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.session import get_shuffle_partitions

_LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"


def list_files(trigger_df: DataFrame, root_uri: str, glob: str) -> DataFrame:
    """Return the root-relative `file_path`, `modified_at` and `size_bytes` of matching files.

    The listing runs once per row of `trigger_df`, which may be a stream. One task finds the leaf
    directories, then their files are listed in parallel. Each glob segment is a wildcard pattern
    or an alternation such as `{eeg,nii}`. Names that Spark treats as hidden are excluded.
    """
    *folder_patterns, file_pattern = glob.split("/")
    find_folders = partial(
        _expand_glob, root_uri, folder_patterns, fs.FileType.Directory
    )
    folders_df = trigger_df.select(F.lit("").alias("file_path")).mapInArrow(
        find_folders, _LISTING_SCHEMA
    )
    find_files = partial(_expand_glob, root_uri, [file_pattern], fs.FileType.File)
    return folders_df.repartition(
        get_shuffle_partitions(trigger_df), "file_path"
    ).mapInArrow(find_files, _LISTING_SCHEMA)


def _expand_glob(
    root_uri: str,
    patterns: list[str],
    kind: fs.FileType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root_uri))

    def list_matches(folder: str, pattern: str) -> Iterator[fs.FileInfo]:
        for entry in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            is_match = any(
                fnmatchcase(entry.base_name, glob)
                for glob in pattern.strip("{}").split(",")
            )
            if (
                is_match
                and entry.type == kind
                and not entry.base_name.startswith(("_", "."))
            ):
                yield entry

    for base_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        matches = {base_path: None}
        for pattern in patterns:
            matches = {
                f"{path}/{entry.base_name}".lstrip("/"): entry
                for path in matches
                for entry in list_matches(f"{root}/{path}", pattern)
            }
        entries = matches.values()
        yield pa.record_batch(
            {
                "file_path": pa.array(list(matches), pa.string()),
                "modified_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us")
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            }
        )
