"""Land downloaded scans and merge them with the existing scan files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.lake import Lake
from zonelake.operators.joins import skew_safe_lookup, exclude_existing_keys
from zonelake.schemas import RAW_TABLES


def land_recordings(lake: Lake) -> DataFrame:
    """Land new MAT files and return their metadata, without payloads."""
    recordings = lake.feed("matlab_files")
    table = lake.table(catalog.LANDED_RECORDINGS)
    if table.folder.exists():
        recordings = exclude_existing_keys(
            recordings, table.read(), ["file_path", "modified_at"]
        )
    return lake.land(table.spec, recordings).drop("payload")


def read_landed_scans(lake: Lake) -> DataFrame:
    """Read landed recordings and downloaded scans in the `scan_files` schema, plus `precedence`."""
    recordings = lake.table(catalog.LANDED_RECORDINGS).read_or_empty()
    objects = lake.table(catalog.LANDED_OBJECTS).read_or_empty()
    downloads = objects.filter("source_type IN ('EEG', 'NII')").withColumnsRenamed(
        {"object_key": "file_path", "fetched_at": "modified_at"}
    )
    return _with_precedence(recordings, 1, "0L").union(
        _with_precedence(downloads, 2, "download_id")
    )


def with_landed_scans(lake: Lake) -> Lake:
    """Return a copy of the lake whose `scan_files` feed includes the rows of `read_landed_scans`.

    For duplicate paths, downloads take precedence over recordings, and recordings over existing
    files; among downloads, the highest ID is kept. Only the few duplicate paths are looked up, to
    avoid shuffling payloads.
    """
    files = _with_precedence(lake.feed("scan_files"), 0, "0L").union(
        read_landed_scans(lake)
    )
    path_stats = files.groupBy("file_path").agg(
        F.count("*").alias("n"), F.max("precedence").alias("best")
    )
    current_files = skew_safe_lookup(files, path_stats.filter("n > 1"), ["file_path"])
    current_files = current_files.filter("best IS NULL OR precedence = best")
    return lake.with_feeds(scan_files=current_files.select(*RAW_TABLES["scan_files"]))


def _with_precedence(files: DataFrame, tier: int, tiebreaker_expr: str) -> DataFrame:
    precedence = f"named_struct('tier', {tier}, 'number', {tiebreaker_expr}, 'time', modified_at)"
    return files.select(
        *RAW_TABLES["scan_files"], F.expr(precedence).alias("precedence")
    )
