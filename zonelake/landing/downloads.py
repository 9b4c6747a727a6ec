"""Classify downloads and store them under keys that encode type, dataset, source and time."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.csv_text import parse_csv
from zonelake.functions.paths import (
    EEG_EXTENSIONS,
    MRI_EXTENSION,
    build_alternation_regex,
    has_extension,
)
from zonelake.functions.text import empty_as_null
from zonelake.functions.times import time_to_stamp
from zonelake.lake import Lake
from zonelake.operators.joins import exclude_existing_keys


class StorageFormat(NamedTuple):
    extension: str | None
    mime_type: str


# Storage format for each source type. EEG files keep their original extension.
SOURCE_TYPES = {
    "NII": StorageFormat(MRI_EXTENSION, "application/gzip"),
    "EEG": StorageFormat(None, "application/octet-stream"),
    "JSON": StorageFormat(".json", "application/json"),
    "CSV": StorageFormat(".csv", "text/csv"),
    "Plain Text": StorageFormat(".txt", "text/plain"),
    "Unknown Binary": StorageFormat(".bin", "application/octet-stream"),
}
# Source type -> the Content-Type values that identify it, in order of precedence.
MIME_TYPES_BY_SOURCE_TYPE = {
    "JSON": ["application/json", "text/json"],
    "CSV": ["application/csv", "text/csv"],
    "Unknown Binary": ["application/octet-stream"],
    "Plain Text": ["text/plain"],
}
# Number of leading bytes to scan for a file signature.
SIGNATURE_BYTES = 100


def get_declared_type() -> Column:
    """Derive the source type from the URL extension, then the MIME type; null if both fail."""
    source_type = F.when(has_extension("url", [MRI_EXTENSION]), "NII")
    source_type = source_type.when(has_extension("url", EEG_EXTENSIONS), "EEG")
    for name, mime_types in MIME_TYPES_BY_SOURCE_TYPE.items():
        source_type = source_type.when(
            F.col("content_type").rlike(build_alternation_regex(mime_types)), name
        )
    return source_type


def classify_by_source_type(downloads: DataFrame) -> DataFrame:
    """Add `source_type` and drop downloads of unknown type.

    Generic binaries and plain text are further classified by content.
    """
    declared_type = F.col("source_type")
    header = F.decode(F.substring("payload", 1, SIGNATURE_BYTES), "ISO-8859-1")
    binary_type = F.when(header.contains("EDF"), "EEG").when(
        header.rlike("NRRD|NiFTI"), "NII"
    )
    text_type = F.when(F.isnull(parse_csv("payload")["problem"]), "CSV")
    detected_type = F.when(declared_type == "Unknown Binary", binary_type).when(
        declared_type == "Plain Text", text_type
    )
    return (
        downloads.withColumn("source_type", get_declared_type())
        .filter("source_type IS NOT NULL")
        .withColumn("source_type", F.coalesce(detected_type, declared_type))
    )


def with_object_keys(classified: DataFrame) -> DataFrame:
    """Add the storage metadata for each download: `object_key`, `mime_type` and `size_bytes`."""
    original_extension = F.regexp_extract("file_name", r"\.[^.]*\z", 0)
    stem = F.concat_ws(
        "_", "source_name", "file_name", time_to_stamp(F.col("fetched_at"))
    )
    name = F.concat(
        stem, F.coalesce(_lookup_format_attribute("extension"), original_extension)
    )
    key = F.concat_ws(
        "/", F.lit("data"), F.lower("source_type"), empty_as_null("dataset_id"), name
    )
    return classified.withColumns(
        {
            "object_key": key,
            "mime_type": _lookup_format_attribute("mime_type"),
            "size_bytes": F.length("payload").cast("bigint"),
        }
    )


def land_downloads(lake: Lake) -> DataFrame:
    """Land new downloads and return their metadata, without payloads."""
    downloads = lake.feed("downloads")
    reason = F.format_string("unknown type: %s served as %s", "url", "content_type")
    rejected = downloads.filter(F.isnull(get_declared_type())).select(
        "download_id", reason
    )
    lake.set_aside("land_downloads", rejected)

    table = lake.table(catalog.LANDED_OBJECTS)
    if table.folder.exists():
        downloads = exclude_existing_keys(downloads, table.read(), table.spec.keys)
    landed = lake.land(table.spec, with_object_keys(classify_by_source_type(downloads)))
    return landed.drop("url", "fetched_at", "payload")


def _lookup_format_attribute(attribute: str) -> Column:
    values = [
        getattr(storage_format, attribute) for storage_format in SOURCE_TYPES.values()
    ]
    values_by_type = F.map_from_arrays(F.lit(list(SOURCE_TYPES)), F.lit(values))
    return F.try_element_at(values_by_type, "source_type")
