"""Streaming validation of incoming MRI files."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake import catalog
from zonelake.lake import Lake
from zonelake.scans.inventories import SUBJECT_KEY, build_mri_inventory
from zonelake.streaming import sinks


def track_scans(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Upsert each subject's latest scan and validation result, regardless of file arrival order.

    Each file is validated once, in the batch that ingests it. State is one small row per subject.
    """
    table = lake.versioned(catalog.SCAN_STATES)
    # Negate the timestamp so min(struct) picks the latest file, breaking ties by smallest path.
    sort_key = F.expr(
        "if(file_stamp = '', 1, -CAST(replace(file_stamp, '_') AS BIGINT)) AS age"
    )
    subjects = (
        build_mri_inventory(lake.source.stream("scan_files"))
        .groupBy(SUBJECT_KEY)
        .agg(
            F.min(F.struct(sort_key, "file_path", "file_stamp", "is_valid")).alias(
                "newest"
            ),
            F.count("*").alias("version_count"),
            F.count_if("is_valid").alias("valid_version_count"),
        )
        .select("*", "newest.*")
    )
    return sinks.start_versioned_sink(table, subjects, "update", table.upsert, every)
