"""Queries that run end-to-end refresh pipelines over a folder of raw tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from zonelake.lake import Lake
from zonelake.plans import daily, fetched


def daily_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new lake in one run: ingest, clean, publish, and snapshot the mention counts.

    Each zone reads the previous zone's output, so articles and datasets are published on the day
    they are ingested. Returns the `row_count` of each job so that an operator can verify the run.
    To refresh your own lake, or to resume an interrupted run, call `daily.refresh`.
    """
    lake = Lake.scratch(spark, data_dir)
    today = datetime.now(timezone.utc).date()
    return daily.refresh(
        lake.source, lake.landing, lake.trusted, lake.exploitation, today
    )


def refresh_scan_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched scans and new studies, then rebuild both inventories from all files.

    This is the final step of the scan pipeline: each planned and fetched file is validated, may
    supersede an older scan, and is removed from the missing downloads. Returns both inventories.
    """
    return fetched.refresh_inventories(Lake.scratch(spark, data_dir))


def refresh_published_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched CSV files, clean and publish them with the existing releases, and return
    the dashboard's prevalence trends with new data points flagged."""
    return fetched.refresh_statistics(Lake.scratch(spark, data_dir))
