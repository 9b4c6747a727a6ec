"""End-to-end pipelines that process newly fetched files together with existing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.dashboard.tables import PublishedTables
from zonelake.dashboard.views import Dashboard
from zonelake.exploitation import by_disorder, by_geography
from zonelake.lake import Lake
from zonelake.landing.datasets import ingest_metadata
from zonelake.landing.downloads import land_downloads
from zonelake.landing.manifests import plan_missing_downloads
from zonelake.landing.scans import land_recordings, read_landed_scans, with_landed_scans
from zonelake.operators.joins import skew_safe_lookup
from zonelake.scans.inventories import store_eeg_inventory, store_mri_inventory
from zonelake.trusted.csv_downloads import read_landed_csv_files, store_all_statistics


def refresh_inventories(lake: Lake) -> DataFrame:
    """Ingest fetched scans and study metadata, then rebuild the EEG and MRI inventories.

    Also rebuilds the manifest of missing downloads. Returns the files of both inventories, with
    newly fetched files flagged `is_new`.
    """
    lake.run_together(land_downloads, land_recordings, ingest_metadata)
    jobs = store_eeg_inventory, store_mri_inventory, plan_missing_downloads
    with_landed_scans(lake).run_together(*jobs)

    eeg = lake.table(catalog.EEG_INVENTORY).read().selectExpr("'eeg' AS folder", "*")
    mri = lake.table(catalog.MRI_INVENTORY).read()
    mri = mri.selectExpr("'nii' AS folder", "true AS is_valid", "*")
    files = eeg.unionByName(mri, allowMissingColumns=True)
    return _with_is_new(files, read_landed_scans(lake), "file_path").select(
        *("folder", "file_path", "dataset", "subject_id", "is_new", "is_valid"),
        *("sampling_rate", "channel_count", "duration_sec", "shape", "dataset_name"),
    )


def refresh_statistics(lake: Lake) -> DataFrame:
    """Ingest fetched CSV files, then clean and publish them together with the existing releases.

    Returns the dashboard's prevalence trends, with data points from fetched files flagged `is_new`.
    """
    land_downloads(lake)
    store_all_statistics(lake)
    lake.run_together(
        by_disorder.publish_prevalence,
        by_geography.publish_prevalence,
        by_geography.publish_therapy,
    )
    trends = Dashboard(PublishedTables(lake)).prevalence_trend()
    return _with_is_new(trends, read_landed_csv_files(lake), "source_file")


def _with_is_new(df: DataFrame, new_files: DataFrame, join_key: str) -> DataFrame:
    flags = new_files.select(join_key, F.lit(True).alias("is_new")).distinct()
    return (
        skew_safe_lookup(df, flags, [join_key])
        .select(*df.columns, "is_new")
        .fillna({"is_new": False})
    )
