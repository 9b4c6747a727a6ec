"""Trusted-zone inventories of EEG and MRI files, enriched with study metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions import paths
from zonelake.functions.binding import expand_struct
from zonelake.lake import Lake
from zonelake.operators.joins import skew_safe_lookup
from zonelake.operators.ranking import keep_first, keep_greatest
from zonelake.scans import brainvision, edf, matlab, nifti, verdicts

# Marker files (.vmrk) are landed with a recording but are not recordings themselves.
RECORDING_EXTENSIONS = tuple(ext for ext in paths.EEG_EXTENSIONS if ext != ".vmrk")
SUBJECT_KEY = ["dataset", "subject_id"]

# Maximum number of superseded scan paths to broadcast so that those files skip decoding.
MAX_BROADCAST_PATHS = 500_000


def build_eeg_inventory(scan_files: DataFrame) -> DataFrame:
    """Return each landed EEG file with its validation result, reading all formats in one pass."""
    landed = scan_files.filter(paths.in_dataset_folder("file_path", "eeg"))
    path = F.col("file_path")
    payload = F.col("payload")
    # Pass each validator only the payloads of its own format.
    files = landed.filter(paths.has_extension(path, RECORDING_EXTENSIONS)).select(
        path,
        F.when(
            paths.has_extension(path, edf.EXTENSIONS), edf.validate_file(path, payload)
        ).alias("as_edf"),
        F.when(path.endswith(brainvision.EXTENSION), payload).alias("payload"),
        F.when(paths.has_extension(path, matlab.EXTENSIONS), payload)
        .otherwise(F.lit(b""))
        .alias("container"),
    )
    validated = brainvision.with_validation_results(matlab.with_verdicts(files), landed)

    sample_file_result = verdicts.build_invalid_result(
        F.lit("a sample file is no recording without its header")
    )
    validation_result = F.coalesce(
        "as_edf", "as_container", "verdict", sample_file_result
    )
    return validated.select(path, expand_struct(validation_result)).withColumns(
        _path_fields()
    )


def build_mri_inventory(scan_files: DataFrame) -> DataFrame:
    """Return each landed MRI file with its validation result and geometry. Supports streaming."""
    validated = nifti.validate(
        scan_files.filter(paths.in_dataset_folder("file_path", "nii"))
    )
    return _with_scan_fields(validated)


def get_current_scans(
    scan_files: DataFrame, subject_key: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Return each subject's latest MRI scan if it is valid, with no fallback to older scans.

    `subject_key` lists the columns that identify a subject. Labels such as '01' recur in unrelated
    studies, so the default key includes the dataset.
    """
    latest = _newest(
        build_mri_inventory(_prune_superseded_scans(scan_files, subject_key)),
        subject_key,
    )
    return latest.filter("is_valid").drop("is_valid", "error_msg")


def profile_current_scans(scan_files: DataFrame) -> DataFrame:
    """Return the status and voxel intensity statistics of each scan from `get_current_scans`."""
    profiles = nifti.profile_voxels(_prune_superseded_scans(scan_files, SUBJECT_KEY))
    latest = _newest(_with_scan_fields(profiles), SUBJECT_KEY).filter(
        "status IS NOT NULL"
    )
    return latest.select(*SUBJECT_KEY, "file_path", *nifti.VOXEL_FIELDS)


def with_study_metadata(
    files: DataFrame, dataset_records: DataFrame, folder: str
) -> DataFrame:
    """Add study metadata from the dataset records in `folder`. Unmatched files get nulls."""
    records = dataset_records.filter(F.col("file_path").startswith(f"data/{folder}/"))
    studies = keep_greatest(records, ["dataset_id"], ["file_path"]).selectExpr(
        "dataset_id AS dataset",
        "created_text AS metadata_date",
        "dataset_name",
        "get(modalities, 0) AS modality",
        "study_design",
        "study_domain",
        "species",
    )
    return skew_safe_lookup(files, studies, ["dataset"])


def store_eeg_inventory(lake: Lake) -> DataFrame:
    """Overwrite the EEG inventory, which includes invalid files and older versions."""
    files = build_eeg_inventory(lake.feed("scan_files"))
    enriched = with_study_metadata(files, lake.feed("dataset_records"), "eeg")
    return lake.replace(catalog.EEG_INVENTORY, enriched)


def store_mri_inventory(lake: Lake) -> DataFrame:
    """Overwrite the MRI inventory with at most one scan per subject, and log the row count."""
    scans = get_current_scans(lake.feed("scan_files"))
    enriched = with_study_metadata(scans, lake.feed("dataset_records"), "nii")
    return lake.replace(catalog.MRI_INVENTORY, enriched)


def _newest(scans: DataFrame, subject_key: Sequence[str]) -> DataFrame:
    return keep_first(scans, subject_key, [F.desc("file_stamp"), "file_path"])


def _prune_superseded_scans(
    scan_files: DataFrame, subject_key: Sequence[str]
) -> DataFrame:
    """Return the landed MRI files, excluding up to `MAX_BROADCAST_PATHS` superseded versions.

    This is only an optimization, using a broadcast anti-join to avoid shuffling file contents.
    The caller must still select the latest scan per subject.
    """
    is_volume = F.col("file_path").endswith(paths.MRI_EXTENSION)
    volumes = scan_files.filter(paths.in_dataset_folder("file_path", "nii") & is_volume)
    versions = _with_scan_fields(volumes.select("file_path"))
    superseded = versions.join(_newest(versions, subject_key), "file_path", "left_anti")
    excluded_paths = F.broadcast(
        superseded.select("file_path").limit(MAX_BROADCAST_PATHS)
    )
    return volumes.join(excluded_paths, "file_path", "left_anti")


def _with_scan_fields(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {**_path_fields(), "file_stamp": paths.first_stamp("file_path")}
    )


def _path_fields() -> dict[str, Column]:
    return {
        "file_name": paths.file_name("file_path"),
        "dataset": paths.extract_dataset("file_path"),
        "subject_id": paths.subject_of("file_path"),
    }
