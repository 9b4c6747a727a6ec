"""Scan validation, inventory and report queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.lake import Lake
from zonelake.scans import (
    brainvision,
    channels,
    edf,
    inventories,
    matlab,
    nifti,
    reports,
)
from zonelake.sources.tables import TableSource
from zonelake.trusted.datasets import tag_records


def validate_edf_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate EDF and BDF recordings and extract their sampling rate, channels and duration.

    A file is valid if its header values are positive and it is as long as they imply. This detects
    truncated downloads without decoding any samples.
    """
    return edf.validate(TableSource(spark, data_dir).read("scan_files"))


def validate_vhdr_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate BrainVision recordings, which consist of a text header and a separate data file.

    Each header is joined to the latest version of the data file it references. That file's size
    determines the duration and must correspond to a whole number of samples.
    """
    return brainvision.validate(TableSource(spark, data_dir).read("scan_files"))


def validate_matlab_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate .set and .mat recordings and extract their sampling rate, channels and duration.

    Metadata comes from the `EEG` struct or, if it is absent, top-level variables. The sample count
    must match the metadata; a file that only references an external data file is invalid.
    """
    return matlab.validate(TableSource(spark, data_dir).read("scan_files"))


def validate_mri_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each MRI file and extract its shape and voxel-to-world matrix.

    Only the NIfTI header is decompressed. That is enough to distinguish a volume from an empty
    file or a pointer file that a repository serves in its place.
    """
    return nifti.validate(TableSource(spark, data_dir).read("scan_files"))


def eeg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inventory of all landed EEG files with validation results and study metadata.

    Invalid files and older versions are retained, so it also shows what needs to be re-downloaded.
    """
    return inventories.store_eeg_inventory(Lake.scratch(spark, data_dir))


def mri_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's latest MRI scan, if valid, with its geometry and study metadata.

    Older scans were superseded for a reason, so there is no fallback if the latest is invalid.
    """
    return inventories.store_mri_inventory(Lake.scratch(spark, data_dir))


def list_landed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored scan files, bytes and subjects by folder, dataset and format.

    File contents are not read, so this is cheap enough for monitoring storage and downloads.
    """
    return reports.summarize_stored_objects(
        TableSource(spark, data_dir).read("scan_files")
    )


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable files and subjects per landed dataset and flag whether it has metadata.

    This finds studies that look complete by their file count but cannot be analysed.
    """
    source = TableSource(spark, data_dir)
    files = source.read("scan_files")
    return reports.summarize_dataset_quality(
        inventories.build_eeg_inventory(files),
        inventories.build_mri_inventory(files),
        source.read("dataset_records"),
    )


def multimodal_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects who have both a valid MRI scan and a valid EEG recording.

    This is the cohort for multimodal studies. Each row includes the total EEG duration in seconds
    and the dataset's disorder. Subject IDs are matched only within a dataset.
    """
    source = TableSource(spark, data_dir)
    files = source.read("scan_files")
    tagged_records = tag_records(source.read("dataset_records"), source.vocabulary)
    return reports.build_multimodal_cohort(
        inventories.get_current_scans(files),
        inventories.build_eeg_inventory(files),
        tagged_records,
    )


def mri_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the voxel sizes and handedness of the trusted scans, and flag unusual shapes.

    A scan that differs from its dataset's most common shape needs resampling or review before a
    group analysis.
    """
    files = TableSource(spark, data_dir).read("scan_files")
    return reports.check_scan_geometry(inventories.get_current_scans(files))


def eeg_channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel statistics over all finite samples of each valid EEG recording.

    A loose electrode or bad scaling can produce a flat or empty channel despite a valid header.
    """
    return channels.profile_channels(TableSource(spark, data_dir).read("scan_files"))


def mri_voxel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intensity statistics over all finite voxels of each trusted MRI scan.

    Header validation cannot detect truncated voxel data or a blank volume. `status` is 'ok',
    'damaged', or 'unsupported' for a datatype that is not a standard integer or float.
    """
    return inventories.profile_current_scans(
        TableSource(spark, data_dir).read("scan_files")
    )
