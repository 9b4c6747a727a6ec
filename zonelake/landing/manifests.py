"""Plan which scans to download from dataset file listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions import paths
from zonelake.functions.json_text import extract_object_array, extract_text_array
from zonelake.lake import Lake
from zonelake.landing.datasets import DATASET_KEYS, list_nonempty_directories
from zonelake.landing.replies import get_latest_per_request, filter_successful
from zonelake.storage.scratch import materialize

# Suffixes of structural MRI scans, and the prefix of derived data, which is never downloaded.
STRUCTURAL_SCANS = ("T1w.nii.gz", "T2w.nii.gz")
DERIVATIVES_PREFIX = "derivatives/"
# Extensions of the header, sample and marker files of a multipart recording.
MULTIPART_EXTENSIONS = (".vhdr", ".eeg", ".vmrk")

_SUBJECT_KEYS = ["dataset_id", "folder", "subject"]


def get_latest_listings(responses: DataFrame) -> DataFrame:
    """Return the `body` of the latest file listing for each `dataset_id`."""
    latest_responses = get_latest_per_request(filter_successful(responses, "file_tree"))
    return latest_responses.selectExpr("request AS dataset_id", "body")


def extract_listed_files(listings: DataFrame) -> DataFrame:
    """Extract structural MRI scans and EEG files, with their `index` in each listing."""
    path = F.col("repo_path")
    is_structural = path.contains("/anat/") & paths.has_extension(
        path, STRUCTURAL_SCANS
    )
    is_recording = paths.has_extension(F.lower(path), paths.EEG_EXTENSIONS)
    entries = extract_object_array("body", "tree", {"path": "string"})["path"]
    return (
        listings.select("dataset_id", F.posexplode(entries).alias("index", "repo_path"))
        .filter(~path.startswith(DERIVATIVES_PREFIX))
        .withColumn("folder", F.when(is_structural, "nii").when(is_recording, "eeg"))
        .filter("folder IS NOT NULL")
        .withColumn("subject", F.substring_index(path, "/", 1))
    )


def select_subject_files(files: DataFrame) -> DataFrame:
    """Select the first MRI scan and the first EEG file for each subject, in listing order."""
    selected = files.groupBy(_SUBJECT_KEYS).agg(
        F.min_by("repo_path", "index").alias("repo_path")
    )
    return selected.withColumn("file_name", paths.file_name("repo_path"))


def find_companion_files(files: DataFrame) -> DataFrame:
    """Return the other files of each selected multipart recording, matched by path stem."""
    stem = F.regexp_substr(
        "repo_path",
        F.lit(rf"(?is).+(?={paths.build_alternation_regex(MULTIPART_EXTENSIONS)}\z)"),
    )
    selected = select_subject_files(files).select(
        *_SUBJECT_KEYS, stem.alias("stem"), F.col("repo_path").alias("chosen_path")
    )
    parts = files.select(*_SUBJECT_KEYS, stem.alias("stem"), "repo_path").distinct()
    companions = parts.join(selected, [*_SUBJECT_KEYS, "stem"]).filter(
        "repo_path <> chosen_path"
    )
    return companions.select(
        *_SUBJECT_KEYS, "repo_path", paths.file_name("repo_path").alias("file_name")
    )


def infer_original_file_names(scan_files: DataFrame) -> DataFrame:
    """Return every candidate original `file_name` for the scans in each `directory`.

    A landed name is `<source>_<original name>...`, and an original name ends in a scan extension.
    Truncating the landed name after each such extension allows an equi-join instead of a prefix
    match, which would compare every stored file with every selected file in a dataset.
    """
    name_without_source = F.regexp_extract(
        paths.file_name("file_path"), r"(?s)_(.*)", 1
    )
    extension_regex = "(?iu)" + paths.build_alternation_regex(
        [paths.MRI_EXTENSION, *paths.EEG_EXTENSIONS]
    )
    return scan_files.select(
        paths.parent_directory("file_path").alias("directory"),
        F.explode(paths.extract_prefixes(name_without_source, extension_regex)).alias(
            "file_name"
        ),
    ).distinct()


def plan_downloads(lake: Lake) -> DataFrame:
    """Plan downloads for the datasets whose metadata was landed in the current run.

    Each run writes its own partition, so a later run never overwrites pending downloads.
    """
    landed = lake.table(catalog.LANDED_DATASETS).read_or_empty()
    new_ids = (
        landed.filter(F.col("run_id") == lake.run_id).select("dataset_id").distinct()
    )
    listings = new_ids.join(
        get_latest_listings(lake.feed("api_replies")), "dataset_id", "left"
    )

    rejected = listings.filter(F.isnull(extract_text_array("body", "tree")))
    lake.set_aside(
        "plan_dataset_downloads",
        rejected.select("dataset_id", F.lit("no usable listing")),
    )
    run_partition = lake.table(catalog.PLANNED_DOWNLOADS).partition(run_id=lake.run_id)
    run_partition.replace(select_subject_files(extract_listed_files(listings)))
    return run_partition.read()


def plan_missing_downloads(lake: Lake) -> DataFrame:
    """Plan downloads for the selected files missing from partially landed datasets."""
    selected = select_subject_files(
        extract_listed_files(get_latest_listings(lake.feed("api_replies")))
    )
    return lake.replace(catalog.MISSING_DOWNLOADS, find_missing_files(lake, selected))


def plan_companions(lake: Lake) -> DataFrame:
    """Plan downloads for the companion files missing from partially landed datasets.

    The selected recordings cannot be read without them.
    """
    eeg_files = extract_listed_files(
        get_latest_listings(lake.feed("api_replies"))
    ).filter("folder = 'eeg'")
    companions = find_companion_files(materialize(eeg_files))
    return lake.replace(
        catalog.COMPANION_DOWNLOADS, find_missing_files(lake, companions)
    )


def find_missing_files(lake: Lake, expected_files: DataFrame) -> DataFrame:
    """Return the expected files that are missing from non-empty dataset directories."""
    return (
        expected_files.withColumn("directory", paths.dataset_directory(*DATASET_KEYS))
        .join(list_nonempty_directories(lake), "directory", "left_semi")
        .join(
            infer_original_file_names(lake.feed("scan_files")),
            ["directory", "file_name"],
            "left_anti",
        )
    )
