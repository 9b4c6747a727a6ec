"""Ingest the metadata of newly catalogued MRI and EEG datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.json_text import extract_object_array
from zonelake.functions.paths import ancestors, dataset_directory
from zonelake.lake import Lake
from zonelake.landing.replies import filter_successful
from zonelake.operators.ranking import keep_first, keep_greatest, top_k

DATASET_KEYS = ["folder", "dataset_id"]
_FETCH_ORDER = ["fetched_at", "reply_id", "list_pos"]
_NODE_SCHEMA = """struct<id: string, created: string, metadata: struct<
    datasetName: string, modalities: array<string>, studyDesign: string, studyDomain: string,
    species: string>>"""


def flatten_catalog(responses: DataFrame) -> DataFrame:
    """Flatten catalog responses into one row per response and dataset."""
    edges = extract_object_array("body", "data.datasets.edges", {"node": _NODE_SCHEMA})
    return (
        filter_successful(responses, "dataset_catalog")
        .filter("request IN ('MRI', 'EEG')")
        .select("*", F.posexplode(edges).alias("index", "edge"))
        .filter("edge.node.id IS NOT NULL")
        .selectExpr(
            "reply_id",
            "index + 1 AS list_pos",
            "fetched_at",
            "if(request = 'MRI', 'nii', 'eeg') AS folder",
            "edge.node.id AS dataset_id",
            "edge.node.created AS created_text",
            "edge.node.metadata.datasetName AS dataset_name",
            "edge.node.metadata.modalities AS modalities",
            "edge.node.metadata.studyDesign AS study_design",
            "edge.node.metadata.studyDomain AS study_domain",
            "edge.node.metadata.species AS species",
        )
    )


def get_latest_catalog_entries(entries: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each dataset."""
    return keep_greatest(entries, DATASET_KEYS, _FETCH_ORDER)


def select_newest_datasets(entries: DataFrame, per_folder: int = 20) -> DataFrame:
    """Return the most recently created datasets for each modality."""
    sort_order = [F.desc("created_text"), "dataset_id"]
    ranked = top_k(
        get_latest_catalog_entries(entries),
        ["folder"],
        sort_order,
        per_folder,
        "newest_pos",
    )
    return ranked.select(
        "folder", "newest_pos", "dataset_id", "created_text", "dataset_name"
    )


def list_nonempty_directories(lake: Lake) -> DataFrame:
    """Return every `directory` that contains a dataset record or a scan at any depth."""
    paths = lake.feed("dataset_records").select("file_path")
    paths = paths.union(lake.feed("scan_files").select("file_path"))
    return paths.select(F.explode(ancestors("file_path")).alias("directory")).distinct()


def ingest_metadata(lake: Lake) -> DataFrame:
    """Land the earliest catalog entry for each dataset whose directory has no files yet."""
    new_datasets = (
        keep_first(
            flatten_catalog(lake.feed("api_replies")), DATASET_KEYS, _FETCH_ORDER
        )
        .withColumn("directory", dataset_directory(*DATASET_KEYS))
        .join(list_nonempty_directories(lake), "directory", "left_anti")
        .withColumn(
            "object_key", F.concat("directory", "dataset_id", F.lit("_metadata.json"))
        )
    )
    return lake.land(catalog.LANDED_DATASETS, new_datasets)
