"""Tag MRI and EEG datasets with the disorder mentioned in their name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.paths import extract_dataset, extract_folder
from zonelake.functions.text import normalize_nfkc
from zonelake.lake import Lake
from zonelake.landing.datasets import (
    DATASET_KEYS,
    flatten_catalog,
    get_latest_catalog_entries,
)
from zonelake.operators.ranking import keep_greatest
from zonelake.storage.scratch import materialize
from zonelake.vocabulary import Vocabulary

_DATASET_ID_PATTERN = r"ds\d{6}"
_METADATA_PATH_PATTERN = (
    rf"\Adata/(?:eeg|nii)/{_DATASET_ID_PATTERN}/ds[^/]*_metadata\.json\z"
)


def with_disorder(studies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the highest-ranked `disorder` in `dataset_name` regardless of position, or null."""
    normalized = studies.withColumn("disorder", normalize_nfkc(F.lower("dataset_name")))
    return normalized.withColumn("disorder", vocabulary.best_ranked_word("disorder"))


def annotate_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Extract `folder` and `dataset_id` from each record's path, and flag the record as `usable`
    if it has a disorder tag and a well-formed path."""
    with_path_columns = records.withColumnRenamed(
        "dataset_id", "record_id"
    ).withColumns(
        {
            "folder": extract_folder("file_path"),
            "dataset_id": extract_dataset("file_path"),
        }
    )
    is_usable = F.col("file_path").rlike(_METADATA_PATH_PATTERN) & F.isnotnull(
        "disorder"
    )
    return with_disorder(with_path_columns, vocabulary).withColumn("usable", is_usable)


def tag_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one tagged record per dataset."""
    usable = annotate_records(records, vocabulary).filter("usable")
    return keep_greatest(usable, DATASET_KEYS, ["file_path"]).select(
        *catalog.TAGGED_DATASETS.columns
    )


def build_catalog_updates(responses: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tag the latest catalogue entry for each dataset, dropping entries that match no disorder."""
    entries = flatten_catalog(responses).filter(
        F.col("dataset_id").rlike(rf"\A{_DATASET_ID_PATTERN}\z")
    )
    tagged = with_disorder(get_latest_catalog_entries(entries), vocabulary).filter(
        "disorder IS NOT NULL"
    )
    records = tagged.withColumn("record_id", F.col("dataset_id"))
    return records.select(*catalog.TAGGED_DATASETS.columns)


def store_tagged(lake: Lake) -> DataFrame:
    """Tag and return the landed records, upserting only new or changed ones.

    Existing datasets missing from the input are preserved. Datasets refreshed from the catalogue
    are not overwritten, because the catalogue entry is newer than the landed record.
    """
    table = lake.versioned(catalog.TAGGED_DATASETS)
    tagged = tag_records(lake.feed("dataset_records"), lake.source.vocabulary)
    if table.last_version() < 0:
        return table.upsert(tagged)
    tagged = materialize(tagged)
    refreshed = lake.versioned(catalog.REFRESHED_DATASETS).read()
    table.upsert_differing(tagged.join(refreshed, DATASET_KEYS, "left_anti"))
    return tagged


def refresh_from_catalog(lake: Lake) -> DataFrame:
    """Upsert the catalogue updates and return the table with each dataset's `outcome`."""
    table = lake.versioned(catalog.TAGGED_DATASETS)
    existing_keys = table.read().select(*DATASET_KEYS, F.lit(True).alias("was_stored"))
    updates = materialize(
        build_catalog_updates(lake.feed("api_replies"), lake.source.vocabulary)
    )
    lake.versioned(catalog.REFRESHED_DATASETS).upsert_differing(updates)
    table.upsert_differing(updates)
    outcomes = updates.join(existing_keys, DATASET_KEYS, "left").select(
        *DATASET_KEYS, F.expr("if(was_stored, 'replaced', 'inserted') AS outcome")
    )
    return (
        table.read()
        .select(*DATASET_KEYS, "disorder", "dataset_name", "created_text")
        .join(outcomes, DATASET_KEYS, "left")
        .fillna({"outcome": "kept"})
    )
