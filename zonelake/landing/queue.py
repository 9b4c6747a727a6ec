"""A persistent queue of all dataset files ever planned for download."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.paths import dataset_directory
from zonelake.lake import Lake
from zonelake.landing import manifests
from zonelake.landing.datasets import DATASET_KEYS
from zonelake.storage.scratch import Workspace
from zonelake.storage.tables import TableSpec


def track_downloads(lake: Lake, base_url: str) -> DataFrame:
    """Upsert planned files into the queue, refresh each file's `status`, and return the queue.

    The status is 'fetched' if the URL was fetched, 'stored' if the file already exists in its
    dataset, and 'pending' otherwise. Rows are never deleted, and only changed rows are written.
    """
    table = lake.versioned(catalog.DOWNLOAD_QUEUE)
    plan_columns = catalog.MISSING_DOWNLOADS.columns
    # New datasets are planned separately, so their metadata must not mark them as partially landed.
    pre_ingest_lake = lake.with_feeds(
        dataset_records=lake.source.read("dataset_records")
    )
    with Workspace(lake.spark) as workspace:
        listings = manifests.get_latest_listings(lake.feed("api_replies"))
        listed_files = workspace.save(manifests.extract_listed_files(listings))
        expected_files = manifests.select_subject_files(listed_files).unionByName(
            manifests.find_companion_files(listed_files)
        )
        plans = [
            table.read(),
            lake.table(catalog.PLANNED_DOWNLOADS).read_or_empty(),
            manifests.find_missing_files(pre_ingest_lake, expected_files),
        ]
        files = reduce(
            DataFrame.union, (df.select(*plan_columns) for df in plans)
        ).distinct()
        table.upsert_differing(_with_status(lake, files, base_url))
    return table.read()


def _with_status(lake: Lake, files: DataFrame, base_url: str) -> DataFrame:
    fetch_stats = (
        _read_distinct_fetches(lake)
        .groupBy("url")
        .agg(
            F.count("*").alias("fetch_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    stored_files = manifests.infer_original_file_names(
        lake.feed("scan_files")
    ).withColumn("is_stored", F.lit(True))
    status = F.when(F.isnotnull("fetch_count"), "fetched").when(
        F.col("is_stored"), "stored"
    )
    url = F.concat(F.lit(base_url), "dataset_id", F.lit("/main/"), "repo_path")
    return (
        files.withColumns({"url": url, "directory": dataset_directory(*DATASET_KEYS)})
        .join(fetch_stats, "url", "left")
        .join(stored_files, ["directory", "file_name"], "left")
        .withColumn("status", status.otherwise("pending"))
        .fillna({"fetch_count": 0})
    )


def _read_distinct_fetches(lake: Lake) -> DataFrame:
    """Return all fetches, deduplicated across the raw feeds and their landing tables."""

    def read_distinct_keys(feed: str, spec: TableSpec) -> DataFrame:
        landed = lake.table(spec).read_or_empty()
        return (
            lake.feed(feed)
            .select(*spec.keys)
            .union(landed.select(*spec.keys))
            .distinct()
        )

    downloads = read_distinct_keys("downloads", catalog.LANDED_OBJECTS).select(
        "url", "fetched_at"
    )
    recordings = read_distinct_keys("matlab_files", catalog.LANDED_RECORDINGS).select(
        "url", "modified_at"
    )
    return downloads.union(recordings)
