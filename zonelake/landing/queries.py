"""Entry points that run the landing jobs and their steps on a directory of raw tables.

Jobs write to a new scratch lake. To persist their output, call the underlying jobs with your own
`Lake`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonelake.lake import Lake
from zonelake.landing import (
    articles,
    datasets,
    downloads,
    manifests,
    packages,
    papers,
    retries,
)
from zonelake.landing.queue import track_downloads
from zonelake.sources.tables import TableSource


def land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every downloaded file and store its bytes unchanged in the landing zone.

    The type is inferred from the URL, the server's MIME type or the content. Downstream jobs find
    files by object key, which encodes type, dataset, source and fetch time. Returns one row per
    stored file; files of unknown type are recorded in the `set_aside` table.
    """
    return downloads.land_downloads(Lake.scratch(spark, data_dir))


def extract_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-text archive URL for each article in the search results.

    This is the downloader's input. Only the latest successful link response for each article is
    used, since an older link may have been withdrawn.
    """
    return articles.get_archive_links(TableSource(spark, data_dir).read("api_replies"))


def unpack_article_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article XML from every downloaded tar.gz archive.

    Returns one row per archive. Its `status` distinguishes corrupt downloads, archives without an
    article, and text that is not valid UTF-8.
    """
    return packages.unpack_packages(TableSource(spark, data_dir).read("downloads"))


def parse_article_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title, abstract, year and body text of the article in every downloaded archive.

    Markup is stripped to make the text searchable. Missing fields get placeholders; articles with
    malformed XML or an empty title are dropped.
    """
    return packages.parse_packages(TableSource(spark, data_dir).read("downloads"))


def ingest_pmc_articles(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = articles.SEARCH_TERMS
) -> DataFrame:
    """Land a record for each previously unseen search result whose full text was downloaded.

    Daily searches return the same articles repeatedly, so a ledger of IDs deduplicates them across
    runs. Returns the new records, tagged with the `terms` found in their text.
    """
    return articles.ingest_articles(Lake.scratch(spark, data_dir), terms)


def advance_article_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles, then return the outcome for every ID in the ledger or the search results.

    Only stored articles are added to the ledger. For the others, `outcome` indicates what the next
    run still needs: a link, a download, or a valid archive.
    """
    lake = Lake.scratch(spark, data_dir)
    return articles.compute_ledger_outcomes(lake, articles.ingest_articles(lake))


def ingest_scholar_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paper search responses and land one record per hit.

    The object key includes the keyword, which becomes the paper's label downstream. Missing keys
    get placeholders, and failed responses are recorded in the `set_aside` table.
    """
    return papers.ingest_papers(Lake.scratch(spark, data_dir))


def recent_papers_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten papers that are at most a week old, per keyword and search date.

    This is the digest of new literature. Papers keep the API's ranking order and are deduplicated
    within each list.
    """
    return papers.select_recent_hits(
        papers.flatten_hits(TableSource(spark, data_dir).read("api_replies"))
    )


def flatten_dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested dataset catalog responses into one row per listed dataset.

    Every entry is kept with its response ID and position, so that downstream jobs can select the
    earliest or the latest.
    """
    return datasets.flatten_catalog(TableSource(spark, data_dir).read("api_replies"))


def newest_datasets_per_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most recently created datasets for each modality (MRI and EEG).

    These are the studies to review first. Datasets are deduplicated to their latest catalog
    entry.
    """
    return datasets.select_newest_datasets(flatten_dataset_catalog(spark, data_dir))


def ingest_dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a metadata record for each catalogued dataset with no files in the landing zone.

    MRI and EEG are checked separately, and existing datasets are left unchanged. Returns the new
    records.
    """
    return datasets.ingest_metadata(Lake.scratch(spark, data_dir))


def plan_dataset_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new datasets, then select one structural MRI and one EEG file to download per subject.

    Whole studies are too large to mirror, so each subject is represented by its first listed raw
    file of each modality. Datasets without a valid listing are recorded in the `set_aside` table.
    """
    lake = Lake.scratch(spark, data_dir)
    datasets.ingest_metadata(lake)
    return manifests.plan_downloads(lake)


def resume_dataset_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selected files that are missing from partially landed datasets.

    A dataset is no longer new once any of its files has landed, so without this list an
    interrupted download would never complete.
    """
    return manifests.plan_missing_downloads(Lake.scratch(spark, data_dir))


def plan_companion_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing companion files of multipart EEG recordings.

    One file is downloaded per subject, but a `.vhdr` header, its `.eeg` samples and its `.vmrk`
    markers can only be read together. Returns one row per listed companion file that is missing
    from a partially landed dataset.
    """
    return manifests.plan_companions(Lake.scratch(spark, data_dir))


def track_planned_downloads(
    spark: SparkSession, data_dir: str, base_url: str = "https://scans.example/"
) -> DataFrame:
    """Plan downloads for new datasets, then queue all planned files with their URL and status.

    The output of the three planners changes between runs. The queue tracks every file until it
    has been downloaded, so it is the only table a downloader needs to read.
    """
    lake = Lake.scratch(spark, data_dir)
    datasets.ingest_metadata(lake)
    manifests.plan_downloads(lake)
    return track_downloads(lake, base_url)


def plan_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests whose latest attempt failed, and whether and when to retry them.

    Rate limits, server errors and malformed bodies are retried with linear backoff, up to five
    attempts. Requests that the API rejects are not retried.
    """
    return retries.plan_retries(Lake.scratch(spark, data_dir))
