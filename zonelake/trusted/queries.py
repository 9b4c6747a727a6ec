"""Entry points that run the trusted-zone jobs on a directory of raw tables.

Jobs write to a new scratch lake. To persist their output, or to clean a directory of landed files,
call the underlying jobs with your own `Lake`.
"""

from pyspark.sql import DataFrame, SparkSession

from zonelake.lake import Lake
from zonelake.sources.tables import TableSource
from zonelake.trusted import (
    articles,
    csv_downloads,
    datasets,
    merges,
    posts,
    quality,
    statistics,
)


def clean_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store each downloaded CSV file using the layout detected from its header.

    Unreadable and unrecognised files are quarantined with a reason, so one bad file never blocks
    the rest. Returns each file's layout and its input and output row counts.
    """
    return csv_downloads.store_csv_downloads(Lake.scratch(spark, data_dir))


def clean_csv_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store each recognised CSV download, preserving its header and all columns.

    This retains columns added by publishers that are not yet in the lake's schema. Returns every
    cell of the retained records: measures and years as numbers, periods as dates, the rest as text.
    """
    return csv_downloads.store_with_all_columns(Lake.scratch(spark, data_dir))


def clean_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed, trusted table from the raw prevalence statistics.

    Exact duplicates within a file are removed first. Names are then normalised, unparsable numbers
    become null, and the total is clamped to a valid percentage. Rows missing both code and year
    are dropped.
    """
    return statistics.store_prevalence(Lake.scratch(spark, data_dir))


def clean_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed, trusted table from the raw therapy statistics.

    The files mix date formats, so parsing tries month-first, then day-first, then ISO.
    Duplicates, rows with missing dates and periods that end before they start are dropped.
    """
    return statistics.store_therapy(Lake.scratch(spark, data_dir))


def clean_pmc_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one trusted row per full-text article, using the latest record with an abstract.

    Titles and abstracts may be nested JSON. They are flattened and normalised so that they can be
    searched and compared with those in the scholar feed.
    """
    return articles.store_pmc(Lake.scratch(spark, data_dir))


def clean_scholar_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one trusted row per paper, using the latest search result with an abstract.

    Text is normalised as for full-text articles. The search keyword in the source file name
    becomes the paper's disorder label.
    """
    return articles.store_scholar(Lake.scratch(spark, data_dir))


def tag_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and store each MRI and EEG dataset whose name mentions a disorder as a whole word.

    Study metadata has no disorder field, so the tag is derived from the name. If several terms
    match, the highest-priority one is used. Untagged datasets are excluded.
    """
    return datasets.store_tagged(Lake.scratch(spark, data_dir))


def refresh_changed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tagged datasets, then upsert updates from new catalogue responses.

    Studies can be renamed after ingestion. Only updated datasets are written, and `outcome`
    indicates whether each was inserted, replaced or kept.
    """
    lake = Lake.scratch(spark, data_dir)
    datasets.store_tagged(lake)
    return datasets.refresh_from_catalog(lake)


def upsert_scholar_papers(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert all search results into a single paper table in batches.

    This allows daily files to be loaded without a full rebuild. A paper's text comes from the
    latest file, and `labels` accumulates every search keyword that has returned the paper.
    """
    return merges.merge_paper_feed(Lake.scratch(spark, data_dir), batches)


def upsert_prevalence_releases(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert all prevalence releases in batches, keeping one row per entity and year.

    Releases overlap and revise each other. The whole row comes from the latest release, regardless
    of arrival order, and `release_count` is the number of releases containing that key.
    """
    return merges.merge_release_feed(Lake.scratch(spark, data_dir), batches)


def compact_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the last delivered version of each forum post, organised by creation time.

    The raw archive contains every delivery and edit. The compacted table stores one row per post
    in a small number of files, along with its delivery count and delivery times.
    """
    return posts.compact_posts(Lake.scratch(spark, data_dir))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate and retained rows for each raw feed.

    The three counts sum to the feed's row count, which makes sudden data loss in a source visible.
    """
    return quality.reconcile_row_counts(TableSource(spark, data_dir))


def prevalence_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable and out-of-range cells per measure of each prevalence file.

    Cleaning silently converts such cells to null; this profile shows which publisher to contact.
    """
    return quality.profile_cells(TableSource(spark, data_dir).read("prevalence_rows"))
