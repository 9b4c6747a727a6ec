"""Queries that apply the file readers to the raw `downloads` table."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.lake import Lake
from zonelake.sources import csv_files, downloads, json_files
from zonelake.sources.tables import TableSource


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded prevalence CSV files into one table of raw values.

    Publishers reorder, add and drop columns, so columns are matched by header name, never by
    position. Unreadable files are reported in the `set_aside` table.
    """
    return downloads.load_prevalence_files(Lake.scratch(spark, data_dir))


def derive_csv_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year coverage of each readable CSV download, regardless of its layout.

    Published tables are partitioned by year, so this shows in advance which files have no year
    and which column provides it for the others.
    """
    files_df = downloads.filter_by_url_suffix(
        TableSource(spark, data_dir).read("downloads"), ".csv"
    )
    return csv_files.compute_year_coverage(
        csv_files.parse_files(files_df), "download_id"
    )


def read_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load papers from the downloaded JSON files, each containing one paper or an array of them.

    A partially loaded, truncated export would look complete, so an invalid document produces no
    rows and is quarantined with its raw payload.
    """
    return downloads.load_paper_documents(Lake.scratch(spark, data_dir))


def read_json_lines_tolerant(
    spark: SparkSession, data_dir: str, on_error: str = json_files.SKIP_LINE
) -> DataFrame:
    """Load papers from the downloaded JSON Lines files, tolerating malformed lines.

    `on_error` controls whether to skip only a malformed line or the rest of its file too. Each row
    includes its line number and a flag for whether it precedes the file's first malformed line.
    """
    files_df = downloads.filter_by_url_suffix(
        TableSource(spark, data_dir).read("downloads"), ".jsonl"
    )
    return json_files.read_lines(
        files_df, "download_id", json_files.PAPER_JSON_FIELDS, on_error
    )
