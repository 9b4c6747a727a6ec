"""Load downloaded CSV and JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.lake import Lake
from zonelake.schemas import PREVALENCE_HEADERS
from zonelake.sources import csv_files, json_files


def filter_by_url_suffix(downloads: DataFrame, suffix: str) -> DataFrame:
    """Return the downloads whose URL ends with `suffix`."""
    return downloads.filter(F.col("url").endswith(suffix))


def load_prevalence_files(lake: Lake) -> DataFrame:
    """Load raw records from all downloaded prevalence files and report unreadable files."""
    parsed_files = csv_files.parse_files(
        filter_by_url_suffix(lake.feed("downloads"), ".csv")
    )
    unreadable_files = parsed_files.filter("problem IS NOT NULL").select(
        "download_id", "problem"
    )
    lake.set_aside("read_csv_by_header", unreadable_files)
    return csv_files.read_by_header(
        parsed_files, "download_id", csv_files.PREVALENCE, PREVALENCE_HEADERS
    )


def load_paper_documents(lake: Lake) -> DataFrame:
    """Load papers from all downloaded JSON documents and quarantine invalid documents."""
    files = filter_by_url_suffix(lake.feed("downloads"), ".json")
    invalid_files = files.filter(~json_files.is_valid_document("payload"))
    lake.replace(
        catalog.QUARANTINED_JSON,
        invalid_files.withColumn("reason", F.lit(json_files.INVALID_JSON_REASON)),
    )
    return json_files.read_documents(files, "download_id", json_files.PAPER_JSON_FIELDS)
