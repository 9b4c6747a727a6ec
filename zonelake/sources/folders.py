"""Read raw feeds directly from a directory tree of landed files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.schemas import PREVALENCE_HEADERS, THERAPY_HEADERS
from zonelake.sources import csv_files, json_files
from zonelake.sources.csv_folder import CsvFolder
from zonelake.sources.files import FileSet
from zonelake.sources.json_files import JsonField
from zonelake.sources.tables import TableSource
from zonelake.storage.folders import Folder

_CSV_GLOB = "data/csv/*.csv"
_CSV_FEEDS = {
    "prevalence_rows": (csv_files.PREVALENCE, PREVALENCE_HEADERS),
    "therapy_rows": (csv_files.THERAPY, THERAPY_HEADERS),
}
_DATASET_GLOB = "data/{eeg,nii}/*/*"
_METADATA_SUFFIX = "_metadata.json"

# Feed name -> (file glob, mapping of output column to JSON field).
_JSON_FEEDS = {
    "pmc_articles": (
        "data/json/pmc/pmc*.json",
        {
            "pmc_id": JsonField("PMC_ID", "string"),
            "title": JsonField("Title", "string"),
            "abstract": JsonField("Abstract", "string"),
            "disorders_found": JsonField("Disorders Found", "array<string>"),
            "year_text": JsonField("Year", "string"),
        },
    ),
    "scholar_papers": (
        "data/json/semantic_scholar/*.json",
        {
            "paper_id": JsonField("paperId", "string"),
            "title": JsonField("title", "string"),
            "publication_date": JsonField("publicationDate", "string"),
            "authors": JsonField("authors", "string"),
            "abstract": JsonField("abstract", "string"),
        },
    ),
    "dataset_records": (
        _DATASET_GLOB + _METADATA_SUFFIX,
        {
            "dataset_id": JsonField("id", "string"),
            "created_text": JsonField("date", "string"),
            "dataset_name": JsonField("name", "string"),
            "modalities": JsonField("modalities", "array<string>"),
            "study_design": JsonField("studyDesign", "string"),
            "study_domain": JsonField("studyDomain", "string"),
            "species": JsonField("species", "string"),
        },
    ),
}


@dataclass(frozen=True)
class FolderSource(TableSource):
    """Provides the same feeds as `TableSource`, reading file-based feeds from under `data/`.

    Statistics come from CSV files, each parsed using its own header; articles, papers and dataset
    records from JSON documents; scans from binary files. Corrupt CSV and JSON files are skipped.
    The remaining feeds, such as the vocabulary, are Parquet tables next to `data/`.
    """

    def read(self, name: str) -> DataFrame:
        if name in _CSV_FEEDS:
            records_df = self._csv_folder().records(*_CSV_FEEDS[name])
            return records_df.withColumnRenamed("file_path", "source_file")
        if name in _JSON_FEEDS:
            glob, fields = _JSON_FEEDS[name]
            return json_files.read_documents(
                self._files(glob).contents(), "file_path", fields
            )
        if name == "scan_files":
            return _filter_scan_files(self._files(_DATASET_GLOB).all_files())
        return super().read(name)

    def stream(self, name: str) -> DataFrame:
        if name == "scan_files":
            return _filter_scan_files(
                self._files(_DATASET_GLOB).stream(self.batch_bytes)
            )
        return super().stream(name)

    def damaged_files(self) -> DataFrame:
        """Return `file_path` and `reason` for each CSV or JSON file skipped as unreadable."""
        corrupt_df = (
            self._csv_folder().unreadable_files().withColumnRenamed("problem", "reason")
        )
        for glob, _ in _JSON_FEEDS.values():
            invalid_df = (
                self._files(glob)
                .contents()
                .filter(~json_files.is_valid_document("payload"))
            )
            corrupt_df = corrupt_df.union(
                invalid_df.select("file_path", F.lit(json_files.INVALID_JSON_REASON))
            )
        return corrupt_df

    def _files(self, glob: str) -> FileSet:
        return FileSet(Folder(self.spark, self.folder), glob)

    def _csv_folder(self) -> CsvFolder:
        return CsvFolder(self._files(_CSV_GLOB))


def _filter_scan_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(~F.col("file_path").endswith(_METADATA_SUFFIX))
