"""Read landed files into DataFrames, keyed by path relative to the landing root."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from zonelake.functions.text import percent_decode
from zonelake.functions.times import to_utc_ntz
from zonelake.schemas import BINARY_FILE_FIELDS, RAW_TABLES, to_ddl
from zonelake.sources.listing import list_files
from zonelake.storage.folders import Folder
from zonelake.storage.tables import create_empty_df

_LINE_FIELDS = {
    "file_path": "string",
    "block": "bigint",
    "place": "bigint",
    "line": "string",
}


@dataclass(frozen=True)
class FileSet:
    """The files under `root` that match a glob such as `data/csv/*.csv`.

    `file_path` and `size_bytes` come from file metadata, so filtering on them prunes files
    without opening them.
    """

    root: Folder
    glob: str

    def has_folders(self) -> bool:
        """Return whether any path matches the directory part of the glob."""
        return self.root.has_match(self.glob.rpartition("/")[0])

    def contents(self) -> DataFrame:
        """Return one row per non-empty file. Contents are read only if `payload` is used."""
        if not self.has_folders():
            return create_empty_df(self.root.spark, RAW_TABLES["scan_files"])
        return _select_file_columns(
            self._scan(self.root.spark.read.format("binaryFile"))
        )

    def lines(self) -> DataFrame:
        """Return one row per LF-delimited `line`. Sort by `block` and `place` for file order."""
        if not self.has_folders():
            return create_empty_df(self.root.spark, _LINE_FIELDS)
        lines_df = self._scan(
            self.root.spark.read.format("text").option("lineSep", "\n")
        )
        position_columns = "_metadata.file_block_start", F.monotonically_increasing_id()
        return lines_df.select("file_path", *position_columns, "value").toDF(
            *_LINE_FIELDS
        )

    def all_files(self) -> DataFrame:
        """Return `contents` plus the zero-byte files, which Spark's file scans skip."""
        return self.contents().union(
            self._empty_files(self.root.spark.range(1, numPartitions=1))
        )

    def stream(self, batch_bytes: int) -> DataFrame:
        """Stream existing and newly arriving files with the same schema as `all_files`."""
        spark = self.root.spark
        reader = spark.readStream.format("binaryFile").schema(
            to_ddl(BINARY_FILE_FIELDS)
        )
        non_empty_df = reader.option("maxBytesPerTrigger", batch_bytes).load(
            (self.root / self.glob).uri
        )
        trigger_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        empty_files_df = self._empty_files(trigger_df).dropDuplicates(["file_path"])
        return _select_file_columns(self._named(non_empty_df)).union(empty_files_df)

    def _empty_files(self, trigger_df: DataFrame) -> DataFrame:
        """List the zero-byte files once per row of `trigger_df`."""
        empty_files_df = list_files(
            trigger_df, self.root.qualified_uri(), self.glob
        ).filter("size_bytes = 0")
        return empty_files_df.withColumn("payload", F.lit(b""))

    def _scan(self, reader: DataFrameReader) -> DataFrame:
        folder_glob, _, file_glob = self.glob.rpartition("/")
        return self._named(
            reader.option("pathGlobFilter", file_glob).load(
                (self.root / folder_glob).uri
            )
        )

    def _named(self, df: DataFrame) -> DataFrame:
        path = self._relative(F.col("_metadata.file_path"))
        return df.withColumns(
            {"file_path": path, "size_bytes": F.col("_metadata.file_size")}
        )

    def _relative(self, uri: Column) -> Column:
        return percent_decode(F.substring_index(uri, "/", -len(self.glob.split("/"))))


def _select_file_columns(df: DataFrame) -> DataFrame:
    modified_at = to_utc_ntz("modificationTime").alias("modified_at")
    return df.select(
        "file_path", modified_at, "size_bytes", F.col("content").alias("payload")
    )
