"""Read raw feeds stored as Parquet tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonelake.schemas import RAW_TABLES, to_ddl
from zonelake.storage.folders import Folder
from zonelake.vocabulary import Vocabulary


@dataclass(frozen=True)
class TableSource:
    """Reads each raw feed from a `<name>.parquet` file or directory under `folder`."""

    spark: SparkSession
    folder: str
    # Maximum input bytes per micro-batch, so a backlog is processed incrementally.
    batch_bytes: int = 64 * 2**30

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the feed's existing and newly arriving files."""
        reader = self.spark.readStream.schema(to_ddl(RAW_TABLES[name]))
        if Folder(self.spark, self.path(name)).is_file():
            # File streams require a directory or a glob; braces turn a file path into a glob.
            name = "{" + name + "}"
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.path(name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_table(self.read("disorder_terms"))
