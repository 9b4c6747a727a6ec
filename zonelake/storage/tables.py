"""Unversioned tables: directories of CSV, JSON Lines or Parquet files with an explicit schema."""

import dataclasses
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.json_text import MAX_STRING_LENGTH_OPTIONS
from zonelake.schemas import BINARY_FILE_FIELDS, Schema, to_ddl
from zonelake.session import get_shuffle_partitions
from zonelake.storage.folders import Folder

# RFC 4180 with day-first dates. Null is written as an empty field and '' as "". Spark only tells
# them apart on read if `nullValue` is non-empty, so use a sentinel no cleaned value can equal.
_CSV = {"header": True, "escape": '"', "lineSep": "\n", "dateFormat": "dd/MM/yyyy"}
# The lake wrote these files itself, so a malformed record means corruption and must fail the job.
_READ_OPTIONS = {
    "csv": {**_CSV, "multiLine": True, "nullValue": "\tNULL\t", "mode": "FAILFAST"},
    "json": {**MAX_STRING_LENGTH_OPTIONS, "mode": "FAILFAST"},
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable, so limit their size.
        "maxRecordsPerFile": 1_000_000,
    },
    # By default Parquet buffers 100 rows before checking the page size, and 100 scan payloads
    # would overflow a page.
    "parquet": {"parquet.page.size.row.check.min": 1},
}


class WriteDistribution(Enum):
    """How rows are distributed across tasks before writing a partitioned table."""

    # No shuffle: each task writes its own rows. Suits tables with few partitions.
    NOT_AT_ALL = auto()
    # Rebalance by data size: coalesce small partitions and split skewed ones across tasks.
    BY_SIZE = auto()
    # Range-partition evenly across tasks. Suits many small partitions, where file creation
    # dominates the cost.
    BY_RANGE = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the lake, schema and storage layout."""

    zone: str
    path: str
    format: str
    columns: Schema
    partition_by: tuple[str, ...] = ()
    gather: WriteDistribution = WriteDistribution.NOT_AT_ALL
    sort_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Table:
    """A file-based table. All write methods return the number of rows written."""

    folder: Folder
    spec: TableSpec

    def read(self) -> DataFrame:
        """Read the table. Filters on partition columns use partition pruning."""
        reader = self.folder.spark.read.format(self.spec.format).schema(
            to_ddl(self.spec.columns)
        )
        reader = reader.options(**_READ_OPTIONS.get(self.spec.format, {}))
        return reader.load(self.folder.uri).select(*self.spec.columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if self.folder.exists():
            return self.read()
        return create_empty_df(self.folder.spark, self.spec.columns)

    def partition_values(self) -> DataFrame:
        """Return the distinct partition values from directory names, without opening any files."""
        columns = {name: self.spec.columns[name] for name in self.spec.partition_by}
        if not self.folder.has_match(f"{self.spec.partition_by[0]}=*"):
            return self.read().select(*columns)
        reader = self.folder.spark.read.format("binaryFile").schema(
            to_ddl(BINARY_FILE_FIELDS | columns)
        )
        return reader.load(self.folder.uri).select(*columns).distinct()

    def partition(self, **values: str | int) -> "Table":
        """Return one partition as a standalone table. Values must not require path escaping."""
        folder = self.folder / "/".join(
            f"{name}={values[name]}" for name in self.spec.partition_by
        )
        columns = {
            name: data_type
            for name, data_type in self.spec.columns.items()
            if name not in values
        }
        return Table(
            folder, dataclasses.replace(self.spec, columns=columns, partition_by=())
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table with `df`."""
        return self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df`."""
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame) -> int:
        """Append `df` to the table."""
        return self._write(df, "append")

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        spec = self.spec
        df = df.select(*spec.columns)
        if spec.gather is WriteDistribution.BY_SIZE:
            df = df.hint("rebalance", *spec.partition_by)
        elif spec.gather is WriteDistribution.BY_RANGE:
            row_hash = F.hash(*spec.columns)
            df = df.repartitionByRange(
                get_shuffle_partitions(df), *spec.partition_by, row_hash
            )
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if spec.sort_by:
            df = df.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        writer = df.write.format(spec.format).mode(mode).partitionBy(*spec.partition_by)
        writer.options(**_WRITE_OPTIONS.get(spec.format, {}), **options).save(
            self.folder.uri
        )
        return observation.get["rows"]
