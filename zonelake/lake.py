"""The context passed to every job: the raw data source and the zone locations."""

import logging
import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.schemas import RAW_TABLES
from zonelake.sources.tables import TableSource
from zonelake.storage.folders import Folder
from zonelake.storage.scratch import create_scratch_folder
from zonelake.storage.tables import Table, TableSpec
from zonelake.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

# Raw feeds that the landing jobs append records to.
_LANDED_FEEDS = {
    "pmc_articles": catalog.LANDED_ARTICLES,
    "scholar_papers": catalog.LANDED_PAPERS,
    "dataset_records": catalog.LANDED_DATASETS,
}


@dataclass(frozen=True)
class Lake:
    """A raw data source, the root paths of the three zones, and the current run ID.

    Rerunning a job with the same `run_id` resumes that run and returns the same rows. With a new
    `run_id`, the job lands only data that no earlier run has landed.
    """

    source: TableSource
    landing: str
    trusted: str
    exploitation: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    # DataFrames that override the source's feeds, keyed by feed name.
    overrides: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)
    # Row counts collected by `replace` during the write, keyed by table path.
    rows_written: dict[str, int] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.run_id, re.ASCII):
            raise ValueError(
                "A run ID names folders: use only letters, digits, '.', '-' and '_'."
            )

    @classmethod
    def under(cls, root: str, source: TableSource) -> "Lake":
        """Create a lake whose three zones are subfolders of `root`."""
        return cls(source, f"{root}/landing", f"{root}/trusted", f"{root}/exploitation")

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> "Lake":
        """Create an empty lake in the shared scratch folder, with `data_dir` as its source."""
        return cls.under(
            create_scratch_folder(spark, "lake").uri, TableSource(spark, data_dir)
        )

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def zone(self, name: str) -> Folder:
        return Folder(self.spark, getattr(self, name))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.zone(spec.zone) / spec.path, spec)

    def versioned(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.zone(spec.zone) / spec.path, spec)

    def with_feeds(self, **feeds: DataFrame) -> "Lake":
        """Return a copy of this lake with the same run ID and the named feeds overridden."""
        return replace(self, overrides={**self.overrides, **feeds})

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed: the source rows plus any rows appended by landing jobs."""
        if name in self.overrides:
            return self.overrides[name]
        source_df = self.source.read(name)
        spec = _LANDED_FEEDS.get(name)
        if spec is None or not self.table(spec).folder.exists():
            return source_df
        landed_df = self.table(spec).read().withColumnRenamed("object_key", "file_path")
        return source_df.unionByName(landed_df.select(*RAW_TABLES[name]))

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        table = self.table(spec)
        self.rows_written[spec.path] = count = table.replace(df)
        log.info("Wrote %d rows to %s", count, table.folder.uri)
        return table.read()

    def land(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append to a landing table and return all of its rows from the current run."""
        table = self.table(spec)
        count = table.append(df.withColumn("run_id", F.lit(self.run_id)))
        log.info("Landed %d rows in %s", count, table.folder.uri)
        return table.read().filter(F.col("run_id") == self.run_id).drop("run_id")

    def set_aside(self, job: str, rejected_df: DataFrame) -> None:
        """Record a job's rejected inputs, given as two columns: the item and the reason."""
        table = self.table(catalog.REJECTED_ITEMS).partition(
            job=job, run_id=self.run_id
        )
        df = rejected_df.toDF("item", "reason").selectExpr(
            "CAST(item AS STRING) AS item", "reason"
        )
        count = table.replace(df)
        log.info(
            "%s set %d inputs aside; they are listed in %s",
            job,
            count,
            table.folder.uri,
        )

    def run_together(self, *jobs: Callable[["Lake"], object]) -> None:
        """Run independent jobs concurrently on the same cluster.

        Waits for every job to finish, then raises the first failure, if any.
        """
        # Each job gets its own copy of this thread's Spark properties, such as its job group.
        targets = [inheritable_thread_target(self.spark)(job) for job in jobs]
        with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
            futures = [pool.submit(target, self) for target in targets]
        for future in futures:
            future.result()
