"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from zonelake.session import is_local_mode
from zonelake.storage.folders import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch location that all executors share and that survives executor loss."""
    return (
        Folder(spark, _get_scratch_root(spark))
        / f"zonelake-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and gives the optimiser accurate size statistics.
    """
    return Workspace(df.sparkSession).save(df)


class Workspace:
    """Manages a job's scratch tables. As a context manager, deletes any not kept on exit.

    Shuffle files accumulate on executor disks until they are garbage collected. Jobs with several
    large shuffles can set `free_shuffle_files` to clean them up after each write. This temporarily
    enables a session config that prevents the session's other threads from using MLlib or `.rdd`.
    """

    def __init__(self, spark: SparkSession, free_shuffle_files: bool = False):
        self._frees_shuffle_files = free_shuffle_files
        self._root = Folder(spark, _get_scratch_root(spark))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*self._names)

    def save(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to a new scratch table and read it back."""
        spark = df.sparkSession
        name = f"zonelake-stage-{uuid.uuid4().hex}"
        uri = (self._root / name).uri
        with (
            _shuffle_cleanup_enabled(spark)
            if self._frees_shuffle_files
            else nullcontext()
        ):
            df.write.parquet(uri)
        saved_df = spark.read.schema(df.schema).parquet(uri)
        self._names[saved_df] = name
        return saved_df

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Save `new_df` as the next iteration's state, then discard the table backing `old_df`."""
        saved_df = self.save(new_df)
        self.discard(old_df)
        return saved_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete scratch tables returned by `save`. Other DataFrames are ignored."""
        for df in dfs:
            if name := self._names.pop(df, None):
                self._root.remove(name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a saved table from cleanup so it can be read after the workspace exits."""
        self._names.pop(df, None)
        return df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle file cleanup, unless the user has configured it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return root or _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='zonelake-')}"
