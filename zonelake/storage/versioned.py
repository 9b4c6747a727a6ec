"""Versioned tables that support concurrent reads during updates."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.storage.folders import Folder
from zonelake.storage.scratch import materialize
from zonelake.storage.tables import Table, TableSpec, create_empty_df

# Maximum number of versions merged on read. At this limit, the next upsert compacts them.
MAX_LIVE_VERSIONS = 10
# Retain a superseded version for this many further versions, since readers may still be using it.
GRACE_VERSIONS = 200


class _Commit(NamedTuple):
    version: int
    kind: str

    @property
    def marker(self) -> str:
        return f"{self.version}.{self.kind}"


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that form the latest snapshot. `commits` must be in ascending order."""
    active_commits = []
    for commit in commits:
        if commit.kind != "empty":
            active_commits = [
                *active_commits[: {"full": 0, "merged": 1}.get(commit.kind)],
                commit,
            ]
    return active_commits


class VersionedTable:
    """A merge-on-read table with atomic updates.

    Each update writes a `version=<n>` directory, then a marker in `_commits`. Readers only see
    committed versions, so a failure between the two steps leaves the previous version current.

    A version is a complete snapshot (`full`), the delta from one upsert (`changes`), or a
    compaction of all deltas since the last full snapshot (`merged`). Writing a delta costs only as
    much as its own rows, and the table is fully rewritten only when the deltas outgrow the base
    snapshot. An upsert with no rows commits an `empty` version, which readers skip.

    Only one writer at a time is supported. To limit storage growth in long-running streams, a
    writer deletes expired versions, but only those it wrote itself. Use `expired_folders` to list
    the ones left by earlier runs.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.folder = folder
        self.spec = spec
        self._own_commits: set[_Commit] = set()

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((commit.version for commit in self._commits()), default=-1)

    def expired_folders(self) -> list[str]:
        """Return the URIs of expired versions, regardless of which writer created them."""
        folders = (self._files(commit.version).folder for commit in self._expired())
        return [folder.uri for folder in folders if folder.exists()]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        commits = self._live_commits()
        if not commits:
            return create_empty_df(self.folder.spark, self.spec.columns)
        base_commit, *change_commits = commits
        base_df = self._files(base_commit.version).read()
        return (
            self._overlay(base_df, self._newest(change_commits))
            if change_commits
            else base_df
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing `rows` as a full snapshot."""
        self._commit(rows, self.last_version() + 1, "full")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, replacing all rows with matching keys, and return them as written."""
        commits = self._live_commits()
        version = self.last_version() + 1
        if len(commits) < MAX_LIVE_VERSIONS:
            self._commit(rows, version, "changes" if commits else "full")
            return self._files(version).read()
        changes_df = materialize(rows.select(*self.spec.columns))
        base_bytes, *change_bytes = (
            self._files(n).folder.size_bytes() for n, _ in commits
        )
        if changes_df.isEmpty():
            self._commit(changes_df, version, "empty")
        elif sum(change_bytes) < base_bytes:
            self._commit(
                self._overlay(self._newest(commits[1:]), changes_df), version, "merged"
            )
        else:
            self._commit(self._overlay(self.read(), changes_df), version, "full")
        return changes_df

    def upsert_differing(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows. Assumes one row per key."""
        rows = rows.select(*self.spec.columns)
        self.upsert(rows.subtract(self.read()) if self._commits() else rows)

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        is_empty = not self._files(version).replace(rows) and kind == "changes"
        commit = _Commit(version, "empty" if is_empty else kind)
        commit_log = self.folder / "_commits"
        commit_log.mark(commit.marker)
        self._own_commits.add(commit)
        for expired in sorted(self._own_commits.intersection(self._expired())):
            commit_log.remove(expired.marker)
            self.folder.remove(f"version={expired.version}")
            self._own_commits.remove(expired)

    def _commits(self) -> list[_Commit]:
        markers = (name.split(".") for name in (self.folder / "_commits").names())
        return sorted(_Commit(int(version), kind) for version, kind in markers)

    def _live_commits(self) -> list[_Commit]:
        return _get_active_commits(self._commits())

    def _expired(self) -> list[_Commit]:
        """Return the commits that were superseded at least `GRACE_VERSIONS` versions ago."""
        commits = self._commits()
        old_commits = [
            commit
            for commit in commits
            if commit.version + GRACE_VERSIONS <= commits[-1][0]
        ]
        return sorted(set(old_commits) - set(_get_active_commits(old_commits)))

    def _files(self, version: int) -> Table:
        return Table(self.folder / f"version={version}", self.spec)

    def _newest(self, commits: list[_Commit]) -> DataFrame:
        """Return each key's rows from the latest of the given commits that contains the key."""
        if len(commits) == 1:
            return self._files(commits[0].version).read()
        version_dfs = (
            self._files(version).read().withColumn("_version", F.lit(version))
            for version, _ in commits
        )
        rank = F.rank().over(
            Window.partitionBy(*self.spec.keys).orderBy(F.desc("_version"))
        )
        ranked_df = reduce(DataFrame.unionByName, version_dfs).withColumn("_age", rank)
        return ranked_df.filter("_age = 1").drop("_age", "_version")

    def _overlay(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [
            F.expr(f"old.`{key}` <=> new.`{key}`") for key in self.spec.keys
        ]
        unchanged_df = rows.alias("old").join(
            changes_df.alias("new"), join_condition, "left_anti"
        )
        return changes_df.unionByName(unchanged_df)
