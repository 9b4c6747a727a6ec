"""Incrementally merge newly landed files into the current tables.

When several files contain the same key, the table keeps the latest file's values and a file count.
A batch consists of whole files, which are immutable once landed. A ledger records the files merged
into each table version, so batches may arrive out of order, overlap or be replayed, and a merge
cleans and shuffles only the rows of files that have not been merged yet.
"""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zonelake import catalog
from zonelake.functions.paths import search_keyword, extract_timestamp_suffix
from zonelake.functions.text import empty_as_null
from zonelake.lake import Lake
from zonelake.operators.ranking import SortOrder, keep_greatest
from zonelake.schemas import PREVALENCE_MEASURES
from zonelake.storage.scratch import materialize
from zonelake.storage.tables import Table
from zonelake.storage.versioned import VersionedTable
from zonelake.trusted.articles import (
    file_recency_order,
    get_latest_search_hits,
    filter_usable_records,
)
from zonelake.trusted.statistics import clean_prevalence_with_duplicates

_PREVALENCE_MERGE_KEYS = ["entity", "year"]


def release_order() -> list[Column | str]:
    """Return the sort keys that order statistics releases by recency."""
    return [extract_timestamp_suffix("source_file", ".csv"), "source_file"]


def get_latest_prevalence(raw: DataFrame) -> DataFrame:
    """Return the full row for each entity and year from the latest release containing that key.

    This computes in a single pass the same values that merging all of `raw` would store.
    """
    return keep_greatest(
        _clean_keyed_prevalence(raw), _PREVALENCE_MERGE_KEYS, _prevalence_precedence()
    )


def merge_releases(lake: Lake, raw_batch: DataFrame) -> None:
    """Merge raw prevalence rows into the current table."""
    _upsert(
        lake.versioned(catalog.CURRENT_PREVALENCE),
        lake.table(catalog.MERGED_RELEASES),
        raw_batch,
        summarize=_summarize_releases,
        recency=release_order(),
        totals={"release_count": F.sum("release_count")},
    )


def merge_papers(lake: Lake, raw_batch: DataFrame) -> None:
    """Merge raw search hits into the paper table, keeping every keyword that matched a paper."""
    all_labels = F.sort_array(F.array_distinct(F.flatten(F.collect_list("labels"))))
    _upsert(
        lake.versioned(catalog.MERGED_PAPERS),
        lake.table(catalog.MERGED_PAPER_FILES),
        raw_batch,
        summarize=_summarize_hits,
        recency=file_recency_order(),
        totals={"labels": all_labels, "file_count": F.sum("file_count")},
    )


def merge_release_feed(lake: Lake, batches: int = 1) -> DataFrame:
    """Merge all unprocessed releases and return the current table."""
    for batch in _split_into_batches(
        lake.feed("prevalence_rows"), "source_file", batches
    ):
        merge_releases(lake, batch)
    return lake.versioned(catalog.CURRENT_PREVALENCE).read()


def merge_paper_feed(lake: Lake, batches: int = 1) -> DataFrame:
    """Merge all unprocessed search hit files and return the paper table."""
    for batch in _split_into_batches(lake.feed("scholar_papers"), "file_path", batches):
        merge_papers(lake, batch)
    return lake.versioned(catalog.MERGED_PAPERS).read().drop("file_path")


def _split_into_batches(
    backlog: DataFrame, file_column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Hash-partition a backlog into batches by file, so a failure loses at most one batch of work."""
    file_bucket = F.pmod(F.xxhash64(file_column), F.lit(num_batches))
    return (backlog.filter(file_bucket == bucket) for bucket in range(num_batches))


def _clean_keyed_prevalence(raw: DataFrame) -> DataFrame:
    return clean_prevalence_with_duplicates(raw).filter(
        "entity IS NOT NULL AND year IS NOT NULL"
    )


def _prevalence_precedence() -> list[Column | str]:
    return [*release_order(), *PREVALENCE_MEASURES, "entity_code"]


def _summarize_releases(raw: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_prevalence_precedence())).alias("latest")
    release_count = F.count_distinct("source_file").alias("release_count")
    return (
        _clean_keyed_prevalence(raw)
        .groupBy(_PREVALENCE_MERGE_KEYS)
        .agg(latest, release_count)
        .select("*", "latest.*")
    )


def _summarize_hits(raw: DataFrame) -> DataFrame:
    keyword = empty_as_null(F.lower(search_keyword("file_path")))
    paper_files = (
        filter_usable_records(raw, "paper_id")
        .select("paper_id", "file_path")
        .distinct()
    )
    search_summary = paper_files.groupBy("paper_id").agg(
        F.sort_array(F.collect_set(keyword)).alias("labels"),
        F.count("*").alias("file_count"),
    )
    return get_latest_search_hits(raw).join(search_summary, "paper_id")


def _upsert(
    table: VersionedTable,
    ledger: Table,
    raw_batch: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    recency: SortOrder,
    totals: Mapping[str, Column],
) -> None:
    """Upsert only the keys that appear in the batch's new files.

    `summarize` aggregates raw rows to one table row per key. If the key already exists, `totals`
    aggregates the new and existing rows, and all other columns come from the latest by `recency`.
    """
    version = table.last_version() + 1
    new_rows = _claim_new_files(ledger, raw_batch, version)
    if new_rows is None:
        return
    changes = summarize(new_rows).select(*table.spec.columns)
    if version > 0:
        keys = list(table.spec.keys)
        changes = materialize(changes)
        value_struct = F.struct(*changes.drop(*keys, *totals).columns)
        changes = (
            changes.unionByName(table.read().join(changes, keys, "left_semi"))
            .groupBy(keys)
            .agg(
                F.max_by(value_struct, F.struct(*recency)).alias("newest"),
                *(agg_expr.alias(name) for name, agg_expr in totals.items()),
            )
            .select("*", "newest.*")
        )
    table.upsert(changes)


def _claim_new_files(
    ledger: Table, raw_batch: DataFrame, version: int
) -> DataFrame | None:
    """Record the batch's new files in the ledger and return their rows, or None if there are none.

    A ledger entry takes effect only once its table version is committed. After a failure, the next
    merge reuses that version number and overwrites the entry with its own files.
    """
    ledger_partition = ledger.partition(version=version)
    [file_column] = ledger_partition.spec.columns
    merged_files = ledger.read_or_empty().filter(F.col("version") < version)
    batch_metrics = Observation()
    batch_files = (
        raw_batch.select(file_column)
        .distinct()
        .observe(batch_metrics, F.count("*").alias("files"))
    )
    new_count = ledger_partition.replace(
        batch_files.join(merged_files, file_column, "left_anti")
    )
    if new_count == 0:
        return None
    if new_count == batch_metrics.get["files"]:
        return raw_batch
    return raw_batch.join(ledger_partition.read(), file_column, "left_semi")
