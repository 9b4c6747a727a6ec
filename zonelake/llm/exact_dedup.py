"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its text digests into a run, and every run is assigned to a rank. In round r,
ranks whose numbers differ only in digit r exchange runs and merge what they receive. This is a
binomial tree generalised to `fan_in` branches. There is one such tree per digest range, and all are
merged in parallel: each round, a rank sends all but one part of its range to its peers, so the load
stays balanced and no root ever holds all digests.

At every level, entries with the same digest are deduplicated to the one with the smallest ID, but
only if their SHA-256 hashes (`proof`) also match. This handles skew: a text that makes up a third
of the corpus is a single entry per run, and runs contain no text. The members of the final groups
are then verified byte by byte.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.documents import (
    ROW_KEY,
    WHITESPACE_CHARS,
    doc_id,
    select_unique_by_row_key,
    row_key,
    text_or_empty,
)
from zonelake.storage.scratch import Workspace, materialize

# Maximum rows per initial run; larger partitions are split into several runs.
RUN_ROWS = 2**16

# Field order is the sort order: text hashes first, then the tie-breakers for which row to keep.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "i8"),
        ("proof", "V32"),
        ("unnamed", "?"),
        ("row_id", "i8"),
        ("serial", "i8"),
        ("size", "i8"),
    ]
)
_RUN_SCHEMA = "rank bigint, run binary"
_GROUP_SCHEMA = "proof binary, keep_id bigint, keep_serial bigint, group_size bigint"

# Takes a rank and its run, and returns the slices that it sends in one round.
RunPartitioner = Callable[[int, np.ndarray], pa.Table]


@dataclass(frozen=True)
class MergeTree:
    fan_in: int = 8
    # Fewer bits can cause skew but never affect correctness.
    digest_bits: int = 62
    # Whether to compare the texts of each final group byte by byte. This costs one shuffle of the
    # texts; disable it to rely on SHA-256 alone.
    confirm_texts: bool = True

    def __post_init__(self) -> None:
        if self.fan_in < 2 or not 1 <= self.digest_bits <= 62:
            raise ValueError(
                "fan_in must be at least 2, and digest_bits between 1 and 62."
            )


def exact_duplicates(docs: DataFrame, tree: MergeTree = MergeTree()) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if they are identical after collapsing consecutive whitespace to one space.
    Each group keeps the row with the smallest ID, with nulls last. Exactly one row per group is
    kept, even if that row is itself duplicated.
    """
    text_sha256 = F.lower(F.hex("proof")).alias("text_sha256")
    return _flag_duplicates(docs, tree).select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256
    )


def drop_exact_duplicates(docs: DataFrame, tree: MergeTree = MergeTree()) -> DataFrame:
    """Return the documents that `exact_duplicates` marks as `kept`."""
    return select_unique_by_row_key(docs, _flag_duplicates(docs, tree).filter("kept"))


def _flag_duplicates(docs: DataFrame, tree: MergeTree) -> DataFrame:
    normalized = F.regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", " ").alias(
        "normal"
    )
    texts = docs.select(*row_key(), doc_id(), normalized)
    rows = materialize(
        texts.select(
            *ROW_KEY,
            "doc_id",
            F.monotonically_increasing_id().alias("serial"),
            F.shiftrightunsigned(F.xxhash64("normal"), 64 - tree.digest_bits).alias(
                "digest"
            ),
            _proof(F.col("normal")).alias("proof"),
        )
    )
    groups = materialize(_find_duplicate_groups(rows, tree.fan_in, tree.digest_bits))
    if tree.confirm_texts:
        _check_hash_collisions(texts, rows.join(groups, "proof", "left_semi"))
    return rows.join(groups, "proof", "left").selectExpr(
        *ROW_KEY,
        "doc_id",
        "proof",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(serial = keep_serial, true) AS kept",
    )


def _proof(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _check_hash_collisions(texts: DataFrame, members: DataFrame) -> None:
    # Force a sort-merge join: `members` grows with the corpus, so it must never be broadcast.
    variants = (
        texts.join(members.hint("merge"), ROW_KEY, "left_semi")
        .select("normal")
        .distinct()
    )
    collisions = (
        variants.groupBy(_proof(F.col("normal")).alias("proof"))
        .count()
        .filter("count > 1")
    )
    with Workspace(texts.sparkSession, free_shuffle_files=True) as workspace:
        if not workspace.save(collisions).isEmpty():
            raise RuntimeError(
                "Different texts have the same SHA-256, so nothing is dropped."
            )


def _find_duplicate_groups(rows: DataFrame, fan_in: int, digest_bits: int) -> DataFrame:
    """Return one row for each text that occurs more than once."""
    run_count = rows.filter(F.col("serial") % RUN_ROWS == 0).count()
    rounds = 1
    while fan_in**rounds < run_count:
        rounds += 1
    first, *rest = (
        partial(_partition_run, fan_in, digest_bits, digit) for digit in range(rounds)
    )

    rank = f"pmod(xxhash64(serial DIV {RUN_ROWS}), {fan_in**rounds}) AS rank"
    entries = rows.selectExpr(
        rank, "digest", "proof", "doc_id IS NULL", "row_id", "serial", "1L"
    )
    runs = entries.mapInArrow(partial(_build_initial_runs, first), _RUN_SCHEMA)
    for partitioner in rest:
        runs = runs.groupBy("rank").applyInArrow(
            _make_merge_step(partitioner), _RUN_SCHEMA
        )
    return runs.groupBy("rank").applyInArrow(_merge_duplicate_groups, _GROUP_SCHEMA)


def _build_initial_runs(
    deal: RunPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = sorted(zip(*(column.to_pylist() for column in batch.columns)))
        for rank, rank_rows in groupby(rows, lambda row: row[0]):
            yield from deal(
                rank, _deduplicate_entries(row[1:] for row in rank_rows)
            ).to_batches()


def _make_merge_step(deal: RunPartitioner) -> Callable[[pa.Table], pa.Table]:
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return deal(received["rank"][0].as_py(), _merge_runs(received))

    return merge_and_partition


def _merge_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_runs(received)
    run = run[run["size"] > 1]
    return pa.table(
        {
            "proof": pa.array(run["proof"].tolist(), pa.binary()),
            "keep_id": pa.array(run["row_id"], mask=run["unnamed"]),
            "keep_serial": run["serial"],
            "group_size": run["size"],
        }
    )


def _merge_runs(received: pa.Table) -> np.ndarray:
    runs = (
        np.frombuffer(run, _ENTRY_DTYPE).tolist() for run in received["run"].to_pylist()
    )
    return _deduplicate_entries(heapq.merge(*runs))


def _deduplicate_entries(entries: Iterable[tuple]) -> np.ndarray:
    """Deduplicate sorted entries on `digest` and `proof`, keeping the first and summing `size`."""
    run = []
    for _, (first, *duplicates) in groupby(entries, lambda entry: entry[:2]):
        run.append(
            (*first[:-1], first[-1] + sum(duplicate[-1] for duplicate in duplicates))
        )
    return np.array(run, _ENTRY_DTYPE)


def _partition_run(
    fan_in: int, digest_bits: int, digit: int, rank: int, run: np.ndarray
) -> pa.Table:
    """Range-partition a rank's run by digest into one slice per peer in round `digit`."""
    stride = fan_in**digit
    num_ranges = stride * fan_in
    # The rank's digits from earlier rounds determine which digest range it currently owns.
    range_index = 0
    for prev_digit in range(digit):
        range_index = range_index * fan_in + rank // fan_in**prev_digit % fan_in
    bounds = [
        ((range_index * fan_in + i) << digest_bits) // num_ranges
        for i in range(1, fan_in)
    ]
    slices = np.split(run, np.searchsorted(run["digest"], bounds))
    first_peer = rank - rank // stride % fan_in * stride
    by_peer = {
        first_peer + i * stride: chunk for i, chunk in enumerate(slices) if len(chunk)
    }
    return pa.table(
        {"rank": list(by_peer), "run": [chunk.tobytes() for chunk in by_peer.values()]}
    )
