"""Exact substring deduplication using sparse suffix arrays.

Texts are split into segments at content-defined anchors, so identical windows always fall in
segments with identical anchors. Only segments with a duplicated anchor are shuffled. Each task
builds forward and backward suffix arrays at those anchors and uses them to find repeated windows.
Hashes only generate candidates: every match is verified byte for byte.

To handle skew, the segments of a hot anchor are salted across several groups. Each group marks its
own repeats and passes its deduplicated segments to the next level under a longer key. Even for a
passage shared by a third of the corpus, the number of copies shrinks by a factor of the group size
per level, and no single task receives them all.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import let
from zonelake.llm.batches import (
    make_binary_array,
    split_batches_by_size,
    make_list_array,
    sizes_to_offsets,
    to_byte_buffers,
)
from zonelake.llm.documents import ROW_KEY, doc_id, row_key, text_or_empty
from zonelake.llm.segments import (
    SEGMENT_LOCATION_SCHEMA,
    SEGMENT_CONTENT_SCHEMA,
    compare_segments,
    locate_segments,
)
from zonelake.session import get_shuffle_partitions
from zonelake.storage.scratch import Workspace, materialize

_SPANS_TYPE = "array<struct<start bigint, stop bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = 200, group_size: int = 256
) -> DataFrame:
    """Remove repeated passages and return `doc_id`, `n_bytes`, `removed` and `kept` for each row.

    Texts are processed as UTF-8. A byte is removed if it is in a substring of `length` bytes that
    also occurs elsewhere in the input, either in another row (including duplicate rows) or in the
    same row (including overlaps). All occurrences are removed. The `removed` spans are maximal and
    sorted, with an exclusive `stop`. Texts shorter than `length` are unchanged. `kept` is binary
    because a span boundary may split a multi-byte character.

    `group_size` is the number of segments per key sorted together; it does not affect results.
    """
    if length < 2 or group_size < 2:
        raise ValueError("length and group_size must be at least 2.")
    texts_df = docs.select(
        *row_key(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession, free_shuffle_files=True) as workspace:
        spans_df = _find_repeated_spans(
            workspace, texts_df.drop("doc_id"), length, group_size
        )
        row_spans_df = materialize(
            spans_df.groupBy(ROW_KEY).agg(
                _collect_sorted_set("start", "size").alias("spans")
            )
        )
    joined_df = texts_df.join(row_spans_df, ROW_KEY, "left")
    return joined_df.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(
    workspace: Workspace, texts_df: DataFrame, length: int, group_size: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    locations_df = workspace.save(
        texts_df.mapInArrow(partial(locate_segments, length), SEGMENT_LOCATION_SCHEMA)
    )
    periodic_df = locations_df.filter("periodic_size > 0").selectExpr(
        *ROW_KEY, "start", "periodic_size AS size"
    )
    spans_df = workspace.save(periodic_df)
    locations_agg = _collect_sorted_set(
        "start", "size", "anchor", "key", "parts"
    ).alias("places")
    candidates_df = locations_df.join(
        workspace.save(_find_duplicate_keys(locations_df, group_size)), "key"
    )
    row_candidates_df = workspace.replace(
        locations_df, candidates_df.groupBy(ROW_KEY).agg(locations_agg)
    )
    segments_df = texts_df.join(row_candidates_df, ROW_KEY).select(
        *ROW_KEY, F.inline(let("text", _extract_segment_content))
    )

    for level in count(1):
        partitioned_df = _repartition_by_group(segments_df)
        results_df = workspace.save(
            partitioned_df.mapInArrow(
                partial(compare_segments, length, level), SEGMENT_CONTENT_SCHEMA
            )
        )
        spans_df = spans_df.union(
            results_df.filter("content IS NULL").select(spans_df.columns)
        )
        pending_df = results_df.filter("content IS NOT NULL")
        if pending_df.isEmpty():
            return spans_df
        segments_df = pending_df.join(
            workspace.save(_find_duplicate_keys(pending_df, group_size)), "key"
        )


def _find_duplicate_keys(segments_df: DataFrame, group_size: int) -> DataFrame:
    """Return the duplicate keys and the number of salt buckets (`parts`) for each."""
    duplicates_df = segments_df.groupBy("key").count().filter("count > 1")
    return duplicates_df.selectExpr("key", f"ceil(count / {group_size}) AS parts")


def _extract_segment_content(text: Column) -> Column:
    def add_content(segment: Column) -> Column:
        return segment.withField(
            "content", F.substring(text, segment["start"] + 1, segment["size"])
        )

    return F.transform("places", add_content)


def _repartition_by_group(segments_df: DataFrame) -> DataFrame:
    salted_key = F.xxhash64(
        "key", F.pmod(F.xxhash64(*ROW_KEY, "start", "key"), "parts")
    ).alias("group")
    is_split = (F.col("parts") > 1).alias("is_part")
    salted_df = segments_df.select(
        *ROW_KEY, "start", "anchor", "content", salted_key, is_split
    )
    return salted_df.repartition(
        get_shuffle_partitions(segments_df), "group"
    ).sortWithinPartitions("group")


def _collect_sorted_set(*columns: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*columns)))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        data, offsets = to_byte_buffers(batch["text"])
        row_indices, starts, stops = _merge_spans(batch["spans"], offsets)
        boundaries = (np.stack([starts, stops]) + offsets[row_indices]).T.ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        output_offsets = offsets - sizes_to_offsets(stops - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": make_list_array(spans, span_offsets),
                "kept": make_binary_array(data[keep_mask], output_offsets),
            }
        )


def _merge_spans(spans: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge sorted spans that overlap or are adjacent, and return row indices, starts and stops."""
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, sizes = (field.to_numpy() for field in spans.flatten().flatten())
    # Use batch-wide offsets, with a gap between texts so that spans never merge across rows.
    row_offsets = offsets[row_indices] + row_indices
    max_stops = np.maximum.accumulate(row_offsets + starts + sizes)
    is_first = row_offsets + starts > np.concatenate([[-1], max_stops])[:-1]
    is_last = np.roll(is_first, -1)
    return (
        row_indices[is_first],
        starts[is_first].astype(np.int64),
        (max_stops - row_offsets)[is_last],
    )
