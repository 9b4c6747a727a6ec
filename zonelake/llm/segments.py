"""Task-level steps of repeated passage detection; see `repeats` for the full algorithm.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the shorter
substring with the smallest hash, so equal windows have the same anchor at the same offset. A
segment is a span of text whose windows all share one anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zonelake.llm.batches import (
    split_batches_by_size,
    concat_ranges,
    to_byte_buffers,
    rebatch_by_key,
)
from zonelake.llm.documents import ROW_KEY
from zonelake.llm.suffix_sort import Hasher, PrefixHashes, hash_bases, sort_suffixes

# `start` and `size` locate a segment in its text; `anchor` is the anchor's offset in the segment.
_SEGMENT_SCHEMA = (
    "row_id bigint, row_check bigint, start int, size int, anchor int, key bigint"
)
SEGMENT_LOCATION_SCHEMA = f"{_SEGMENT_SCHEMA}, periodic_size int"
SEGMENT_CONTENT_SCHEMA = f"{_SEGMENT_SCHEMA}, content binary"

# Number of windows scanned per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 2**15


def locate_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segment locations of each text, with the anchor hash as `key`."""
    hasher = Hasher(next(hash_bases(0)), _BLOCK_SIZE + length)
    for batch in split_batches_by_size(batches):
        data, offsets = to_byte_buffers(batch["text"])
        blocks = [
            _locate_in_block(
                data[pos : pos + _BLOCK_SIZE + length - 1],
                offsets - pos,
                length,
                hasher,
            )
            for pos in range(0, len(data) - length + 1, _BLOCK_SIZE)
        ]
        if blocks:
            rows, starts, sizes, anchors, keys, periodic_sizes = map(
                np.concatenate, zip(*blocks)
            )
            segments = _build_segment_batch(batch, rows, starts, sizes, anchors, keys)
            yield segments.append_column(
                "periodic_size", pa.array(periodic_sizes, pa.int32())
            )


def compare_segments(
    length: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows within each `group` of segments.

    Yields the spans they cover as rows with null content. If a group holds only some of the
    segments for its key, its distinct segments are also yielded for the next level.
    """
    for batch in rebatch_by_key(batches, "group"):
        data, offsets = to_byte_buffers(batch["content"])
        groups = batch["group"].to_numpy()
        left_sizes = batch["anchor"].to_numpy()
        anchors = offsets[:-1] + left_sizes
        right_sizes = offsets[1:] - anchors
        bases = hash_bases(level)
        forward = sort_suffixes(data, anchors, right_sizes, groups, bases)
        backward = sort_suffixes(
            data[::-1], len(data) - anchors, left_sizes, groups, bases
        )

        # Two windows that start `shift` bytes before their anchors are equal if they match for
        # `shift` bytes backwards and `length - shift` bytes forwards from the anchor.
        min_shift = np.full(len(groups), length)
        max_shift = np.full(len(groups), -1)
        for shift in range(length - right_sizes.max(), left_sizes.max() + 1):
            classes = forward.classes(length - shift) * (
                len(groups) + 1
            ) + backward.classes(shift)
            candidates = np.flatnonzero(
                (left_sizes >= shift) & (right_sizes >= length - shift)
            )
            repeated = candidates[_is_repeated(classes[candidates])]
            min_shift[repeated], max_shift[repeated] = (
                np.minimum(min_shift[repeated], shift),
                shift,
            )

        # All windows of a segment overlap, so its duplicate windows cover one contiguous span.
        rows = np.flatnonzero(max_shift >= 0)
        starts = (batch["start"].to_numpy() + left_sizes - max_shift)[rows]
        unused = np.zeros(len(rows), np.int64)
        spans = _build_segment_batch(
            batch, rows, starts, (max_shift - min_shift + length)[rows], unused, unused
        )
        yield spans.append_column("content", pa.nulls(len(rows), pa.binary()))
        if (partial_groups := batch.filter(batch["is_part"])).num_rows:
            yield _refine_segments(partial_groups, length, level)


def _locate_in_block(
    data: np.ndarray, offsets: np.ndarray, length: int, hasher: Hasher
) -> tuple[np.ndarray, ...]:
    # A quarter of a window is long enough to be rare, and short enough for many windows to share.
    anchor_size = max(length // 4, 1)
    prefixes = hasher.prefixes(data)
    hashes = prefixes.of_all(anchor_size)
    anchors = _sliding_argmin(
        hashes, length - anchor_size + 1, (_BLOCK_SIZE + length).bit_length()
    )

    is_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    boundaries = np.concatenate([offsets, offsets - length + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(anchors)) + length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]

    keep_mask, periodic_sizes = _deduplicate_periodic_segments(
        data, prefixes, starts, sizes, length
    )
    rows = rows[keep_mask]
    starts = starts[keep_mask]
    sizes = sizes[keep_mask]
    anchors = anchors[starts]
    return (
        rows,
        starts - offsets[rows],
        sizes,
        anchors - starts,
        hashes[anchors],
        periodic_sizes[keep_mask],
    )


def _sliding_argmin(values: np.ndarray, width: int, index_bits: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing high bits only."""
    index_mask = np.uint64((1 << index_bits) - 1)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def _deduplicate_periodic_segments(
    data: np.ndarray,
    prefixes: PrefixHashes,
    starts: np.ndarray,
    sizes: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of segments to keep and the size of the periodic span each represents.

    In a text like 'ha ha ha ...' every period starts another copy of the same segment. Such a span
    repeats itself, so only its first segment has to be compared with other texts.
    """
    keep_mask = np.ones(len(starts), bool)
    periodic_sizes = np.zeros(len(starts), np.int64)
    hashes = prefixes.of(starts, sizes)
    periods = sizes - length + 1
    is_duplicate = (
        (np.diff(hashes) == 0)
        & (np.diff(sizes) == 0)
        & (np.diff(starts) == periods[1:])
    )
    runs = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
        -1, 2
    )
    for first, last in runs:
        span = data[starts[first] : starts[last] + sizes[last]]
        period = periods[first]
        if np.array_equal(span[period:], span[:-period]):
            keep_mask[first + 1 : last + 1], periodic_sizes[first] = False, len(span)
    return keep_mask, periodic_sizes


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _refine_segments(batch: pa.RecordBatch, length: int, level: int) -> pa.RecordBatch:
    """Deduplicate each group's segments and split them into shorter ones with more selective keys.

    Windows at adjacent offsets from an anchor share most of their bytes, and the hash of those
    bytes is the new key. After the first level, each window becomes its own segment.
    """
    codes = batch["content"].dictionary_encode().indices.to_numpy()
    _, groups = np.unique(batch["group"].to_numpy(), return_inverse=True)
    batch = batch.take(np.unique(groups * len(codes) + codes, return_index=True)[1])
    data, offsets = to_byte_buffers(batch["content"])
    max_shift = batch["anchor"].to_numpy()
    min_shift = max_shift - (np.diff(offsets) - length)

    width = max(length // 12, 1) if level == 1 else 1
    split_counts = max_shift // width - min_shift // width + 1
    rows = np.repeat(np.arange(len(split_counts)), split_counts)
    shifts = concat_ranges(min_shift // width, split_counts) * width
    hashes = Hasher(next(hash_bases(level)), len(data)).prefixes(data)
    keys = hashes.of((offsets[:-1] + max_shift)[rows] - shifts, length - width + 1)

    anchors = np.minimum(shifts + width - 1, max_shift[rows])
    sizes = anchors - np.maximum(shifts, min_shift[rows]) + length
    skipped_bytes = max_shift[rows] - anchors
    buffer_starts = offsets[rows] + skipped_bytes
    content = [
        data[start : start + size].tobytes()
        for start, size in zip(buffer_starts, sizes)
    ]
    starts = batch["start"].to_numpy()[rows] + skipped_bytes
    refined = _build_segment_batch(batch, rows, starts, sizes, anchors, keys)
    return refined.append_column("content", pa.array(content, pa.binary()))


def _build_segment_batch(
    batch: pa.RecordBatch, rows, starts, sizes, anchors, keys
) -> pa.RecordBatch:
    locations = [pa.array(values, pa.int32()) for values in (starts, sizes, anchors)]
    columns = [
        *batch.select(ROW_KEY).take(rows).columns,
        *locations,
        pa.array(keys.view(np.int64)),
    ]
    return pa.record_batch(columns, [*ROW_KEY, "start", "size", "anchor", "key"])
