"""Working on Arrow batches of texts with NumPy, inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """The batches in slices that hold at most `size` bytes of a column, or else a single row."""
    for batch in batches:
        _, offsets = to_byte_buffers(batch[column])
        first = 0
        while first < batch.num_rows:
            stop = max(
                np.searchsorted(offsets, offsets[first] + size, "right") - 1, first + 1
            )
            yield batch.slice(first, stop - first)
            first = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by a column, cut anew so that equal values stay together."""
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        values = batch[column].to_numpy()
        last_group = np.searchsorted(values, values[-1])
        held = [batch.slice(last_group)]
        if last_group:
            yield batch.slice(0, last_group)
    yield from held


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings back to back, and the offsets that lie around each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start, ..., start + size - 1`, back to back."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class Words(NamedTuple):
    """The words of several texts, with A to Z in lower case."""

    distinct: pa.Array
    # For every word of every text, in order, its place in `distinct`.
    sequence: np.ndarray
    # The offsets that lie around each text in `sequence`.
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        pieces = lists.flatten().cast(pa.binary())
        is_word = pc.binary_length(pieces).to_numpy() > 0
        coded = pieces.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[lists.offsets.to_numpy()]
        return cls(coded.dictionary, coded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
