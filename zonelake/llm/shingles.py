"""Word shingle sets for a batch of texts, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from zonelake.llm.batches import Words, make_list_array, sizes_to_offsets, concat_ranges

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

PARITY_WORDS = 8


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    A text with fewer than `size` words produces a single shingle, or none if it is empty.
    """
    words = Words.of(texts)
    hashes = words.hashes()[words.sequence]
    word_counts = np.diff(words.offsets)
    counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = np.repeat(words.offsets[1:], counts)

    shingles = np.zeros(len(starts), np.uint64)
    for step in range(size):
        shingles += hashes.take(starts + step, mode="clip") * (starts + step < stops)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    shingles = shingles.view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()
    keep_mask = shingles != np.roll(shingles, 1)
    keep_mask[offsets[:-1][counts > 0]] = True
    return shingles[keep_mask], sizes_to_offsets(keep_mask)[offsets]


def compute_parity_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a sketch of `PARITY_WORDS` 64-bit words per set, where each shingle flips one bit."""
    sizes = np.diff(offsets)
    num_bits = 64 * PARITY_WORDS
    bit_indices = (
        np.repeat(np.arange(len(sizes)) * num_bits, sizes) + shingles % num_bits
    )
    sketches = np.zeros(len(sizes) * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(sketches, bit_indices // 64, np.int64(1) << bit_indices % 64)
    return make_list_array(sketches, np.arange(len(offsets)) * PARITY_WORDS)
