"""Hash-based suffix sorting within a single task.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over
these hashes finds the longest common prefix (LCP) of two suffixes, and the next byte orders them,
so a comparison takes logarithmic time. Hashes can collide, so the final order is verified against
the bytes, and the sort is retried with another base if verification fails.
"""

import random
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def hash_bases(seed: int) -> Iterator[int]:
    """Yield an infinite, deterministic sequence of odd 64-bit integers."""
    rng = random.Random(seed)
    while True:
        yield rng.getrandbits(64) | 1


class PrefixHashes(NamedTuple):
    sums: np.ndarray
    # Inverse powers of the base, which shift a difference of prefix sums back to position zero.
    shifts: np.ndarray

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * self.shifts[starts]

    def of_all(self, size: int) -> np.ndarray:
        """Return the hash of every substring of length `size`."""
        differences = self.sums[size:] - self.sums[:-size]
        return differences * self.shifts[: len(differences)]


class Hasher:
    """Polynomial hashing, modulo 2 ** 64, of texts of up to `capacity` bytes."""

    def __init__(self, base: int, capacity: int):
        self._powers = np.cumprod(np.full(capacity + 1, base, np.uint64))
        inverses = np.full(capacity + 1, pow(base, -1, 2**64), np.uint64)
        inverses[0] = 1
        self._shifts = np.cumprod(inverses)

    def prefixes(self, data: np.ndarray) -> PrefixHashes:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=sums[1:])
        return PrefixHashes(sums, self._shifts)


class SuffixArray(NamedTuple):
    # Suffix indices in sorted order.
    order: np.ndarray
    # LCP array: the number of leading bytes each sorted suffix shares with its predecessor.
    common: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return equivalence class IDs, equal within a group if the first `depth` bytes match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < depth)
        return class_ids


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int],
) -> SuffixArray:
    """Sort the strings `data[start : start + size]` per group. `groups` must be ascending."""
    padded = np.concatenate([data, np.zeros(sizes.max() + 1, np.uint8)])
    suffixes = _Suffixes(padded, starts, sizes)
    for base in bases:
        order = _merge_sort(suffixes, Hasher(base, len(data)).prefixes(data), groups)
        left, right = order[:-1], order[1:]
        lcp = suffixes.common_bytes(left, right)
        in_order = suffixes.byte_at(left, lcp) <= suffixes.byte_at(right, lcp)
        if (in_order | (groups[:-1] != groups[1:])).all():
            return SuffixArray(order, np.concatenate([[0], lcp]))
    raise ValueError("Every hash base led to a collision.")


class _Suffixes(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def byte_at(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at `offset` in each suffix, or -1 past its end."""
        values = self.data[self.starts[suffixes] + offset].astype(np.int16)
        return np.where(offset < self.sizes[suffixes], values, -1)

    def common_extension(
        self, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair, assuming no hash collisions."""
        left, right = self.starts[a], self.starts[b]
        limit = np.minimum(self.sizes[a], self.sizes[b])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max()).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                hashes.of(left, candidate) == hashes.of(right, candidate),
                candidate,
                lcp,
            )
        return lcp

    def common_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each suffix pair by comparing bytes."""
        windows = sliding_window_view(self.data, self.sizes.max() + 1)
        mismatches = windows[self.starts[a]] != windows[self.starts[b]]
        mismatches[np.arange(len(a)), np.minimum(self.sizes[a], self.sizes[b])] = True
        return mismatches.argmax(axis=1)


def _merge_sort(
    suffixes: _Suffixes, hashes: PrefixHashes, groups: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorizing each level's merges across all groups.

    Each suffix's position in the merged run is found by binary search in the adjacent run.
    """
    order = np.arange(len(groups))
    group_starts, group_stops = (
        np.searchsorted(groups, groups, side) for side in ("left", "right")
    )
    width = 1
    while (positions := np.flatnonzero(group_stops - group_starts > width)).size:
        run, run_offset = np.divmod(positions - group_starts[positions], width)
        is_right_run = run % 2
        merged_start = positions - run_offset - is_right_run * width
        other_start = np.minimum(
            merged_start + (1 - is_right_run) * width, group_stops[positions]
        )
        low = other_start.copy()
        high = np.minimum(other_start + width, group_stops[positions])
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            current = order[positions[active]]
            other = order[middle]
            lcp = suffixes.common_extension(hashes, current, other)
            # Keep the sort stable: on ties, suffixes from the left run come first.
            byte_diff = suffixes.byte_at(current, lcp) - suffixes.byte_at(other, lcp)
            sorts_after = byte_diff + is_right_run[active] > 0
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        order[merged_start + run_offset + low - other_start] = order[positions]
        width *= 2
    return order
