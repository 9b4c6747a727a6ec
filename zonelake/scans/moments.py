"""Summary statistics for a file's samples, computed in chunks to keep memory usage bounded."""

from collections.abc import Iterable, Iterator

import numpy as np

from zonelake.schemas import build_uniform_schema

CHUNK_BYTES = 2**20
SUMMARY_STAT_FIELDS = build_uniform_schema(
    "double", ["min_value", "max_value", "mean_value", "std_value"]
)


def iter_byte_chunks(data: memoryview) -> Iterator[memoryview]:
    return (
        data[start : start + CHUNK_BYTES] for start in range(0, len(data), CHUNK_BYTES)
    )


def align_to_frames(chunks: Iterable[bytes], frame_bytes: int) -> Iterator[np.ndarray]:
    """Yield byte arrays with one row per frame, buffering frames that span chunk boundaries."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if aligned_size := len(buffer) // frame_bytes * frame_bytes:
            yield np.frombuffer(buffer[:aligned_size], np.uint8).reshape(
                -1, frame_bytes
            )
            del buffer[:aligned_size]


class Moments:
    """Running counts, min, max, mean and standard deviation of each channel's finite values."""

    def __init__(self, channels: int = 1):
        self.seen = 0
        self.finite, self.zeros = np.zeros((2, channels), np.int64)
        self._low = np.full(channels, np.inf)
        self._high = np.full(channels, -np.inf)
        self._mean, self._squares = np.zeros((2, channels))

    def add(self, raw_values: np.ndarray, scale=1.0, offset=0.0) -> None:
        """Update the statistics with `raw_values * scale + offset` (one column per channel)."""
        with np.errstate(all="ignore"):
            values = raw_values.astype(np.float64) * scale + offset
            is_finite = np.isfinite(values)
            count = is_finite.sum(axis=0)
            mean = values.sum(axis=0, where=is_finite) / np.maximum(count, 1)
            # Sum squared deviations from each chunk's own mean for numerical stability.
            weight = count / np.maximum(self.finite + count, 1)
            delta = mean - self._mean
            self._squares += ((values - mean) ** 2).sum(axis=0, where=is_finite)
            self._squares += self.finite * weight * delta * delta
            self._mean += weight * delta
        self._low = np.minimum(
            self._low, values.min(axis=0, where=is_finite, initial=np.inf)
        )
        self._high = np.maximum(
            self._high, values.max(axis=0, where=is_finite, initial=-np.inf)
        )
        self.seen += len(values)
        self.finite += count
        self.zeros += (values == 0).sum(axis=0)

    def spread(self, channel: int = 0) -> tuple:
        """Return a channel's `SUMMARY_STAT_FIELDS`, all null if it has no finite values."""
        low = self._low[channel]
        high = self._high[channel]
        if low >= high:
            return (
                (low, high, low, 0.0)
                if low == high
                else (None,) * len(SUMMARY_STAT_FIELDS)
            )
        variance = self._squares[channel] / self.finite[channel]
        return low, high, self._mean[channel], np.sqrt(variance)
