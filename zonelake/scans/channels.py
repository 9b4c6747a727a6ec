"""Per-channel summary statistics for EEG recordings, computed over all samples.

Each file is decoded in the task that reads it. When a header references a separate sample file,
only the header's small layout struct is moved to join with that file.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import paths
from zonelake.scans import brainvision, edf, matlab
from zonelake.scans.brainvision import VALUE_TYPES
from zonelake.scans.matlab import iter_sample_frames
from zonelake.scans.moments import (
    SUMMARY_STAT_FIELDS,
    Moments,
    iter_byte_chunks,
    align_to_frames,
)
from zonelake.schemas import to_ddl
from zonelake.sources.payloads import decode_column
from zonelake.storage.scratch import materialize

_CHANNEL_FIELDS = {
    "sample_count": "bigint",
    "finite_count": "bigint",
    **SUMMARY_STAT_FIELDS,
}
_PROFILE_FIELDS = {"profiles": f"array<struct<{to_ddl(_CHANNEL_FIELDS)}>>"}


def profile_channels(scan_files: DataFrame) -> DataFrame:
    """Return statistics for each channel of every valid landed recording, in its native units."""
    landed = scan_files.filter(paths.in_dataset_folder("file_path", "eeg"))
    path = F.col("file_path")
    payload = F.col("payload")
    is_edf = paths.has_extension(path, edf.EXTENSIONS)
    is_valid_edf = is_edf & edf.validate_file(path, payload)["is_valid"]
    standalone = landed.filter(
        is_valid_edf | paths.has_extension(path, matlab.EXTENSIONS)
    )
    standalone = standalone.select(
        path, payload, F.when(is_edf, edf.read_layout(path, payload)).alias("layout")
    )
    sample_files = landed.filter(path.endswith(".eeg")).select(
        path.alias("data_path"), payload
    )
    paired = sample_files.join(
        materialize(brainvision.read_layouts(landed)), "data_path"
    ).drop("data_path")

    profiles = decode_column(
        standalone, "payload", _profile_single_file, _PROFILE_FIELDS, hint="layout"
    ).union(
        decode_column(
            paired, "payload", _profile_sample_file, _PROFILE_FIELDS, hint="layout"
        )
    )
    return profiles.select(
        path, F.posexplode("profiles").alias("index", "channel")
    ).selectExpr(
        "file_path",
        "index + 1 AS channel_no",
        "channel.*",
        "(channel.min_value = channel.max_value) IS TRUE AS is_flat",
    )


def _profile_single_file(payload: memoryview, layout: dict | None) -> tuple:
    return _moments_to_profiles(
        _profile_edf_records(payload, layout)
        if layout
        else _profile_matlab_file(payload)
    )


def _profile_matlab_file(payload: memoryview) -> list[Moments]:
    moments = []
    for frames in iter_sample_frames(payload):
        moments = moments or [Moments(frames.shape[1])]
        moments[0].add(frames)
    return moments


def _profile_edf_records(payload: memoryview, layout: dict) -> list[Moments]:
    """Compute per-signal moments from EDF or BDF records, each holding one block per signal."""
    sample_bytes = layout["sample_bytes"]
    sample_counts = layout["samples"]
    physical_min, physical_max, digital_min, digital_max = np.array(
        layout["limits"], float
    ).reshape(4, -1)
    with np.errstate(all="ignore"):
        gains = (physical_max - physical_min) / np.where(
            digital_min == digital_max, np.nan, digital_max - digital_min
        )
    record_bytes = sum(sample_counts) * sample_bytes
    moments = [Moments() for _ in sample_counts]
    data = payload[layout["header_bytes"] :][: layout["records"] * record_bytes]
    for records in align_to_frames(iter_byte_chunks(data), record_bytes):
        # Copy each sample into the high bytes of an int32, then shift right to sign-extend it.
        padded = np.zeros((len(records), sum(sample_counts), 4), np.uint8)
        padded[..., -sample_bytes:] = records.reshape(len(records), -1, sample_bytes)
        signals = np.split(
            padded.view("<i4") >> 8 * (4 - sample_bytes),
            np.cumsum(sample_counts)[:-1],
            axis=1,
        )
        for index, signal in enumerate(signals):
            offset_samples = signal.reshape(-1, 1) - digital_min[index]
            moments[index].add(offset_samples, gains[index], physical_min[index])
    return moments


def _profile_sample_file(payload: memoryview, layout: dict) -> tuple:
    dtype = np.dtype(VALUE_TYPES[layout["binary_format"]])
    resolutions = np.array(layout["resolutions"], float)

    def compute_moments(data: memoryview, scales: np.ndarray) -> Moments:
        moments = Moments(len(scales))
        for frames in align_to_frames(
            iter_byte_chunks(data), len(scales) * dtype.itemsize
        ):
            moments.add(frames.view(dtype), scales)
        return moments

    # Vectorized files store one block per channel; multiplexed files interleave them in one block.
    block_count = len(resolutions) if layout["is_vectorized"] else 1
    size = len(payload) // block_count
    block_scales = np.split(resolutions, block_count)
    return _moments_to_profiles(
        [
            compute_moments(payload[i * size :][:size], scales)
            for i, scales in enumerate(block_scales)
        ]
    )


def _moments_to_profiles(groups: list[Moments]) -> tuple:
    def iter_channel_profiles(moments: Moments) -> Iterator[tuple]:
        for channel, finite_count in enumerate(moments.finite):
            yield moments.seen, finite_count, *moments.spread(channel)

    return (
        [profile for moments in groups for profile in iter_channel_profiles(moments)],
    )
