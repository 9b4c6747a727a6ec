"""Tests for sample and voxel profiling. All files, including the corrupt ones, are synthetic."""

import gzip
import math
import struct
import tracemalloc

import numpy as np
import pytest

from tests import builders
from tests.builders import make_mat_file, make_scan
from tests.support import make_df, collect_tuples
from zonelake.scans import channels, inventories, matlab
from zonelake.scans.moments import Moments

NULL_STATS = (None,) * 4


def make_recording(
    signal_ranges: list[tuple], records: list[list[int]], sample_width: int
) -> bytes:
    """Build an EDF or BDF file with one sample per signal in each record."""
    header = bytearray(
        builders.make_edf(
            str(len(records)), "1", ("1",) * len(signal_ranges), data_bytes=0
        )
    )
    fields = "".join(
        f"{bound:<8}" for column in zip(*signal_ranges) for bound in column
    ).encode()
    start = 256 + 104 * len(signal_ranges)
    header[start : start + len(fields)] = fields
    samples = (
        value.to_bytes(sample_width, "little", signed=True)
        for row in records
        for value in row
    )
    return bytes(header) + b"".join(samples)


def make_volume(
    values: np.ndarray, datatype: int, offset=352.0, slope=0.0, shift=0.0
) -> bytes:
    byte_order = ">" if values.dtype.byteorder == ">" else "<"
    header = bytearray(builders.make_nifti_header(shape=(2, 2), order=byte_order))
    struct.pack_into(byte_order + "h", header, 70, datatype)
    struct.pack_into(byte_order + "3f", header, 108, offset, slope, shift)
    return gzip.compress(bytes(header).ljust(int(offset)) + values.tobytes())


def test_profiles_channels_for_all_formats(spark):
    signal_ranges = [(0, 10, -10, 10), (5, -5, 0, 10), (0, 1, 3, 3), ("x", 1, 0, 1)]
    header = (
        "DataFile=a.eeg\nBinaryFormat=INT_16\nNumberOfChannels=2\nSamplingInterval=1\n"
    )
    data = [1.0, math.nan, 3.0, math.inf, 2.0, 7.0, 2.0, 7.0]
    files = {
        "a.edf": make_recording(signal_ranges, [[-10, 2, 1, 1], [30, 2, 2, 2]], 2),
        "b.bdf": make_recording([(0, 1, 0, 1)], [[-(2**23)], [2**23 - 2]], 3)
        + b"undeclared",
        "c.vhdr": f"{header}Ch1=Fp1,,0.5\nCh2=Fp2,,".encode(),
        "d.vhdr": f"{header}DataOrientation=VECTORIZED\nCh2=Fp2,,none".encode(),
        "src_a.eeg_20250101_000000.eeg": struct.pack("<4h", 2, -4, 6, 8),
        "e.set": make_mat_file(
            {"srate": 1, "nbchan": 2, "pnts": 2, "trials": 2, "data": data}, ">"
        ),
        "f.edf": b"cut off",
        "g.mat": b"",
    }
    rows = [make_scan(f"data/eeg/d/{name}", content) for name, content in files.items()]
    profiles = collect_tuples(
        channels.profile_channels(make_df(spark, "scan_files", rows))
    )
    assert [(path.removeprefix("data/eeg/d/"), *rest) for path, *rest in profiles] == [
        ("a.edf", 1, 2, 2, 0, 20, 10, 10, False),
        ("a.edf", 2, 2, 2, 3, 3, 3, 0, True),
        ("a.edf", 3, 2, 0, *NULL_STATS, False),
        ("a.edf", 4, 2, 0, *NULL_STATS, False),
        ("b.bdf", 1, 2, 2, -(2**23), 2**23 - 2, -1, 2**23 - 1, False),
        ("c.vhdr", 1, 2, 2, 1, 3, 2, 1, False),
        ("c.vhdr", 2, 2, 2, -4, 8, 2, 6, False),
        ("d.vhdr", 1, 2, 2, -4, 2, -1, 3, False),
        ("d.vhdr", 2, 2, 0, *NULL_STATS, False),
        ("e.set", 1, 4, 4, 1, 3, 2, math.sqrt(0.5), False),
        ("e.set", 2, 4, 2, 7, 7, 7, 0, True),
    ]


def test_profiles_voxels_for_valid_and_invalid_volumes(spark):
    values = np.array([1, 1, 3, 3], ">i2")
    payloads = [
        make_volume(values, 4, offset=400, slope=2, shift=-2),
        make_volume(
            np.array([0, 4, math.nan, math.inf], "<f4"), 16, slope=math.nan, shift=9
        ),
        make_volume(np.full(4, math.nan), 64),
        make_volume(values[:3], 4),
        make_volume(values, 4)[:-2],
        make_volume(values, 32),
        make_volume(values, 4, offset=352.5),
        b"no header",
    ]
    rows = [
        make_scan(f"data/nii/d/sub-{n}.nii.gz", content)
        for n, content in enumerate(payloads)
    ]
    profiles = collect_tuples(
        inventories.profile_current_scans(make_df(spark, "scan_files", rows))
    )
    assert [row[3:] for row in profiles] == [
        ("ok", 4, 2, 0, 4, 2, 2),
        ("ok", 2, 1, 0, 4, 2, 2),
        ("ok", 0, 0, *NULL_STATS),
        *[("damaged", None, None, *NULL_STATS)] * 2,
        *[("unsupported", None, None, *NULL_STATS)] * 2,
    ]


def test_moments_are_numerically_stable_across_chunks():
    values = 1e9 + np.random.default_rng(1).normal(size=(1_000, 2))
    moments = Moments(2)
    for chunk in np.split(values, [0, 1, 400]):
        moments.add(chunk)
    channel = values[:, 1]
    assert moments.spread(1) == pytest.approx(
        (channel.min(), channel.max(), channel.mean(), channel.std())
    )


def test_samples_are_decompressed_with_bounded_memory():
    variables = {"srate": 1, "nbchan": 4, "pnts": 1_000_000, "data": [0.0] * 4_000_000}
    payload = memoryview(make_mat_file({"EEG": variables}, compress=True))
    tracemalloc.start()
    sample_count = sum(map(len, matlab.iter_sample_frames(payload)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sample_count == 1_000_000 and peak_bytes < 10_000_000
