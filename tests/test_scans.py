"""Tests for scan validation. All files built here, including the corrupt ones, are synthetic."""

import gzip
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force, builders
from tests.builders import make_mat_file, make_scan, make_study
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_statement,
    sample_rows,
    collect_tuples,
)
from zonelake.scans import brainvision, edf, inventories, matlab, nifti, queries
from zonelake.streaming.queries import stream_scan_validation

METRIC_COLUMNS = ["sampling_rate", "channel_count", "duration_sec"]
INVALID = (None, None, None)


def run_validator(
    spark, validate, extension: str, payloads: list[bytes], columns=METRIC_COLUMNS
) -> list[tuple]:
    """Validate each payload and return the selected columns, in payload order."""
    files = [
        make_scan(f"{index:02}{extension}", payload)
        for index, payload in enumerate(payloads)
    ]
    rows = sorted(
        collect_rows(validate(make_df(spark, "scan_files", files))),
        key=lambda r: r["file_path"],
    )
    assert all(row["is_valid"] == (row["error_msg"] is None) for row in rows)
    assert all(row["is_valid"] == (row[columns[0]] is not None) for row in rows)
    return [tuple(row[name] for name in columns) for row in rows]


def test_edf_validator_extracts_metrics_and_flags_invalid_files(spark):
    valid = [builders.make_edf(), builders.make_edf("2", "0.5", ("10", "50"))]
    invalid = [
        builders.make_edf(data_bytes=3_999),
        builders.make_edf("-1"),
        builders.make_edf("1.5"),
        b"",
        b"\xff" * 900,
    ]
    invalid += [
        builders.make_edf(seconds="0"),
        builders.make_edf(samples=()),
        builders.make_edf(samples=("5", "x")),
    ]
    invalid.append(builders.make_edf("99999999", "1", ("99999999",) * 2_000))
    expected = [(100.0, 2, 9.99), (100.0, 2, 0.99)] + [INVALID] * len(invalid)
    assert run_validator(spark, edf.validate, ".edf", valid + invalid) == expected


def test_bdf_requires_three_bytes_per_sample(spark):
    payloads = [
        builders.make_edf(data_bytes=6_000),
        builders.make_edf(data_bytes=5_999),
    ]
    assert run_validator(spark, edf.validate, ".bdf", payloads) == [
        (100.0, 2, 9.99),
        INVALID,
    ]


def test_brainvision_headers_join_to_latest_data_file(spark):
    def make_header(name: str, data_file: str, binary_format: str = "INT_16") -> dict:
        lines = ["; NumberOfChannels=9", f"DataFile={data_file}", "NumberOfChannels=2"]
        lines += [
            "NumberOfChannels=7",
            "SamplingInterval=4000",
            f"BinaryFormat={binary_format}",
        ]
        return make_scan(
            f"d/{name}.vhdr", "\r\n".join([*lines, "Unit=µV"]).encode("latin-1")
        )

    latest_path = "d/src_a.eeg_20250202_000000.eeg"
    files = [
        make_header("1", "a.eeg"),
        make_header("2", "a.eeg", "INT_32"),
        make_header("3", "a.eeg", "ASCII"),
        make_header("4", "b.eeg"),
        make_scan("d/5.vhdr", b""),
        make_scan("d/src_a.eeg_20250101_000000.eeg", bytes(800)),
        make_scan(latest_path, bytes(44)),
        make_scan("d/x_y_b.eeg_20250101_000000.eeg", bytes(8)),
        make_scan("e/src_b.eeg_20250101_000000.eeg", bytes(8)),
    ]
    validated_df = brainvision.validate(make_df(spark, "scan_files", files))
    assert collect_tuples(
        validated_df, "file_path", "data_path", "is_valid", *METRIC_COLUMNS
    ) == [
        ("d/1.vhdr", latest_path, True, 250.0, 2, 0.04),
        ("d/2.vhdr", latest_path, False, *INVALID),
        ("d/3.vhdr", latest_path, False, *INVALID),
        ("d/4.vhdr", None, False, *INVALID),
        ("d/5.vhdr", None, False, *INVALID),
    ]


def test_mat_validator_handles_all_layouts(spark):
    recording = {"srate": 2.0, "nbchan": 2, "pnts": 3, "trials": 2, "data": [0.0] * 12}
    valid = [
        make_mat_file(recording),
        make_mat_file(recording, order=">"),
        make_mat_file({"EEG": recording | {"event": {"srate": 9.0}}}, compress=True),
        make_mat_file({"srate": 2.0, "nbchan": 2, "pnts": 6, "data": [0.0] * 12}),
        make_mat_file({"srate": 9.0, "EEG": recording, "pnts": 1}),
        make_mat_file(recording | {"etc": {"srate": 9.0}}),
    ]
    invalid_overrides = [
        {"srate": 0},
        {"srate": math.nan},
        {"nbchan": 1.5},
        {"pnts": 4},
    ]
    invalid = [make_mat_file(recording | override) for override in invalid_overrides]
    invalid += [
        make_mat_file({"srate": 2.0, "nbchan": 2, "pnts": 6}),
        make_mat_file({"other": recording}),
    ]
    invalid += [
        valid[0][:-9],
        valid[2][:-9],
        valid[0][:128] + b"\x0e" * 99,
        make_mat_file({}),
        b"",
    ]
    expected = [(2.0, 2, 2.5)] * len(valid) + [INVALID] * len(invalid)
    assert run_validator(spark, matlab.validate, ".set", valid + invalid) == expected


def test_sample_mat_files_are_all_validated(spark, tables):
    rows = collect_rows(queries.validate_matlab_recordings(spark, tables))
    paths = [row["file_path"] for row in sample_rows(tables, "scan_files")]
    assert len(rows) == sum(path.endswith(matlab.EXTENSIONS) for path in paths)
    assert any(row["is_valid"] and row["duration_sec"] > 0 for row in rows)


def test_affine_prefers_sform_then_qform_then_voxel_sizes(spark):
    rotation_180 = (0, 0, 1, 7, 8, 9)
    payloads = [
        builders.make_nifti(srows=range(12), quaternion=rotation_180, order=">"),
        builders.make_nifti(quaternion=rotation_180, pixdim=(-1, 2, 3, 4)),
        builders.make_nifti(),
    ]
    last_row = [0, 0, 0, 1]
    assert run_validator(spark, nifti.validate, ".nii.gz", payloads, ["affine"]) == [
        ([[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], last_row],),
        ([[-2, 0, 0, 7], [0, -3, 0, 8], [0, 0, -4, 9], last_row],),
        ([[2, 0, 0, 0], [0, 3, 0, 0], [0, 0, 4, 0], last_row],),
    ]


def test_nifti_validator_checks_header_only(spark):
    header = builders.make_nifti_header()
    valid = [
        gzip.compress(header + os.urandom(100_000))[:50_000],
        gzip.compress(header[:100]) + gzip.compress(header[100:]),
    ]
    invalid = [
        header,
        b"",
        gzip.compress(header[:-1]),
        builders.make_nifti(magic=b"ni1\0"),
    ]
    invalid += [
        builders.make_nifti(shape=(4, 0)),
        builders.make_nifti(shape=()),
        gzip.compress(b"\1" + header[1:]),
    ]
    expected = [([4, 5, 6],)] * len(valid) + [(None,)] * len(invalid)
    assert (
        run_validator(spark, nifti.validate, ".nii.gz", valid + invalid, ["shape"])
        == expected
    )


def test_invalid_latest_scan_does_not_fall_back_to_older_version(lake, feed):
    files = {
        "d1/x_sub-01_20250101_000000": builders.make_nifti(),
        "d1/x_sub-01_20250202_000000": b"cut",
        "d1/b_sub-02_20250101_000000": b"cut",
        "d1/a_sub-02_20250101_000000": builders.make_nifti(),
        "d2/x_sub-01": builders.make_nifti(),
    }
    feed(
        "scan_files",
        *(
            make_scan(f"data/nii/{name}.nii.gz", content)
            for name, content in files.items()
        ),
    )
    feed(
        "dataset_records",
        make_study("nii", "d1", "Study", modalities=[]),
        make_study("eeg", "d2", "Other"),
    )
    inventory_df = inventories.store_mri_inventory(lake)
    assert collect_tuples(
        inventory_df, "dataset", "subject_id", "dataset_name", "modality"
    ) == [
        ("d1", "02", "Study", None),
        ("d2", "01", None, None),
    ]


@pytest.fixture(scope="module")
def subjects(tables) -> dict:
    return brute_force.group_scans_by_subject(sample_rows(tables, "scan_files"))


@pytest.fixture(scope="module")
def kept(subjects) -> dict:
    return {
        subject: files[0] for subject, files in subjects.items() if files[0]["is_valid"]
    }


@pytest.fixture(scope="module")
def payloads(tables) -> dict[str, bytes]:
    return {
        row["file_path"]: row["payload"] for row in sample_rows(tables, "scan_files")
    }


@pytest.fixture(scope="module")
def recordings(tables, payloads) -> list[dict]:
    rows = run_statement("eeg_inventory_by_headers", tables)
    for row in rows:
        del row["error_msg"]
        if row["file_path"].endswith(matlab.EXTENSIONS):
            metrics = get_expected_mat_metrics(payloads[row["file_path"]])
            row.update(zip(METRIC_COLUMNS, metrics), is_valid=metrics != INVALID)
    return rows


def get_expected_mat_metrics(payload: bytes) -> tuple:
    rate, samples = brute_force.read_mat_recording(payload) or (None, None)
    return (rate, len(samples), (samples.shape[1] - 1) / rate) if rate else INVALID


def test_sample_eeg_inventory(spark, tables, recordings):
    assert_same_rows(
        collect_rows(queries.eeg_inventory(spark, tables).drop("error_msg")), recordings
    )


def test_sample_downloaded_mat_files(spark, tables):
    files = sample_rows(tables, "matlab_files")
    assert collect_tuples(
        matlab.validate(make_df(spark, "scan_files", files)),
        "file_path",
        *METRIC_COLUMNS,
    ) == [
        (row["file_path"], *get_expected_mat_metrics(row["payload"]))
        for row in sorted(files, key=lambda row: row["file_path"])
        if row["file_path"].endswith(matlab.EXTENSIONS)
    ]


def test_sample_channel_profiles(spark, tables, payloads, recordings):
    headers = run_statement("validate_vhdr_recordings", tables)
    data_paths = {row["file_path"]: row["data_path"] for row in headers}
    expected = []
    for path in (row["file_path"] for row in recordings if row["is_valid"]):
        if path in data_paths:
            signals = brute_force.read_vhdr_signals(
                payloads[path], payloads[data_paths[path]]
            )
        elif path.endswith(edf.EXTENSIONS):
            signals = brute_force.read_edf_signals(
                payloads[path], 2 + path.endswith(".bdf")
            )
        else:
            _, signals = brute_force.read_mat_recording(payloads[path])
        for channel_no, values in enumerate(signals, 1):
            finite = [value for value in values if math.isfinite(value)]
            expected.append(
                {"file_path": path, "channel_no": channel_no}
                | {"sample_count": len(values), "finite_count": len(finite)}
                | brute_force.spread(values)
                | {"is_flat": len(set(finite)) == 1}
            )
    assert_same_rows(collect_rows(queries.eeg_channel_quality(spark, tables)), expected)


def test_sample_voxel_profiles(spark, tables, payloads, kept):
    expected = []
    for (dataset, subject_id), file in kept.items():
        values = brute_force.read_voxels(payloads[file["file_path"]])
        metrics = {"status": values, "finite_count": None, "zero_count": None}
        if not isinstance(values, str):
            counts = int(np.isfinite(values).sum()), int((values == 0).sum())
            metrics = dict(zip(metrics, ("ok", *counts)))
        expected.append(
            {
                "dataset": dataset,
                "subject_id": subject_id,
                "file_path": file["file_path"],
            }
            | metrics
            | brute_force.spread(values if metrics["status"] == "ok" else [])
        )
    assert_same_rows(collect_rows(queries.mri_voxel_quality(spark, tables)), expected)


def test_sample_mri_headers(spark, tables):
    files = [
        row
        for row in sample_rows(tables, "scan_files")
        if row["file_path"].endswith(".nii.gz")
    ]
    expected = [
        {
            "file_path": row["file_path"],
            **brute_force.read_nifti_geometry(row["payload"]),
        }
        for row in files
    ]
    assert_same_rows(
        collect_rows(queries.validate_mri_headers(spark, tables).drop("error_msg")),
        expected,
    )


def test_sample_mri_inventory(spark, tables, kept):
    records = sorted(
        sample_rows(tables, "dataset_records"), key=lambda row: row["file_path"]
    )
    studies = {
        row["dataset_id"]: row
        for row in records
        if row["file_path"].startswith("data/nii/")
    }
    expected = []
    for (dataset, subject_id), file in kept.items():
        metadata = studies.get(dataset, {})
        expected.append(
            {"dataset": dataset, "subject_id": subject_id}
            | {name: value for name, value in file.items() if name != "is_valid"}
            | {
                "metadata_date": metadata.get("created_text"),
                "dataset_name": metadata.get("dataset_name"),
            }
            | {"modality": (metadata.get("modalities") or [None])[0]}
            | {
                name: metadata.get(name)
                for name in ("study_design", "study_domain", "species")
            }
        )
    assert_same_rows(collect_rows(queries.mri_inventory(spark, tables)), expected)


def test_sample_scan_stream(spark, tables, subjects):
    assert collect_tuples(stream_scan_validation(spark, tables)) == sorted(
        (
            *subject,
            files[0]["file_path"],
            files[0]["file_stamp"],
            files[0]["is_valid"],
            len(files),
        )
        + (sum(file["is_valid"] for file in files),)
        for subject, files in subjects.items()
    )


def test_sample_geometry_check(spark, tables, kept):
    shapes = {
        subject: "x".join(map(str, file["shape"])) for subject, file in kept.items()
    }
    expected = []
    for (dataset, subject_id), file in kept.items():
        linear_part = np.array(file["affine"])[:3, :3]
        shape = shapes[dataset, subject_id]
        counts = Counter(
            shape_text
            for (dataset_id, _), shape_text in shapes.items()
            if dataset_id == dataset
        )
        most_common_shape = max(sorted(counts), key=counts.get)
        expected.append(
            {"dataset": dataset, "subject_id": subject_id}
            | dict(
                zip(
                    ["voxel_x", "voxel_y", "voxel_z"],
                    np.linalg.norm(linear_part, axis=0).tolist(),
                )
            )
            | {"is_mirrored": bool(np.linalg.det(linear_part) < 0), "shape_text": shape}
            | {
                "usual_shape": most_common_shape,
                "is_unusual": shape != most_common_shape,
            }
        )
    assert_same_rows(collect_rows(queries.mri_geometry_check(spark, tables)), expected)


def test_sample_quality_report(spark, tables, subjects, recordings):
    results_by_dataset = defaultdict(list)
    for row in recordings:
        results_by_dataset["eeg", row["dataset"]].append(
            (row["subject_id"], row["is_valid"])
        )
    for (dataset, subject_id), files in subjects.items():
        results_by_dataset["nii", dataset] += [
            (subject_id, file["is_valid"]) for file in files
        ]
    paths = "\n".join(
        row["file_path"] for row in sample_rows(tables, "dataset_records")
    )
    metadata_keys = set(
        re.findall(r"^data/(eeg|nii)/([^/\n]+)/[^/\n]+$", paths, re.MULTILINE)
    )
    expected = []
    for folder, dataset in metadata_keys | results_by_dataset.keys():
        files = results_by_dataset[folder, dataset]
        valid_subject_ids = [subject_id for subject_id, is_valid in files if is_valid]
        expected.append(
            {
                "folder": folder,
                "dataset": dataset,
                "has_metadata": (folder, dataset) in metadata_keys,
            }
            | {"file_count": len(files), "valid_count": len(valid_subject_ids)}
            | {"valid_share": len(valid_subject_ids) / len(files) if files else None}
            | {"usable_subjects": len(set(valid_subject_ids) - {""})}
        )
    assert_same_rows(
        collect_rows(queries.dataset_quality_report(spark, tables)), expected
    )
