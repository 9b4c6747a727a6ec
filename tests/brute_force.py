"""Single-process reference implementations for results that cannot be expressed in SQL."""

import gzip
import io
import re
import struct
import tarfile
import zlib
from collections import defaultdict
from contextlib import suppress
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np


def unpack_archive(payload: bytes) -> dict:
    status, name, text = "no_member", None, None
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(payload)), mode="r:"
        ) as archive:
            files = [member for member in archive.getmembers() if member.isfile()]
            contents = [
                (member.name, archive.extractfile(member).read()) for member in files
            ]
        for name, content in [item for item in contents if item[0].endswith(".nxml")][
            :1
        ]:
            status, text = "ok", content.decode()
    except UnicodeDecodeError:
        status = "bad_text"
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        status = "corrupt"
    return {"status": status, "member_name": name, "xml_text": text}


def parse_article(payload: bytes) -> dict | None:
    try:
        document = minidom.parseString(unpack_archive(payload)["xml_text"] or "")
    except ExpatError:
        return None

    def find_all(nodes: list, path: str) -> list:
        for tag in path.split("/"):
            nodes = [
                child
                for node in nodes
                for child in node.childNodes
                if child.nodeName == tag
            ]
        return nodes

    def get_raw_text(node) -> str:
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(get_raw_text, node.childNodes))

    def get_texts(nodes: list) -> list[str]:
        return [
            " ".join(re.findall(r"[^ \t\r\n]+", get_raw_text(node))) for node in nodes
        ]

    meta = find_all([document], "article/front/article-meta")
    parts = {
        "title": get_texts(find_all(meta, "title-group/article-title"))[:1]
        or ["No Title"],
        "abstract": get_texts(find_all(find_all(meta, "abstract")[:1], "p"))
        or ["No Abstract"],
        "year_text": get_texts(find_all(find_all(meta, "pub-date")[:1], "year"))[:1]
        or ["No Date"],
        "body_text": get_texts(find_all([document.documentElement], "body"))[:1],
    }
    fields = {name: " ".join(texts) for name, texts in parts.items()}
    return fields if fields["title"] else None


def read_nifti_geometry(payload: bytes) -> dict:
    """Return a NIfTI file's shape and affine, building the rotation from an axis and angle."""
    try:
        header = zlib.decompressobj(31).decompress(payload, 348)
    except zlib.error:
        header = b""
    for order in "<>" if header[344:347] == b"n+1" and len(header) == 348 else "":
        shorts = np.frombuffer(header, order + "i2")
        floats = np.frombuffer(header, order + "f4")
        ndim = shorts[20]
        pixdim = floats[19:23].astype(float)
        shape = shorts[21 : 21 + ndim].tolist()
        if (
            np.frombuffer(header, order + "i4")[0] != 348
            or not 1 <= ndim <= 7
            or min(shape) <= 0
        ):
            continue
        affine = np.diag([*pixdim[1:], 1.0])
        if shorts[127] > 0:
            affine[:3] = floats[70:82].reshape(3, 4)
        elif shorts[126] > 0:
            axis = floats[64:67].astype(float)
            real = np.sqrt(max(0, 1 - axis @ axis))
            rotation = (real**2 - axis @ axis) * np.eye(3) + 2 * np.outer(axis, axis)
            rotation += 2 * real * np.cross(np.eye(3), axis)
            affine[:3, :3] = rotation * pixdim[1:] * [1, 1, -1 if pixdim[0] < 0 else 1]
            affine[:3, 3] = floats[67:70]
        return {"is_valid": True, "shape": shape, "affine": affine.tolist()}
    return {"is_valid": False, "shape": None, "affine": None}


def group_scans_by_subject(scan_files: list[dict]) -> dict[tuple[str, str], list[dict]]:
    """Group MRI files and their validation results by dataset and subject, newest first."""
    subjects = defaultdict(list)
    for row in sorted(scan_files, key=lambda row: row["file_path"]):
        if match := re.fullmatch(
            r"data/nii/([^/]+)/([^/]*\.nii\.gz)", row["file_path"]
        ):
            dataset, name = match.groups()
            subject = "".join(re.findall(r"sub-([A-Za-z0-9]*)", name)[:1])
            timestamp = "".join(re.findall(r"_(\d{8}_\d{6})", name)[:1])
            file = {
                "file_path": row["file_path"],
                "file_name": name,
                "file_stamp": timestamp,
            }
            subjects[dataset, subject].append(
                file | read_nifti_geometry(row["payload"])
            )
    for files in subjects.values():
        files.sort(key=lambda file: file["file_stamp"], reverse=True)
    return subjects


def read_mat_recording(payload: bytes) -> tuple[float, np.ndarray] | None:
    """Read a whole MAT file into its sampling rate and per-channel samples, or None if invalid."""
    order = {b"\x00\x01IM": "<", b"\x01\x00MI": ">"}.get(payload[124:128])
    dtypes = dict(zip([1, 2, 3, 4, 5, 6, 7, 9, 12, 13], "bBhHiIfdqQ"))

    def parse_elements(data: bytes) -> list[tuple[int, bytes]]:
        elements = []
        while data:
            type_id, size = struct.unpack_from(order + "II", data)
            if type_id > 0xFFFF:
                elements = [
                    *elements,
                    (type_id & 0xFFFF, data[4 : 4 + (type_id >> 16)]),
                ]
                data = data[8:]
                continue
            (content,) = struct.unpack_from(f"{size}s", data, 8)
            elements += (
                parse_elements(zlib.decompress(content))
                if type_id == 15
                else [(type_id, content)]
            )
            data = data[8 + size + (0 if type_id == 15 else -size % 8) :]
        return elements

    def parse_variable(matrix: bytes) -> tuple[bytes, object]:
        if not matrix:
            return b"", None
        (_, flags), _, (_, name), *parts = parse_elements(matrix)
        array_class = np.frombuffer(flags, order + "u4")[0] % 256
        if array_class == 2:
            fields = re.findall(b"[^\0]+", parts[1][1])
            return name, {
                field: parse_variable(part)[1]
                for field, (_, part) in zip(fields, parts[2:])
            }
        is_numeric = 6 <= array_class <= 15
        return name, (
            np.frombuffer(parts[0][1], order + dtypes[parts[0][0]])
            if is_numeric
            else None
        )

    parse_errors = ArithmeticError, AttributeError, LookupError, TypeError, ValueError
    with suppress(struct.error, zlib.error, *parse_errors):
        variables = dict(
            parse_variable(part)
            for type_id, part in parse_elements(payload[128:])
            if type_id == 14
        )
        eeg = {b"trials": np.ones(1)} | variables.get(b"EEG", variables)
        rate, *counts = (
            eeg[name].item() for name in (b"srate", b"trials", b"pnts", b"nbchan")
        )
        if 0 < rate < np.inf and min(counts) > 0 and counts == list(map(int, counts)):
            return (
                float(rate),
                eeg[b"data"].reshape(int(counts[0] * counts[1]), int(counts[2])).T,
            )
    return None


def read_edf_signals(payload: bytes, sample_width: int) -> list[list[float]]:
    n_signals = int(payload[252:256])
    n_records = int(payload[236:244])

    def read_field(offset: int) -> list[float]:
        return [
            float(payload[256 + offset * n_signals + 8 * i :][:8])
            for i in range(n_signals)
        ]

    headers = list(
        zip(
            read_field(104),
            read_field(112),
            read_field(120),
            read_field(128),
            read_field(216),
        )
    )
    signals = [[] for _ in headers]
    data = io.BytesIO(payload[256 * (n_signals + 1) :])
    for _ in range(n_records):
        for signal, (phys_min, phys_max, dig_min, dig_max, n_samples) in zip(
            signals, headers
        ):
            for _ in range(int(n_samples)):
                digital = int.from_bytes(data.read(sample_width), "little", signed=True)
                gain = (
                    (phys_max - phys_min) / (dig_max - dig_min)
                    if dig_max != dig_min
                    else np.nan
                )
                signal.append(phys_min + (digital - dig_min) * gain)
    return signals


def read_vhdr_signals(header: bytes, samples: bytes) -> list[np.ndarray]:
    lines = reversed(header.decode("latin-1").splitlines())
    settings = dict(line.split("=", 1) for line in lines if "=" in line)
    dtype = {"INT_16": "<i2", "INT_32": "<i4", "IEEE_FLOAT_32": "<f4"}[
        settings["BinaryFormat"]
    ]
    order = "C" if settings.get("DataOrientation") == "VECTORIZED" else "F"
    rows = np.frombuffer(samples, dtype).reshape(
        int(settings["NumberOfChannels"]), -1, order=order
    )
    scales = (
        (settings.get(f"Ch{n + 1}", "") + ",,").split(",")[2] for n in range(len(rows))
    )
    return [row.astype(float) * float(scale or 1) for row, scale in zip(rows, scales)]


def read_voxels(payload: bytes) -> np.ndarray | str:
    """Return a volume's voxel values, or the failure reason. Assumes a valid header."""
    header = zlib.decompressobj(31).decompress(payload, 348)
    order = "<" if header[0] == 348 % 256 else ">"
    offset, slope, intercept = np.frombuffer(header, order + "f4")[27:30].tolist()
    dtypes = dict(zip([2, 4, 8, 16, 64, 256, 512, 768, 1024, 1280], "BhifdbHIqQ"))
    dtype = dtypes.get(np.frombuffer(header, order + "i2")[35])
    if not dtype or offset % 1 != 0 or offset < 352:
        return "unsupported"
    try:
        count = np.prod(read_nifti_geometry(payload)["shape"])
        values = np.frombuffer(
            gzip.decompress(payload), order + dtype, count, int(offset)
        )
    except (OSError, EOFError, ValueError, zlib.error):
        return "damaged"
    is_scaled = slope and np.isfinite([slope, intercept]).all()
    return (
        values.astype(float) * slope + intercept if is_scaled else values.astype(float)
    )


def spread(values) -> dict:
    finite = np.array(values, float)[np.isfinite(values)]
    stats = {"min": np.min, "max": np.max, "mean": np.mean, "std": np.std}
    return {
        f"{name}_value": float(agg(finite)) if len(finite) else None
        for name, agg in stats.items()
    }


def build_coauthor_graph(author_lists: list[str | None]) -> dict[str, set[str]]:
    coauthors = defaultdict(set)
    for names in author_lists:
        authors = {name.strip(" ") for name in (names or "").split(",")} - {""}
        for name in authors:
            coauthors[name] |= authors - {name}
    return coauthors


def find_connected_components(neighbours: dict) -> dict:
    """Map each node to the members of its connected component using breadth-first search."""
    components = {}
    for start in neighbours:
        members, frontier = set(), {start} - components.keys()
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        components.update(dict.fromkeys(members, members))
    return components


def page_rank(neighbours: dict[str, set[str]]) -> list[dict]:
    graph = {node: adjacent for node, adjacent in neighbours.items() if adjacent}
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(20):
        contributions = {node: scores[node] / len(graph[node]) for node in graph}
        scores = {
            node: 0.15 / len(graph)
            + 0.85 * sum(contributions[neighbour] for neighbour in adjacent)
            for node, adjacent in graph.items()
        }
    return [
        {"author": node, "coauthor_count": len(graph[node]), "score": score}
        for node, score in scores.items()
    ]
