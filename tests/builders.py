"""Builders for synthetic test rows and file payloads, based on the public file formats."""

import gzip
import io
import json
import struct
import tarfile
import zlib
from datetime import datetime

from tests.support import NOON


def make_download(download_id: int, url: str, payload: bytes | str, **columns) -> dict:
    content = payload.encode() if isinstance(payload, str) else payload
    defaults = {"source_name": "site", "file_name": "file", "fetched_at": NOON}
    return {
        "download_id": download_id,
        "url": url,
        "payload": content,
        **defaults,
        **columns,
    }


def make_response(reply_id: int, endpoint: str, request: str, body, **columns) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    row = {"reply_id": reply_id, "endpoint": endpoint, "request": request, "body": text}
    return {**row, "http_status": 200, "fetched_at": NOON, **columns}


def make_catalog_response(
    reply_id: int, modality: str, *studies: tuple[str, str], **columns
) -> dict:
    """Build a catalog response listing the given (ID, name) studies."""
    edges = [
        {"node": {"id": key, "metadata": {"datasetName": name}}}
        for key, name in studies
    ]
    body = {"data": {"datasets": {"edges": edges}}}
    return make_response(reply_id, "dataset_catalog", modality, body, **columns)


def make_file_tree_response(
    reply_id: int, dataset_id: str, *paths: str, **columns
) -> dict:
    body = {"tree": [{"path": path, "type": "blob"} for path in paths]}
    return make_response(reply_id, "file_tree", dataset_id, body, **columns)


def make_study(folder: str, dataset_id: str, name: str | None, **columns) -> dict:
    path = f"data/{folder}/{dataset_id}/{dataset_id}_metadata.json"
    return {
        "file_path": path,
        "dataset_id": dataset_id,
        "dataset_name": name,
        **columns,
    }


def make_paper(
    paper_id: str,
    keyword: str = "anxiety",
    timestamp: str = "20250101_000000",
    **columns,
) -> dict:
    path = f"data/json/semantic_scholar/semantic_scholar_{keyword}_{timestamp}.json"
    return {"file_path": path, "paper_id": paper_id, "abstract": "text", **columns}


def prevalence(entity: str | None, year, release: str = "20250101", **columns) -> dict:
    source_file = f"data/csv/rates_{release}_000000.csv"
    row = {"source_file": source_file, "entity": entity, "year_text": year, **columns}
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_post(
    post_id: str, title: str | None, created_utc: float = 0.0, **columns
) -> dict:
    row = {"post_id": post_id, "title": title, "created_utc": created_utc}
    return {**row, "received_at": NOON, **columns}


def make_message(message_id: int, content, arrived_at: datetime = NOON) -> dict:
    payload = json.dumps(content).encode() if isinstance(content, dict) else content
    return {"message_id": message_id, "arrived_at": arrived_at, "payload": payload}


def make_scan(path: str, payload: bytes) -> dict:
    return {
        "file_path": path,
        "modified_at": NOON,
        "size_bytes": len(payload),
        "payload": payload,
    }


def make_archive(*members: tuple[str, bytes | None]) -> bytes:
    """Build a tar.gz from (name, content) members; None content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members:
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(content or b"")
            archive.addfile(member, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_article_archive(meta: str, body: str = "", prolog: str = "") -> bytes:
    xml = f"{prolog}<article><front><article-meta>{meta}</article-meta></front>{body}</article>"
    return make_archive(("paper/main.nxml", xml.encode()))


def make_title_xml(title: str) -> str:
    return f"<title-group><article-title>{title}</article-title></title-group>"


def make_edf(
    records="10", seconds="1", samples=("100", "100"), data_bytes: int = 4_000
) -> bytes:
    fields = f"{records:<8}{seconds:<8}{len(samples):<4}"
    signals = " " * 216 * len(samples) + "".join(f"{count:<8}" for count in samples)
    header = (" " * 236 + fields + signals).ljust(256 * (len(samples) + 1))
    return header.encode() + b"\xff" * data_bytes


def make_nifti_header(
    shape=(4, 5, 6),
    pixdim=(1.0, 2.0, 3.0, 4.0),
    quaternion=None,
    srows=None,
    order: str = "<",
    magic: bytes = b"n+1\0",
) -> bytes:
    header = bytearray(348)
    struct.pack_into(order + "i", header, 0, 348)
    struct.pack_into(f"{order}{len(shape) + 1}h", header, 40, len(shape), *shape)
    struct.pack_into(order + "4f", header, 76, *pixdim)
    struct.pack_into(
        order + "2h", header, 252, quaternion is not None, srows is not None
    )
    struct.pack_into(order + "6f", header, 256, *(quaternion or [0] * 6))
    struct.pack_into(order + "12f", header, 280, *(srows or [0] * 12))
    header[344:] = magic
    return bytes(header)


def make_nifti(**fields) -> bytes:
    return gzip.compress(make_nifti_header(**fields) + bytes(64))


def make_mat_file(variables: dict, order: str = "<", compress: bool = False) -> bytes:
    """Build a level-5 MAT file from numbers, lists of numbers and dicts (stored as structs)."""

    def pack_element(type_id: int, content: bytes) -> bytes:
        if 0 < len(content) <= 4:
            return struct.pack(
                order + "I", len(content) << 16 | type_id
            ) + content.ljust(4, b"\0")
        return (
            struct.pack(order + "II", type_id, len(content))
            + content
            + bytes(-len(content) % 8)
        )

    def pack_matrix(name: str, value) -> bytes:
        if isinstance(value, dict):
            array_class, count = 2, 1
            names = b"".join(field.encode().ljust(32, b"\0") for field in value)
            content = pack_element(5, struct.pack(order + "i", 32)) + pack_element(
                1, names
            )
            content += b"".join(pack_matrix("", member) for member in value.values())
        else:
            numbers = value if isinstance(value, list) else [value]
            array_class, count = 6, len(numbers)
            content = pack_element(9, struct.pack(f"{order}{count}d", *numbers))
        flags = pack_element(6, struct.pack(order + "II", array_class, 0))
        shape = pack_element(5, struct.pack(order + "ii", 1, count))
        return pack_element(
            14, flags + shape + pack_element(1, name.encode()) + content
        )

    parts = [pack_matrix(name, value) for name, value in variables.items()]
    if compress:
        compressed = map(zlib.compress, parts)
        parts = [struct.pack(order + "II", 15, len(part)) + part for part in compressed]
    header = b"MATLAB 5.0 MAT-file".ljust(124) + struct.pack(
        order + "HH", 0x0100, 0x4D49
    )
    return header + b"".join(parts)
