"""Validate and profile gzipped NIfTI-1 MRI volumes. Validation only decompresses the header."""

import gzip
import math
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.paths import MRI_EXTENSION
from zonelake.scans.moments import CHUNK_BYTES, SUMMARY_STAT_FIELDS, Moments
from zonelake.sources.payloads import decode_column

_HEADER_BYTES = 348
# sizeof_hdr, dim[8], pixdim[8], qform_code, sform_code, quaternion and offsets, srow_x/y/z, magic.
_HEADER_LAYOUT = "i 36x 8h 20x 8f 144x 2h 6f 12f 16x 4s"
_CHUNK_BYTES = 4096
_HEADER_FIELDS = {
    "shape": "array<int>",
    "affine": "array<array<double>>",
    "error_msg": "string",
}

# Layout of datatype, vox_offset, scl_slope and scl_inter; NumPy dtype of each supported datatype.
_STORAGE_LAYOUT = "70x h 36x 3f"
_VOXEL_TYPES = {
    **{2: "u1", 4: "i2", 8: "i4", 16: "f4", 64: "f8"},
    **{256: "i1", 512: "u2", 768: "u4", 1024: "i8", 1280: "u8"},
}
_VOXEL_STAT_FIELDS = {
    "finite_count": "bigint",
    "zero_count": "bigint",
    **SUMMARY_STAT_FIELDS,
}
VOXEL_FIELDS = {"status": "string", **_VOXEL_STAT_FIELDS}


def validate(scan_files: DataFrame) -> DataFrame:
    """Validate each MRI file and extract its `shape` and voxel-to-world `affine`."""
    volumes = scan_files.filter(F.col("file_path").endswith(MRI_EXTENSION))
    headers = decode_column(
        volumes.select("file_path", "payload"), "payload", _parse_header, _HEADER_FIELDS
    )
    return headers.selectExpr(
        "file_path", "error_msg IS NULL AS is_valid", *_HEADER_FIELDS
    )


def profile_voxels(volumes: DataFrame) -> DataFrame:
    """Return `file_path` and `VOXEL_FIELDS` per MRI file; `status` is null for invalid headers.

    Volumes are decompressed in chunks and read to EOF so that the gzip checksum is also verified.
    """
    return decode_column(
        volumes.select("file_path", "payload"), "payload", _profile_volume, VOXEL_FIELDS
    )


def _profile_volume(payload: memoryview) -> tuple | None:
    shape, _, error_msg = _parse_header(payload)
    if error_msg:
        return None
    header = _inflate_header(payload)
    null_stats = (None,) * len(_VOXEL_STAT_FIELDS)
    byte_order = _detect_byte_order(header)
    datatype, offset, *scaling = struct.unpack_from(
        byte_order + _STORAGE_LAYOUT, header
    )
    if (
        datatype not in _VOXEL_TYPES
        or not offset.is_integer()
        or offset < _HEADER_BYTES + 4
    ):
        return "unsupported", *null_stats
    if not (scaling[0] and all(map(math.isfinite, scaling))):
        scaling = []

    dtype = np.dtype(byte_order + _VOXEL_TYPES[datatype])
    moments = Moments()
    total_bytes = math.prod(shape) * dtype.itemsize
    try:
        with gzip.open(pa.BufferReader(payload)) as stream:
            stream.seek(int(offset))
            for start in range(0, total_bytes, CHUNK_BYTES):
                num_bytes = min(CHUNK_BYTES, total_bytes - start)
                voxels = np.frombuffer(
                    stream.read(num_bytes), dtype, num_bytes // dtype.itemsize
                )
                moments.add(voxels[:, None], *scaling)
            while stream.read(CHUNK_BYTES):
                pass
    except (OSError, EOFError, OverflowError, ValueError, zlib.error):
        return "damaged", *null_stats
    return "ok", moments.finite[0], moments.zeros[0], *moments.spread()


def _detect_byte_order(header: bytes) -> str:
    return "<" if int.from_bytes(header[:4], "little") == _HEADER_BYTES else ">"


def _parse_header(payload: memoryview) -> tuple:
    try:
        header = _inflate_header(payload)
    except zlib.error:
        return None, None, "not a gzip stream"
    if len(header) < _HEADER_BYTES:
        return None, None, "the file ends before its header does"

    size, ndim, *values, magic = struct.unpack(
        _detect_byte_order(header) + _HEADER_LAYOUT, header
    )
    if size != _HEADER_BYTES or not magic.startswith(b"n+1"):
        return None, None, "not a NIfTI-1 header"
    if not 1 <= ndim <= 7 or min(values[:ndim]) <= 0:
        return None, None, "the dimensions are impossible"

    pixdim, (qform_code, sform_code) = values[7:15], values[15:17]
    if sform_code > 0:
        rows = [values[23:27], values[27:31], values[31:35]]
    elif qform_code > 0:
        rows = _quaternion_to_affine_rows(values[17:20], values[20:23], pixdim)
    else:
        rows = [[pixdim[i + 1] if i == j else 0.0 for j in range(4)] for i in range(3)]
    return values[:ndim], [*rows, [0.0, 0.0, 0.0, 1.0]], None


def _inflate_header(payload: memoryview) -> bytes:
    header, position, decompressor = b"", 0, None
    while len(header) < _HEADER_BYTES and position < len(payload):
        # A gzip stream may consist of several members.
        if decompressor is None or decompressor.eof:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunk = payload[position : position + _CHUNK_BYTES]
        header += decompressor.decompress(chunk, _HEADER_BYTES - len(header))
        position += len(chunk) - len(decompressor.unused_data)
    return header


def _quaternion_to_affine_rows(
    quaternion: list, offsets: list, pixdim: list
) -> list[list[float]]:
    b, c, d = quaternion
    a = math.sqrt(max(0.0, 1.0 - b * b - c * c - d * d))
    rotation = [
        [a * a + b * b - c * c - d * d, 2 * (b * c - a * d), 2 * (b * d + a * c)],
        [2 * (b * c + a * d), a * a + c * c - b * b - d * d, 2 * (c * d - a * b)],
        [2 * (b * d - a * c), 2 * (c * d + a * b), a * a + d * d - b * b - c * c],
    ]
    scales = [pixdim[1], pixdim[2], -pixdim[3] if pixdim[0] < 0 else pixdim[3]]
    return [
        [*(entry * scale for entry, scale in zip(row, scales)), offset]
        for row, offset in zip(rotation, offsets)
    ]
