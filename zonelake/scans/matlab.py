"""Read and validate EEG recordings in level-5 MAT files (`.set` and `.mat`).

A recording has a sampling rate (`srate`), channel count (`nbchan`), samples per epoch (`pnts`) and
epoch count (`trials`). These and `data` are fields of the `EEG` struct or, if it is absent,
top-level variables. Files are streamed, so samples are never fully decompressed in memory.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions.binding import expand_struct
from zonelake.functions.paths import has_extension
from zonelake.scans.moments import CHUNK_BYTES, iter_byte_chunks, align_to_frames
from zonelake.scans.verdicts import build_validation_result
from zonelake.sources.payloads import decode_column

EXTENSIONS = (".set", ".mat")

_METADATA_FIELDS = {
    "problem": "string",
    "rate": "double",
    "channels": "int",
    "samples": "double",
}
_STRUCT, _TOP_LEVEL = "EEG", ""

# From the MAT-file format: header size, byte order marks, element types and array classes.
_HEADER_BYTES = 128
_BYTE_ORDERS = {b"\x00\x01IM": "<", b"\x01\x00MI": ">"}
_NUMBER_FORMATS = {
    1: "b",
    2: "B",
    3: "h",
    4: "H",
    5: "i",
    6: "I",
    7: "f",
    9: "d",
    12: "q",
    13: "Q",
}
_MATRIX, _COMPRESSED = 14, 15
_STRUCT_CLASS, _NUMBER_CLASSES = 2, range(6, 16)


def with_verdicts(files: DataFrame) -> DataFrame:
    """Replace `container` with the validation result `as_container` (null for other file types)."""
    metadata = decode_column(files, "container", _read_metadata, _METADATA_FIELDS)
    result = F.when(
        has_extension("file_path", EXTENSIONS),
        build_validation_result(*map(F.col, _METADATA_FIELDS)),
    )
    return metadata.withColumn("as_container", result).drop(*_METADATA_FIELDS)


def validate(scan_files: DataFrame) -> DataFrame:
    """Validate each MAT file, checking that its sample count matches its metadata."""
    mat_files = scan_files.filter(has_extension("file_path", EXTENSIONS))
    validated = with_verdicts(mat_files.selectExpr("file_path", "payload AS container"))
    return validated.select("file_path", expand_struct(F.col("as_container")))


def iter_sample_frames(payload: memoryview) -> Iterator[np.ndarray]:
    """Yield chunks of samples with one column per channel, or nothing if the file is invalid."""
    try:
        scope, _, num_channels, _ = _describe_recording(payload)
    except _InvalidFileError:
        return
    data = next(
        array for *key, array in _iter_arrays(payload) if key == [scope, "data"]
    )
    for frames in align_to_frames(data.pieces, num_channels * data.dtype.itemsize):
        yield frames.view(data.dtype)


class _InvalidFileError(Exception):
    pass


class _Array(NamedTuple):
    dtype: np.dtype
    count: int
    # Raw byte chunks, only readable before advancing to the next array.
    pieces: Iterator[memoryview]


class _ChunkReader:
    """Single-pass reader over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(len, chunks)
        self._held = memoryview(b"")

    def has_more(self) -> bool:
        self._held = self._held or memoryview(next(self._pieces, b""))
        return bool(self._held)

    def pieces(self, size: int) -> Iterator[memoryview]:
        while size:
            if not self.has_more():
                raise ValueError("element runs past the end")
            chunk, self._held = self._held[:size], self._held[size:]
            size -= len(chunk)
            yield chunk


def _read_metadata(payload: memoryview) -> tuple:
    try:
        return None, *_describe_recording(payload)[1:]
    except _InvalidFileError as error:
        return str(error), None, None, None


def _describe_recording(payload: memoryview) -> tuple[str, float, int, float]:
    """Return the recording's scope, sampling rate, channel count and samples per channel."""
    scopes = {_TOP_LEVEL: {}}
    try:
        for scope, name, array in _iter_arrays(payload):
            value = math.nan
            if array and name == "data":
                value = array.count
            elif array and array.count == 1:
                value = float(np.frombuffer(b"".join(array.pieces), array.dtype)[0])
            scopes.setdefault(scope, {}).setdefault(name, value)
    except (struct.error, zlib.error, ValueError, LookupError) as error:
        raise _InvalidFileError("the container is cut off or garbled") from error

    scope = _STRUCT if _STRUCT in scopes else _TOP_LEVEL
    metadata = {"srate": 0, "nbchan": 0, "pnts": 0, "trials": 1} | scopes[scope]
    counts = metadata["nbchan"], metadata["pnts"], metadata["trials"]
    if not 0 < metadata["srate"] < math.inf:
        raise _InvalidFileError("srate is not a positive number")
    if not all(0 < count < 2**31 and count % 1 == 0 for count in counts):
        raise _InvalidFileError("nbchan, pnts or trials is not a positive integer")
    if metadata.get("data") != math.prod(counts):
        raise _InvalidFileError("the samples are missing or do not match the figures")
    return scope, metadata["srate"], int(counts[0]), counts[1] * counts[2]


def _iter_arrays(payload: memoryview) -> Iterator[tuple[str, str, _Array | None]]:
    """Yield the scope, name and numeric array (or None) of each variable and `EEG` field."""
    byte_order = _BYTE_ORDERS.get(bytes(payload[_HEADER_BYTES - 4 : _HEADER_BYTES]))
    if byte_order is None:
        raise _InvalidFileError("not a level-5 MAT file")
    for element in _iter_elements(
        iter_byte_chunks(payload[_HEADER_BYTES:]), byte_order
    ):
        is_compressed = element[0] == _COMPRESSED
        for data_type, _, content in (
            _iter_elements(_inflate(element[2]), byte_order)
            if is_compressed
            else [element]
        ):
            if data_type == _MATRIX:
                yield from _parse_matrix(content, byte_order)


def _inflate(chunks: Iterable[memoryview]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for chunk in chunks:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("compressed element is incomplete")


def _iter_elements(
    chunks: Iterable[bytes], byte_order: str
) -> Iterator[tuple[int, int, Iterator]]:
    """Yield the type, size and content of each data element, skipping any unconsumed content."""
    stream = _ChunkReader(chunks)
    while stream.has_more():
        tag = b"".join(stream.pieces(8))
        data_type, size = struct.unpack(byte_order + "II", tag)
        if data_type >> 16:
            content = tag[4 : 4 + (data_type >> 16)]
            yield data_type & 0xFFFF, len(content), iter([content])
            continue
        yield data_type, size, (content := stream.pieces(size))
        for _ in content:
            pass
        if data_type != _COMPRESSED and stream.has_more():
            b"".join(stream.pieces(-size % 8))


def _parse_matrix(
    chunks: Iterable[bytes], byte_order: str, field_name: str | None = None
) -> Iterator[tuple[str, str, _Array | None]]:
    elements = _iter_elements(chunks, byte_order)

    def read_element() -> bytes:
        return b"".join(next(elements, (0, 0, ()))[2])

    flags = read_element()
    shape = read_element()
    array_name = _decode_name(read_element())
    array_class = (
        struct.unpack_from(byte_order + "I", flags)[0] & 0xFF if flags else None
    )
    count = math.prod(size for (size,) in struct.iter_unpack(byte_order + "i", shape))
    key = (_TOP_LEVEL, array_name) if field_name is None else (_STRUCT, field_name)
    if array_class == _STRUCT_CLASS and key == (_TOP_LEVEL, _STRUCT) and count == 1:
        (width,), names = (
            struct.unpack(byte_order + "i", read_element()),
            read_element(),
        )
        for start, (_, _, value) in zip(range(0, len(names), width), elements):
            yield from _parse_matrix(
                value, byte_order, _decode_name(names[start : start + width])
            )
    elif array_class in _NUMBER_CLASSES and count:
        data_type, size, content = next(elements, (0, 0, ()))
        dtype = np.dtype(byte_order + _NUMBER_FORMATS[data_type])
        yield *key, (
            _Array(dtype, count, content) if size == count * dtype.itemsize else None
        )
    else:
        yield *key, None
    for _ in elements:
        pass


def _decode_name(raw: bytes) -> str:
    return raw.partition(b"\0")[0].decode("latin-1")
