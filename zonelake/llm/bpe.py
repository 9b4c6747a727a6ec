"""Shuffle-free BPE encoding and decoding of documents.

Token IDs use the training shard format: one binary value per document, holding little-endian
unsigned 32-bit integers. `bpe_model` applies the merges, and decoding uses an offset table. The
`tokenizers` library only normalises and pre-tokenizes text, so that the Unicode tables match the
ones the vocabulary is normally used with.
"""

import json
import re
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.batches import (
    make_binary_array,
    split_batches_by_size,
    to_byte_buffers,
)
from zonelake.llm.bpe_model import BacktrackingEncoder, BoundedCache, MergeTables
from zonelake.llm.documents import doc_id, text_or_empty

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids binary"

# Maximum number of entries in each of a task's word and piece caches.
_MAX_CACHE_SIZE = 2**18

# Covers the UTF-8 lead byte of every Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BEFORE, _BETWEEN = 1, 2


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary, with or without an end-of-word suffix."""

    merges: MergeTables
    # Tokenizer JSON config without the vocabulary, used only to normalise and pre-tokenize.
    splitter: str
    special_tokens: dict[str, int]
    # Offset table for decoding: entry i holds the bytes of token i, followed by `separator`.
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        _check_supported(config)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = MergeTables.build(
            model["vocab"], pairs, model.get("end_of_word_suffix") or ""
        )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        steps = {step: config[step] for step in ("normalizer", "pre_tokenizer")}
        splitter = json.dumps(
            {**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        if not _TextEncoder(merges, splitter, special).cuts_are_harmless():
            raise ValueError(
                "The tokenizer has pieces that reach across the borders of words."
            )

        # Without a decoder, tokens decode to their vocabulary strings, separated by spaces.
        byte_map, separator = (
            (_build_byte_decoder(), b"") if config["decoder"] else ({}, b" ")
        )
        id_to_text = {token: text for text, token in (model["vocab"] | special).items()}
        token_bytes = [
            (
                bytes(map(byte_map.get, text))
                if set(text) <= byte_map.keys()
                else text.encode()
            )
            + separator
            for text in (
                id_to_text.get(token, "") for token in range(max(id_to_text) + 1)
            )
        ]
        return cls(
            merges,
            splitter,
            special,
            pa.array(token_bytes, pa.large_binary()),
            separator,
        )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `token_ids`, matching `tokenizers` output.

    No special tokens are added, but those that appear literally in a text are recognised. An empty
    text has no tokens. `with_decoded` adds `decoded`, the result of `decode`, in the same pass.
    """
    # Broadcast the lookup tables; their size depends on the vocabulary, not the corpus.
    tables = docs.sparkSession.sparkContext.broadcast(
        (vars(tokenizer.merges), tokenizer.spellings)
    )
    splitter = tokenizer.splitter
    special = tokenizer.special_tokens
    separator = tokenizer.separator

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, token_bytes = tables.value
        encoder = _TextEncoder(MergeTables(**merges), splitter, special)
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) // 4,
                "token_ids": make_binary_array(ids, offsets),
            }
            if with_decoded:
                columns["decoded"] = _decode_tokens(
                    columns["token_ids"], token_bytes, separator
                )
            yield pa.record_batch(columns)

    schema = f"{_ENCODED_SCHEMA}, decoded string" if with_decoded else _ENCODED_SCHEMA
    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, and return `doc_id` and `decoded`.

    Null decodes to an empty string, out-of-vocabulary IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    token_bytes = encoded.sparkSession.sparkContext.broadcast(tokenizer.spellings)
    separator = tokenizer.separator

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids"):
            decoded = _decode_tokens(batch["ids"], token_bytes.value, separator)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    rows = encoded.select(doc_id(), F.coalesce("token_ids", F.lit(b"")).alias("ids"))
    return rows.mapInArrow(decode_batches, "doc_id bigint, decoded string")


class _TextEncoder:
    """Encodes batches of texts, caching the tokens of each distinct word."""

    def __init__(
        self, merges: MergeTables, splitter: str, special_tokens: dict[str, int]
    ):
        pipeline = tokenizers.Tokenizer.from_str(splitter)
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split = pipeline.pre_tokenizer.pre_tokenize_str
        self._special = {
            text: _pack_tokens([token]) for text, token in special_tokens.items()
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._find_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._may_cut = _build_split_table(special_tokens)
        encoder = BacktrackingEncoder(merges)
        self._pieces = BoundedCache(
            lambda piece: _pack_tokens(encoder.encode(piece)), _MAX_CACHE_SIZE
        )
        self._words: dict[bytes, bytes] = {}
        self._held_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated packed token IDs and the byte offsets that delimit each text."""
        data, offsets = to_byte_buffers(texts)
        split_types = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_types)] = split_types == _BEFORE
        # Trailing whitespace must not be treated as preceding the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[1:][: len(split_types)] |= split_types == _BETWEEN
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = make_binary_array(data, boundaries).dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = [self._words.get(word) or self._learn(word) for word in distinct_words]
        ids, word_offsets = to_byte_buffers(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def cuts_are_harmless(self) -> bool:
        """Return whether a probe text with every split type encodes the same split and unsplit."""
        probe = "It's a b.c, d-e!!\n\nF  12\tg.\nh (i)j"
        return self.encode(pa.array([probe]))[0].tobytes() == self._plain(probe)

    def _learn(self, word: bytes) -> bytes:
        # Words can be long, so bound the cache by total bytes as well as by entry count.
        self._held_bytes += len(word)
        if (
            len(self._words) >= _MAX_CACHE_SIZE
            or self._held_bytes > 32 * _MAX_CACHE_SIZE
        ):
            self._words.clear()
            self._pieces.clear()
            self._held_bytes = len(word)
        text = word.decode(errors="replace")
        if self._find_special.search(text):
            parts = self._find_special.split(text)
            packed = b"".join(
                self._special.get(part) or self._plain(part) for part in parts
            )
        else:
            packed = self._plain(text)
        self._words[word] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        return b"".join(
            [self._pieces[piece] for piece, _ in self._split(self._normalize(text))]
        )


def _build_split_table(special_tokens: dict[str, int]) -> np.ndarray:
    """Build a lookup table of whether it is safe to split before or between each pair of bytes.

    A split is safe if no piece spans it. That holds before the last whitespace character preceding
    a word, and between a letter and punctuation.
    """
    special_bytes = "".join(special_tokens).encode()
    table = np.zeros((256, 256), np.uint8)
    non_word_starts = [
        *_WHITESPACE_LEAD_BYTES,
        *(text.encode()[0] for text in special_tokens),
    ]
    word_starts = np.setdiff1d(np.arange(256), non_word_starts)
    punctuation = np.setdiff1d(list(string.punctuation.encode()), list(special_bytes))
    table[np.ix_(list(string.whitespace.encode()), word_starts)] = _BEFORE
    table[np.ix_(list(string.ascii_letters.encode()), punctuation)] = _BETWEEN
    return table


def _pack_tokens(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def _decode_tokens(
    packed: pa.Array, token_bytes: pa.Array, separator: bytes
) -> pa.Array:
    data, offsets = to_byte_buffers(packed)
    if (offsets % 4).any():
        raise ValueError("Token IDs take four bytes each.")
    tokens = data.view("<u4")
    valid_idx = np.flatnonzero(tokens < len(token_bytes))
    text, token_offsets = to_byte_buffers(token_bytes.take(tokens[valid_idx]))
    texts = make_binary_array(
        text, token_offsets[np.searchsorted(valid_idx, offsets // 4)]
    ).to_pylist()
    decoded = [text.removesuffix(separator).decode(errors="replace") for text in texts]
    return pa.array(decoded, pa.string())


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte.

    Visible Latin-1 characters map to their own byte; U+0100 onwards map to the remaining bytes.
    """
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_visible = sorted(set(range(0x100)) - set(visible))
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_visible)}
    return {chr(byte): byte for byte in visible} | remapped


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in model_options)
        or steps[-1].get("type") != "ByteLevel"
        or steps[-1]["add_prefix_space"]
        or (config["decoder"] or steps[-1])["type"] != "ByteLevel"
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
