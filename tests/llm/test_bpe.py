import json
import os
import random
import struct

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, collect_tuples
from zonelake.llm.bpe import Tokenizer, decode, encode
from zonelake.llm.bpe_model import BacktrackingEncoder, MergeTables

TOKENIZER_EDGE_CASES = [
    "It's <|endoftext|>here<|startoftext|> <|ENDOFTEXT|> we'll  THEY'RE 'twas</w> !!'s",
    "ΟΔΟΣ İstanbul ẞ ﬁ Å Å ́alone 각 1234 ½ ² ٣ 漢字 ．",
    "a   b   c \n\n d 　  e ᠎​﻿\x1f  ",
    "  <|endoftext|>  \n<|endoftext|><|endoftext|>",
    "ab" * 20_000,
    "=" * 1_001,
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_sequentially(
    symbols: list[str], merges: list[tuple[str, str]]
) -> list[str]:
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@settings(deadline=None, max_examples=300)
@given(
    st.integers(),
    st.sampled_from(["", "</w>"]),
    st.text("abc", min_size=1, max_size=40),
)
def test_backtracking_matches_sequential_merges_for_any_vocabulary(seed, suffix, word):
    rng = random.Random(seed)
    tokens = sorted({letter + end for letter in "abc" for end in ("", suffix)})
    merges = []
    for _ in range(60):
        pair = tuple(rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2))
        if not pair[0].endswith(">") and "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    tables = MergeTables.build(
        {text: token for token, text in enumerate(tokens)}, merges, suffix
    )
    encoded = BacktrackingEncoder(tables, remembered_pairs=4).encode(word)
    expected = apply_merges_sequentially([*word[:-1], word[-1] + suffix], merges)
    assert [tokens[token] for token in encoded] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    rng = random.Random(4)
    alphabet = sorted(set("".join(TOKENIZER_EDGE_CASES))) + list(" \n\t'aeinst") * 4
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        " ".join(generate_words(rng, 30_000)),
    ]
    texts += ["".join(rng.choices(alphabet, k=80)) for _ in range(500)]
    texts += [" a".join(map(chr, range(start, 0xD000, 97))) for start in range(97)]
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    encoded = encode(make_documents_df(spark, texts), tokenizer, with_decoded=True)
    rows = collect_sorted_by_id(encoded)
    decoded_rows = collect_sorted_by_id(decode(encoded, tokenizer))
    for text, row, decoded_row in zip(texts, rows, decoded_rows, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row['n_tokens']}I", row["token_ids"])) == ids
        assert (
            row["decoded"]
            == decoded_row["decoded"]
            == reference.decode(ids, skip_special_tokens=False)
        )
        if name.startswith("byte"):
            assert row["decoded"] == (text or "")


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    values = [None, struct.pack("<3I", 64, 2**32 - 1, 65), struct.pack("<I", 127)]
    rows = ({"doc_id": doc_id, "token_ids": ids} for doc_id, ids in enumerate(values))
    encoded = make_df(spark, {"doc_id": "bigint", "token_ids": "binary"}, rows)
    assert collect_tuples(decode(encoded, tokenizer)) == [(0, ""), (1, "ab"), (2, "�")]


@pytest.mark.parametrize(
    "change, reason",
    [({"add_prefix_space": True}, "plain"), ({"use_regex": False}, "borders")],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change, reason):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"] |= change
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match=reason):
        Tokenizer.from_file(tmp_path / "other.json")
