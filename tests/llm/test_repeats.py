import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.support import make_df, collect_tuples
from zonelake.llm.repeats import remove_repeats
from zonelake.llm.suffix_sort import hash_bases, sort_suffixes


def make_suffix_inputs(text: bytes, group_size: int) -> tuple[np.ndarray, ...]:
    starts = np.arange(len(text))
    return (
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        starts // group_size,
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=70), st.integers(1, 70))
def test_suffixes_are_sorted_within_groups(text, group_size):
    suffix_array = sort_suffixes(
        *make_suffix_inputs(text.encode(), group_size), hash_bases(0)
    )
    order = sorted(
        range(len(text)), key=lambda start: (start // group_size, text[start:])
    )
    assert suffix_array.order.tolist() == order
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert suffix_array.common.tolist() == [0, *lcp_lengths]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, the hash is the sum of the bytes, so anagrams collide.
    text = b"abbabaabbaababbabaababbaabbabaab"
    with pytest.raises(ValueError, match="collision"):
        sort_suffixes(*make_suffix_inputs(text, 99), [1])
    suffix_array = sort_suffixes(
        *make_suffix_inputs(text, 99), [1, next(hash_bases(0))]
    )
    assert suffix_array.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("group_size", [256, 6])
def test_removes_duplicates_shared_passages_and_periodic_text(spark, group_size):
    rng = random.Random(2)
    base_words = generate_words(rng, 300)
    passage = "".join(rng.choices("abcdefgh ", k=260))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 20_000)) + passage,
        "ab" * 40_000,
    ]
    texts += [
        " ".join(apply_random_edits(rng, base_words, index % 7)) for index in range(25)
    ]
    for size in [*range(190, 210), *[199] * 20, 260]:
        start = rng.randint(0, 260 - size)
        texts.append(
            passage[start : start + size].join(
                " ".join(generate_words(rng, 40)) for _ in "ab"
            )
        )
    repeated_text = " ".join(generate_words(rng, 60))
    texts.append(f"{repeated_text} in between {repeated_text}")
    result_df = remove_repeats(make_documents_df(spark, texts), group_size=group_size)
    assert collect_sorted_by_id(result_df) == brute_force.find_repeated_passages(
        texts, 200
    )


@pytest.mark.parametrize("length", [2, 13, 28])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(120))) for _ in range(120)
    ]
    result_df = remove_repeats(make_documents_df(spark, texts), length, group_size=40)
    assert collect_sorted_by_id(result_df) == brute_force.find_repeated_passages(
        texts, length
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = (
        make_documents_df(spark, ["0123", "4567", "01234567"])
        .orderBy("doc_id")
        .coalesce(1)
    )
    assert [
        row["removed"] for row in collect_sorted_by_id(remove_repeats(docs_df, 5))
    ] == [[], [], []]


def test_distinguishes_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "on its own"),
        (None, "a repeat"),
    ]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, (dict(zip(DOCUMENTS_SCHEMA, row)) for row in rows)
    )
    result = collect_tuples(remove_repeats(docs_df, 6), "doc_id", "kept")
    assert result == [(None, b"a "), (1, b""), (1, b""), (1, b"on its own")]
