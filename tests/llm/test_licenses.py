import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df
from zonelake.llm import licenses
from zonelake.llm.license_notices import list_notices
from zonelake.llm.licenses import LicenseScanConfig, scan_licenses


def get_shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_embedded_notices_without_false_positives(spark):
    rng = random.Random(10)
    texts = [
        " ".join(
            [
                *generate_words(rng, rng.randrange(30)),
                text.upper(),
                *generate_words(rng, 9),
            ]
        )
        for _, text in list_notices()
    ]
    longest_notices = {
        name: text
        for name, text in sorted(list_notices(), key=lambda notice: len(notice[1]))
    }
    combined_licenses = ["BSD-3-Clause", "GPL-2.0", "ISC", "MIT"]
    texts.append(
        " ".join(
            [
                *generate_words(rng, 40_000),
                *(longest_notices[name] for name in combined_licenses),
            ]
        )
    )
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "All rights and duties are reserved under the license of the MIT museum.",
    ]
    result = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts + clean_texts))
    )
    expected = [
        *([name] for name, _ in list_notices()),
        combined_licenses,
        *[[]] * len(clean_texts),
    ]
    assert [row["licenses"] for row in result] == expected


@pytest.mark.parametrize("broadcast_limit", [licenses.MAX_BROADCAST_SHINGLES, 0])
def test_lsh_banding_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_SHINGLES", broadcast_limit)
    rng = random.Random(11)
    templates = {
        f"made-up-{size}": generate_words(rng, size)
        for size in (3, 4, 7, 9, 17, 33, 120)
    }
    texts = []
    for words in list(templates.values()) * 40:
        edit_positions = rng.sample(
            range(len(words)), rng.randint(0, len(words) // 10 + 1)
        )
        words = [
            "changed" if position in edit_positions else word
            for position, word in enumerate(words)
        ]
        texts.append(
            " ".join(
                [
                    *generate_words(rng, rng.randrange(20)),
                    *words,
                    *generate_words(rng, 5),
                ]
            )
        )
    template_rows = [
        {"license": name, "text": " ".join(words)} for name, words in templates.items()
    ]
    invalid_rows = [
        {"license": "short", "text": "two words"},
        {"license": "none"},
        {"text": texts[0]},
    ]
    templates_df = make_df(
        spark, {"license": "string", "text": "string"}, template_rows * 2 + invalid_rows
    )

    actual = {
        (row["doc_id"], match["license"]): match["containment"]
        for row in collect_sorted_by_id(
            scan_licenses(make_documents_df(spark, texts), templates_df)
        )
        for match in row["matches"]
    }
    containments = {
        (doc_id, row["license"]): len(template_shingles & get_shingles(text))
        / len(template_shingles)
        for row in template_rows
        for template_shingles in [get_shingles(row["text"])]
        for doc_id, text in enumerate(texts)
    }
    assert actual == {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.8
    }
    assert 100 < len(actual) < 250 and min(actual.values()) < 0.82


def test_match_reports_position_of_first_occurrence(spark):
    text = (
        "Some words first. All rights reserved. "
        + "More words. " * 9
        + "All rights reserved."
    )
    [row] = collect_sorted_by_id(scan_licenses(make_documents_df(spark, [text])))
    assert [(match["first_word"], match["last_word"]) for match in row["matches"]] == [
        (3, 5)
    ]


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_band_count_is_minimum_that_meets_miss_rate(similarity):
    num_bands = LicenseScanConfig(miss_rate=1e-4, rows_per_band=2).bands(similarity)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-4
        < (1 - similarity**2) ** (num_bands - 1)
    )
