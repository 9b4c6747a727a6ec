"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from zonelake.llm.pii import find_pii, fit_pii_model, redact_pii
from zonelake.llm.pii_patterns import find_spans
from zonelake.llm.weak_supervision import PRIOR, estimate_reliabilities, fit_span_model

PII_CASES = [
    ("email", "write to {} today", "jo.doe [at] example [dot] org"),
    ("ip", "the client {} logged in", "2001:db8:85a3::8a2e:370:7334"),
    ("card", "her visa card {} has a typo", "4111 1111 1111 1112"),
    ("phone", "call {} after six", "(202) 555-0143"),
    ("national_id", "ssn: {}", "123-45-6789"),
    ("iban", "pay into {} please", "DE89 3704 0044 0532 0130 00"),
    ("secret", 'token = "{}"', "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"),
    ("birth_date", "was born on {} at home", "1984-07-21"),
    ("address", "lives at {} now", "42 Maple Street"),
    ("person", "we met {} there", "Maria Schneider"),
    ("person", "ask Dr. {} about it", "Quillfeather"),
]
NON_PII_TEXTS = [
    "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 fixed it",
    "order 9876543210987654 was shipped",
    "published 2019-03-04 in Nature Reviews, pages 112-119",
    "the James Madison University opened at 10:30:15",
    "call 000-000-0000 for nothing",
    "see Chapter 12 and the Blue Mountains",
]
FUZZ_FRAGMENTS = [
    *"@.._+- \n()aé01",
    "a@b.c",
    "255",
    "256",
    "0007",
    "1.2.3",
    "+49 30",
    "4111111111111111",
]


@settings(deadline=None, max_examples=2_000)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert sorted(find_spans(text)[0]) == sorted(brute_force.find_base_pii_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "@a", "+1", "Ab ", "a:", "a=", "a("]
)
def test_search_is_not_quadratic_on_repetitive_input(unit):
    base_spans, _ = find_spans(f"{unit * 200_000}\nx@example.org")
    assert base_spans[-1].kind == "email"


def test_learns_reliabilities_and_predictive_feature_without_labels():
    rng = np.random.default_rng(17)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random(60_000) < PRIOR, 1, -1)[:, None]
    votes = np.where(rng.random((60_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random((60_000, 4)) < 0.7
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.02)

    model = fit_span_model(
        *np.unique(np.hstack([votes, true_labels > 0]), return_counts=True, axis=0), 4
    )
    assert model.log_odds([1, 0, 0, -1, 1]) > 0 > model.log_odds([-1, 0, 1, 1, 0])


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    rng = random.Random(18)
    texts = [template.format(value) for _, template, value in PII_CASES]
    texts += [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, 99)).title() for _ in range(50)),
    ]
    docs_df = make_documents_df(spark, texts)
    rows = collect_sorted_by_id(find_pii(docs_df, fit_pii_model(docs_df)))
    detected = [
        [(span["kind"], text[span["start"] : span["stop"]]) for span in row["spans"]]
        for text, row in zip(texts, rows, strict=True)
    ]
    assert detected[: len(PII_CASES)] == [
        [(kind, value)] for kind, _, value in PII_CASES
    ]
    assert not any(detected[len(PII_CASES) :])


def test_base_spans_are_preserved_with_code_point_offsets(spark):
    text = "\U0001f600é 10.0.0.1@example.org, version 1.2.3.4 by John Smith, +1 (202) 555-0143."
    docs_df = make_documents_df(spark, [text, "word " * 200_000 + "a@example.org"])
    model = fit_pii_model(docs_df)
    rows = collect_sorted_by_id(find_pii(docs_df, model))
    short_doc_spans, long_doc_spans = (
        [tuple(span.values()) for span in row["spans"]] for row in rows
    )
    assert short_doc_spans == [
        ("email", 3, 23, True),
        ("ip", 3, 11, True),
        ("ip", 33, 40, True),
        ("phone", 56, 73, True),
        ("person", 44, 54, False),
    ]
    assert long_doc_spans == [("email", 1_000_000, 1_000_013, True)]
    redacted = collect_sorted_by_id(redact_pii(docs_df, model))[0]["text"]
    assert redacted == "\U0001f600é [EMAIL], version [IP] by [PERSON], [PHONE]."
