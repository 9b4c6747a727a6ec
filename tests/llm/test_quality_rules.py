import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, collect_rows, collect_tuples
from zonelake.llm.binomial import binomial_p_value
from zonelake.llm.quality_rules import (
    CalibrationConfig,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
)


def generate_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    words = generate_words(rng, 60)
    return " ".join(word + "###" * (rng.random() < symbol_rate) for word in words)


def test_base_counts_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in (49, 50, 50_000)),
    ]
    texts += [
        "".join(rng.choices("ab#|  \n\r", k=rng.randrange(400))) for _ in range(150)
    ]
    repeated_words = generate_words(rng, 15)
    texts += [
        " ".join(repeated_words + generate_words(rng, gap) + repeated_words)
        for gap in (29, 30)
    ]
    result = collect_sorted_by_id(
        evaluate_quality(
            make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, [])
        )
    )
    for doc_id, (text, row) in enumerate(zip(texts, result, strict=True)):
        counts = brute_force.compute_base_counts(text)
        verdict = {"kept": not counts["base_failed"], "failed_rules": []}
        assert row == {"doc_id": doc_id, **counts, **verdict}
    assert [row["base_failed"] for row in result[-2:]] == [True, False]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 59), (1, 21), (3, 100), (5, 100), (22, 900), (950, 20_000)]
    df = spark.createDataFrame([*cases, (6, 100)], "k bigint, n bigint")
    result_df = df.select("k", "n", binomial_p_value(F.col("k"), F.col("n"), 0.05))
    p_values = {(k, n): p_value for k, n, p_value in collect_tuples(result_df)}
    for k, n in cases:
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert p_values[k, n] == pytest.approx(float(exact), rel=1e-9)
    assert p_values[6, 100] == 1


def test_calibrates_cutoffs_for_each_stratum_with_enough_labels(spark):
    rng = random.Random(6)
    # Symbols that indicate low quality in prose are normal in code. The last stratum has too few labels.
    strata = [("en", 800, 0.0, 0.5), ("code", 800, 0.5, 1.0), (None, 60, 0.0, 0.5)]
    rows = [
        {
            "lang": lang,
            "text": generate_text_with_symbols(
                rng, good_symbol_rate if index % 5 else bad_symbol_rate
            ),
        }
        for lang, size, good_symbol_rate, bad_symbol_rate in strata
        for index in range(size)
    ]
    rows = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    label_rows = (
        {"doc_id": doc_id, "quality": int(doc_id % 5 > 0)}
        for doc_id in range(0, 1660, 2)
    )
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    labels_df = make_df(spark, LABELS_SCHEMA, label_rows)

    retained_counts = Counter(
        (row["lang"], row["doc_id"] % 5 > 0)
        for row in collect_rows(drop_low_quality(docs_df, labels_df))
    )
    assert retained_counts["en", True] >= 625 and retained_counts["code", True] >= 625
    assert retained_counts["en", False] <= 5 and retained_counts["code", False] <= 5
    assert (retained_counts[None, True], retained_counts[None, False]) == (48, 12)


def test_false_rejection_bound_holds_when_classes_overlap(spark):
    rng = random.Random(7)
    texts = [
        generate_text_with_symbols(rng, 0.3 if doc_id % 2 else 0.4)
        for doc_id in range(6_000)
    ]
    label_rows = ({"doc_id": doc_id, "quality": doc_id % 2} for doc_id in range(3_000))
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(spark, LABELS_SCHEMA, label_rows)
    config = CalibrationConfig(strata=(), false_rejection=0.05)

    [calibration] = collect_rows(calibrate_cutoffs(docs_df, labels_df, config))
    assert (
        calibration["p_value"] <= 0.05
        and calibration["n_rejected"] < 0.05 * calibration["n_holdout"]
    )
    unlabelled_rows = collect_sorted_by_id(
        evaluate_quality(docs_df, labels_df, config)
    )[3_000:]
    assert sum(not row["kept"] for row in unlabelled_rows[1::2]) <= 0.05 * 1_500
    assert sum(not row["kept"] for row in unlabelled_rows[0::2]) >= 0.15 * 1_500


def test_duplicate_texts_do_not_inflate_calibration_sample(spark):
    rng = random.Random(8)
    texts = [
        generate_text_with_symbols(rng, index % 2 == 0) for index in range(20)
    ] * 50
    label_rows = ({"doc_id": doc_id, "quality": doc_id % 2} for doc_id in range(1_000))
    assert calibrate_cutoffs(
        make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, label_rows)
    ).isEmpty()
