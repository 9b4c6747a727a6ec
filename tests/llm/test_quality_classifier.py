import random

import numpy as np
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, collect_tuples
from zonelake.llm.logistic import fit_logistic, sigmoid
from zonelake.llm.quality_classifier import fit_quality_model, score_quality
from zonelake.llm.rule_ensemble import Condition, RuleEnsemble


def test_lasso_converges_and_drops_irrelevant_features():
    rng = np.random.default_rng(12)
    features = rng.random((2_000, 12)) < 0.4
    targets = rng.random(2_000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    intercept, *weights = fit_logistic(
        features, targets * 1.0, np.ones(2_000), lasso=40
    )
    assert np.sign(weights).tolist() == [1, -1, *[0] * 10]
    gradient = features.T @ (targets - sigmoid(intercept + features @ weights))
    assert (
        gradient[:2] == pytest.approx([40, -40], abs=0.5)
        and np.abs(gradient[2:]).max() < 40
    )


def test_compiled_ensemble_sums_weights_of_matching_rules(spark):
    rules = {
        (Condition("a", low=1),): 2.0,
        (Condition("a", high=3), Condition("b", 0, 5)): -4.0,
    }
    model = RuleEnsemble(0.5, rules)
    df = spark.createDataFrame([(1, 0), (1, 5), (3, 1), (4, 1)], "a int, b int")
    scores = [
        score for *_, score in collect_tuples(df.select("*", model.probability()))
    ]
    assert scores == pytest.approx(sigmoid(np.array([0.5, -3.5, -1.5, 2.5])))
    assert str(model).splitlines() == [
        "+0.50",
        "-4.00 if a <= 3 and 0 < b <= 5",
        "+2.00 if 1 < a",
    ]


def test_learns_feature_interaction_from_bounded_noisy_sample(spark):
    rng = random.Random(13)
    texts = []
    true_labels = []
    for _ in range(2_400):
        # Uppercase indicates low quality only in long texts, and symbols only in short ones.
        is_long, is_uppercase, has_symbols = (rng.random() < 0.5 for _ in range(3))
        words = generate_words(
            rng, rng.randint(80, 120) if is_long else rng.randint(10, 40)
        )
        text = ("## " if has_symbols else " ").join(words)
        texts.append(text.upper() if is_uppercase else text)
        true_labels.append(int(not (is_uppercase if is_long else has_symbols)))
    noisy_labels = [label ^ (rng.random() < 0.1) for label in true_labels[:1_600]]
    label_rows = [
        {"doc_id": doc_id, "quality": label}
        for doc_id, label in enumerate(noisy_labels)
    ]
    label_rows += [
        {"doc_id": 0},
        {"quality": 1},
        {"doc_id": 9_999, "quality": 0},
        label_rows[1],
    ]
    docs_df = make_documents_df(spark, texts + EDGE_CASE_TEXTS)

    model = fit_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, label_rows), max_rows=1_000
    )
    rows = collect_sorted_by_id(score_quality(docs_df, model))
    is_correct = [row["predicted"] == label for row, label in zip(rows, true_labels)]
    assert np.mean(is_correct[1_600:]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows) and len(model.weights) < 40
    assert (
        fit_quality_model(
            docs_df.repartition(5), make_df(spark, LABELS_SCHEMA, label_rows), 1_000
        )
        == model
    )


@pytest.mark.parametrize("known, score", [([], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)])
def test_insufficient_labels_yield_constant_score(spark, known, score):
    docs_df = make_documents_df(spark, ["some text", "other text", None])
    label_rows = (
        {"doc_id": doc_id, "quality": label} for doc_id, label in enumerate(known)
    )
    model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, label_rows))
    assert [
        row["score"] for row in collect_sorted_by_id(score_quality(docs_df, model))
    ] == pytest.approx([score] * 3)
