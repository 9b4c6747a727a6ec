import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import collect_tuples
from zonelake.llm.language_model import fit_language_model, score_documents
from zonelake.llm.lexicon import SYMBOLS, Head
from zonelake.llm.window_network import NetworkConfig, WindowNetwork


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic sentences where predicting the middle word requires both neighbours."""
    words = []
    for _ in range(count):
        left, right = rng.randrange(3), rng.randrange(3)
        words += [
            f"left{left}",
            f"middle{(left + right) % 3}",
            f"right{right}",
            *generate_words(rng, 1),
        ]
    return words


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    rng = random.Random(14)
    return [
        " ".join(generate_sentences(rng, 60)) for _ in range(1_200)
    ] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_language_model(
        make_documents_df(spark, corpus, partitions=2), rounds_per_epoch=2
    )


def compute_log_likelihoods(spark, model, texts: list[str]) -> list[float]:
    return [
        row["log_likelihood"]
        for row in collect_sorted_by_id(
            score_documents(make_documents_df(spark, texts), model)
        )
    ]


def test_gradient_matches_finite_differences_and_probabilities_sum_to_one():
    config = NetworkConfig(symbols=5, classes=4, embedding=3, hidden=6)
    rng = np.random.default_rng(15)
    weights = 5 * config.initial_weights(np.ones(4))
    contexts = rng.integers(5, size=(7, 4))
    classes = rng.integers(4, size=7)

    def loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(config, weights + delta)
            .log_probabilities(contexts, classes)
            .sum()
        )

    network = WindowNetwork(config, weights)
    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-3 for step in 1e-3 * np.eye(len(weights))
    ]
    assert network.gradient(contexts, classes) == pytest.approx(
        numerical_grad, abs=0.01
    )
    class_log_probs = network.log_probabilities(contexts[[0, 0, 0, 0]], np.arange(4))
    assert np.exp(class_log_probs).sum() == pytest.approx(1)


def test_word_counts_cover_entire_corpus(model, corpus):
    expected = Counter(
        word.encode().lower() for text in corpus for word in split_words(text)
    )
    assert [count for count, in collect_tuples(model.word_counts, "count")] == sorted(
        expected.values()
    )


def test_unseen_texts_score_higher_than_shuffled_versions(spark, model):
    rng = random.Random(16)
    texts = [generate_sentences(rng, 10) for _ in range(30)]
    texts += [rng.sample(words, len(words)) for words in texts]
    scores = compute_log_likelihoods(spark, model, [" ".join(words) for words in texts])
    assert all(
        ordered > shuffled + 20 for ordered, shuffled in zip(scores[:30], scores[30:])
    )


def test_prediction_uses_left_and_right_context(spark, model):
    cases = np.ndindex(3, 3, 3)
    texts = [
        f"left{left} middle{middle} right{right} ba" for left, right, middle in cases
    ]
    predictions = np.reshape(
        compute_log_likelihoods(spark, model, texts), (3, 3, 3)
    ).argmax(axis=2)
    assert predictions.tolist() == [[0, 1, 2], [1, 2, 0], [2, 0, 1]]


def test_scores_are_independent_of_vocabulary_head_size(spark, model, corpus):
    top_indices = np.argsort(model.head.ranks[:-1])[:SYMBOLS]
    assert len(model.head.keys) > 10 * SYMBOLS
    truncated_model = replace(
        model,
        head=Head.of(model.head.keys[top_indices], model.head.counts[top_indices]),
    )
    texts = [*corpus[:20], "never seen before"]
    assert compute_log_likelihoods(spark, truncated_model, texts) == pytest.approx(
        compute_log_likelihoods(spark, model, texts), rel=1e-6
    )


def test_documents_are_scored_independently_without_truncation(spark, model, corpus):
    texts = [*EDGE_CASE_TEXTS, " ".join(corpus[:500]), corpus[0], corpus[1], corpus[0]]
    rows = collect_sorted_by_id(
        score_documents(make_documents_df(spark, texts, partitions=1), model)
    )
    assert [row["n_words"] for row in rows] == [
        len(split_words(text)) for text in texts
    ]
    assert {(row["log_likelihood"], row["pseudo_perplexity"]) for row in rows[:3]} == {
        (0, None)
    }
    for row in rows[3:]:
        expected = math.exp(-row["log_likelihood"] / row["n_words"])
        assert 1 < row["pseudo_perplexity"] == pytest.approx(expected)
    assert rows[-1]["log_likelihood"] == pytest.approx(
        rows[-3]["log_likelihood"], rel=1e-6
    )
