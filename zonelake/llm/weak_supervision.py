"""Train a classifier from noisy labeler votes, without ground-truth labels.

Expectation-maximisation estimates each labeler's reliability from its agreement with the others,
along with a probabilistic label for every span. A logistic classifier is trained on these labels,
and may also use features that no labeler sees (Ratner et al., "Data Programming", 2016). Spans with
identical features are aggregated into one weighted row, so the fit is exact at any corpus size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from zonelake.llm.logistic import fit_logistic, sigmoid

# Prior probability that a span is positive. It is below 0.5, so a span without votes is negative.
PRIOR = 0.3
# Each labeler's initial reliability, and the strength of that prior as a pseudo-count of votes.
_START_RELIABILITY, _START_VOTES = 0.85, 20


class SpanModel(NamedTuple):
    # Probability that each labeler's vote is correct.
    reliabilities: list[float]
    intercept: float
    # Keyed by (feature index, feature value).
    weights: dict[tuple[int, int], float]

    def log_odds(self, features: Sequence[int]) -> float:
        return self.intercept + sum(
            self.weights.get(key, 0.0) for key in enumerate(features)
        )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and the probability that each row of votes is positive.

    Assumes that labelers make independent errors and are no worse than random. Only spans with at
    least two votes carry information about agreement.
    """
    row_weights = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _START_RELIABILITY)
    for _ in range(1_000):
        probs = sigmoid(_log_odds(PRIOR) + votes @ _log_odds(reliabilities))
        correct = (row_weights * probs) @ (votes > 0) + (row_weights * (1 - probs)) @ (
            votes < 0
        )
        total = row_weights @ np.abs(votes) + _START_VOTES
        updated = np.clip(
            (correct + _START_VOTES * _START_RELIABILITY) / total, 0.5, 0.999
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            break
        reliabilities = updated
    return reliabilities, probs


def fit_span_model(
    features: np.ndarray, counts: np.ndarray, num_labelers: int
) -> SpanModel:
    """Fit the model on distinct feature vectors, weighted by their counts.

    The first `num_labelers` features are votes. Empty input falls back to a weighted vote.
    """
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, :num_labelers], counts
    )
    if not len(features):
        vote_weight = _log_odds(_START_RELIABILITY)
        weights = {
            (i, vote): vote * vote_weight
            for i in range(num_labelers)
            for vote in (-1, 1)
        }
        return SpanModel(reliabilities.tolist(), _log_odds(PRIOR), weights)
    feature_keys = [
        (i, value)
        for i, column in enumerate(features.T)
        for value in np.unique(column).tolist()
        if value or i >= num_labelers
    ]
    one_hot = np.column_stack([features[:, i] == value for i, value in feature_keys])
    intercept, *weights = fit_logistic(
        one_hot, soft_labels, counts, ridge=0.01
    ).tolist()
    return SpanModel(
        reliabilities.tolist(), intercept, dict(zip(feature_keys, weights))
    )


def _log_odds(probability):
    return np.log(probability / (1 - probability))
