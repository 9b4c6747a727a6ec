"""A sparse ensemble of conjunctive rules (Friedman and Popescu, "Rule Ensembles", 2008).

Shallow boosted trees are used only to generate candidate rules: each path from a root is a
conjunction of threshold conditions. Lasso logistic regression then weights the rules and drops most
of them. The resulting model is interpretable and compiles to a single column expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.llm.logistic import fit_logistic, sigmoid

_NUM_THRESHOLDS = 128
_MIN_LEAF_SIZE = 2
_LEARNING_RATE = 0.2
# Candidate L1 penalties, as fractions of the penalty at which the first rule enters the model.
_PENALTY_PATH = (0.3, 0.1, 0.03, 0.01, 0.003)


class Condition(NamedTuple):
    """The range predicate `low < statistic <= high`."""

    statistic: str
    low: float = -math.inf
    high: float = math.inf

    def __str__(self) -> str:
        prefix = f"{self.low:.4g} < " * math.isfinite(self.low)
        return (
            prefix + self.statistic + f" <= {self.high:.4g}" * math.isfinite(self.high)
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1, computed from columns named after the statistics."""
        terms = [
            F.when(_evaluate_rule(rule, F.col), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
) -> RuleEnsemble:
    """Fit a rule ensemble on the named columns of `features`. With fewer than two classes, return
    a constant model that predicts the smoothed positive rate."""
    rules = list(
        dict.fromkeys(
            _generate_tree_rules(feature_names, features, labels, n_trees, max_depth)
        )
    )
    if not rules:
        return RuleEnsemble(_prior_log_odds(labels), {})
    columns = dict(zip(feature_names, features.T))
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules.sort(key=len, reverse=True)
    rules = list(
        {_evaluate_rule(rule, columns.get).tobytes(): rule for rule in rules}.values()
    )
    rule_matrix = np.column_stack([_evaluate_rule(rule, columns.get) for rule in rules])

    is_holdout = np.arange(len(labels)) % 4 == 3
    losses = []
    for coefficients in _lasso_path(rule_matrix[~is_holdout], labels[~is_holdout]):
        logits = coefficients[0] + rule_matrix[is_holdout] @ coefficients[1:]
        losses.append((np.logaddexp(0, logits) - labels[is_holdout] * logits).sum())
    intercept, *weights = list(_lasso_path(rule_matrix, labels))[
        np.argmin(losses)
    ].tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _prior_log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))


def _evaluate_rule(rule: Rule, get_column):
    """Evaluate a rule, using `get_column` to look up each statistic as a Spark column or array."""
    return reduce(
        and_,
        (
            (get_column(name) > low) & (get_column(name) <= high)
            for name, low, high in rule
        ),
    )


def _lasso_path(rule_matrix: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the coefficients for each penalty. Identical rows are fitted as one weighted row."""
    packed = np.packbits(rule_matrix, axis=1)
    _, first_indices, inverse, counts = np.unique_all(
        packed.view(f"V{packed.shape[1]}").ravel()
    )
    unique_rows = rule_matrix[first_indices]
    positive_rates = np.bincount(inverse, labels) / counts
    max_penalty = np.abs(
        unique_rows.T @ (counts * (positive_rates - labels.mean()))
    ).max()
    coefficients = None
    for fraction in _PENALTY_PATH:
        coefficients = fit_logistic(
            unique_rows,
            positive_rates,
            counts,
            fraction * max_penalty,
            start=coefficients,
        )
        yield coefficients


def _generate_tree_rules(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Grow boosted trees with row and feature subsampling, and yield every path as a rule."""
    if len(set(labels)) < 2:
        return
    rng = np.random.default_rng(0)
    thresholds = [_compute_split_thresholds(column) for column in features.T]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(thresholds, features.T)
    ]
    logits = np.full(len(labels), _prior_log_odds(labels))

    def find_best_split(rows: np.ndarray, feature_idx: int) -> tuple[float, int, int]:
        n_bins = len(thresholds[feature_idx]) + 1
        left = np.cumsum(
            [
                np.bincount(bins[feature_idx][rows], stat[rows], n_bins)
                for stat in row_stats
            ],
            axis=1,
        )
        total = left[:, -1:]
        scores = [node[0] ** 2 / (node[1] + 1) for node in (left, total - left, total)]
        gains = scores[0] + scores[1] - scores[2]
        gains[np.minimum(left[2], total[2] - left[2]) < _MIN_LEAF_SIZE] = 0
        best_bins = np.flatnonzero(gains == gains.max())
        return gains.max(), feature_idx, best_bins[len(best_bins) // 2]

    def grow_tree(
        rows: np.ndarray, path: dict[str, Condition], remaining_depth: int
    ) -> Iterator[Rule]:
        sampled_features = rng.permutation(len(feature_names))[
            : len(feature_names) // 2 + 1
        ]
        gain, feature_idx, split_bin = max(
            find_best_split(rows, feature_idx) for feature_idx in sampled_features
        )
        if not remaining_depth or gain <= 0:
            logits[rows] += (
                _LEARNING_RATE
                * row_stats[0][rows].sum()
                / (row_stats[1][rows].sum() + 1)
            )
            return
        name = feature_names[feature_idx]
        threshold = float(thresholds[feature_idx][split_bin])
        condition = path.get(name, Condition(name))
        left_mask = bins[feature_idx][rows] <= split_bin
        for child_mask, bound in ((left_mask, "high"), (~left_mask, "low")):
            child_path = path | {name: condition._replace(**{bound: threshold})}
            yield tuple(sorted(child_path.values()))
            yield from grow_tree(rows[child_mask], child_path, remaining_depth - 1)

    for _ in range(n_trees):
        probs = sigmoid(logits)
        sample_mask = rng.random(len(labels)) < 0.7
        # Each row's contribution to a node: negative gradient, Hessian and sample count.
        row_stats = [
            sample_mask * (labels - probs),
            sample_mask * probs * (1 - probs),
            sample_mask * 1.0,
        ]
        yield from grow_tree(np.arange(len(labels)), {}, max_depth)


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(column)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    widest_gaps = np.argsort(np.diff(distinct))[-_NUM_THRESHOLDS:]
    return np.union1d(
        midpoints[:: len(midpoints) // _NUM_THRESHOLDS + 1], midpoints[widest_gaps]
    )
