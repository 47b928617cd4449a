"""Train a span classifier from the labelers' votes by weak supervision, with no manual labels.

Expectation-maximisation estimates each labeler's accuracy from the agreement between labelers
(Dawid and Skene, 1979). This gives every candidate a probabilistic label, which is used to train
a logistic regression (Ratner et al., "Data Programming", 2016). The regression also uses span
features that no labeler votes on.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, zip_with

from fraudmart.functions.columns import collection_literal
from fraudmart.llm.pii.candidates import KINDS, Span
from fraudmart.llm.pii.labelers import LABELERS

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Clip accuracies so that no labeler has its votes inverted or dominates all the others.
_ACCURACY_RANGE = (0.55, 0.99)
_LENGTH_THRESHOLDS = (12, 20, 32)
_RIDGE_PENALTY = 0.5
_MAX_ROUNDS, _TOLERANCE = 500, 1e-9

NUM_FEATURES = len(LABELERS) + len(KINDS) + len(_LENGTH_THRESHOLDS) + 3


def extract_features(span: Span) -> list[int]:
    """Return the labelers' votes, followed by flags for kind, length and adjacent delimiters."""
    length_bucket = bisect(_LENGTH_THRESHOLDS, span.end - span.start)
    flags = [
        *(kind == span.kind for kind in KINDS),
        *(bucket == length_bucket for bucket in range(len(_LENGTH_THRESHOLDS) + 1)),
        any(delimiter in span.before(2) for delimiter in ":=<\"'"),
        not span.after(1).strip(),
    ]
    return [labeler(span) for labeler in LABELERS] + [int(flag) for flag in flags]


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression over span features, with each labeler's estimated accuracy by name."""

    accuracies: dict[str, float]
    weights: list[float]

    @classmethod
    def from_counts(cls, features: np.ndarray, counts: np.ndarray) -> SpanClassifier:
        """Train on distinct feature vectors, weighted by their candidate ``counts``."""
        accuracies, posteriors = estimate_accuracies(
            features[:, : len(LABELERS)], counts
        )
        names = (labeler.__name__ for labeler in LABELERS)
        weights = _fit_logistic_regression(features, posteriors, counts)
        return cls(dict(zip(names, accuracies.tolist(), strict=True)), weights.tolist())

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""
        terms = zip_with(
            features,
            collection_literal(self.weights, "array<double>"),
            lambda x, w: x * w,
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the posterior PII probability of each row of votes.

    The class prior is uniform, so the posteriors depend only on the votes.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    num_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_ROUNDS):
        posteriors = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        num_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        previous = accuracies
        accuracies = np.clip((num_correct + _PRIOR_RIGHT) / num_votes, *_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies, posteriors


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
):
    """Fit an L2-regularised logistic regression to probabilistic labels using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ROUNDS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
