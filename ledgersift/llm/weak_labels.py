"""Weak supervision: estimate the accuracy of labelling functions from their agreement alone.

Each labelling function votes 1, -1 or 0 (abstain), and is assumed to be correct with its own
probability, independently of the others. Expectation-maximisation estimates these accuracies
without ground truth (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016). It needs
only the row count per vote pattern, and m labelling functions produce at most 3^m patterns.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, when

MAX_LABELLING_FUNCTIONS = 12

# The accuracy prior is equivalent to 8 correct votes out of 10 per labelling function.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and labelling function accuracies, estimated on ``n_rows`` rows."""

    prior: float
    accuracies: dict[str, float]
    n_rows: int

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the probability that a row is positive given its votes."""
        weighted_votes = (
            votes[name] * logit(accuracy) for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(logit(self.prior)))))


def vote(positive: Column | None = None, negative: Column | None = None) -> Column:
    """Build a labelling function: -1 if ``negative`` is true, else 1 if ``positive`` is, else 0."""
    is_negative, is_positive = (
        lit(False) if cond is None else cond for cond in (negative, positive)
    )
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate labelling function accuracies on all rows. Empty input returns the priors."""
    if not 0 < len(votes) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    pattern_counts = sorted(df.groupBy(array(*votes.values())).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(votes)
    )
    counts = np.array([count for _, count in pattern_counts], np.int64)

    prior = 0.5
    accuracies = np.full(len(votes), _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        positive_counts = counts * sigmoid(logit(prior) + patterns @ logit(accuracies))
        correct_votes = positive_counts @ (patterns > 0) + (
            counts - positive_counts
        ) @ (patterns < 0)
        total_votes = counts @ (patterns != 0)
        previous_params = np.append(accuracies, prior)
        accuracies = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTES
        )
        prior = (positive_counts.sum() + 1) / (counts.sum() + 2)
        if np.abs(np.append(accuracies, prior) - previous_params).max() < _TOLERANCE:
            break
    return LabelModel(
        float(prior), dict(zip(votes, accuracies.tolist())), int(counts.sum())
    )


def logit(probability: np.ndarray | float) -> np.ndarray | float:
    """Convert a probability to log-odds."""
    return np.log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to a probability without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
