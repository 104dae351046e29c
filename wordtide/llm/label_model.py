"""Weak supervision: estimate labeler accuracies from votes and fit a classifier on soft labels.

Both fits take a histogram with one row and a count per distinct pattern. Spark computes the
histogram, and its size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior labeler accuracy, and the prior's strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
# Keep accuracies above chance, so the classes are identifiable, and below full certainty.
ACCURACY_RANGE = (0.55, 0.99)

_MAX_STEPS = 1000
_TOLERANCE = 1e-8
_L2_PENALTY = 0.1


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float | np.ndarray = PRIOR_ACCURACY
) -> np.ndarray:
    """Estimate each labeler's accuracy on its non-abstaining votes by expectation-maximization.

    ``votes`` has one column per labeler, with values 1, -1 or 0 (abstain). Errors are assumed to be
    conditionally independent given the true class, as in Dawid and Skene (1979). Estimates for
    labelers with few votes stay close to ``prior``.
    """
    accuracies = np.full(votes.shape[1], prior)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(_MAX_STEPS):
        positive_probs = compute_soft_labels(votes, accuracies)
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = np.clip(
            (expected_correct + PRIOR_VOTES * prior) / total_votes, *ACCURACY_RANGE
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return _sigmoid(votes @ log_odds(accuracies))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using damped Newton steps.

    The L2 penalty is centered on ``initial_weights``, so unobserved features keep their initial
    weight.
    """
    weights = initial_weights
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _L2_PENALTY * (
            weights - initial_weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(initial_weights)), gradient
        )
        max_logit_change = np.abs(features @ step).max(initial=0)
        weights = weights - step / max(1, max_logit_change)
        if max_logit_change < _TOLERANCE:
            break
    return weights


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
