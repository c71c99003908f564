"""Train a classifier with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Both the label model and the classifier take distinct examples weighted by occurrence count.
"""

import numpy as np

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20

_TOLERANCE = 1e-9


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Votes are 1 (positive), -1 (negative) or 0 (abstain). Only examples with at least two votes are
    informative.
    """
    is_informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[is_informative]
    counts = counts[is_informative]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        positive_probs = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
        )
        updated = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            return updated
        reliabilities = updated


def compute_soft_labels(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float = 0.5
) -> np.ndarray:
    """Return each example's positive-class probability, assuming independent labeler errors."""
    return _sigmoid(_log_odds(prior) + votes @ _log_odds(reliabilities))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = np.logaddexp(0, logits) - targets * logits
        return counts @ cross_entropy + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) >= compute_loss(weights):
            if np.abs(step := step / 2).max() < _TOLERANCE:
                return weights
        weights -= step


def _log_odds(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
