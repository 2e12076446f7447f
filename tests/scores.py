"""NumPy reference metrics for evaluating the library's models."""

import numpy as np


def log_loss(labels, probs) -> float:
    """Return the mean negative log-likelihood of the true labels."""
    return float(-np.mean(np.log(np.where(np.asarray(labels) == 1, probs, 1 - probs))))


def roc_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    concordant_counts = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return float(np.mean(concordant_counts) / len(negatives))


def min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Estimate the minimum log loss of a logistic regression using damped Newton steps."""
    std = features.std(axis=0)
    scaled = (features - features.mean(axis=0))[:, std > 1e-9] / std[std > 1e-9]
    design_matrix = np.column_stack([np.ones(len(labels)), scaled])

    def loss(log_odds):
        return float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))

    log_odds = np.zeros(len(labels))
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -log_odds))
        hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        step = (
            design_matrix
            @ np.linalg.lstsq(hessian, design_matrix.T @ (labels - probs))[0]
        )
        log_odds = min(
            (log_odds + step * step_size for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
    return loss(log_odds)


def is_within_binomial_tolerance(count: int, num_trials: int, prob: float) -> bool:
    """Return whether a count is within five standard deviations of the binomial mean."""
    return abs(count - num_trials * prob) <= 5 * np.sqrt(num_trials * prob * (1 - prob))
