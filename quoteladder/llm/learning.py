"""Training utilities for the small neural classifiers: optimiser, early stopping and calibration."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BATCH_ROWS = 32
STEPS_PER_CHECK = 50
PATIENCE = 3
MIN_IMPROVEMENT = 2e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the mean binary cross-entropy of logits against targets between 0 and 1."""
    return float(np.mean(np.logaddexp(0, logits) - targets * logits))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(
        self,
        weights: Sequence[np.ndarray],
        learning_rate: float,
        weight_decay: float = 0.0,
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each weight array."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._weights, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                + self._rate * self._decay * param
            )


def train_with_early_stopping(
    weights: Sequence[np.ndarray],
    train_step: Callable[[np.ndarray], None],
    compute_loss: Callable[[], float],
    train_rows: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train on minibatches until the loss stops improving, then restore the best weights.

    This always terminates, since the loss is non-negative and must improve by ``MIN_IMPROVEMENT``.
    """
    batches = _iter_minibatches(train_rows, rng)
    best_loss = np.inf
    best_weights = weights
    stalled_checks = 0
    while stalled_checks < PATIENCE:
        for _ in range(STEPS_PER_CHECK):
            train_step(next(batches))
        if not np.isfinite(loss := compute_loss()):
            raise FloatingPointError("training diverged")
        stalled_checks = 0 if loss < best_loss - MIN_IMPROVEMENT else stalled_checks + 1
        if loss < best_loss:
            best_loss = loss
            best_weights = [param.copy() for param in weights]
    for param, best_param in zip(weights, best_weights):
        param[...] = best_param


@dataclass(frozen=True)
class Calibration:
    """Calibrates logits with temperature scaling and a prior correction for balanced sampling."""

    temperature: float = 1.0
    shift: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each logit."""
        return sigmoid(
            np.asarray(logits, dtype=np.float64) / self.temperature + self.shift
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out rows (Guo et al., 2017).

    Uses Platt's label smoothing, or perfectly classified data would drive the temperature to zero.
    """
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    candidates = np.geomspace(1 / 8, 8, 97)
    return float(
        min(candidates, key=lambda temperature: log_loss(logits / temperature, targets))
    )


def _iter_minibatches(
    rows: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(rows), max(len(rows) // BATCH_ROWS, 1)
        )
