"""Positive-unlabeled (PU) learning of a linear classifier with the non-negative risk estimator.

Unlabeled examples are a mixture with a known fraction of positives, the class prior. The negative risk is
therefore the risk on the unlabeled examples minus the prior-weighted risk on the positives. Overfitting the
positives drives this estimate below zero, which is impossible for a true risk, so its gradient is then reversed
(Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

STEPS = 200
LEARNING_RATE = 0.2
RIDGE = 0.005

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99

# Maps margins to the per-example loss for a negative label and its derivative.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SparseRows(NamedTuple):
    """A sparse matrix with ``size`` rows in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative. The loss is unbounded, so it is sensitive to label noise."""
    return np.logaddexp(0, margins), sigmoid(margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded surrogate for 0-1 loss and its derivative. Needs a warm start to avoid poor local minima."""
    scores = sigmoid(margins)
    return scores, scores * (1 - scores)


def risk_gradient(
    margins: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    loss: Loss,
    min_risk: float = 0,
) -> np.ndarray:
    """Return the risk gradient per margin, or the reversed negative-risk gradient if that term is below ``min_risk``."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    losses, grads = loss(margins)
    if negative_weights @ losses < min_risk:
        return -negative_weights * grads
    return negative_weights * grads - positive_weights * loss(-margins)[1]


def fit_weights(
    examples: SparseRows,
    num_features: int,
    is_positive: np.ndarray,
    prior: float,
    ridge: float = RIDGE,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept, first with logistic loss and then with sigmoid loss."""
    # The sample's positive rate may exceed the prior by this much. Avoid fitting those extra positives as negatives.
    sampling_error = np.sqrt(prior * (1 - prior) / max(1, (~is_positive).sum()))

    def compute_gradient(parameters: np.ndarray, loss: Loss) -> np.ndarray:
        weights = parameters[:-1]
        intercept = parameters[-1]
        margin_grads = risk_gradient(
            examples.times(weights) + intercept,
            is_positive,
            prior,
            loss,
            sampling_error,
        )
        weight_grads = np.bincount(
            examples.columns,
            examples.values * margin_grads[examples.rows],
            num_features,
        )
        return np.append(
            weight_grads + ridge * weights / is_positive.sum(), margin_grads.sum()
        )

    parameters = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    for loss in (logistic_loss, sigmoid_loss) if num_features else ():
        parameters = _optimize_adam(parameters, partial(compute_gradient, loss=loss))
    return parameters[:-1], float(parameters[-1])


def _optimize_adam(
    parameters: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping all parameters except the last to be non-negative."""
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, STEPS + 1):
        grads = gradient_fn(parameters)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grads
        second_moment = (
            _SCALE_MOMENTUM * second_moment + (1 - _SCALE_MOMENTUM) * grads**2
        )
        update = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-8)
        )
        parameters = parameters - LEARNING_RATE * (1 - step / STEPS) * update
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters
