"""Gradient-boosted trees, trained on a bounded sample and scored as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


class SplitNode(NamedTuple):
    """An internal node that routes feature values <= ``limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: SplitNode | float
    high: SplitNode | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> list[SplitNode | float]:
    """Fit trees by Newton boosting with logistic loss on small non-negative integer features."""
    ensemble, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        probabilities = sigmoid(margins)
        grad_hess = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        ensemble.append(_grow_tree(features, grad_hess, depth, learning_rate))
        margins += predict_margins(ensemble[-1:], features)
    return ensemble


def predict_margins(
    ensemble: Sequence[SplitNode | float], features: np.ndarray
) -> np.ndarray:
    """Predict the log odds for each row."""

    def predict_node(node: SplitNode | float) -> np.ndarray | float:
        if not isinstance(node, SplitNode):
            return node
        return np.where(
            features[:, node.feature] <= node.limit,
            predict_node(node.low),
            predict_node(node.high),
        )

    return sum(map(predict_node, ensemble), np.zeros(len(features)))


def margin_sql(ensemble: Sequence[SplitNode | float], features: Sequence[str]) -> str:
    """Build the SQL equivalent of ``predict_margins``, given one expression per feature."""

    def to_sql(node: SplitNode | float) -> str:
        if not isinstance(node, SplitNode):
            return f"{node!r}D"
        return f"IF({features[node.feature]} <= {node.limit}, {to_sql(node.low)}, {to_sql(node.high)})"

    if len(ensemble) == 1:
        return to_sql(ensemble[0])
    mid = len(ensemble) // 2
    return f"({margin_sql(ensemble[:mid], features)} + {margin_sql(ensemble[mid:], features)})"


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ weights)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the decision threshold with the lowest cost on held-out rows.

    A false positive costs 1 and a false negative costs ``miss_cost``. Ties go to the threshold
    closest to the theoretical optimum for calibrated probabilities.
    """
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probabilities >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort((abs(thresholds - 1 / (1 + miss_cost)), costs))[0]]
    )


def _grow_tree(
    features: np.ndarray, grad_hess: np.ndarray, depth: int, learning_rate: float
) -> SplitNode | float:
    """Grow a tree greedily. ``grad_hess`` holds each row's negative gradient and Hessian."""
    gradient, hessian = grad_hess.sum(axis=1)
    best_score = gradient**2 / (hessian + _L2_REGULARIZATION) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth else ()):
        low_gradient, low_hessian = (
            np.cumsum(np.bincount(values, weights)) for weights in grad_hess
        )
        scores = low_gradient**2 / (low_hessian + _L2_REGULARIZATION)
        scores += (gradient - low_gradient) ** 2 / (
            hessian - low_hessian + _L2_REGULARIZATION
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(learning_rate * gradient / (hessian + _L2_REGULARIZATION))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], grad_hess[:, mask], depth - 1, learning_rate)
        for mask in (is_low, ~is_low)
    )
    return SplitNode(*best_split, *children)
