"""Linear models: logistic, softmax and support vector classifiers, and the batch perceptron.

The first three are convex and have few weights, so Newton's method converges in
about ten passes over the data, whereas gradient methods need hundreds.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from sparkmine.learning.shards import Block, ShardedDataset, PartialSums

log = logging.getLogger(__name__)

MAX_NEWTON_PASSES = 200
_CHUNK_ROWS = 8192

Derivatives = tuple[float, np.ndarray, np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute log probabilities along the last axis without overflow."""
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append a column of ones."""
    return np.hstack([features, np.ones((len(features), 1))])


def logistic_loss(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Derivatives:
    """Return the summed log loss for 0/1 labels, with its gradient and Hessian."""
    margins = x @ weights
    p = sigmoid(margins)
    return (
        (np.logaddexp(0, margins) - labels * margins).sum(),
        x.T @ (p - labels),
        (x.T * (p * (1 - p))) @ x,
    )


def hinge_loss(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, smoothing: float = 0.5
) -> Derivatives:
    """Return the summed hinge loss and its derivatives, smoothed over margins ``1 +- smoothing`` (Chapelle, 2007)."""
    signs = 2.0 * labels - 1
    slack = 1 + smoothing - signs * (x @ weights)
    slopes = np.clip(slack / (2 * smoothing), 0, 1)
    x_quadratic = x[(slopes > 0) & (slopes < 1)]
    return (
        (slopes * (slack - smoothing * slopes)).sum(),
        -x.T @ (signs * slopes),
        x_quadratic.T @ x_quadratic / (2 * smoothing),
    )


def softmax_loss(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Derivatives:
    """Return the summed cross-entropy and its derivatives. ``weights`` is flattened in class-major order."""
    log_probs = log_softmax(x @ weights.reshape(-1, x.shape[1]).T)
    label_mask = labels[:, None] == np.arange(log_probs.shape[1])
    weighted_x = (np.exp(log_probs)[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    same_class_mask = np.kron(np.eye(log_probs.shape[1]), np.ones((x.shape[1],) * 2))
    hessian = (
        same_class_mask * np.tile(weighted_x.T @ x, log_probs.shape[1])
        - weighted_x.T @ weighted_x
    )
    return (
        -log_probs[label_mask].sum(),
        ((np.exp(log_probs) - label_mask).T @ x).ravel(),
        hessian,
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features for the RBF kernel ``exp(-gamma * squared distance)`` (Rahimi and Recht, 2007)."""

    gamma: float
    frequencies: int
    seed: int

    def __call__(self, x: np.ndarray) -> np.ndarray:
        directions = np.random.default_rng(self.seed).standard_normal(
            (x.shape[1], self.frequencies)
        )
        angles = (x @ directions * np.sqrt(2 * self.gamma)).astype(np.float32)
        return with_intercept(
            np.hstack([np.cos(angles), np.sin(angles)])
            / np.float32(self.frequencies**0.5)
        )


@dataclass(frozen=True)
class ConvexProblem:
    """Minimise ``loss(expand(features), label, w) + sum(penalty * w**2) / 2``, with initial weights ``start``."""

    loss: Callable[[np.ndarray, np.ndarray, np.ndarray], Derivatives]
    penalty: np.ndarray
    expand: Callable[[np.ndarray], np.ndarray] = np.asarray
    tolerance: float = 1e-9
    start: np.ndarray | float = 0.0


@dataclass
class _LineSearchState:
    """Line search state for one fit: the best weights so far and the current trial step."""

    weights: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    expected_gain: float = 0.0

    def advance(
        self,
        problem: ConvexProblem,
        loss: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> bool:
        """Choose the next step from the loss and derivatives at the trial point. Return False once converged.

        A step that fails the Armijo condition is shortened by quadratic interpolation. Unpenalised
        weights are lightly damped, which keeps the system nonsingular without changing the optimum.
        """
        trial_weights = self.weights + self.step
        objective = loss + problem.penalty @ trial_weights**2 / 2
        if objective > self.objective - 1e-4 * self.expected_gain:
            interpolated_scale = self.expected_gain / (
                2 * (objective - self.objective + self.expected_gain)
            )
            step_scale = np.clip(interpolated_scale, 0.01, 0.5)
            self.step, self.expected_gain = (
                self.step * step_scale,
                self.expected_gain * step_scale,
            )
        else:
            objective_grad = gradient + problem.penalty * trial_weights
            damping = np.maximum(problem.penalty, 1e-2 * problem.penalty.max() + 1e-9)
            self.weights, self.objective = trial_weights, objective
            self.step = -np.linalg.solve(hessian + np.diag(damping), objective_grad)
            self.expected_gain = -objective_grad @ self.step
        return self.expected_gain > problem.tolerance * max(self.objective, 1.0)


def fit_convex(
    shards: ShardedDataset, problems: Mapping[int, ConvexProblem]
) -> dict[int, np.ndarray]:
    """Solve one problem per dataset with damped Newton steps, sharing each pass over the data."""

    def compute_derivatives(
        block: Block, trial_weights: Mapping[int, np.ndarray]
    ) -> PartialSums:
        if block.dataset not in trial_weights:
            return {}
        problem, sums = problems[block.dataset], [0.0, 0.0, 0.0]
        for start in range(0, len(block["label"]), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            partials = problem.loss(
                problem.expand(block["features"][chunk]),
                block["label"][chunk],
                trial_weights[block.dataset],
            )
            sums = [total + partial for total, partial in zip(sums, partials)]
        return {(block.dataset, order): total for order, total in enumerate(sums)}

    states = {
        fit_id: _LineSearchState(0 * p.penalty + p.start, 0 * p.penalty)
        for fit_id, p in problems.items()
    }
    active_ids = list(states)
    for _ in range(MAX_NEWTON_PASSES):
        if not active_ids:
            break
        sums = shards.total(
            compute_derivatives,
            {
                fit_id: states[fit_id].weights + states[fit_id].step
                for fit_id in active_ids
            },
        )
        active_ids = [
            fit_id
            for fit_id in active_ids
            if states[fit_id].advance(
                problems[fit_id], *(sums[fit_id, k] for k in range(3))
            )
        ]
    if active_ids:
        log.warning(
            "fits %s have not converged after %d passes", active_ids, MAX_NEWTON_PASSES
        )
    return {fit_id: state.weights for fit_id, state in states.items()}


def fit_softmax(
    df: DataFrame, num_features: int, num_classes: int, reg: float
) -> np.ndarray:
    """Fit ``(num_classes, num_features)`` weights, without an intercept, minimising mean cross-entropy plus L2."""
    with ShardedDataset.in_place(df.select("features", "label")) as shards:
        num_rows = shards.total(lambda block, _: {"rows": len(block["label"])}).get(
            "rows", 0
        )
        if not num_rows:
            return np.zeros((num_classes, num_features))
        problem = ConvexProblem(
            softmax_loss, np.full(num_classes * num_features, reg * num_rows)
        )
        return fit_convex(shards, {0: problem})[0].reshape(num_classes, num_features)


def fit_perceptron(
    df: DataFrame, initial_weights: np.ndarray, learning_rate: float, num_steps: int
) -> list[tuple[np.ndarray, int]]:
    """Train the full-batch perceptron ``features . w >= 0`` on a 0/1 ``label``.

    Returns each step's updated weights and pre-update error count, or an empty list for empty input.
    Once an update is zero, the remaining steps are identical and are filled in without further passes.
    """

    def compute_update(block: Block, weights: np.ndarray) -> PartialSums:
        errors = block["label"] - (block["features"] @ weights >= 0)
        return {
            "pull": errors @ block["features"],
            "errors": np.count_nonzero(errors),
            "rows": len(errors),
        }

    weights, history = np.asarray(initial_weights, np.float64), []
    with ShardedDataset.in_place(df.select("features", "label")) as shards:
        while len(history) < num_steps and (
            sums := shards.total(compute_update, weights)
        ):
            weights = weights + learning_rate * sums["pull"] / sums["rows"]
            repeats = 1 if sums["pull"].any() else num_steps - len(history)
            history += [(weights, int(sums["errors"]))] * repeats
    return history
