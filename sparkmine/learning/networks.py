"""Neural network classifiers: weight management, distributed training and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from sparkmine.functions.arrays import matrix_udf
from sparkmine.learning.layers import Sequential, Dense, Dropout, Layer, Relu, Rng
from sparkmine.learning.linear import log_softmax
from sparkmine.learning.shards import Block, ShardedDataset, PartialSums
from sparkmine.sources.checkpoints import Checkpoint, CheckpointFolder, load_tensors

_VALUES_PER_CHUNK = 1 << 17


def build_mlp(
    layer_sizes: Sequence[int], l2: float = 0.0, dropout: float = 0.0
) -> Sequential:
    """Build dense layers ``fc1``, ``fc2``, ... with ReLU between them. ``layer_sizes`` runs from input to output."""
    layers: list[Layer] = []
    for layer_number, (in_features, out_features) in enumerate(
        zip(layer_sizes, layer_sizes[1:]), start=1
    ):
        if layers:
            layers += [Relu(), Dropout(dropout)] if dropout else [Relu()]
        layers.append(Dense(f"fc{layer_number}", in_features, out_features, l2))
    return Sequential(*layers)


class Network:
    """A stack of layers that maps each row to class scores. The caller holds the weights as one flat vector."""

    def __init__(self, *layers: Layer):
        self.body = Sequential(*layers)
        self.parameters = self.body.parameters()
        self.shapes = {
            name: parameter.shape for name, parameter in self.parameters.items()
        }
        self._sizes = [math.prod(shape) for shape in self.shapes.values()]
        self._ends = np.cumsum(self._sizes).tolist()

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return randomly initialised weights."""
        stddevs = np.repeat(
            [parameter.deviation for parameter in self.parameters.values()], self._sizes
        )
        return np.random.default_rng(seed).normal(0.0, stddevs)

    def penalty(self) -> np.ndarray:
        """Return each weight's L2 strength. The loss includes ``penalty . weights**2 / 2``."""
        return np.repeat(
            [parameter.l2 for parameter in self.parameters.values()], self._sizes
        )

    def tensors(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return named tensor views of a flat weight vector."""
        spans = zip(self.shapes, self._sizes, self._ends)
        return {
            name: weights[end - size : end].reshape(self.shapes[name])
            for name, size, end in spans
        }

    def flatten(self, tensors: Mapping[str, np.ndarray]) -> np.ndarray:
        """Concatenate named tensors into a flat vector; the inverse of ``tensors``."""
        return np.concatenate([tensors[name].ravel() for name in self.shapes])

    def load(self, weights_df: DataFrame, model: str) -> np.ndarray:
        """Load the weights stored in a weights table as ``<model>.<tensor>``."""
        tensors = load_tensors(
            weights_df,
            {f"{model}.{name}": shape for name, shape in self.shapes.items()},
        )
        return self.flatten({name: tensors[f"{model}.{name}"] for name in self.shapes})

    def scores(
        self, weights: np.ndarray, x: np.ndarray, preprocess: Callable = np.asarray
    ) -> np.ndarray:
        """Compute class scores for the rows of ``preprocess(x)``, in chunks that fit the CPU cache."""
        tensors = self.tensors(weights)
        chunk_size = min(4096, max(1, _VALUES_PER_CHUNK // x[0].size))
        chunks = (
            preprocess(x[start : start + chunk_size])
            for start in range(0, len(x), chunk_size)
        )
        return np.concatenate([self.body(tensors, chunk, None)[0] for chunk in chunks])

    def gradient(
        self, weights: np.ndarray, x: np.ndarray, labels: np.ndarray, rng: Rng = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row log probabilities and the gradient of the summed cross-entropy."""
        scores, backward = self.body(self.tensors(weights), x, rng)
        log_probs = log_softmax(scores)
        gradient = np.zeros_like(weights)
        backward(
            np.exp(log_probs) - (labels[:, None] == np.arange(log_probs.shape[1])),
            self.tensors(gradient),
        )
        return log_probs, gradient

    def score_column(
        self,
        weights: np.ndarray,
        features: Column | str,
        preprocess: Callable = np.asarray,
    ) -> Column:
        """Return an array column of class scores, null where ``features`` is null."""
        return matrix_udf(
            lambda x: self.scores(weights, x, preprocess).astype(np.float64),
            "array<double>",
        )(features)


def loss_and_gradient(
    shards: ShardedDataset, network: Network, weights: np.ndarray
) -> tuple[float, np.ndarray] | None:
    """Return the L2-penalised mean cross-entropy of ``features`` and ``label`` with its gradient, or None if empty."""

    def compute_partial_sums(
        block: Block, broadcast_weights: np.ndarray
    ) -> PartialSums:
        log_probs, gradient = network.gradient(
            broadcast_weights, block["features"], block["label"]
        )
        return {
            "rows": len(log_probs),
            "loss": -log_probs[np.arange(len(log_probs)), block["label"]].sum(),
            "gradient": gradient,
        }

    if not (sums := shards.total(compute_partial_sums, weights)):
        return None
    l2_grad = network.penalty() * weights
    return (
        float(sums["loss"] / sums["rows"] + l2_grad @ weights / 2),
        sums["gradient"] / sums["rows"] + l2_grad,
    )


def gradient_descent(
    df: DataFrame,
    network: Network,
    checkpoints: CheckpointFolder,
    learning_rate: float,
    epochs: int,
    initial_weights: np.ndarray | None,
) -> Checkpoint | None:
    """Run full-batch gradient descent through epoch ``epochs``, checkpointing weights, loss and epoch after each.

    If ``initial_weights`` is None, resumes from the last checkpoint and gives the same result as an
    uninterrupted run. Returns the final checkpoint, or None if there are no rows.
    """
    checkpoint = (
        checkpoints.load(network.shapes)
        if initial_weights is None
        else Checkpoint(network.tensors(initial_weights), 0, math.nan)
    )
    weights = network.flatten(checkpoint.tensors)
    with ShardedDataset.in_place(df.select("features", "label")) as shards:
        if (loss_and_grad := loss_and_gradient(shards, network, weights)) is None:
            return None
        for epoch in range(checkpoint.epoch + 1, epochs + 1):
            weights = weights - learning_rate * loss_and_grad[1]
            loss_and_grad = loss_and_gradient(shards, network, weights)
            checkpoint = Checkpoint(network.tensors(weights), epoch, loss_and_grad[0])
            checkpoints.save(checkpoint)
    return checkpoint
