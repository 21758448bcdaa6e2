"""Neural network layers, implemented as NumPy forward and backward passes over one batch.

Calling a layer returns its output and a backward function. That function takes the gradient of the
loss with respect to the output, accumulates the layer's parameter gradients, and returns the
gradient with respect to the input. ``rng`` is None during inference.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Tensors = Mapping[str, np.ndarray]
BackwardFn = Callable[[np.ndarray, Tensors], np.ndarray | None]
Rng = np.random.Generator | None


class Parameter(NamedTuple):
    """A trainable tensor's shape, standard deviation for random initialisation, and L2 penalty strength."""

    shape: tuple[int, ...]
    deviation: float = 0.0
    l2: float = 0.0


class Layer:
    """Base class for all layers."""

    def parameters(self) -> dict[str, Parameter]:
        """Return the layer's parameter specifications by name."""
        return {}

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        raise NotImplementedError


class Sequential(Layer):
    """A container that applies layers in order."""

    def __init__(self, *layers: Layer):
        self.layers = layers

    def parameters(self) -> dict[str, Parameter]:
        return {
            name: parameter
            for layer in self.layers
            for name, parameter in layer.parameters().items()
        }

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        backward_fns = []
        for layer in self.layers:
            x, backward_fn = layer(tensors, x, rng)
            backward_fns.append(backward_fn)

        def backward(grad: np.ndarray, gradients: Tensors) -> np.ndarray:
            for backward_fn in reversed(backward_fns):
                grad = backward_fn(grad, gradients)
            return grad

        return x, backward


@dataclass(frozen=True)
class Dense(Layer):
    """A fully connected layer over the last axis, with weights ``<name>.w`` (output, input) and biases ``<name>.b``."""

    name: str
    inputs: int
    outputs: int
    l2: float = 0.0
    bias: bool = True

    def parameters(self) -> dict[str, Parameter]:
        weights = Parameter(
            (self.outputs, self.inputs),
            (2 / (self.inputs + self.outputs)) ** 0.5,
            self.l2,
        )
        return {f"{self.name}.w": weights} | (
            {f"{self.name}.b": Parameter((self.outputs,))} if self.bias else {}
        )

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        weights = tensors[f"{self.name}.w"]
        x_flat = x.reshape(-1, self.inputs)

        def backward(grad: np.ndarray, gradients: Tensors) -> np.ndarray:
            grad = grad.reshape(-1, self.outputs)
            gradients[f"{self.name}.w"] += grad.T @ x_flat
            if self.bias:
                gradients[f"{self.name}.b"] += grad.sum(axis=0)
            return np.dot(grad, weights).reshape(x.shape)

        y = x_flat @ weights.T
        if self.bias:
            y += tensors[f"{self.name}.b"]
        return y.reshape(*x.shape[:-1], self.outputs), backward


class Relu(Layer):
    """The ReLU activation ``max(x, 0)``, with gradient 0 at 0."""

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        return np.maximum(x, 0), lambda grad, _: grad * (x > 0)


@dataclass(frozen=True)
class Dropout(Layer):
    """Inverted dropout: during training, zero values with probability ``rate`` and scale up the rest."""

    rate: float

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        if rng is None:
            return x, lambda grad, _: grad
        mask = (rng.random(x.shape, np.float32) >= self.rate) * x.dtype.type(
            1 / (1 - self.rate)
        )
        return x * mask, lambda grad, _: grad * mask


class Flatten(Layer):
    """Flatten each sample into a vector."""

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        return x.reshape(len(x), -1), lambda grad, _: grad.reshape(x.shape)


class LogOdds(Layer):
    """Treat a single output as the log odds of class 1 by prepending a zero logit for class 0."""

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        return np.hstack([np.zeros_like(x), x]), lambda grad, _: grad[:, 1:]


@dataclass(frozen=True)
class Convolution(Layer):
    """2D cross-correlation with square kernels and stride 1 over ``(channel, row, column)`` images.

    A ``first`` layer skips the input gradient, since no earlier layer needs it.
    """

    name: str
    inputs: int
    outputs: int
    kernel: int
    first: bool = False

    def parameters(self) -> dict[str, Parameter]:
        shape = (self.outputs, self.inputs, self.kernel, self.kernel)
        weights = Parameter(shape, (1 / (self.inputs * self.kernel**2)) ** 0.5)
        return {f"{self.name}.w": weights, f"{self.name}.b": Parameter((self.outputs,))}

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        weights = tensors[f"{self.name}.w"]
        height, width = (size - self.kernel + 1 for size in x.shape[2:])
        windows = np.lib.stride_tricks.sliding_window_view(
            x, (height, width), axis=(2, 3)
        )
        patches = windows.reshape(len(x), -1, height * width)
        flat_weights = weights.reshape(self.outputs, -1)

        def backward(grad: np.ndarray, gradients: Tensors) -> np.ndarray | None:
            grad = grad.reshape(len(x), self.outputs, -1)
            gradients[f"{self.name}.w"] += (
                (grad @ patches.swapaxes(1, 2)).sum(axis=0).reshape(weights.shape)
            )
            gradients[f"{self.name}.b"] += grad.sum(axis=(0, 2))
            if self.first:
                return None
            grad_patches = (flat_weights.T @ grad).reshape(windows.shape)
            grad_input = np.zeros_like(x)
            for row, column in np.ndindex(self.kernel, self.kernel):
                grad_input[
                    :, :, row : row + height, column : column + width
                ] += grad_patches[:, :, row, column]
            return grad_input

        y = flat_weights @ patches + tensors[f"{self.name}.b"][:, None]
        return y.reshape(len(x), self.outputs, height, width), backward


class MaxPool(Layer):
    """Max pooling over non-overlapping 2 x 2 windows. Tied maxima split the gradient equally."""

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        corners = [np.s_[:, :, row::2, column::2] for row, column in np.ndindex(2, 2)]
        values = np.stack([x[corner] for corner in corners])
        y = values.max(axis=0)

        def backward(grad: np.ndarray, _: Tensors) -> np.ndarray:
            max_masks = values == y
            grad_input = np.empty_like(x)
            grad_per_max = grad / max_masks.sum(axis=0, dtype=x.dtype)
            for corner, is_max in zip(corners, max_masks):
                grad_input[corner] = grad_per_max * is_max
            return grad_input

        return y, backward


@dataclass(frozen=True)
class DeepFM(Layer):
    """DeepFM (Guo et al., 2017): a linear term, pairwise embedding interactions, and a ``deep`` term.

    Each input row holds one category code per entry of ``categories``, followed by ``dense`` values.
    ``deep`` maps the concatenated embeddings and dense values to a scalar.
    """

    categories: tuple[int, ...]
    dense: int
    embedding: int
    deep: Layer
    linear_l2: float
    embedding_l2: float = 1e-5

    def parameters(self) -> dict[str, Parameter]:
        return {
            "embeddings": Parameter(
                (sum(self.categories), self.embedding), 1e-4, self.embedding_l2
            ),
            "linear.categories": Parameter(
                (sum(self.categories),), 1e-4, self.linear_l2
            ),
            "linear.dense": Parameter((self.dense,), 1e-4, self.linear_l2),
            **self.deep.parameters(),
        }

    def __call__(
        self, tensors: Tensors, x: np.ndarray, rng: Rng
    ) -> tuple[np.ndarray, BackwardFn]:
        num_fields = len(self.categories)
        codes = x[:, :num_fields].astype(np.int64) + np.cumsum(
            [0, *self.categories[:-1]]
        )
        dense = x[:, num_fields:]
        embeddings = tensors["embeddings"][codes]
        other_field_sums = embeddings.sum(axis=1, keepdims=True) - embeddings
        linear = (
            tensors["linear.categories"][codes].sum(axis=1)
            + dense @ tensors["linear.dense"]
        )
        deep, deep_backward = self.deep(
            tensors, np.hstack([embeddings.reshape(len(x), -1), dense]), rng
        )

        def backward(grad: np.ndarray, gradients: Tensors) -> None:
            grad_embeddings = deep_backward(grad, gradients)[
                :, : num_fields * self.embedding
            ].reshape(embeddings.shape)
            np.add.at(
                gradients["embeddings"],
                codes,
                grad_embeddings + grad[:, :, None] * other_field_sums,
            )
            np.add.at(gradients["linear.categories"], codes, grad)
            gradients["linear.dense"] += grad[:, 0] @ dense

        return (
            deep
            + (linear + (embeddings * other_field_sums).sum(axis=(1, 2)) / 2)[:, None],
            backward,
        )
