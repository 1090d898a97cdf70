"""Trained feed-forward networks, evaluated in double precision."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from flowsift.errors import InvalidBundleError
from flowsift.models.arrays import aligned_empty, iter_row_chunks

NORM_EPSILON = 1e-5

# The summation order of a matrix product depends on its shape. Use fixed-size blocks so that
# identical flows get identical scores regardless of the rest of the batch.
_BLOCK_ROWS = 768


class BatchNorm(NamedTuple):
    """A layer's running statistics and learned scale and shift, one entry per output."""

    mean: np.ndarray
    variance: np.ndarray
    gain: np.ndarray
    shift: np.ndarray


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer with one row of `weights` per output, and optional batch norm and ReLU."""

    weights: np.ndarray
    bias: np.ndarray
    norm: BatchNorm | None = None
    relu: bool = False

    def __call__(self, rows: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        result = np.matmul(rows, self.weights.T, out=out)
        steps = [(np.add, self.bias)]
        if self.norm is not None:
            mean, variance, gain, shift = self.norm
            scale = gain / np.sqrt(variance + NORM_EPSILON)
            steps += [(np.subtract, mean), (np.multiply, scale), (np.add, shift)]
        if self.relu:
            steps.append((np.maximum, np.zeros_like(self.bias)))
        operations, operands = zip(*steps)
        for chunk, *chunk_operands in iter_row_chunks(result, *operands):
            for operation, operand in zip(operations, chunk_operands):
                operation(chunk, operand, out=chunk)
        return result


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward network that applies its layers sequentially."""

    layers: tuple[Layer, ...]

    @property
    def inputs(self) -> int:
        """The input dimension."""
        return self.layers[0].weights.shape[1]

    @property
    def outputs(self) -> int:
        """The output dimension."""
        return self.layers[-1].weights.shape[0]

    @property
    def parameter_count(self) -> int:
        """The number of trainable parameters, which excludes running statistics."""
        return sum(
            layer.weights.size + layer.bias.size * (1 if layer.norm is None else 3)
            for layer in self.layers
        )

    def check_shape(self, name: str, input_dim: int, output_dim: int) -> None:
        """Raise `InvalidBundleError` unless the layers map `input_dim` to `output_dim` values."""
        width = input_dim
        for layer_idx, layer in enumerate(self.layers):
            lengths = {len(layer.weights), len(layer.bias), *map(len, layer.norm or ())}
            if layer.weights.shape[1] != width or len(lengths) > 1:
                raise InvalidBundleError(
                    f"Layer {layer_idx} of the {name} does not fit {width} inputs."
                )
            width = len(layer.weights)
        if width != output_dim:
            raise InvalidBundleError(
                f"The {name} has {width} outputs where {output_dim} are needed."
            )

    def make_room(self, max_rows: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a `forward` buffer for up to `max_rows` rows. Reuse it to avoid page faults."""
        return aligned_empty(
            (2, max_rows * max(len(layer.weights) for layer in self.layers)), dtype
        )

    def forward(self, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Run a forward pass and return a view of `buffer`. Layers alternate between its halves."""
        for i, layer in enumerate(self.layers):
            shape = len(rows), len(layer.weights)
            rows = layer(rows, np.ndarray(shape, buffer.dtype, buffer[i % 2]))
        return rows

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        result = np.empty((len(rows), self.outputs))
        buffer = self.make_room(_BLOCK_ROWS, result.dtype)
        for start in range(0, len(rows), _BLOCK_ROWS):
            chunk = rows[start : start + _BLOCK_ROWS]
            block = np.zeros((_BLOCK_ROWS, self.inputs))
            block[: len(chunk)] = chunk
            result[start : start + len(chunk)] = self.forward(block, buffer)[
                : len(chunk)
            ]
        return result


@dataclass(frozen=True, eq=False)
class Autoencoder:
    """An encoder-decoder pair; a high reconstruction error indicates an anomalous flow."""

    encoder: Network
    decoder: Network

    @property
    def parameter_count(self) -> int:
        """The number of trainable parameters in the encoder and decoder."""
        return self.encoder.parameter_count + self.decoder.parameter_count

    def squared_errors(self, rows: np.ndarray) -> np.ndarray:
        """Return the squared reconstruction error for each row and feature."""
        return np.square(rows - self.decoder(self.encoder(rows)))

    def errors(self, rows: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error for each row."""
        return self.squared_errors(rows).mean(axis=1)


@dataclass(frozen=True, eq=False)
class Classifier:
    """A network with one logit per attack class."""

    network: Network
    class_names: tuple[str, ...]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index (the first on ties) and softmax probabilities."""
        logits = self.network(rows)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits.argmax(axis=1).astype(np.int32), exp_logits / exp_logits.sum(
            axis=1, keepdims=True
        )
