"""A log-bilinear next-symbol model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted embedding. A symbol's score is the dot
product of its output embedding with that prediction, plus a bias. Training only discriminates
between true symbols and noise samples, while scoring normalizes over all symbols.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from flowsift.llm import ragged

_BATCH_SIZE = 1024
# Examples in a group share noise samples, so the noise can be scored by matrix multiplication.
_NOISE_GROUP_SIZE = 64
_PREDICT_BATCH_ROWS = 16_384
# Sized so that a batch of scores fits in one CPU core's cache.
_SCORE_BATCH_ROWS = 256
_SAFE_BITS = 64
_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over zero-based symbol IDs. The ID `symbols` left-pads contexts."""

    symbols: int
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize a model that predicts the `prior` probabilities regardless of context."""
        rng = np.random.default_rng(seed)
        params = [
            rng.normal(0, 0.1, (len(prior) + 1, dimensions)),
            np.tile(np.eye(dimensions), (context, 1)),
            np.zeros((len(prior), dimensions)),
            np.log(prior),
        ]
        return cls(len(prior), context, dimensions, _flatten(params))

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per symbol with the `context` symbols preceding it in its sequence."""
        lags = range(1, self.context + 1)
        return np.stack(
            [ragged.segment_lag(symbols, offsets, lag, self.symbols) for lag in lags],
            axis=1,
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's normalized probability given its context."""
        input_emb, projection, output_emb, biases = self._parts()
        # Appending a constant 1 to the prediction lets the dot product include the bias.
        base2_weights = np.column_stack([output_emb, biases]) / math.log(2)
        log2_probs = np.empty(len(targets))
        for start in range(0, len(targets), _PREDICT_BATCH_ROWS):
            rows = slice(start, start + _PREDICT_BATCH_ROWS)
            context_emb = input_emb.take(contexts[rows], axis=0).reshape(
                -1, len(projection)
            )
            predicted = np.insert(context_emb @ projection, self.dimensions, 1, axis=1)
            target_scores = np.einsum(
                "ij,ij->i", predicted, base2_weights.take(targets[rows], axis=0)
            )
            log2_probs[rows] = target_scores - _log2_normalisers(
                predicted, base2_weights
            )
        return np.minimum(log2_probs, 0) * math.log(2)

    def trained(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_probs: np.ndarray,
        noise_samples: int,
        learning_rate: float,
        epochs: int,
        seed: int,
    ) -> LogBilinear:
        """Return a copy trained with Adam, decaying the learning rate linearly toward 0."""
        rng = np.random.default_rng(seed)
        model = replace(self, weights=self.weights.copy())
        indices = np.concatenate([rng.permutation(len(targets)) for _ in range(epochs)])
        batches = np.resize(indices, (-(-len(indices) // _BATCH_SIZE), _BATCH_SIZE))
        noise_shape = (len(batches), _BATCH_SIZE // _NOISE_GROUP_SIZE, noise_samples)
        noise_batches = rng.choice(self.symbols, noise_shape, p=noise_probs)
        log_noise = np.log(noise_samples * noise_probs).astype(np.float32)
        first_moment, second_moment = np.zeros((2, len(model.weights)), np.float32)
        beta1, beta2 = _ADAM_DECAYS
        for step, (rows, noise_ids) in enumerate(
            zip(batches, noise_batches, strict=True), 1
        ):
            gradient = model.gradient(
                contexts[rows], targets[rows], noise_ids, log_noise
            )
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            step_size = learning_rate * (1 - (step - 1) / len(batches))
            step_size *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            model.weights[:] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
        return model

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_ids: np.ndarray,
        log_noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the summed NCE loss, given one row of `noise_ids` per group."""
        input_emb, projection, output_emb, biases = self._parts()
        context_emb = input_emb[contexts].reshape(len(targets), -1)
        predicted = context_emb @ projection
        grouped = predicted.reshape(len(noise_ids), -1, self.dimensions)
        prior_logits = biases - log_noise
        true_logits = (
            np.einsum("ij,ij->i", predicted, output_emb[targets])
            + prior_logits[targets]
        )
        noise_logits = (
            grouped @ output_emb[noise_ids].swapaxes(1, 2)
            + prior_logits[noise_ids][:, None]
        )
        grad_true = _sigmoid(true_logits)[:, None] - 1
        grad_noise = _sigmoid(noise_logits)

        grad_predicted = grad_true * output_emb[targets]
        grad_predicted += (grad_noise @ output_emb[noise_ids]).reshape(predicted.shape)
        output_ids = np.concatenate([targets, noise_ids.reshape(-1)])
        grad_output_emb = _flatten(
            [grad_true * predicted, grad_noise.swapaxes(1, 2) @ grouped]
        )
        return _flatten(
            [
                _scatter_add(
                    contexts.reshape(-1), grad_predicted @ projection.T, input_emb.shape
                ),
                context_emb.T @ grad_predicted,
                _scatter_add(output_ids, grad_output_emb, output_emb.shape),
                np.bincount(
                    output_ids,
                    _flatten([grad_true, grad_noise.sum(axis=1)]),
                    self.symbols,
                ),
            ]
        )

    def _parts(self) -> list[np.ndarray]:
        """Return views of the input embeddings, context matrices, output embeddings and biases."""
        matrices = self.weights[: -self.symbols].reshape(-1, self.dimensions)
        split_indices = [self.symbols + 1, -self.symbols]
        return [*np.split(matrices, split_indices), self.weights[-self.symbols :]]


def _log2_normalisers(predicted: np.ndarray, output_weights: np.ndarray) -> np.ndarray:
    """Compute log2(sum(2 ** score)) over all symbols for each prediction.

    Noise-contrastive training keeps these sums near 1, so they are computed directly. Only rows at
    risk of overflow or underflow are recomputed with the slower, numerically stable log-sum-exp.
    """
    sums = np.empty(len(predicted))
    ones = np.ones_like(output_weights[:, 0])
    with np.errstate(all="ignore"):
        for start in range(0, len(predicted), _SCORE_BATCH_ROWS):
            scores = predicted[start : start + _SCORE_BATCH_ROWS] @ output_weights.T
            sums[start : start + _SCORE_BATCH_ROWS] = np.exp2(scores, out=scores) @ ones
        log_sums = np.log2(sums)
    is_unstable = np.abs(log_sums) > _SAFE_BITS
    log_sums[is_unstable] = np.logaddexp2.reduce(
        predicted[is_unstable] @ output_weights.T, axis=1
    )
    return log_sums


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.reshape(-1) for array in arrays], dtype=np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    rows: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum vectors into the given rows of a zero matrix and return it flattened."""
    flat_indices = rows.astype(np.intp)[:, None] * shape[1] + np.arange(shape[1])
    return np.bincount(
        flat_indices.reshape(-1), values.reshape(-1), shape[0] * shape[1]
    )
