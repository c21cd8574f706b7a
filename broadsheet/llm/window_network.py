"""A small neural network that predicts the class of a masked token from its context window."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class NetworkConfig(NamedTuple):
    """Layer sizes for a network with ``radius`` context tokens on each side of the target."""

    inputs: int = 2048
    radius: int = 2
    embedding: int = 8
    hidden: int = 16
    classes: int = 32

    def shapes(self) -> list[tuple[int, int]]:
        """Return the shapes of the embeddings, the hidden weights and bias, and the output weights and bias."""
        window_dim = 2 * self.radius * self.embedding
        hidden, classes = self.hidden, self.classes
        return [
            (self.inputs, self.embedding),
            (hidden, window_dim),
            (hidden, 1),
            (classes, hidden),
            (classes, 1),
        ]

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return a flat weight vector whose initial predictions approximate ``class_priors``."""
        rng = np.random.default_rng(seed)
        embed_shape, hidden_shape, bias_shape, output_shape, _ = self.shapes()
        layers = [
            rng.normal(0, 0.3, embed_shape),
            rng.normal(0, hidden_shape[1] ** -0.5, hidden_shape),
            np.full(bias_shape, 0.1),
        ]
        layers += [rng.normal(0, 0.1, output_shape), np.log(class_priors)]
        return np.concatenate([layer.ravel() for layer in layers]).astype(np.float32)


class WindowNetwork:
    """A feed-forward network with concatenated embeddings, one ReLU layer and a softmax, trained with Adam.

    ``context`` holds one row of input ids per token, and ``target`` holds the class labels. Activations have
    one column per token, so that NumPy vectorizes over long rows.
    """

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.weights = weights.copy()
        end_offsets = np.cumsum([rows * columns for rows, columns in config.shapes()])
        layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, end_offsets), config.shapes())
        ]
        (
            self._embeddings,
            self._hidden,
            self._hidden_bias,
            self._output,
            self._output_bias,
        ) = layers
        self._momentum = np.zeros_like(weights)
        self._energy = np.zeros_like(weights)
        self._steps = 0

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        _, _, logits = self._forward(context)
        return logits[target, np.arange(len(target))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, flattened in the same order as ``weights``."""
        window, hidden, logits = self._forward(context)
        d_logits = np.exp(logits, out=logits)
        d_logits *= 1 / (d_logits.sum(axis=0) * len(target))
        d_logits[target, np.arange(len(target))] -= 1 / len(target)
        d_hidden = (self._output.T @ d_logits) * (hidden > 0)
        vocab_size, embed_dim = self._embeddings.shape
        d_window = (self._hidden.T @ d_hidden).reshape(-1, embed_dim, len(target))
        input_ids = context.T.ravel()
        d_embeddings = np.array(
            [
                np.bincount(input_ids, d_window[:, dim].ravel(), vocab_size)
                for dim in range(embed_dim)
            ]
        ).T
        grads = [
            d_embeddings,
            d_hidden @ window,
            d_hidden.sum(axis=1),
            d_logits @ hidden.T,
            d_logits.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=self.weights.dtype
        )

    def learn(
        self, context: np.ndarray, target: np.ndarray, learning_rate: float
    ) -> None:
        """Run one Adam update on a batch of tokens."""
        gradient = self.gradient(context, target)
        self._steps += 1
        self._momentum += 0.1 * (gradient - self._momentum)
        self._energy += 0.01 * (gradient * gradient - self._energy)
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self.weights -= (
            bias_corrected_rate * self._momentum / (np.sqrt(self._energy) + 1e-8)
        )

    def _forward(
        self, context: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window = self._embeddings.take(context, axis=0).reshape(len(context), -1)
        hidden = np.maximum(self._hidden @ window.T + self._hidden_bias, 0)
        logits = self._output @ hidden
        logits += self._output_bias
        logits -= logits.max(axis=0)
        return window, hidden, logits
