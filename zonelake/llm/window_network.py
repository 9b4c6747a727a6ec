"""A small neural network that predicts a masked word's class from its left and right context."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NetworkConfig:
    """Dimensions of a network that embeds `reach` tokens per side and has one ReLU hidden layer."""

    symbols: int
    classes: int
    reach: int = 2
    embedding: int = 12
    hidden: int = 32

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views: the embeddings, then each layer's weights and bias."""
        ends = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends), self._shapes())
        ]

    def initial_weights(self, class_counts: np.ndarray) -> np.ndarray:
        """Return random initial weights whose predictions approximate the class priors."""
        size = sum(math.prod(shape) for shape in self._shapes())
        weights = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
        self.layers(weights)[-1][:, 0] = np.log(
            (class_counts + 1) / (class_counts + 1).sum()
        )
        return weights

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden,),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """Masked-word classifier. Each word has a row of token IDs in `contexts` and a class label."""

    def __init__(self, shape: NetworkConfig, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._layers = shape.layers(self.weights)
        self._gradient = np.zeros_like(self.weights)
        self._slopes = shape.layers(self._gradient)

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        *_, logits = self._forward(contexts)
        target_logits = logits[labels, np.arange(len(labels))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed cross-entropy loss. The next call overwrites it."""
        embeddings, w_hidden, _, w_output, _ = self._layers
        inputs, hidden, logits = self._forward(contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits *= 1 / d_logits.sum(axis=0)
        d_logits[labels, np.arange(len(labels))] -= 1
        d_hidden = (d_logits.T @ w_output) * (hidden > 0)

        ones = np.ones(len(labels), np.float32)
        dense_grads = (
            inputs.T @ d_hidden,
            ones @ d_hidden,
            d_logits @ hidden,
            d_logits @ ones,
        )
        for grad, value in zip(self._slopes[1:], dense_grads):
            grad[:] = value.reshape(grad.shape)
        flat_indices = (
            np.arange(embeddings.size).reshape(embeddings.shape).take(contexts, axis=0)
        )
        self._slopes[0][:] = 0
        np.add.at(self._gradient, flat_indices.ravel(), (d_hidden @ w_hidden.T).ravel())
        return self._gradient

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, w_hidden, b_hidden, w_output, b_output = self._layers
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), len(w_hidden))
        hidden = np.maximum(inputs @ w_hidden + b_hidden, 0)
        # Use one row per class so that the softmax operates on long contiguous blocks of memory.
        logits = w_output @ hidden.T
        logits += b_output
        logits -= logits.max(axis=0)
        return inputs, hidden, logits


class Adagrad:
    """Gradient descent with larger steps for rarely updated weights, such as embeddings."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self._network = network
        self._learning_rate = learning_rate
        self._squares = np.ones_like(network.weights)

    def step(self, contexts: np.ndarray, labels: np.ndarray) -> None:
        gradient = self._network.gradient(contexts, labels)
        self._squares += gradient * gradient
        self._network.weights -= self._learning_rate * gradient / np.sqrt(self._squares)
