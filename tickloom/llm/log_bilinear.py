"""The NumPy network that each task of the language model trains and evaluates."""

from __future__ import annotations

import math

import numpy as np

from tickloom.llm.batches import sigmoid

_NOISE_SAMPLES = 16
_TOKENS_PER_NOISE = 64
_BATCH_SIZE = 4096
_SCORING_BATCH_SIZE = 256


class LogBilinear:
    """Predicts the next class from the ``context`` classes before it.

    A class's score is its log frequency plus the dot product of its vector with the prediction,
    whose last entry is always 1 and so adds a bias. ``start`` stands for "before the text".
    """

    def __init__(self, frequencies: np.ndarray, context: int, dimensions: int):
        self.noise = frequencies / frequencies.sum()
        self.context = context
        self.start = len(frequencies)
        self._shapes = [
            (self.start + 1, dimensions),
            (context * dimensions, dimensions),
            (self.start, dimensions),
        ]
        self._random = np.random.default_rng(0)
        size = sum(map(math.prod, self._shapes))
        self.parameters = 0.1 * self._random.standard_normal(size, np.float32)
        self._squares = np.ones(size, np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """The natural logarithm of each target's probability, normalised over all classes."""
        outputs = np.ascontiguousarray(self._weights()[2].T)
        noise = self.noise.astype(np.float32)
        logs = np.log(self.noise)[targets]
        for first in range(0, len(targets), _BATCH_SIZE):
            _, predicted = self._predict(contexts[first : first + _BATCH_SIZE])
            own = outputs.T.take(targets[first : first + _BATCH_SIZE], axis=0)
            sums = [
                np.exp(predicted[row : row + _SCORING_BATCH_SIZE] @ outputs) @ noise
                for row in range(0, len(predicted), _SCORING_BATCH_SIZE)
            ]
            scores = np.einsum("nd,nd->n", predicted, own)
            logs[first : first + _BATCH_SIZE] += scores - np.log(np.concatenate(sums))
        return logs

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, epochs: int, rate: float
    ) -> None:
        """Take AdaGrad steps over the tokens in random order."""
        whole_groups = math.ceil(len(targets) / _TOKENS_PER_NOISE) * _TOKENS_PER_NOISE
        for _ in range(epochs):
            order = np.resize(self._random.permutation(len(targets)), whole_groups)
            for first in range(0, len(order), _BATCH_SIZE):
                chosen = order[first : first + _BATCH_SIZE]
                shape = len(chosen) // _TOKENS_PER_NOISE, _NOISE_SAMPLES
                noise = self._random.choice(self.start, shape, p=self.noise)
                gradient = self.gradient(
                    contexts.take(chosen, axis=0), targets[chosen], noise
                )
                self._squares = self._squares + gradient**2
                self.parameters = self.parameters - rate * gradient / np.sqrt(
                    self._squares
                )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """The gradient of the logistic loss of telling each target from its ``noise`` classes.

        The tokens are cut into as many equal groups as ``noise`` has rows.
        """
        inputs, positions, outputs = self._weights()
        history, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        own = outputs.take(targets, axis=0)
        others = outputs.take(noise, axis=0)
        odds = math.log(noise.shape[1])
        missed = sigmoid(np.einsum("nd,nd->n", predicted, own) - odds)[:, None] - 1
        fooled = sigmoid(grouped @ others.transpose(0, 2, 1) - odds)

        by_outputs = _sum_by_class(targets, missed * predicted, len(outputs))
        by_outputs += _sum_by_class(
            noise, fooled.transpose(0, 2, 1) @ grouped, len(outputs)
        )
        by_prediction = missed * own + (fooled @ others).reshape(predicted.shape)
        by_prediction[:, -1] = 0
        by_inputs = _sum_by_class(contexts, by_prediction @ positions.T, len(inputs))
        parts = by_inputs, (history.T @ by_prediction).ravel(), by_outputs
        return np.concatenate(parts, dtype=self.parameters.dtype)

    def _weights(self) -> list[np.ndarray]:
        """The input vectors, the stacked position matrices and the output vectors."""
        parts = np.split(
            self.parameters, np.cumsum([math.prod(s) for s in self._shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs, positions, _ = self._weights()
        history = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = history @ positions
        predicted[:, -1] = 1
        return history, predicted


def _sum_by_class(classes: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    """The sum of the vectors of each of ``size`` classes, flattened."""
    width = vectors.size // classes.size
    cells = classes.reshape(-1, 1) * width + np.arange(width)
    return np.bincount(cells.ravel(), vectors.ravel(), size * width)
