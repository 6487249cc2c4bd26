"""A small convolutional network in numpy that classifies fixed-length byte windows.

The model consists of a byte embedding layer, 1D convolutions with several kernel widths, global max
pooling, a ReLU, and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_WINDOW_BATCH_SIZE = 64
# Adam decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999
_MIN_CROP_LENGTH = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 64
    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 800
    batch_size: int = 128
    learning_rate: float = 0.02
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < min(self.widths) <= max(self.widths) <= self.window:
            raise ValueError("filter widths must be positive and fit in the window")

    @property
    def stride(self) -> int:
        """Step between windows, with enough overlap that no filter misses a byte n-gram."""
        return self.window - max(self.widths) + 1


class ByteNetwork(NamedTuple):
    """Model weights. Each filter is stored as a column, zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    outputs: np.ndarray
    output_biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_biases)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[-1].max(axis=0)
        return self._classify(pooled)[-1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        ngrams, inputs, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0, keepdims=True)
        features, grad_logits = self._classify(
            np.take_along_axis(activations, max_indices, axis=0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = (grad_logits @ self.outputs.T) * (features > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_indices, grad_pooled[None], axis=0)
        grad_activations = grad_activations.reshape(len(inputs), -1)
        grad_inputs = (grad_activations @ self.filters.T).reshape(ngrams.size, -1)
        grad_embeddings = [
            np.bincount(ngrams.ravel(), column, 256) for column in grad_inputs.T
        ]
        return ByteNetwork(
            np.column_stack(grad_embeddings),
            inputs.T @ grad_activations,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and filter activations, by position and window."""
        max_width = len(self.filters) // self.embeddings.shape[1]
        ngrams = sliding_window_view(windows.T, max_width, axis=0).astype(
            np.intp, order="C"
        )
        inputs = self.embeddings.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return ngrams, inputs, (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.outputs + self.output_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> ByteNetwork:
    """Train a network with Adam. ``labels`` are zero-based; each class needs at least one window.

    Batches use class-balanced sampling. About half of the windows are randomly truncated so that
    the network also handles short texts and the ends of long ones.
    """
    rng = np.random.default_rng(settings.seed)
    sorted_indices = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    offsets = np.cumsum(counts) - counts
    network, filter_mask = _init_network(len(counts), settings, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in _ADAM_BETAS
    )
    for step in range(1, settings.steps + 1):
        batch_labels = rng.integers(len(counts), size=settings.batch_size)
        batch = windows[
            sorted_indices[offsets[batch_labels] + rng.integers(counts[batch_labels])]
        ]
        crop_lengths = _MIN_CROP_LENGTH + rng.integers(
            2 * settings.window, size=(len(batch), 1)
        )
        batch[np.arange(settings.window) >= crop_lengths] = PADDING

        grads = network.gradients(batch, batch_labels)
        grads.filters[~filter_mask] = 0
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        learning_rate *= (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (
            1 - _ADAM_BETAS[0] ** step
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETAS[0]) * (grad - m)
            v += (1 - _ADAM_BETAS[1]) * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def _init_network(
    n_classes: int, settings: NetworkSettings, rng: np.random.Generator
) -> tuple[ByteNetwork, np.ndarray]:
    """Return a randomly initialized network and a mask of its non-padding filter entries."""
    n_inputs = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.embedding_size
    )
    filter_mask = np.arange(n_inputs.max())[:, None] < n_inputs
    weights = (
        rng.normal(size=(256, settings.embedding_size)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(n_inputs),
        np.zeros(len(n_inputs)),
        rng.normal(size=(len(n_inputs), n_classes)) / len(n_inputs),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(array.astype(np.float32) for array in weights)), filter_mask
