"""Byte-level convolutional neural network (CNN) for classifying full texts.

Each text is split into chunks that overlap by the kernel size minus one byte, so every window falls within a chunk.
Filter activations are max-pooled per chunk. A text's features are the max of these values, which captures patterns that
occur anywhere, and their mean, which captures patterns that occur throughout. A head with one hidden layer maps the
features to a probability.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from claimrisk.llm.words import concat_bytes, concat_ranges

WINDOWS_PER_CHUNK = 256

# This byte never occurs in valid UTF-8. It pads both ends of each text so that filters can detect text boundaries.
_PADDING = 0xFF
# Small enough for the activations of one step to fit in the CPU cache.
_CHUNKS_PER_STEP = 8


class Network(NamedTuple):
    """CNN parameters. ``filters`` has shape ``(kernel_size, 256, n_filters)``, with one weight per byte value."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, kernel_size: int, n_filters: int, n_hidden: int, prior: float, seed: int
    ) -> "Network":
        """Initialize a network with random filters and an output layer that predicts ``prior`` for every text."""
        rng = np.random.default_rng(seed)
        # Max-pooled activations are all positive, so large initial weights would saturate the hidden units.
        filters = rng.normal(
            0, 0.1 / np.sqrt(kernel_size), (kernel_size, 256, n_filters)
        )
        hidden = rng.normal(0, 1 / np.sqrt(2 * n_filters), (2 * n_filters, n_hidden))
        params = (
            filters,
            hidden,
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32) for param in params))


class _Chunks(NamedTuple):
    """Per-chunk bytes (``symbols``), source text index (``text_nos``) and fraction of that text's windows (``shares``)."""

    symbols: np.ndarray
    text_nos: np.ndarray
    shares: np.ndarray

    def by_text(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(
            values, np.flatnonzero(np.diff(self.text_nos, prepend=-1))
        )


def _chunk_texts(texts: pa.Array, kernel_size: int) -> _Chunks:
    data, offsets = concat_bytes(texts)
    n_windows = np.diff(offsets) + kernel_size
    n_chunks = -(-n_windows // WINDOWS_PER_CHUNK)
    padded = (
        bytearray([_PADDING])
        * (n_chunks.sum() * WINDOWS_PER_CHUNK + kernel_size - 1).item()
    )
    dest_starts = (np.cumsum(n_chunks) - n_chunks) * WINDOWS_PER_CHUNK + kernel_size - 1
    for dest_start, src_start, src_end in zip(
        dest_starts.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        padded[dest_start : dest_start + src_end - src_start] = data[src_start:src_end]
    symbols = sliding_window_view(
        np.frombuffer(padded, np.uint8), WINDOWS_PER_CHUNK + kernel_size - 1
    )[::WINDOWS_PER_CHUNK]

    text_indices = np.repeat(np.arange(len(texts)), n_chunks)
    remaining_windows = (
        n_windows[text_indices]
        - concat_ranges(np.zeros_like(n_chunks), n_chunks) * WINDOWS_PER_CHUNK
    )
    return _Chunks(
        symbols,
        text_indices,
        np.minimum(remaining_windows, WINDOWS_PER_CHUNK) / n_windows[text_indices],
    )


def _pool_chunks(
    filters: np.ndarray, chunks: _Chunks, pool_fn: Callable[..., np.ndarray] = np.max
) -> np.ndarray:
    """Convolve each chunk and reduce its activations with ``pool_fn``, returning shape ``(n_chunks, n_filters)``."""
    pooled = []
    for start in range(0, len(chunks.symbols), _CHUNKS_PER_STEP):
        symbols = chunks.symbols[start : start + _CHUNKS_PER_STEP].T.astype(
            np.intp, order="C"
        )
        activations = filters[0].take(symbols[:WINDOWS_PER_CHUNK], axis=0)
        for offset in range(1, len(filters)):
            activations += filters[offset].take(
                symbols[offset : offset + WINDOWS_PER_CHUNK], axis=0
            )
        pooled.append(pool_fn(activations, axis=0))
    return np.concatenate(pooled)


def _forward_head(
    network: Network, chunks: _Chunks, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, hidden activations and predicted probability for each text."""
    features = np.hstack(
        [
            chunks.by_text(np.maximum, pooled),
            chunks.by_text(np.add, pooled * chunks.shares[:, None]),
        ]
    )
    # Avoid matmul, whose floating-point rounding for a row can depend on the other rows in the batch.
    hidden = np.tanh(
        (features[:, :, None] * network.hidden).sum(axis=1) + network.hidden_bias
    )
    return (
        features,
        hidden,
        0.5
        + 0.5
        * np.tanh(((hidden * network.output).sum(axis=1) + network.output_bias) / 2),
    )


def probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Predict the probability of label 1 for each text. Requires at least one text; nulls are treated as empty."""
    chunks = _chunk_texts(texts, len(network.filters))
    return _forward_head(network, chunks, _pool_chunks(network.filters, chunks))[2]


def compute_gradient(network: Network, texts: pa.Array, labels: np.ndarray) -> Network:
    """Compute the gradient of the mean log loss. Filter gradients flow only through windows selected by max pooling."""
    kernel_size, vocab_size, n_filters = network.filters.shape
    chunks = _chunk_texts(texts, kernel_size)
    argmax_starts = _pool_chunks(network.filters, chunks, np.argmax)
    # Find the flat indices of the filter weights used by each max activation: (kernel_size, n_chunks, n_filters).
    symbols = np.array(
        [
            np.take_along_axis(chunks.symbols, argmax_starts + offset, axis=1)
            for offset in range(kernel_size)
        ]
    )
    weight_indices = (
        np.arange(kernel_size)[:, None, None] * vocab_size + symbols
    ) * n_filters + np.arange(n_filters)
    pooled = network.filters.take(weight_indices).sum(axis=0)
    features, hidden, probs = _forward_head(network, chunks, pooled)

    grad_logits = (probs - labels) / len(labels)
    grad_hidden = grad_logits[:, None] * network.output * (1 - hidden**2)
    grad_max, grad_mean = np.hsplit(
        (grad_hidden @ network.hidden.T)[chunks.text_nos], 2
    )
    is_max = (pooled == features[chunks.text_nos, :n_filters]).astype(float)
    tie_counts = chunks.by_text(np.add, is_max)[chunks.text_nos]
    grad_pooled = grad_max * is_max / tie_counts + grad_mean * chunks.shares[:, None]
    grad_filters = np.bincount(
        weight_indices.ravel(),
        np.broadcast_to(grad_pooled, weight_indices.shape).ravel(),
        network.filters.size,
    )
    return Network(
        grad_filters.reshape(network.filters.shape),
        features.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    )


def train(
    network: Network,
    texts: pa.Array,
    labels: np.ndarray,
    batches: np.ndarray,
    learning_rate: float,
) -> Network:
    """Train a copy of the network with one Adam step (Kingma and Ba, 2015) per row of text indices in ``batches``."""
    params = Network(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in params] for _ in range(2)
    )
    for step, indices in enumerate(batches, 1):
        for param, grad, m, v in zip(
            params,
            compute_gradient(params, texts.take(indices), labels[indices]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            )
    return params
