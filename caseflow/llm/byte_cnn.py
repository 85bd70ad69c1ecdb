"""A small byte-level convolutional network for document classification, implemented in NumPy.

Bytes are embedded and convolved in overlapping chunks, so every window of ``width`` bytes falls within a chunk. Each
filter is max-pooled within a chunk. Max and mean pooling across a document's chunks then capture local and
document-wide patterns respectively, and a hidden layer combines them into a single probability.

A linear filter cannot detect repetition, so each byte has a second embedding that is used when it starts a *repeat*:
a 4-byte sequence that also occurs within the preceding ``echo_bytes`` bytes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from caseflow.llm.arrays import sizes_to_offsets, expand_ranges
from caseflow.llm.training import sigmoid

#: Pads the last chunk of a document. This byte never occurs in valid UTF-8.
_PAD = b"\xff"
_VOCAB_SIZE = 2 * 256
_CHUNKS_PER_BATCH = 8
#: Negative slope of the hidden activation. Saturated or dead units could leave training stuck at the base rate.
_LEAKY_RELU_SLOPE = 0.2
_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.99), 1e-8


@dataclass(frozen=True)
class NetworkSpec:
    """Network architecture and training hyperparameters."""

    chunk_bytes: int = 256
    #: Lookback distance for repeat detection, in bytes.
    echo_bytes: int = 24
    embedding: int = 8
    width: int = 6
    filters: int = 32
    hidden: int = 16
    #: Minimum number of epochs. Training runs more if needed to reach ``least_steps`` optimizer steps.
    epochs: int = 1
    least_steps: int = 300
    batch_documents: int = 24
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0

    @property
    def stride(self) -> int:
        """Offset between consecutive chunks, which equals the number of convolution positions per chunk."""
        return self.chunk_bytes - self.width + 1


class Weights(NamedTuple):
    """Model parameters or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ChunkBatch(NamedTuple):
    """Chunks for a batch of documents. ``shares`` holds the fraction of its document that each chunk covers."""

    data: np.ndarray
    owners: np.ndarray
    shares: np.ndarray
    firsts: np.ndarray


class ByteNetwork:
    """Binary classifier for UTF-8 encoded documents. An untrained model predicts 0.5 for every input."""

    def __init__(self, spec: NetworkSpec) -> None:
        self.spec = spec
        rng = np.random.default_rng(spec.seed)

        def init_weights(n_rows: int, n_cols: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (n_rows, n_cols)).astype(np.float32)

        self.weights = Weights(
            init_weights(_VOCAB_SIZE, spec.embedding, spec.embedding),
            init_weights(
                spec.filters, spec.width * spec.embedding, spec.width * spec.embedding
            ),
            init_weights(2 * spec.filters, spec.hidden, 2 * spec.filters),
            *(np.zeros(size, np.float32) for size in (spec.hidden, spec.hidden, 1)),
        )

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = self.chunk(texts)
        pooled = np.concatenate(
            [activations.max(axis=2) for activations in self._convolve(chunks.data)]
        )
        return sigmoid(self._combine(pooled, chunks)[-1].astype(np.float64))

    def train(self, texts: Sequence[bytes], labels: np.ndarray) -> None:
        """Minimize log loss with AdamW, shuffling each epoch and decaying the learning rate linearly."""
        spec = self.spec
        batches = self._batches(len(texts))
        self.weights.output_bias[0] = np.log(
            (np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        beta1, beta2 = _ADAM_DECAYS
        for step, batch in enumerate(batches, start=1):
            gradients = self.gradients([texts[row] for row in batch], labels[batch])
            learning_rate = spec.learning_rate * (1 - (step - 1) / len(batches))
            for param, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += (1 - beta1) * (gradient - m)
                v += (1 - beta2) * (gradient**2 - v)
                update = (
                    m
                    / (1 - beta1**step)
                    / (np.sqrt(v / (1 - beta2**step)) + _ADAM_EPSILON)
                )
                param -= learning_rate * (update + spec.weight_decay * param)

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> Weights:
        """Compute gradients of the mean log loss. Only bytes in each filter's argmax window per chunk contribute."""
        spec = self.spec
        weights = self.weights
        chunks = self.chunk(texts)
        peaks = np.concatenate(
            [activations.argmax(axis=2) for activations in self._convolve(chunks.data)]
        )
        peak_bytes = sliding_window_view(chunks.data, spec.width, axis=1)[
            np.arange(len(peaks))[:, None], peaks
        ]
        inputs = weights.embedding.take(peak_bytes, axis=0).reshape(*peaks.shape, -1)
        pooled = np.einsum("cfi,fi->cf", inputs, weights.filters)
        features, hidden, logits = self._combine(pooled, chunks)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_hidden = np.outer(d_logits, weights.output) * np.where(
            hidden > 0, 1, _LEAKY_RELU_SLOPE
        ).astype(hidden.dtype)
        d_max, d_mean = np.hsplit(d_hidden @ weights.hidden.T, 2)
        is_max = (pooled == features[chunks.owners, : spec.filters]).astype(
            pooled.dtype
        )
        d_max = d_max / np.add.reduceat(is_max, chunks.firsts)
        d_pooled = (
            is_max * d_max[chunks.owners]
            + chunks.shares[:, None] * d_mean[chunks.owners]
        )
        # A byte's embedding gradient accumulates the filter weights at each argmax window position it occupies.
        n_taps = spec.filters * spec.width
        flat_indices = peak_bytes.reshape(-1, n_taps).astype(
            np.int64
        ) * n_taps + np.arange(n_taps)
        tap_grads = np.bincount(
            flat_indices.ravel(),
            np.repeat(d_pooled.ravel(), spec.width),
            _VOCAB_SIZE * n_taps,
        )
        return Weights(
            np.einsum(
                "sp,pe->se",
                tap_grads.reshape(_VOCAB_SIZE, n_taps),
                weights.filters.reshape(n_taps, -1),
            ),
            np.einsum("cf,cfi->fi", d_pooled, inputs),
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        )

    def chunk(self, texts: Sequence[bytes]) -> ChunkBatch:
        """Split each text into overlapping chunks. An empty text yields a single chunk of padding."""
        spec = self.spec
        sizes = np.array([len(text) for text in texts])
        counts = np.maximum((sizes + spec.stride - 1) // spec.stride, 1)
        doc_idx, chunk_idx = expand_ranges(np.zeros_like(counts), counts)
        data = np.frombuffer((_PAD * spec.chunk_bytes).join([*texts, b""]), np.uint8)
        starts = (
            sizes_to_offsets(sizes + spec.chunk_bytes)[doc_idx]
            + chunk_idx * spec.stride
        )
        fractions = (
            np.clip(sizes[doc_idx] - chunk_idx * spec.stride, 1, spec.stride)
            / np.maximum(sizes, 1)[doc_idx]
        )
        windows = sliding_window_view(
            _encode_bytes(data, spec.echo_bytes), spec.chunk_bytes
        )
        return ChunkBatch(
            windows[starts],
            doc_idx,
            fractions.astype(np.float32),
            sizes_to_offsets(counts)[:-1],
        )

    def _batches(self, n_texts: int) -> list[np.ndarray]:
        if not n_texts:
            return []
        rng = np.random.default_rng(self.spec.seed)
        steps_per_epoch = math.ceil(n_texts / self.spec.batch_documents)
        epochs = max(
            self.spec.epochs, math.ceil(self.spec.least_steps / steps_per_epoch)
        )
        return [
            batch
            for _ in range(epochs)
            for batch in np.array_split(rng.permutation(n_texts), steps_per_epoch)
        ]

    def _convolve(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (chunk, filter, position), in batches small enough to fit in the CPU cache."""
        spec, weights = self.spec, self.weights
        for start in range(0, len(data), _CHUNKS_PER_BATCH):
            embedded = (
                weights.embedding.take(data[start : start + _CHUNKS_PER_BATCH], axis=0)
                .transpose(0, 2, 1)
                .copy()
            )
            windows = sliding_window_view(embedded, spec.stride, axis=2).transpose(
                0, 2, 1, 3
            )
            # Use one small matmul per chunk; a large one would start BLAS threads that compete with Spark for cores.
            yield weights.filters @ windows.reshape(len(embedded), -1, spec.stride)

    def _combine(
        self, pooled: np.ndarray, chunks: ChunkBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pooled features, hidden activations and logits for each document."""
        max_pooled = np.maximum.reduceat(pooled, chunks.firsts)
        features = np.hstack(
            [
                max_pooled,
                np.add.reduceat(pooled * chunks.shares[:, None], chunks.firsts),
            ]
        )
        pre_activation = features @ self.weights.hidden + self.weights.hidden_bias
        hidden = np.maximum(pre_activation, _LEAKY_RELU_SLOPE * pre_activation)
        return features, hidden, hidden @ self.weights.output + self.weights.output_bias


def _encode_bytes(data: np.ndarray, lookback: int) -> np.ndarray:
    """Map bytes to token IDs, adding 256 to each non-padding byte that starts a repeated 4-gram."""
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    is_repeat = np.zeros(len(data), bool)
    for lag in range(1, min(lookback + 1, len(four_grams))):
        is_repeat[lag : len(four_grams)] |= four_grams[lag:] == four_grams[:-lag]
    return data + (is_repeat & (data != _PAD[0])) * np.uint16(256)
