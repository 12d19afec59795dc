"""A byte-level convolutional network in numpy.

    bytes -> overlapping chunks -> embedding -> convolution -> max pooling per chunk and filter
          -> hidden layer per chunk -> max and mean pooling over chunks -> probability

The hidden layer responds to both the presence *and absence* of patterns in a chunk, which lets it
distinguish a single repeated word from prose. Max pooling over chunks detects one low-quality
passage in a long text, while mean pooling measures how much of the text is affected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.training import Adam, sigmoid

# The overlap exceeds the filter width, so every convolution window fits entirely in some chunk.
CHUNK_BYTES, CHUNK_STRIDE = 128, 120
EMBEDDING_SIZE = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 32
# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING = b"\xff"
# Number of chunks convolved at a time, chosen to keep the working set in the CPU cache.
BLOCK_CHUNKS = 16

TEXTS_PER_STEP = 24
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Chunks:
    """A byte matrix with one row per chunk, plus each text's row offset and chunk count."""

    content: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Self:
        """Split each text into overlapping chunks, aligning the last with the end of the text."""
        padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
        lengths = np.array([len(text) for text in padded])
        ends = np.cumsum(lengths)
        counts = 1 - (CHUNK_BYTES - lengths) // CHUNK_STRIDE
        row_offsets = np.cumsum(counts) - counts
        chunk_indices = np.arange(counts.sum()) - row_offsets.repeat(counts)
        starts = (ends - lengths).repeat(counts) + chunk_indices * CHUNK_STRIDE
        starts = np.minimum(starts, (ends - CHUNK_BYTES).repeat(counts))
        buffer = np.frombuffer(b"".join(padded), np.uint8)
        return cls(
            sliding_window_view(buffer, CHUNK_BYTES)[starts], row_offsets, counts
        )

    @property
    def windows(self) -> np.ndarray:
        """Sliding windows of ``FILTER_WIDTH`` bytes, indexed by chunk and position."""
        return sliding_window_view(self.content, FILTER_WIDTH, axis=1)

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's row of values once per chunk of that text."""
        return text_values.repeat(self.counts, axis=0)


@dataclass(frozen=True)
class _Activations:
    best_positions: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN binary classifier, with weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 0) -> Self:
        rng = np.random.default_rng(seed)
        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        weights = {
            "embedding": rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
            "filters": rng.normal(
                0, fan_in**-0.5, (FILTERS, FILTER_WIDTH, EMBEDDING_SIZE)
            ),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            "hidden_bias": np.full(HIDDEN_UNITS, 0.5),
            "output": np.zeros(2 * HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        sample_weight: np.ndarray,
        steps: int,
    ) -> Self:
        """Minimize weighted log loss over random mini-batches of full texts, using a fixed seed."""
        network = cls.untrained()
        rng = np.random.default_rng(0)
        optimizer = Adam(network.weights, LEARNING_RATE, steps)
        for batch in rng.integers(len(texts), size=(steps, TEXTS_PER_STEP)):
            grads = network.gradients(
                [texts[i] for i in batch], labels[batch], sample_weight[batch]
            )
            optimizer.step(
                {n: grads[n] + WEIGHT_DECAY * w for n, w in network.weights.items()}
            )
        return network

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return self._forward(Chunks.of(texts)).probabilities

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray, sample_weight: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean weighted log loss with respect to each weight."""
        weights, chunks = self.weights, Chunks.of(texts)
        activations = self._forward(chunks)
        grad_logit = (activations.probabilities - labels) * sample_weight / len(texts)
        grad_max, grad_mean = np.hsplit(np.outer(grad_logit, weights["output"]), 2)
        is_max = activations.hidden == chunks.spread(
            activations.summary[:, :HIDDEN_UNITS]
        )
        tie_counts = np.add.reduceat(is_max, chunks.firsts, dtype=np.int64)
        grad_hidden = (activations.hidden > 0) * (
            is_max * chunks.spread(grad_max / tie_counts)
            + chunks.spread(grad_mean / chunks.counts[:, None])
        )
        grad_pooled = grad_hidden @ weights["hidden"].T

        # Gradients flow only through each filter's argmax window. Sum per filter, tap and byte.
        max_windows = chunks.windows[
            np.arange(len(grad_pooled))[:, None], activations.best_positions
        ]
        taps = np.arange(FILTERS * FILTER_WIDTH).reshape(FILTERS, FILTER_WIDTH)
        grad_byte = np.bincount(
            (taps * 256 + max_windows).ravel(),
            grad_pooled.repeat(FILTER_WIDTH),
            taps.size * 256,
        ).reshape(FILTERS, FILTER_WIDTH, 256)
        return {
            "embedding": np.tensordot(
                grad_byte, weights["filters"], axes=([0, 1], [0, 1])
            ),
            "filters": grad_byte @ weights["embedding"],
            "hidden": activations.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logit @ activations.summary,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _forward(self, chunks: Chunks) -> _Activations:
        weights = self.weights
        best_positions, pooled = self._convolve_and_pool(chunks.windows)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        maxima = np.maximum.reduceat(hidden, chunks.firsts)
        means = (
            np.add.reduceat(hidden, chunks.firsts, dtype=np.float64)
            / chunks.counts[:, None]
        )
        summary = np.hstack([maxima, means])
        probabilities = sigmoid(summary @ weights["output"] + weights["output_bias"])
        return _Activations(best_positions, pooled, hidden, summary, probabilities)

    def _convolve_and_pool(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the maximum response for each chunk and filter."""
        embedding = self.weights["embedding"]
        filters = self.weights["filters"].reshape(FILTERS, -1)
        positions = np.empty((len(windows), FILTERS), np.uint8)
        pooled = np.empty((len(windows), FILTERS), filters.dtype)
        for start in range(0, len(windows), BLOCK_CHUNKS):
            block = slice(start, start + BLOCK_CHUNKS)
            patches = embedding.take(windows[block], axis=0).reshape(
                -1, filters.shape[1]
            )
            responses = (filters @ patches.T).reshape(-1, windows.shape[1])
            max_indices = responses.argmax(axis=1)
            positions[block] = max_indices.reshape(FILTERS, -1).T
            pooled[block] = (
                responses[np.arange(len(max_indices)), max_indices]
                .reshape(FILTERS, -1)
                .T
            )
        return positions, pooled
