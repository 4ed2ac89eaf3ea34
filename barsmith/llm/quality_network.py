"""A byte-level convolutional network that scores the quality of whole documents.

    bytes -> overlapping chunks -> convolution -> max pooling per chunk -> dense layer
          -> max and mean pooling over the document's chunks -> probability

Adjacent chunks overlap by the filter width minus one byte, so every window of a text is covered.
Max pooling detects a single bad passage, and mean pooling measures how much of the text is similar.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.llm.arrays import lengths_to_offsets, ranges, lengths_to_row_indices
from barsmith.llm.text import to_utf8_bytes, with_text_metrics
from barsmith.llm.training import sample_labelled_documents, sigmoid

FILTERS, WIDTH, STRIDE, HIDDEN = 32, 4, 128, 16

# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
_BATCH_BYTES = 1 << 20
_BATCH_ROWS, _LEARNING_RATE = 16, 0.02


class ByteNetwork(NamedTuple):
    """The network's parameters. `filters[k, byte]` holds the weights for a byte at offset k."""

    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = split_into_chunks(texts)
        features = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        return sigmoid(self._combine(features.astype(np.float64), counts)[2])

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Return the gradient of the documents' mean logistic loss."""
        max_positions = np.concatenate(
            [self._convolve(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        filter_ids = np.arange(FILTERS)
        window_bytes = [
            np.take_along_axis(chunks, max_positions + k, axis=1) for k in range(WIDTH)
        ]
        features = sum(
            self.filters[k][window_bytes[k], filter_ids] for k in range(WIDTH)
        )
        hidden, pooled, logits = self._combine(features, counts)

        rows = lengths_to_row_indices(counts)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        is_max = (hidden == pooled[rows, :HIDDEN]).astype(np.float32)
        max_weights = (
            is_max / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])[rows]
        )
        dlogit_dhidden = (
            self.output[:HIDDEN] * max_weights
            + self.output[HIDDEN:] / counts[rows, None]
        )
        grad_hidden = grad_logits[rows, None] * dlogit_dhidden * (hidden > 0)
        grad_features = (grad_hidden @ self.dense.T).ravel()
        flat_indices = [
            (values.astype(np.intp) * FILTERS + filter_ids).ravel()
            for values in window_bytes
        ]
        grad_filters = np.stack(
            [
                np.bincount(indices, grad_features, 256 * FILTERS)
                for indices in flat_indices
            ]
        )
        return ByteNetwork(
            grad_filters.reshape(self.filters.shape),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return activations indexed by position, chunk and filter."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        activations = self.filters[0].take(columns[:STRIDE], axis=0)
        for k in range(1, WIDTH):
            activations += self.filters[k].take(columns[k : k + STRIDE], axis=0)
        return activations

    def _combine(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden = np.maximum(features @ self.dense + self.dense_bias, 0)
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(hidden, starts) / counts[:, None]
        pooled = np.hstack([np.maximum.reduceat(hidden, starts), means])
        return hidden, pooled, pooled @ self.output + self.output_bias


def fit_byte_network(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = 400,
) -> ByteNetwork:
    """Fit the network to `label` (1 is good) on up to `max_rows` documents and `max_bytes` of text.

    Training is deterministic and runs `steps` Adam steps on class-balanced batches. With only one
    class, the network predicts the smoothed class prior for every text; with no labels, 0.5.
    """
    texts, targets = sample_labelled_documents(documents, labels, max_rows, max_bytes)
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)).astype(np.float32),
        np.full(HIDDEN, 0.1, np.float32),
        np.zeros(2 * HIDDEN, np.float32),
        np.zeros(1, np.float32),
    )
    negatives, positives = (np.flatnonzero(targets == label) for label in (0, 1))
    if len(negatives) and len(positives):
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            rows = np.concatenate(
                [
                    rng.choice(indices, _BATCH_ROWS // 2)
                    for indices in (negatives, positives)
                ]
            )
            gradient = network.gradient(
                *split_into_chunks(texts.take(rows)), targets[rows]
            )
            step_size = _LEARNING_RATE * (1 - step / (steps + 1))
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, grad, m, v in zip(
                network, gradient, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
    # Add the prior log-odds to correct for training on class-balanced batches.
    network.output_bias[0] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return network


def classify_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability that `text` is good) and `predicted` (1 if >= `threshold`).

    Existing columns with these names are overwritten. A null text is scored as empty, which is one
    chunk of padding; a long text just has more chunks. Rows are scored independently, without a
    shuffle, so duplicates are preserved and empty input returns an empty DataFrame.
    """
    scored = with_text_metrics(
        documents,
        "text",
        lambda texts: [network.probability(texts)],
        "score double",
        _BATCH_BYTES,
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping byte chunks that cover the texts, and the chunk count per text.

    A text's last chunk is aligned to the end of the text, so only short texts need padding.
    """
    data, lengths = to_utf8_bytes(texts)
    chunk_size = STRIDE + WIDTH - 1
    last_starts = np.maximum(lengths - chunk_size, 0)
    counts = -(-last_starts // STRIDE) + 1
    rows = lengths_to_row_indices(counts)
    starts = np.minimum(
        ranges(np.zeros_like(counts), counts) * STRIDE, last_starts[rows]
    )
    windows = sliding_window_view(
        np.append(data, np.zeros(chunk_size, np.uint8)), chunk_size
    )
    chunks = windows[lengths_to_offsets(lengths)[rows] + starts]
    short_indices = np.flatnonzero(lengths[rows] < chunk_size)
    padding_mask = np.arange(chunk_size) >= lengths[rows[short_indices], None]
    chunks[short_indices] = np.where(padding_mask, _PADDING_BYTE, chunks[short_indices])
    return chunks, counts


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[i : i + _CHUNKS_PER_BATCH]
        for i in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]
