"""Quality rules: exact length and repetition counts, then a hashed n-gram logistic regression.

A text's features are the sets of its word 1- and 2-grams and character 3- and 4-grams, hashed into
a fixed-size vector and scaled to unit length. Scoring a corpus takes one pass and no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.llm.arrays import (
    row_sums,
    lengths_to_row_indices,
    sorted_distinct,
    full_window_mask,
    hash_windows,
)
from barsmith.llm.text import (
    TokenizedTexts,
    to_code_points,
    hash_strings,
    slice_by_bytes,
    split_words,
    with_text_metrics,
)
from barsmith.llm.training import PlattCalibration, sample_labelled_documents, sigmoid

FEATURE_BITS = 18
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (3, 4)
REPETITION_NGRAM_SIZE = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)
# Small enough to fit in the CPU cache, and to pack a row index and a feature index into 32 bits.
_BATCH_BYTES = 256 << 10
_FOLDS, _EPOCHS, _LEARNING_RATE = 3, 6, 4.0


class QualityThresholds(NamedTuple):
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


class NgramRegression(NamedTuple):
    """Hashed n-gram weights, and the Platt calibration that maps margins to probabilities."""

    weights: np.ndarray
    calibration: PlattCalibration

    def probability(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        features, counts = _extract_features(texts, words)
        margins = row_sums(self.weights[features], counts) / np.sqrt(
            np.maximum(counts, 1)
        )
        return self.calibration.probability(margins)


def fit_ngram_regression(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 12 << 20,
) -> NgramRegression:
    """Fit the model to `label` (1 is good) on up to `max_rows` documents and `max_bytes` of text.

    The weights are averaged over three cross-validation fits, and calibrated on the out-of-fold
    margins. With no labels, the model predicts 0.5 for every text.
    """
    texts, targets = sample_labelled_documents(documents, labels, max_rows, max_bytes)
    doc_features = []
    for batch in slice_by_bytes(texts, _BATCH_BYTES):
        features, counts = _extract_features(batch, split_words(batch))
        doc_features += np.split(features, np.cumsum(counts)[:-1])

    # Stratify the folds by assigning rows round-robin in label order.
    folds = np.argsort(np.argsort(targets, kind="stable")) % _FOLDS
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    margins = np.zeros(len(doc_features))
    for fold in range(_FOLDS):
        fold_weights = _fit_sgd(doc_features, targets, np.flatnonzero(folds != fold))
        for row in np.flatnonzero(folds == fold):
            margins[row] = fold_weights[doc_features[row]].sum() / np.sqrt(
                max(len(doc_features[row]), 1)
            )
        weights += fold_weights / _FOLDS
    return NgramRegression(weights, PlattCalibration.fit(margins, targets))


def apply_quality_rules(
    documents: DataFrame,
    model: NgramRegression,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the full `text` of every row and add these columns, overwriting them if present.

    - `n_words`, `word_chars`: the number of words, and their total length in code points.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a word 3-gram that repeats in the text.
    - `probability`: the model's calibrated probability that the text is good.
    - `base_failed`: the text is too short or too repetitive. `kept`: it passes all thresholds.

    A null or empty text has all counts 0 and fails as too short. Thresholds are inclusive. Rows are
    evaluated independently, so duplicates are preserved and empty input returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        char_counts = pc.utf8_length(words.vocabulary).to_numpy()
        symbol_counts = pc.count_substring_regex(
            words.vocabulary, "[#*$%&|<>]"
        ).to_numpy()
        return [
            words.lengths,
            row_sums(char_counts[words.ids], words.lengths),
            row_sums(symbol_counts[words.ids], words.lengths),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
            model.probability(texts, words),
        ]

    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    model_passed = col("probability") >= thresholds.min_probability
    scored = with_text_metrics(
        documents, "text", compute_metrics, _METRICS_SCHEMA, _BATCH_BYTES
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & model_passed}
    )


def _extract_features(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, and the feature count per text."""
    word_hashes = hash_strings(words.vocabulary.to_pylist())[words.ids]
    ngram_sources = (
        (word_hashes, words.lengths, WORD_NGRAM_SIZES),
        (*to_code_points(texts), CHAR_NGRAM_SIZES),
    )
    keys = []
    for values, lengths, ngram_sizes in ngram_sources:
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
        )
        for size in ngram_sizes:
            features = hash_windows(values, size) >> np.uint64(64 - FEATURE_BITS)
            keys.append(
                (row_bits | features.astype(np.uint32))[full_window_mask(lengths, size)]
            )
    distinct_keys = sorted_distinct(np.concatenate(keys))
    starts = np.searchsorted(
        distinct_keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return distinct_keys & np.uint32((1 << FEATURE_BITS) - 1), np.diff(starts)


def _fit_sgd(
    doc_features: list[np.ndarray], targets: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Minimise the logistic loss on the training rows by stochastic gradient descent."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(train_indices):
            features = doc_features[row].astype(np.intp)
            scale = max(len(features), 1) ** -0.5
            active_weights = weights[features]
            error = sigmoid(active_weights.sum() * scale) - targets[row]
            weights[features] = active_weights - np.float32(
                _LEARNING_RATE * error * scale
            )
    return weights


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten().dictionary_encode()
    counts = pc.list_value_length(doc_lines).to_numpy()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    is_duplicate = pd.Index(
        lengths_to_row_indices(counts) * len(lines.dictionary) + line_ids
    ).duplicated()
    return row_sums(is_duplicate & has_word[line_ids], counts)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(full_window_mask(words.lengths, REPETITION_NGRAM_SIZE))
    # Factorise after each word to get exact n-gram ids; hashes could collide.
    ngram_ids = lengths_to_row_indices(words.lengths)[starts]
    for offset in range(REPETITION_NGRAM_SIZE):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPETITION_NGRAM_SIZE):
        covered[repeated_starts + offset] = True
    return row_sums(covered, words.lengths)
