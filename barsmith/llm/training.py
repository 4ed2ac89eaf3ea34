"""Shared utilities for the small classifiers: bounded sampling and probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from barsmith.llm.text import sanitize_text
from barsmith.workspace import temporary_table


class LabelledSample(NamedTuple):
    """Untruncated texts and their 0/1 labels, in a deterministic pseudo-random order."""

    texts: pa.Array
    labels: np.ndarray


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample up to `max_rows` labelled documents totalling at most `max_bytes` of text.

    `documents` has `doc_id` and `text`, and `labels` has `doc_id` and `label`. Labels other than 0
    and 1 are ignored, conflicting labels resolve to the minimum, and rows are deduplicated.
    Texts are never truncated; any text larger than an eighth of `max_bytes` is skipped.
    """
    valid_labels = labels.filter(col("label").cast("double").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min(col("label").cast("int")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample_df = texts.select(xxhash64("doc_id", "text"), sanitize_text(), "label")
    sample_df = sample_df.toDF("draw", "text", "label").filter(
        octet_length("text") <= max_bytes // 8
    )
    with temporary_table(sample_df.distinct(), "sample") as candidates:
        sizes = candidates.select("draw", octet_length("text").alias("size"))
        cumulative_bytes = F.sum("size").over(Window.orderBy("draw")).alias("filled")
        selected_df = (
            sizes.orderBy("draw").limit(max_rows).select("draw", cumulative_bytes)
        )
        selected_df = selected_df.filter(col("filled") <= max_bytes)
        table = (
            candidates.join(broadcast(selected_df), "draw", "semi")
            .toArrow()
            .sort_by("draw")
        )
    return LabelledSample(table["text"].combine_chunks(), table["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class PlattCalibration(NamedTuple):
    """Platt scaling: a logistic mapping from a model's margin to the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> PlattCalibration:
        """Fit the calibration on the margins of held-out rows.

        If either class is missing, it always predicts the smoothed positive rate (0.5 if no rows).
        """
        num_pos = int(labels.sum())
        num_neg = int((1 - labels).sum())
        params = np.array([0.0, np.log((num_pos + 1) / (num_neg + 1))])
        if not (num_pos and num_neg):
            return cls(*params)
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(candidate: np.ndarray) -> float:
            logits = inputs @ candidate
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        for _ in range(30):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
            params = min(
                (params - step * scale for scale in (1, 0.5, 0.1, 0.01, 0)),
                key=log_loss,
            )
        return cls(*params)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
