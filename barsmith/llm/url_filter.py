"""Filter URLs by host and path rules, falling back to a classifier for unmatched URLs.

One character-level variable-order Markov model is fitted to accepted URLs and one to rejected URLs,
both with Witten-Bell smoothing. Their per-character log-likelihood ratio is calibrated into the
probability that a URL belongs to the accepted class.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from barsmith.llm.arrays import extend_hash, ranges, row_sums
from barsmith.llm.text import to_code_points, sanitize_text, with_text_metrics
from barsmith.llm.training import PlattCalibration, sample_labelled_documents

ALLOW, BLOCK = "allow", "block"

# Start- and end-of-URL sentinel, one past the highest Unicode code point.
_BOUNDARY_SYMBOL = 0x110000
_BATCH_BYTES = 1 << 20
_CALIBRATION_FOLDS = 4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


class _SortedLookupTable(NamedTuple):
    """Maps sorted 64-bit keys to numeric values using binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class MarkovModel(NamedTuple):
    """Discounted character probabilities and backoff weights for each context length."""

    levels: list[tuple[_SortedLookupTable, _SortedLookupTable]]

    @classmethod
    def fit(cls, urls: pa.Array, max_order: int, min_count: int) -> MarkovModel:
        """Fit on contexts of up to `max_order` characters that occur at least `min_count` times."""
        symbols, lengths = _encode_urls(urls)
        levels = []
        for positions, contexts in _iter_context_hashes(
            symbols, lengths, max_order + 1
        ):
            context_keys, inverse, totals = np.unique(
                contexts, return_inverse=True, return_counts=True
            )
            ngrams, first_idx, counts = np.unique(
                extend_hash(contexts, symbols[positions]),
                return_index=True,
                return_counts=True,
            )
            context_idx = inverse[first_idx]
            is_frequent = totals >= min_count
            if not is_frequent.any():
                break
            type_counts = np.bincount(context_idx)
            probs = counts / (totals + type_counts)[context_idx]
            backoffs = type_counts / (totals + type_counts)
            keep_mask = is_frequent[context_idx]
            levels.append(
                (
                    _SortedLookupTable(ngrams[keep_mask], probs[keep_mask]),
                    _SortedLookupTable(
                        context_keys[is_frequent], backoffs[is_frequent]
                    ),
                )
            )
        return cls(levels)

    def mean_log_likelihood(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's mean natural log-probability per symbol, including the end symbol."""
        symbols, lengths = _encode_urls(urls)
        symbol_probs = np.full(len(symbols), 1 / (_BOUNDARY_SYMBOL + 1))
        context_iter = _iter_context_hashes(symbols, lengths, len(self.levels))
        for (probs, backoffs), (positions, contexts) in zip(self.levels, context_iter):
            ngram_probs = probs.get(extend_hash(contexts, symbols[positions]), 0.0)
            symbol_probs[positions] = (
                ngram_probs + backoffs.get(contexts, 1.0) * symbol_probs[positions]
            )
        return row_sums(np.log(symbol_probs), lengths) / lengths


class UrlModel(NamedTuple):
    """Markov models of rejected and accepted URLs, with a calibrated log-likelihood ratio."""

    rejected: MarkovModel
    accepted: MarkovModel
    calibration: PlattCalibration = PlattCalibration(1.0, 0.0)

    def ratio(self, urls: pa.Array) -> np.ndarray:
        return self.accepted.mean_log_likelihood(
            urls
        ) - self.rejected.mean_log_likelihood(urls)


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, and is lowercased. Host and path
    are empty if the URL is null or has no `://`. Block rules take precedence on length ties. If no
    rule matches, `rule` and `verdict` are null. The rules are inlined into the query plan.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    best_match = coalesce(
        *(
            when(
                concat(lit("."), "host").endswith(f".{rule.host}")
                & col("path").startswith(rule.path),
                lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in ranked_rules
        ),
        lit(None).cast("array<string>"),
    )
    parsed_df = pages.withColumns({"host": host, "path": path})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    labelled_df: DataFrame,
    max_order: int = 6,
    min_count: int = 3,
    max_rows: int = 20_000,
    max_bytes: int = 2 << 20,
) -> UrlModel:
    """Train on up to `max_rows` distinct URLs with a `verdict`, totalling at most `max_bytes`.

    A quarter of the sample is held out for calibration. If the holdout lacks either verdict, every
    URL gets the holdout's smoothed allow rate as its probability (0.5 if it is empty).
    """
    training_df = labelled_df.filter(col("verdict").isNotNull()).select(
        xxhash64("url").alias("doc_id"),
        col("url").alias("text"),
        (col("verdict") == ALLOW).cast("int").alias("label"),
    )
    urls, labels = sample_labelled_documents(
        training_df, training_df, max_rows, max_bytes
    )
    held_out = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS == 0
    rejected, accepted = (
        MarkovModel.fit(
            urls.filter(~held_out & (labels == label)), max_order, min_count
        )
        for label in (0, 1)
    )
    ratios = UrlModel(rejected, accepted).ratio(urls.filter(held_out))
    return UrlModel(rejected, accepted, PlattCalibration.fit(ratios, labels[held_out]))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Set each row's `verdict` by rule; allow unmatched rows only if `probability >= threshold`.

    Adds or replaces the `match_rules` columns and the model's `ratio` and `probability`. Null URLs
    are treated as empty, and long URLs are not truncated. Rows are scored independently without a
    shuffle; duplicates are preserved and empty input yields empty output.
    """

    def score_urls(urls: pa.Array) -> list[np.ndarray]:
        ratio = model.ratio(urls)
        return [ratio, model.calibration.probability(ratio)]

    score_schema = "ratio double, probability double"
    scored_df = with_text_metrics(
        match_rules(pages, rules), "url", score_urls, score_schema, _BATCH_BYTES
    )
    model_verdict = when(col("probability") >= threshold, ALLOW).otherwise(BLOCK)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def _encode_urls(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, lengths = to_code_points(urls)
    return np.insert(code_points, np.cumsum(lengths), _BOUNDARY_SYMBOL), lengths + 1


def _iter_context_hashes(
    symbols: np.ndarray, lengths: np.ndarray, num_levels: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 0, yield the positions with enough context and their context hashes."""
    url_positions = ranges(np.zeros_like(lengths), lengths)
    positions = np.arange(len(symbols))
    contexts = np.ones(len(symbols), np.uint64)
    for order in range(num_levels):
        yield positions, contexts
        can_extend = url_positions[positions] >= order
        positions = positions[can_extend]
        contexts = extend_hash(contexts[can_extend], symbols[positions - order - 1])
