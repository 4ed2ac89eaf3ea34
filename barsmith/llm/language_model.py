"""Score documents with an n-gram model of their corpus, run as a weighted backoff automaton.

Each history seen in training is a state. Each observed n-gram is an arc weighted by its smoothed
log-probability, and a failure arc leads from every state to its history without the oldest word
(Allauzen, Mohri and Roark, ACL 2003). Smoothing uses a Dirichlet prior (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)
    P(w)     = (c(w) + 1) / (N + V + 1)

The model is never pruned, so it grows with the corpus and cannot be broadcast. Instead, each block
of documents receives the corpus counts of its own n-grams and builds only the states and arcs that
its texts can reach, which gives the same scores as the full automaton. N-grams are identified
across blocks by 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.arrays import extend_hash, row_sums, run_start_mask, hash_windows
from barsmith.llm.text import hash_strings
from barsmith.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlock,
    map_blocks_with_corpus_counts,
    map_blocks,
    word_blocks,
)
from barsmith.workspace import materialize

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_ROOT_STATE = 0
_TOKENS_PER_LANE = 64


class _TokenSequence(NamedTuple):
    """A block's concatenated texts. Each text's end token is also the next text's initial history."""

    ids: np.ndarray
    lengths: np.ndarray
    counted: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: WordBlock) -> _TokenSequence:
        ids = np.insert(block.ids, np.cumsum(block.lengths), len(block.hashes))
        hashes = np.append(block.hashes, hash_strings(["end of text"]))
        return cls(
            ids, block.lengths + 1, np.repeat(block.counted, block.lengths + 1), hashes
        )

    @property
    def end(self) -> int:
        return len(self.hashes) - 1


class _Ngrams(NamedTuple):
    """A block's distinct n-grams of a single order, sorted by history and word.

    `history` and `suffix` are indices into the (n-1)-grams, identifying the n-gram without its last
    and first word, respectively.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    count: np.ndarray


class BackoffAutomaton(NamedTuple):
    """A weighted automaton with arcs sorted by `state * alphabet + word` and a failure arc per state."""

    order: int
    alphabet: int
    arc_label: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def traverse(self, tokens: np.ndarray, end_token: int) -> np.ndarray:
        """Process texts left to right and return the log10 probability of each token.

        Tokens are split into vectorized lanes. A state depends only on the last `order - 1` tokens,
        so overlapping the lanes by that many tokens gives each one the correct initial state.
        """
        overlap = self.order - 1
        num_lanes = -(-len(tokens) // _TOKENS_PER_LANE)
        padded = np.pad(
            tokens,
            (overlap, num_lanes * _TOKENS_PER_LANE - len(tokens)),
            constant_values=end_token,
        )
        states = np.full(num_lanes, _ROOT_STATE)
        weights = np.empty((overlap + _TOKENS_PER_LANE, num_lanes))
        for step in range(len(weights)):
            weights[step] = self._advance(
                states, padded[step::_TOKENS_PER_LANE][:num_lanes]
            )
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, backing off until an arc matches (always true at the root)."""
        weights = np.zeros(len(states))
        pending = np.argsort(states)
        while len(pending):
            labels = states[pending] * self.alphabet + words[pending]
            arcs = np.searchsorted(self.arc_label, labels, "right") - 1
            has_arc = self.arc_label[arcs] == labels
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights


def score_with_corpus_model(
    documents: DataFrame,
    training: Column,
    order: int = 2,
    prior: float = 2000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the documents where `training` is true, and score every document.

    Tokens are the lowercased words of the full `text`, plus one end token. Each output row has:

    - `doc_id`, and `held_out`, which is true if `training` was false or null.
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (N in the module docstring).
    - `score`, the text's log10 probability, and `base_score`, its unigram log10 probability.

    Null or empty text is a single end token. Duplicate rows are counted and scored separately, and
    ids may be null or duplicated. With no training rows, all scores are 0. Empty input gives empty
    output. Other columns are ignored. `block_bytes` bounds task memory without changing results.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")

    def count_block_ngrams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        ngram_tables = _count_ngrams(_TokenSequence.of(block), order)
        keys = np.concatenate([table.key for table in ngram_tables])
        sort_indices = np.argsort(keys)
        return (
            keys[sort_indices],
            np.concatenate([table.count for table in ngram_tables])[sort_indices],
        )

    with word_blocks(documents, training, block_bytes) as blocks:
        train_tokens, vocab_size = _count_training_tokens(blocks)
        normalizer = train_tokens + vocab_size + 1

        def score_block(block: WordBlock, corpus_counts: np.ndarray) -> pa.Table:
            tokens = _TokenSequence.of(block)
            ngram_tables = _with_corpus_counts(
                _count_ngrams(tokens, order), corpus_counts
            )
            unigram_counts = ngram_tables[0].count
            log_probs = _build_automaton(ngram_tables, normalizer, prior).traverse(
                tokens.ids, tokens.end
            )
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": ~block.counted,
                    "n_tokens": tokens.lengths,
                    "n_known": row_sums(
                        (unigram_counts > 0)[tokens.ids], tokens.lengths
                    ),
                    "train_tokens": np.full(len(block.lengths), train_tokens),
                    "base_score": row_sums(
                        np.log10((unigram_counts + 1) / normalizer)[tokens.ids],
                        tokens.lengths,
                    ),
                    "score": row_sums(log_probs, tokens.lengths),
                }
            )

        scores = map_blocks_with_corpus_counts(
            blocks, count_block_ngrams, score_block, _SCORES_SCHEMA, max(1, order - 1)
        )
        return materialize(scores, "language-model-scores")


def _count_training_tokens(blocks: DataFrame) -> tuple[int, int]:
    """Return the total token count and vocabulary size of the training set."""

    def count_words(_: int, block: WordBlock) -> pa.RecordBatch:
        (unigrams,) = _count_ngrams(_TokenSequence.of(block), 1)
        return pa.record_batch(
            {"word": unigrams.key.view(np.int64), "seen": unigrams.count}
        )

    block_counts = map_blocks(blocks, count_words, "word long, seen int").filter(
        "seen > 0"
    )
    word_counts = block_counts.groupBy("word").agg(F.sum("seen").alias("seen"))
    total_tokens, vocab_size = word_counts.agg(F.sum("seen"), F.count("*")).first()
    return total_tokens or 0, vocab_size


def _count_ngrams(tokens: _TokenSequence, order: int) -> list[_Ngrams]:
    """Return a block's n-grams of each order, with their counts in its training texts."""
    vocab_size = len(tokens.hashes)
    root_indices = np.zeros(vocab_size, np.int32)
    counts = np.bincount(tokens.ids[tokens.counted], minlength=vocab_size).astype(
        np.int32
    )
    key = hash_windows(tokens.hashes, 1)
    ngram_tables = [
        _Ngrams(root_indices, np.arange(vocab_size), root_indices, key, counts)
    ]

    ngram_ending_at = tokens.ids
    has_history = np.ones(len(tokens.ids), bool)
    for _ in range(1, order):
        positions = np.flatnonzero(has_history).astype(np.int32)
        labels = (
            ngram_ending_at[positions - 1].astype(np.int64) * vocab_size
            + tokens.ids[positions]
        )
        positions = positions[np.argsort(labels)]
        labels.sort()
        is_first = run_start_mask(labels)
        ngram_ids = np.cumsum(is_first, dtype=np.int32) - 1
        unique_positions = positions[is_first]
        history = ngram_ending_at[unique_positions - 1]
        word = tokens.ids[unique_positions]
        key = extend_hash(ngram_tables[-1].key[history], tokens.hashes[word])
        counts = np.bincount(
            ngram_ids[tokens.counted[positions]], minlength=len(key)
        ).astype(np.int32)
        ngram_tables.append(
            _Ngrams(history, word, ngram_ending_at[unique_positions], key, counts)
        )

        ngram_ending_at = np.zeros_like(tokens.ids)
        ngram_ending_at[positions] = ngram_ids
        # Histories must not cross document boundaries.
        has_history = np.roll(has_history & (tokens.ids != tokens.end), 1)
    return ngram_tables


def _with_corpus_counts(
    ngram_tables: list[_Ngrams], corpus_counts: np.ndarray
) -> list[_Ngrams]:
    """Replace the block's counts with `corpus_counts`, which must be sorted by n-gram key."""
    counts = np.empty_like(corpus_counts)
    counts[np.argsort(np.concatenate([table.key for table in ngram_tables]))] = (
        corpus_counts
    )
    parts = np.split(counts, np.cumsum([len(table.key) for table in ngram_tables])[:-1])
    return [
        table._replace(count=part, key=None) for table, part in zip(ngram_tables, parts)
    ]


def _build_automaton(
    ngram_tables: list[_Ngrams], normalizer: int, prior: float
) -> BackoffAutomaton:
    """Build states for the root and lower-order n-grams, and arcs for unigrams and observed n-grams."""
    vocab_size = len(ngram_tables[0].word)
    arcs = []
    failure_arcs = [(np.zeros(1), np.full(1, _ROOT_STATE, np.int32))]
    lower_order_states = lower_order_targets = np.full(1, _ROOT_STATE, np.int32)
    next_state = 1
    for order, table in enumerate(ngram_tables, start=1):
        is_observed = table.count > 0
        if order == 1:
            probability = (table.count + 1) / normalizer
        else:
            history_counts = ngram_tables[order - 2].count[table.history]
            probability = (table.count + prior * probability[table.suffix]) / (
                history_counts + prior
            )
        labels = (
            lower_order_states[table.history].astype(np.int64) * vocab_size + table.word
        )
        targets = lower_order_targets[table.suffix]
        if order < len(ngram_tables):
            failure_arcs.append((np.log10(prior / (table.count + prior)), targets))
            lower_order_states = np.arange(
                next_state, next_state + len(is_observed), dtype=np.int32
            )
            next_state += len(is_observed)
            is_extendable = is_observed & (
                (table.word != vocab_size - 1) | (order == 1)
            )
            targets = lower_order_targets = np.where(
                is_extendable, lower_order_states, targets
            )
        is_arc = is_observed | (order == 1)
        arcs.append((labels[is_arc], np.log10(probability[is_arc]), targets[is_arc]))
    columns = (np.concatenate(parts) for parts in (*zip(*arcs), *zip(*failure_arcs)))
    return BackoffAutomaton(len(ngram_tables), vocab_size, *columns)
