from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from barsmith.llm.language_model import score_with_corpus_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    ascii_lower,
    prose,
    table,
    split_words,
)

END, PRIOR = None, 3.0


def brute_force_scores(texts: list[str | None], order: int) -> list[tuple]:
    """Compute reference scores from the smoothing formula, holding out every third document."""
    sequences = [(END, *split_words(ascii_lower(text)), END) for text in texts]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (sequence for doc_id, sequence in enumerate(sequences) if doc_id % 3):
        for index in range(1, len(tokens)):
            for start in range(max(0, index - order + 1), index + 1):
                ngram_counts[tokens[start : index + 1]] += 1
                context_counts[tokens[start:index]] += 1
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def smoothed_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / unigram_denominator
        return (ngram_counts[ngram] + PRIOR * smoothed_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + PRIOR
        )

    def score_tokens(tokens: tuple, ngram_order: int) -> float:
        windows = (
            tokens[max(0, stop - ngram_order) : stop]
            for stop in range(2, len(tokens) + 1)
        )
        return sum(math.log10(smoothed_probability(window)) for window in windows)

    return [
        (
            doc_id,
            doc_id % 3 == 0,
            len(tokens) - 1,
            sum(ngram_counts[(token,)] > 0 for token in tokens[1:]),
            context_counts[()],
            pytest.approx(score_tokens(tokens, 1), rel=1e-9),
            pytest.approx(score_tokens(tokens, order), rel=1e-9),
        )
        for doc_id, tokens in enumerate(sequences)
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (2, 100), (3, 5), (4, 3)])
def test_automaton_scores_match_smoothing_formula(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr("barsmith.llm.word_blocks.SHARD_KEYS", 5000)
    monkeypatch.setattr("barsmith.llm.word_blocks.MAX_FAN_OUT", fan_out)
    rng = random.Random(order)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)] + EDGE_CASE_TEXTS * 2
    texts += [" ".join(rng.choices("abC", k=length)) for length in [*range(30), 20_000]]
    is_training = col("doc_id") % 3 != 0
    scored_df = score_with_corpus_model(
        make_documents(spark, texts), is_training, order, PRIOR, 8000
    )
    assert list(map(tuple, collect_sorted_by_id(scored_df))) == brute_force_scores(
        texts, order
    )


def test_word_order_seen_in_training_scores_higher(spark):
    texts = ["the cat sat on the mat", "mat the on sat cat the"] + [
        "the cat sat on the mat"
    ] * 50
    scored_df = score_with_corpus_model(make_documents(spark, texts), col("doc_id") > 1)
    original, shuffled = collect_sorted_by_id(scored_df)[:2]
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


def test_scores_duplicate_and_null_rows_with_empty_training_set(spark):
    rows = [(1, "a b", 7), (1, "a b", 7), (None, None, None)]
    df = table(spark, rows, "doc_id long, text string, score int")
    scored_rows = collect_sorted_by_id(score_with_corpus_model(df, col("score") < 0))
    expected_duplicate = (1, True, 3, 0, 0, 0, 0)
    expected_null = (None, True, 1, 0, 0, 0, 0)
    assert list(map(tuple, scored_rows)) == [
        expected_duplicate,
        expected_duplicate,
        expected_null,
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_with_corpus_model(make_documents(spark, []), lit(True)).count() == 0
