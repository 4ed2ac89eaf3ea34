from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm import quality_network
from barsmith.llm.quality_network import (
    ByteNetwork,
    classify_quality,
    split_into_chunks,
    fit_byte_network,
)
from barsmith.llm.quality_rules import apply_quality_rules, fit_ngram_regression
from barsmith.llm.training import PlattCalibration, sample_labelled_documents, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    junk,
    make_labelled_texts,
    prose,
    table,
    split_words,
)
from tests.support import get_physical_plan

TEXTS, LABELS = make_labelled_texts(300)
NUM_TRAINING_DOCS = 200
LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def training(spark):
    return make_documents(spark, TEXTS), table(
        spark, list(enumerate(LABELS[:NUM_TRAINING_DOCS])), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def regression(training):
    return fit_ngram_regression(*training)


@pytest.fixture(scope="module")
def network(training):
    return fit_byte_network(*training, steps=120)


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark, regression):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS * 2 + TEXTS[:30] + [prose(rng, 100_000)] + [""] * 5000
    texts += ["".join(rng.choices("ab \n", k=length)) for length in range(80)]
    for row in apply_quality_rules(make_documents(spark, texts), regression).collect():
        assert tuple(row[2:7]) == compute_reference_counts(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.probability >= 0.5)


def test_values_at_threshold_pass(spark, regression):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    scored_rows = collect_sorted_by_id(
        apply_quality_rules(
            make_documents(spark, list(map(" ".join, texts))), regression
        )
    )
    assert [row.base_failed for row in scored_rows] == [False, True, False, True]


def test_both_models_classify_held_out_documents_correctly(
    training, regression, network
):
    held_out_df = training[0].filter(f"doc_id >= {NUM_TRAINING_DOCS}")
    scored_rows = collect_sorted_by_id(
        classify_quality(apply_quality_rules(held_out_df, regression), network)
    )
    assert [int(row.kept) for row in scored_rows] == LABELS[NUM_TRAINING_DOCS:]
    assert [row.predicted for row in scored_rows] == LABELS[NUM_TRAINING_DOCS:]


def test_filter_evaluates_udf_once_without_shuffle(training, regression):
    plan = get_physical_plan(
        apply_quality_rules(training[0], regression).filter("kept")
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan


def test_network_does_not_truncate_long_text(spark, network):
    rng = random.Random(4)
    clean_text = prose(rng, 50_000)
    scored_rows = collect_sorted_by_id(
        classify_quality(
            make_documents(spark, [clean_text, f"{clean_text} {junk(rng, 60)}"]),
            network,
        )
    )
    assert scored_rows[0].score > scored_rows[1].score


def test_chunks_cover_every_sliding_window():
    rng = random.Random(5)
    for length in [4, 130, 131, 132, 259, 260, 1000]:
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        chunks = [
            chunk.tobytes() for chunk in split_into_chunks(pa.array(["", text]))[0]
        ]
        for offset in range(length - quality_network.WIDTH + 1):
            assert any(
                text[offset : offset + quality_network.WIDTH].encode() in chunk
                for chunk in chunks
            )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    texts = pa.array(TEXTS[:4] + [""])
    labels = np.array([1, 0, 1, 0, 1])
    params, direction = (
        [rng.normal(0, 0.2, param.shape) for param in network] for _ in range(2)
    )

    def compute_loss(step: float) -> float:
        perturbed = ByteNetwork(
            *(param + step * delta for param, delta in zip(params, direction))
        )
        return -np.log(np.abs(1 - labels - perturbed.probability(texts))).mean()

    gradient = ByteNetwork(*params).gradient(*split_into_chunks(texts), labels)
    directional_derivative = sum(
        (grad * delta).sum() for grad, delta in zip(gradient, direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-8) - compute_loss(-1e-8)) / 2e-8, rel=1e-4
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, regression, network):
    rows = [(None, text, "old", "old", "mine") for text in EDGE_CASE_TEXTS * 2]
    df = table(
        spark, rows, "doc_id long, text string, score string, kept string, note string"
    )
    scored_rows = classify_quality(
        apply_quality_rules(df, regression), network
    ).collect()
    assert [row.text for row in scored_rows] == EDGE_CASE_TEXTS * 2
    assert all(
        0 <= row.score <= 1 and row.kept is False and row.note == "mine"
        for row in scored_rows
    )
    assert scored_rows[0].score == pytest.approx(scored_rows[1].score)


def test_models_return_neutral_scores_without_training_labels(spark):
    empty_df = make_documents(spark, [])
    labels_df = table(spark, [(1, None), (2, 7)], LABEL_SCHEMA)
    regression = fit_ngram_regression(empty_df, labels_df)
    network = fit_byte_network(empty_df, labels_df)
    scored_df = classify_quality(
        apply_quality_rules(make_documents(spark, TEXTS[:1]), regression), network
    )
    assert tuple(scored_df.select("probability", "score", "predicted").first()) == (
        0.5,
        0.5,
        1,
    )
    assert (
        classify_quality(apply_quality_rules(empty_df, regression), network).collect()
        == []
    )


def test_sampling_respects_limits_without_truncating_texts(training):
    texts, labels = sample_labelled_documents(*training, max_rows=50, max_bytes=20_000)
    assert 10 < len(texts) < 50
    assert sum(len(text.encode()) for text in texts.to_pylist()) <= 20_000
    assert [LABELS[TEXTS.index(text)] for text in texts.to_pylist()] == labels.tolist()


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.01, 50_000)
    labels = (rng.random(50_000) < sigmoid(200 * margins - 1)).astype(int)
    assert PlattCalibration.fit(margins, labels) == pytest.approx((200, -1), rel=0.05)
