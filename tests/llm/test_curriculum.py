from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from barsmith.llm.curriculum import (
    SamplingSchedule,
    expand_to_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from barsmith.llm.text import word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, table, split_words

SCHEMA = "doc_id long, source string, size long"
SCHEDULES = [
    SamplingSchedule(5, (3, 1)),
    SamplingSchedule(2, (1, 1)),
    SamplingSchedule(1, (0, 0, 1)),
]


def plan(df, schedules=SCHEDULES, size="size", **options):
    size = col(size) if isinstance(size, str) else size
    return plan_curriculum(
        df, assign_schedules_round_robin(df, schedules), size, **options
    )


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    sources = ["Z"] * 20 + ["a"] * 1500 + ["b"] * 300 + ["é"] * 330 + [None] * 400
    rows = [
        (doc_id, source, rng.randint(0, 40)) for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SCHEMA)


def test_sources_reach_redistributed_targets(corpus):
    rows = plan(corpus).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * len(row.positions)
    targets = compute_capped_targets(sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert targets["Z"] == 3 * sizes["Z"] and targets["é"] == 3 * sizes["é"]
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert len(row.positions) <= 3
        assert abs(sampled_sizes[row.source] - row.target) <= 20


def test_each_source_follows_its_schedule_over_time(corpus):
    samples = expand_to_training_order(plan(corpus)).collect()
    positions = [row.position for row in samples]
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] <= 1
    expected_cdfs = {
        "é": lambda t: (3 * t - t**2) / 2,
        "a": lambda t: t,
        "b": lambda t: np.maximum(2 * t - 1, 0) ** 2,
    }
    for source, cdf in expected_cdfs.items():
        sizes, source_positions = np.array(
            [(r.size, r.position) for r in samples if r.source == source]
        ).T
        assert np.cumsum(sizes) / sizes.sum() == pytest.approx(
            cdf(source_positions), abs=0.01
        )


def test_plan_is_independent_of_partitioning(corpus):
    assert collect_sorted_by_id(plan(corpus)) == collect_sorted_by_id(
        plan(corpus.repartition(5, "size"))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, None, text, "old", "mine") for text in EDGE_CASE_TEXTS * 2]
    df = table(
        spark,
        rows,
        "doc_id long, source string, text string, target string, row string",
    )
    plan_rows = plan(df, size=word_count()).collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.row, row.target) == (
            "mine",
            2 * sum(len(split_words(text)) for text in EDGE_CASE_TEXTS),
        )
        assert len(row.positions) == bool(split_words(row.text))


def test_sources_without_weight_or_size_are_not_sampled(spark):
    df = table(spark, [(0, "a", 10), (1, "b", 100), (2, "c", None)], SCHEMA)
    plan_rows = collect_sorted_by_id(
        plan(df, [SamplingSchedule(1), SamplingSchedule(0)])
    )
    assert [(row.target, len(row.positions)) for row in plan_rows] == [
        (30, 3),
        (0, 0),
        (0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert expand_to_training_order(plan(table(spark, [], SCHEMA))).collect() == []
