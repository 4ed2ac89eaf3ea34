from __future__ import annotations

import math

import numpy as np
import pytest

from barsmith.llm.multi_index import (
    iter_cells_by_distance,
    fit_multi_index,
    find_nearest_neighbours,
)
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>"


def search(vectors, queries, **options) -> dict[int, list]:
    neighbours = {}
    rows = find_nearest_neighbours(
        vectors, queries, fit_multi_index(vectors), **options
    ).collect()
    for row in sorted(rows):
        neighbours.setdefault(row.query_id, []).append(row)
    return neighbours


def test_yields_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    first_dists = rng.integers(0, 5, 7)
    second_dists = rng.integers(0, 5, 4)
    cells = list(iter_cells_by_distance(first_dists, second_dists))
    assert len(cells) == len(set(cells)) == 28
    assert [first_dists[i] + second_dists[j] for i, j in cells] == sorted(
        np.add.outer(first_dists, second_dists).ravel()
    )


def test_recall_and_scores_against_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + rng.normal(
        0, 0.6, (3000, 16)
    )
    vectors = table(spark, list(enumerate(points.tolist())), SCHEMA)
    index = fit_multi_index(vectors)
    assert index.probes < len(index.first) * len(index.second) / 3

    neighbours = search(vectors, vectors.filter("vec_id % 20 = 0"), task_rows=100)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query_id in range(0, 3000, 20):
        cosines = unit_vectors @ unit_vectors[query_id]
        ids = [row.vec_id for row in neighbours[query_id]]
        assert [row.rank for row in neighbours[query_id]] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbours[query_id]] == pytest.approx(
            cosines[ids], abs=1e-14
        )
        hits += len(set(ids) & set(np.argsort(-cosines)[1:6]))
    assert hits / 750 >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 9))
    points[::3] = points[0]
    vectors = table(spark, list(enumerate(points.tolist())), SCHEMA)
    neighbours = search(vectors, vectors.filter("vec_id IN (6, 600)"), task_rows=40)
    assert [row.vec_id for row in neighbours[6]] == [0, 3, 9, 12, 15]
    assert [row.vec_id for row in neighbours[600]] == [0, 3, 6, 9, 12]


def test_invalid_vectors_are_excluded(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    valid_rows = [(20, [1e300, 0.0]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    vectors = table(
        spark, [*enumerate(invalid_embeddings), *valid_rows, (None, [1.0, 0.0])], SCHEMA
    )
    vectors = vectors.selectExpr("*", "'x' AS score", "1 AS first", "2 AS id")
    neighbours = search(vectors, vectors)
    assert {
        query_id: [row.vec_id for row in rows] for query_id, rows in neighbours.items()
    } == {
        20: [21, 21],
        21: [20],
    }
    assert neighbours[21][0].score == pytest.approx(math.sqrt(0.5))


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = table(spark, rows, SCHEMA)
    assert search(vectors, vectors) == {}
