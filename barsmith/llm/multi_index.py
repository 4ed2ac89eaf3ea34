"""Cosine nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is its cell.
A query uses a heap to probe cells in order of summed distance, and the entries in those cells are
reranked by exact cosine similarity. The number of probes is calibrated against brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from barsmith.llm.arrays import run_start_mask
from barsmith.workspace import materialize, temporary_table

MAX_CENTROIDS = 512

_ENTRIES_PER_CELL = 32
_CALIBRATION_QUERIES = 400
_ROWS_PER_BATCH = 512
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


class MultiIndex(NamedTuple):
    """The centroids for each vector half, and the number of cells to probe per query."""

    first: np.ndarray
    second: np.ndarray
    probes: int

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the unit vectors to its centroids."""
        first_half, second_half = np.hsplit(
            _l2_normalize(vectors), [self.first.shape[1]]
        )
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield centroid pairs in order of summed distance, without building the full cross product."""
    rows, columns = (
        np.argsort(dists, kind="stable").tolist()
        for dists in (first_dists, second_dists)
    )
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row], columns[column]
        if column + 1 < len(column_dists):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def fit_multi_index(
    vectors: DataFrame, k: int = 5, recall: float = 0.97, sample_rows: int = 20_000
) -> MultiIndex:
    """Fit the centroids on at most `sample_rows` vectors of the most common dimension.

    The number of probes is chosen to reach the target `recall` of the true `k` nearest neighbours,
    computed by brute force within the sample.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(size("vector").alias("dimension")).count()
    most_common = dimension_counts.orderBy(desc("count"), "dimension").first()
    if most_common is None:
        return MultiIndex(np.zeros((1, 0)), np.zeros((1, 0)), 1)
    dimension, num_vectors = most_common
    sample_hash = xxhash64("id", "vector")
    sampled = valid_vectors.filter(size("vector") == dimension)
    sampled = sampled.filter(pmod(sample_hash, lit(num_vectors)) < 2 * sample_rows)
    table = sampled.distinct().orderBy(sample_hash).limit(sample_rows).toArrow()
    if not len(table):
        return MultiIndex(*np.hsplit(np.zeros((1, dimension)), [dimension // 2]), 1)

    rng = np.random.default_rng(0)
    sample = rng.permutation(
        np.unique(_l2_normalize(_to_scaled_matrix(table["vector"])), axis=0)
    )
    num_centroids = min(
        math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
    )
    halves = np.hsplit(sample, [dimension // 2])
    index = MultiIndex(*(_fit_k_means(half, num_centroids) for half in halves), 1)
    return index._replace(probes=_estimate_probes_for_recall(index, sample, k, recall))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    index: MultiIndex,
    k: int = 5,
    task_rows: int = 8192,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's approximate top `k` matches.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. The score is cosine
    similarity in double precision, with ties broken by the smaller id. A query never matches its
    own id, and keeps probing until it has `k` entries or runs out of cells. Rows are dropped if
    the id is null, or if the vector is null, zero, non-finite, contains nulls or does not match
    the index dimension. Duplicate entries count separately, queries are deduplicated by id, and
    the result is empty if either input is empty.

    To handle skew, the entries and queries for each first-half centroid are both salted into
    buckets of about `task_rows` rows, so a hot cell is spread across tasks.
    """
    entries = _filter_valid_vectors(vectors).filter(size("vector") == index.dimension)
    valid_queries = _filter_valid_vectors(queries).filter(
        size("vector") == index.dimension
    )
    valid_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))

    def rerank(probe_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        return _rerank(probe_table, entry_table, k)

    with temporary_table(_assign_cells(entries, index), "multi-index") as entries:
        cells = entries.groupBy("first", "second").count().toArrow()
        cell_sizes = np.zeros((len(index.first), len(index.second)), np.int64)
        cell_sizes[cells["first"].to_numpy(), cells["second"].to_numpy()] = cells[
            "count"
        ].to_numpy()

        with temporary_table(
            _plan_probes(valid_queries, index, cell_sizes, k), "visits"
        ) as probes:
            query_counts = dict(probes.groupBy("first").count().collect())
            entry_buckets = _num_salt_buckets(
                cell_sizes.sum(axis=1).tolist(), task_rows
            )
            query_buckets = _num_salt_buckets(
                [query_counts.get(i, 0) for i in range(len(cell_sizes))], task_rows
            )
            probes = probes.select(
                "*",
                _hash_salt(query_buckets).alias("block"),
                _explode_salts(entry_buckets).alias("slice"),
            )
            entries = entries.select(
                "*",
                _hash_salt(entry_buckets).alias("slice"),
                _explode_salts(query_buckets).alias("block"),
            )
            group_keys = ("first", "slice", "block")
            cogrouped = probes.groupBy(*group_keys).cogroup(
                entries.groupBy(*group_keys)
            )
            candidates = cogrouped.applyInArrow(rerank, _NEIGHBOURS_SCHEMA)

            rank_window = Window.partitionBy("query_id").orderBy(
                desc("score"), "vec_id"
            )
            rank = row_number().over(rank_window).alias("rank")
            ranked = candidates.select("query_id", rank, "vec_id", "score")
            return materialize(ranked.filter(col("rank") <= k), "neighbours")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return df.toDF("id", "vector").filter(
        col("id").isNotNull() & is_finite & is_nonzero
    )


def _num_salt_buckets(rows_per_centroid: list[int], task_rows: int) -> Column:
    bucket_counts = lit(
        [max(1, math.ceil(num_rows / task_rows)) for num_rows in rows_per_centroid]
    )
    return bucket_counts[col("first")]


def _hash_salt(num_buckets: Column) -> Column:
    return pmod(F.hash("id"), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _assign_cells(entries: DataFrame, index: MultiIndex) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, dists in zip(
                ("first", "second"), index.distances(_to_scaled_matrix(batch["vector"]))
            ):
                batch = batch.append_column(
                    name, pa.array(dists.argmin(axis=1), pa.int32())
                )
            yield batch

    return entries.mapInArrow(
        assign_partition, "id long, vector array<double>, first int, second int"
    )


def _plan_probes(
    queries: DataFrame, index: MultiIndex, cell_sizes: np.ndarray, k: int
) -> DataFrame:
    """Return one row per query and first-half centroid, with the second-half centroids to probe."""

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        for batch in batches:
            for row, dists in enumerate(
                zip(*index.distances(_to_scaled_matrix(batch["vector"])))
            ):
                probed_cells, num_candidates = {}, 0
                for step, (first, second) in enumerate(iter_cells_by_distance(*dists)):
                    if step >= index.probes and num_candidates > k:
                        break
                    if sizes[first][second]:
                        probed_cells.setdefault(first, []).append(second)
                        num_candidates += sizes[first][second]
                probes = batch.take(np.full(len(probed_cells), row))
                probes = probes.append_column(
                    "first", pa.array(probed_cells, pa.int32())
                )
                second_ids = pa.array(probed_cells.values(), pa.list_(pa.int32()))
                yield probes.append_column("seconds", second_ids)

    return queries.mapInArrow(
        plan_partition, "id long, vector array<double>, first int, seconds array<int>"
    )


def _rerank(probe_table: pa.Table, entry_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` entries from its probed cells, by exact cosine similarity."""
    query_ids = probe_table["id"].to_numpy()
    best_scores = np.full((len(probe_table), k), -np.inf)
    best_ids = np.zeros((len(probe_table), k), np.int64)
    if len(probe_table) and len(entry_table):
        entry_table = entry_table.sort_by("second")
        second_ids = probe_table["seconds"].combine_chunks()
        entry_ids = entry_table["id"].to_numpy()
        cells = entry_table["second"].to_numpy()
        queries = _to_scaled_matrix(probe_table["vector"])
        entries = _to_scaled_matrix(entry_table["vector"])
        query_norms, entry_norms = (
            np.linalg.norm(matrix, axis=1) for matrix in (queries, entries)
        )
        probed_cells = second_ids.flatten().to_numpy()
        probe_rows = second_ids.value_parent_indices().to_numpy()
        starts = np.flatnonzero(
            run_start_mask(cells) | (np.arange(len(cells)) % _ROWS_PER_BATCH == 0)
        )
        for batch in map(slice, starts, [*starts[1:], len(cells)]):
            query_rows = probe_rows[probed_cells == cells[batch.start]]
            # Unlike a BLAS product, einsum scores identical vectors equally regardless of position.
            scores = np.einsum("qd,ed->qe", queries[query_rows], entries[batch])
            scores /= np.outer(query_norms[query_rows], entry_norms[batch])
            scores[query_ids[query_rows, None] == entry_ids[batch]] = -np.inf
            can_improve = scores.max(axis=1) >= best_scores[query_rows, -1]
            query_rows = query_rows[can_improve]
            scores = scores[can_improve]
            candidate_ids = np.hstack(
                [best_ids[query_rows], np.broadcast_to(entry_ids[batch], scores.shape)]
            )
            scores = np.hstack([best_scores[query_rows], scores])
            top_k = np.lexsort((candidate_ids, -scores))[:, :k]
            best_ids[query_rows] = np.take_along_axis(candidate_ids, top_k, axis=1)
            best_scores[query_rows] = np.take_along_axis(scores, top_k, axis=1)
    found = np.isfinite(best_scores)
    columns = [query_ids[found.nonzero()[0]], best_ids[found], best_scores[found]]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _estimate_probes_for_recall(
    index: MultiIndex, sample: np.ndarray, k: int, recall: float
) -> int:
    first_dists, second_dists = index.distances(sample)
    first_ids = first_dists.argmin(axis=1)
    second_ids = second_dists.argmin(axis=1)
    probe_counts = [1]
    for query in range(min(len(sample), _CALIBRATION_QUERIES)):
        nearest = np.argsort(-(sample @ sample[query]))[1 : k + 1]
        cell_dists = np.add.outer(first_dists[query], second_dists[query])
        probe_counts += [
            (cell_dists <= cell_dists[first_ids[row], second_ids[row]]).sum()
            for row in nearest
        ]
    return int(np.quantile(probe_counts, recall, method="higher"))


def _fit_k_means(
    points: np.ndarray, num_centroids: int, num_iterations: int = 10
) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(num_iterations):
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        for centroid in np.unique(nearest):
            centroids[centroid] = points[nearest == centroid].mean(axis=0)
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(points).sum(axis=1, keepdims=True)
    distances += np.square(centroids).sum(axis=1)
    return distances


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors, scaling each by a power of two to avoid overflow without changing cosines."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
