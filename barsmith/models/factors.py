"""Statistical risk factors: the principal components of standardized daily returns.

The factors are the leading eigenvectors of X'X, where X has a row per ticker and a column per day.
This Gram matrix is never materialized. In each iteration, tasks multiply a few trial vectors by it,
and the subspace is extended with the residuals of the current estimates (a block Krylov method).
Memory use per process is linear in the number of days. A final pass projects each ticker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
)

from barsmith.analytics import return_matrix
from barsmith.analytics.daily import build_return_series
from barsmith.operators.small import collect_distinct_periods
from barsmith.workspace import materialize, register_pickle_by_value

_TRIAL_VECTORS = 64
_MAX_PASSES = 100
_RESIDUAL_TOLERANCE = 1e-10

# Eigenvalues below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-12


def principal_components(
    returns: DataFrame, num_components: int = 3, min_returns: int = 30
) -> DataFrame:
    """Return the `loading` and `explained` variance ratio per ticker and leading `component`.

    Missing returns are imputed with the ticker's mean. Signs are chosen so that each component's
    loadings have a non-negative sum.
    """
    for module in (__name__, return_matrix.__name__):
        register_pickle_by_value(module)
    has_variance = array_min("returns") < array_max("returns")
    series = materialize(
        build_return_series(returns, min_returns).where(has_variance), "return-series"
    )
    calendar = np.array(collect_distinct_periods(series, explode("days")))
    projection, explained = _leading_factors(series, calendar, num_components)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = np.vstack(
                [
                    z_scores @ projection
                    for z_scores in _iter_standardized_batches(batch, calendar)
                ]
            )
            yield pd.DataFrame({"ticker": batch["ticker"], "loadings": list(loadings)})

    loadings = series.mapInPandas(project, "ticker string, loadings array<double>")
    variance_ratios = lit(explained.tolist()).cast("array<double>")
    return loadings.select(
        "ticker", posexplode("loadings").alias("index", "loading")
    ).select(
        "ticker",
        (col("index") + 1).alias("component"),
        get(variance_ratios, col("index")).alias("explained"),
        "loading",
    )


def _leading_factors(
    series: DataFrame, calendar: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the projection from rows of X to unit-norm loadings, and explained variance ratios."""
    num_days = len(calendar)
    block_size = max(_TRIAL_VECTORS, 2 * num_components)
    basis = basis_products = np.zeros((num_days, 0))
    if not num_days:
        return basis, np.zeros(0)
    directions = np.random.default_rng(0).normal(size=(num_days, 2 * block_size))
    for _ in range(_MAX_PASSES):
        trial = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        products, column_sums = _multiply_by_gram_matrix(series, calendar, trial)
        basis = np.hstack([basis, trial])
        basis_products = np.hstack([basis_products, products])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ basis_products)
        eigenvalues = eigenvalues[::-1][: 4 * block_size]
        rotation = rotation[:, ::-1][:, : 4 * block_size]
        basis = basis @ rotation
        basis_products = basis_products @ rotation
        directions = (basis_products - basis * eigenvalues)[:, :block_size]
        if (
            np.linalg.norm(directions[:, :num_components])
            <= _RESIDUAL_TOLERANCE * eigenvalues[0]
        ):
            break
    else:
        raise ArithmeticError(f"the factors did not settle in {_MAX_PASSES} passes")

    top_indices = np.flatnonzero(
        eigenvalues[:num_components] > _RANK_TOLERANCE * eigenvalues[0]
    )
    eigenvalues = eigenvalues[top_indices]
    eigenvectors = basis[:, top_indices]
    signs = np.where(column_sums @ eigenvectors < 0, -1, 1)
    # The sum of squares of a standardized series equals its length.
    (sum_of_squares,) = series.agg(F.sum(size("returns"))).first()
    return eigenvectors * signs / np.sqrt(eigenvalues), eigenvalues / sum_of_squares


def _multiply_by_gram_matrix(
    series: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X times `vectors`, and the column sums of X."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((vectors.shape[1] + 1, len(calendar)))
        for batch in batches:
            for z_scores in _iter_standardized_batches(batch, calendar):
                total[:-1] += (z_scores @ vectors).T @ z_scores
                total[-1] += z_scores.sum(axis=0)
        yield pd.DataFrame({"row": range(len(total)), "values": list(total)})

    def merge_sums(partials: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"row": partials["row"][:1], "values": [partials["values"].sum()]}
        )

    schema = "row int, values array<double>"
    summed = (
        series.mapInPandas(sum_partition, schema)
        .groupBy("row")
        .applyInPandas(merge_sums, schema)
    )
    rows = np.stack(summed.toArrow().sort_by("row")["values"].to_numpy())
    return rows[:-1].T, rows[-1]


def _iter_standardized_batches(
    series: pd.DataFrame, calendar: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows of X for these series, in batches with a bounded number of cells."""
    batch_size = max(1, return_matrix.MAX_CELLS_PER_BATCH // len(calendar))
    for start in range(0, len(series), batch_size):
        matrix = return_matrix.dense(series[start : start + batch_size], calendar)
        centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
        yield np.nan_to_num(centred / np.nanstd(matrix, axis=1, keepdims=True))
