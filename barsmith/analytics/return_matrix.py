"""Per-task correlation of return blocks. Rows are tickers, columns are days, NaN is missing."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

RANK_DECIMALS = 9
MAX_CELLS_PER_BATCH = 2_000_000


def dense(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a dense matrix of `returns`, aligning each row's `days` to a sorted calendar."""
    matrix = np.full((len(series), len(calendar)), np.nan)
    row_idx = np.repeat(np.arange(len(series)), series["days"].map(len))
    col_idx = np.searchsorted(calendar, np.concatenate(series["days"].to_numpy()))
    matrix[row_idx, col_idx] = np.concatenate(series["returns"].to_numpy())
    return matrix


def find_top_peers(
    targets: pd.DataFrame, blocks: Iterable[pd.DataFrame], k: int, min_days: int
) -> pd.DataFrame:
    """Return each target's `k` most correlated peers across all blocks, ranked in `place`."""
    top_peers = None
    for block in blocks:
        pairs = pd.concat(
            [top_peers, _find_candidate_peers(targets, block, k, min_days)],
            ignore_index=True,
        )
        sorted_pairs = pairs.sort_values(["rounded", "peer"], ascending=[False, True])
        top_peers = sorted_pairs.groupby("ticker").head(k)
    return top_peers.assign(place=top_peers.groupby("ticker").cumcount() + 1)


def _find_candidate_peers(
    targets: pd.DataFrame, block: pd.DataFrame, k: int, min_days: int
) -> pd.DataFrame:
    series = pd.concat([targets, block])
    matrix = dense(series, np.unique(np.concatenate(series["days"].to_numpy())))
    lower, upper = _compute_correlation_bounds(
        matrix[: len(targets)], matrix[len(targets) :], min_days
    )
    ticker_codes, symbols = pd.factorize(series["ticker"])
    is_self_pair = ticker_codes[: len(targets), None] == ticker_codes[len(targets) :]
    lower[is_self_pair] = upper[is_self_pair] = -np.inf
    target_idx, peer_idx = np.nonzero(_top_k_candidate_mask(lower, upper, k))
    correlation, common_days = _pearson_correlation(
        matrix, target_idx, peer_idx + len(targets)
    )
    return pd.DataFrame(
        {
            "ticker": symbols[ticker_codes[target_idx]],
            "peer": symbols[ticker_codes[peer_idx + len(targets)]],
            "correlation": correlation,
            "rounded": correlation.round(RANK_DECIMALS),
            "common_days": common_days,
        }
    ).dropna()


def _compute_correlation_bounds(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bound all pairwise correlations using matrix products. Ineligible pairs get -inf.

    The one-pass sums lose precision when a variance is small relative to its sum of squares, so
    the bounds widen accordingly.
    """
    x, y = (
        np.nan_to_num(m - np.nanmedian(m, axis=1, keepdims=True)) for m in (left, right)
    )
    has_x, has_y = (np.isfinite(m).astype(float) for m in (left, right))
    n_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        estimate = (x @ y.T - sum_x * sum_y / n_days) / (
            np.sqrt(sq_dev_x) * np.sqrt(sq_dev_y)
        )
        error_bound = 10.0 ** (1 - RANK_DECIMALS) + 1e-12 * (
            sum_sq_x / sq_dev_x + sum_sq_y / sq_dev_y
        )
        is_stable = np.isfinite(estimate) & (error_bound < 1e-3)
        lower = np.where(is_stable, estimate - error_bound, -np.inf)
        upper = np.where(is_stable, estimate + error_bound, np.inf)
    ineligible = (n_days < min_days) | (sum_sq_x == 0) | (sum_sq_y == 0)
    lower[ineligible] = upper[ineligible] = -np.inf
    return lower, upper


def _top_k_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the entries that could be in their row's top `k`, given the bounds."""
    if lower.shape[1] <= k:
        return upper > -np.inf
    threshold = np.partition(lower, -k, axis=1)[:, [-k]]
    return (upper >= threshold) & (upper > -np.inf)


def _pearson_correlation(
    matrix: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate pairs of rows at full precision; NaN if either is constant on the common days."""
    correlation = np.empty(len(left_idx))
    common_days = np.empty(len(left_idx), dtype=np.int64)
    batch_size = max(1, MAX_CELLS_PER_BATCH // matrix.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        x = matrix[left_idx[batch]]
        y = matrix[right_idx[batch]]
        common_mask = np.isfinite(x) & np.isfinite(y)
        x = _mean_center(x, common_mask)
        y = _mean_center(y, common_mask)
        with np.errstate(invalid="ignore"):
            correlation[batch] = (x * y).sum(1) / np.sqrt(
                (x * x).sum(1) * (y * y).sum(1)
            )
        common_days[batch] = common_mask.sum(1)
    return correlation.clip(-1, 1), common_days


def _mean_center(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    # Subtract the row minimum first so that a constant row becomes exactly zero.
    shifted = values - values.min(1, where=mask, initial=np.inf, keepdims=True)
    return np.where(mask, shifted - shifted.mean(1, where=mask, keepdims=True), 0)
