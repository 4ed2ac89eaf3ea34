"""A GARCH(1,1) volatility model for every ticker (Bollerslev, 1986), with variance targeting.

The variance follows a recurrence that no built-in function expresses, so tasks fit their tickers
with NumPy. A ticker brings one number per trading day, however much it trades.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, pandas_udf, size

from barsmith.analytics.daily import build_return_series
from barsmith.workspace import register_pickle_by_value

MAX_PERSISTENCE = 0.99

# The likelihood can have several peaks, so the search starts on a grid over all permitted pairs
# and then zooms in on the best point: (step, points on either side).
_SEARCH_GRIDS = ((0.05, 20), (0.01, 5), (0.002, 5))

_FIT_SCHEMA = (
    "mean_square double, alpha double, beta double, score double, next_variance double"
)


def fit_volatility(returns: DataFrame, min_returns: int = 40) -> DataFrame:
    """Fit `alpha` and `beta` by Gaussian likelihood, and forecast the next day's variance."""
    register_pickle_by_value(__name__)

    @pandas_udf(_FIT_SCHEMA)
    def fit_each(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_fit_series(np.log1p(values) ** 2) for values in series])

    moves = (array_min("returns") != 0) | (array_max("returns") != 0)
    series = build_return_series(returns, min_returns).where(moves)
    # The rows are small and the fits slow, so sizing tasks by bytes would leave cores idle.
    spread = series.repartition(returns.sparkSession.sparkContext.defaultParallelism)
    count = size("returns").cast("bigint").alias("return_count")
    fitted = spread.select("ticker", count, fit_each("returns").alias("fit"))
    return fitted.select("ticker", "return_count", "fit.*")


def _fit_series(squares: np.ndarray) -> dict[str, float]:
    best = {"alpha": 0.0, "beta": 0.0}
    for step, reach in _SEARCH_GRIDS:
        offsets = np.arange(-reach, reach + 1) * step
        alpha, beta = np.meshgrid(best["alpha"] + offsets, best["beta"] + offsets)
        alpha = alpha.round(6) + 0.0
        beta = beta.round(6) + 0.0
        permitted = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        tried = _evaluate_params(squares, alpha[permitted], beta[permitted])
        winner = tried["score"].argmax()
        best = {name: values[winner] for name, values in tried.items()}
    return {"mean_square": squares.mean(), **best}


def _evaluate_params(
    squares: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the recurrence for many parameter pairs at once."""
    variances = np.empty((len(squares) + 1, len(alpha)))
    variances[0] = squares.mean()
    variances[1:] = (1 - alpha - beta) * squares.mean() + np.outer(squares, alpha)
    for today, tomorrow in zip(variances, variances[1:]):
        tomorrow += beta * today
    score = (
        -(np.log(variances[:-1]) + squares[:, None] / variances[:-1]).sum(axis=0) / 2
    )
    return {
        "alpha": alpha,
        "beta": beta,
        "score": score,
        "next_variance": variances[-1],
    }
