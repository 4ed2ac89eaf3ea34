"""Indicators over each ticker's daily bars.

Windows contain one row per trading day, so their size does not depend on a ticker's trade count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    lag,
    least,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from barsmith.operators.slices import cumulative_window
from barsmith.operators.small import broadcast_if_small
from barsmith.operators.smoothing import ExponentialAverage, with_exponential_averages
from barsmith.workspace import materialize


def history() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by day."""
    return Window.partitionBy("ticker").orderBy("day")


def daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Add returns relative to the ticker's previous bar, skipping bars with a non-positive low."""
    lagged = daily_bars.filter("low > 0").withColumns(
        {f"prev_{name}": lag(name).over(history()) for name in ("day", "close")}
    )
    return lagged.filter("prev_day IS NOT NULL").withColumns(
        {
            "daily_return": col("close") / col("prev_close") - 1,
            "overnight_return": col("open") / col("prev_close") - 1,
            "open_close_return": col("close") / col("open") - 1,
        }
    )


def build_return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect each ticker's returns into date-ordered `days` (epoch days) and `returns` arrays."""
    points = collect_list(struct(unix_date("day").alias("day"), "daily_return"))
    series = returns.groupBy("ticker").agg(sort_array(points).alias("points"))
    return series.filter(F.size("points") >= min_returns).select(
        "ticker",
        col("points.day").alias("days"),
        col("points.daily_return").alias("returns"),
    )


def compute_moving_average_bands(
    daily_bars: DataFrame, short: int = 20, long: int = 50, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute short and long SMAs of the close, with Bollinger Bands around the short SMA."""
    short_sma = _aggregate_over_full_window(avg("close"), short)
    band_offset = num_stddevs * _aggregate_over_full_window(stddev_pop("close"), short)
    return daily_bars.select(
        "ticker",
        "day",
        "close",
        short_sma.alias(f"sma{short}"),
        _aggregate_over_full_window(avg("close"), long).alias(f"sma{long}"),
        (short_sma + band_offset).alias("upper_band"),
        (short_sma - band_offset).alias("lower_band"),
    )


def compute_rsi_and_atr(daily_bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range, with Wilder's smoothing."""
    close = col("close")
    prev_close = col("previous")
    metrics = {
        "gain": greatest(close - prev_close, lit(0.0)),
        "loss": greatest(prev_close - close, lit(0.0)),
        "range": greatest("high", prev_close) - least("low", prev_close),
    }
    numbered = (
        daily_bars.withColumn("previous", lag("close").over(history()))
        .filter("previous IS NOT NULL")
        .withColumns({"number": row_number().over(history()), **metrics})
    )
    # Seed the smoothing with the simple average of the first `period` values.
    seeded_cols = (
        when(col("number") == period, avg(name).over(cumulative_window(history())))
        .otherwise(col(name))
        .alias(name)
        for name in metrics
    )
    inputs = numbered.select(
        "ticker", "day", year("day").alias("year"), "number", *seeded_cols
    )
    ema_specs = {
        f"mean_{name}": ExponentialAverage(name, 1 - 1 / period) for name in metrics
    }
    smoothed = with_exponential_averages(
        inputs.filter(col("number") >= period), "ticker", "year", "day", ema_specs
    )
    rsi = 100 * try_divide("mean_gain", col("mean_gain") + col("mean_loss"))
    return smoothed.select(
        "ticker", "day", rsi.alias("rsi"), col("mean_range").alias("atr")
    )


def compute_max_drawdown(daily_bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown on closes, with its peak, trough and recovery days."""
    # Negate the date so that `max` breaks ties in favor of the earliest day.
    tiebreaker = -unix_date("day")
    running_peak = F.max(struct("close", tiebreaker, "day")).over(
        cumulative_window(history())
    )
    drawdown = (1 - col("close") / col("peak.close")).alias("depth")
    max_drawdown = F.max(struct(drawdown, tiebreaker, "day", "peak")).over(
        Window.partitionBy("ticker")
    )
    is_recovered = (col("day") > col("worst.day")) & (
        col("close") >= col("worst.peak.close")
    )
    ticker_drawdowns = (
        daily_bars.filter("low > 0")
        .withColumn("peak", running_peak)
        .withColumn("worst", max_drawdown)
        .groupBy("ticker", "worst")
        .agg(F.min(when(is_recovered, col("day"))).alias("recovery_day"))
    )
    day_cols = {
        "peak_day": "worst.peak.day",
        "trough_day": "worst.day",
        "recovery_day": "recovery_day",
    }
    return ticker_drawdowns.select(
        "ticker",
        col("worst.depth").alias("max_drawdown"),
        *(
            when(col("worst.depth") > 0, col(source)).alias(name)
            for name, source in day_cols.items()
        ),
    )


def detect_unusual_volume(
    daily_bars: DataFrame, lookback: int = 20, min_ratio: int = 3
) -> DataFrame:
    """Find bars with at least `min_ratio` times the mean volume of the previous `lookback` bars."""
    window = history().rowsBetween(-lookback, -1)
    total_volume = when(
        count("*").over(window) == lookback, F.sum("volume").over(window)
    )
    avg_volume = col("total") / lookback
    return (
        daily_bars.withColumn("total", total_volume)
        .filter(col("volume") * lookback >= col("total") * min_ratio)
        .withColumns(
            {"average_volume": avg_volume, "ratio": col("volume") / avg_volume}
        )
        .select("ticker", "day", "close", "volume", "average_volume", "ratio")
    )


def compute_rolling_beta(returns: DataFrame, span: int = 30) -> DataFrame:
    """Compute rolling alpha and beta against the equal-weighted market over `span` returns."""
    ticker_returns = materialize(
        returns.select("ticker", "day", "daily_return"), "returns"
    )
    market_returns = ticker_returns.groupBy("day").agg(
        avg("daily_return").alias("market")
    )
    return (
        ticker_returns.join(broadcast_if_small(market_returns), "day")
        .select(
            "ticker",
            "day",
            regr_slope("daily_return", "market")
            .over(_trailing_window(span))
            .alias("beta"),
            regr_intercept("daily_return", "market")
            .over(_trailing_window(span))
            .alias("alpha"),
            row_number().over(history()).alias("number"),
        )
        .filter(col("number") >= span)
        .drop("number")
    )


def _trailing_window(size: int) -> WindowSpec:
    return history().rowsBetween(1 - size, Window.currentRow)


def _aggregate_over_full_window(agg_expr: Column, size: int) -> Column:
    return when(
        row_number().over(history()) >= size, agg_expr.over(_trailing_window(size))
    )
