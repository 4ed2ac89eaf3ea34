"""Detect and rank anomalous ticker-days for surveillance or data quality review.

Each day is described by a few signals. A ticker's baseline for each signal uses the median and
interquartile range, which are robust to outliers. For tickers with a short history, the spread is
shrunk towards the market-wide spread, so they are neither excluded nor flagged for noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    percentile,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from barsmith.analytics.daily import history
from barsmith.functions.numbers import magnitude_bucket
from barsmith.functions.rules import is_uncorrected
from barsmith.listings.shares import adjust_for_splits, infer_split_effective_dates
from barsmith.operators.bars import build_daily_bars
from barsmith.operators.slices import SlicedFrame
from barsmith.operators.small import broadcast_if_small
from barsmith.storage.store import Store, Table
from barsmith.workspace import materialize

# Minimum spread per signal, which prevents unbounded scores for near-constant signals.
MIN_SPREADS = {
    "price_move": 0.005,
    "price_range": 0.005,
    "volume": 0.25,
    "trade_count": 0.25,
    "corrections": 1.0,
}

_STANDARD_NORMAL_IQR = 1.349
_MARKET_WEIGHT_DAYS = 10

BASELINES = Table(
    "ticker_baselines",
    columns="ticker string, signal string, days bigint, typical double, spread double",
    sort_by=("ticker", "signal"),
)


def compute_daily_signals(trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return a `value` per ticker, day and `signal`, adjusted for stock splits."""
    daily_bars = materialize(build_daily_bars(trades), "daily-bars")
    adjusted = adjust_for_splits(
        daily_bars, infer_split_effective_dates(daily_bars, tickers)
    )
    close = col("close")
    previous_close = lag("close").over(history())
    bar_signals = {
        "price_move": _relative_difference(close, previous_close),
        "price_range": _relative_difference(col("high"), col("low")),
        "volume": log("volume"),
    }
    counts = trades.groupBy("ticker", "day").agg(
        count("*").alias("reports"), count_if(~is_uncorrected()).alias("corrected")
    )
    ticker_window = Window.partitionBy("ticker")
    baseline_rate = F.sum("corrected").over(ticker_window) / F.sum("reports").over(
        ticker_window
    )
    count_signals = {
        "trade_count": log("reports"),
        # The square root transform gives the excess count about unit variance at any trade count.
        "corrections": 2 * (sqrt("corrected") - sqrt(col("reports") * baseline_rate)),
    }
    return _unpivot_signals(adjusted, bar_signals).unionByName(
        _unpivot_signals(counts, count_signals)
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Return the median (`typical`) and `spread` per ticker and signal."""
    quartiles = percentile("value", lit([0.25, 0.5, 0.75]))
    ticker_stats = signals.groupBy("ticker", "signal").agg(
        count("*").alias("days"),
        quartiles[1].alias("typical"),
        ((quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR).alias("own_spread"),
    )
    ticker_stats = materialize(ticker_stats, "own-baselines")
    median_spread = percentile_approx("own_spread", 0.5)
    market_stats = ticker_stats.groupBy("signal").agg(
        median_spread.alias("market_spread")
    )
    ticker_weight = col("days") / (col("days") + _MARKET_WEIGHT_DAYS)
    blended = ticker_weight * col("own_spread") + (1 - ticker_weight) * col(
        "market_spread"
    )
    min_spread = coalesce(
        *(when(col("signal") == name, floor) for name, floor in MIN_SPREADS.items())
    )
    return ticker_stats.join(broadcast_if_small(market_stats), "signal").select(
        "ticker",
        "signal",
        "days",
        "typical",
        greatest(blended, min_spread).alias("spread"),
    )


def detect_anomalous_days(
    signals: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return the ticker-days where any signal's absolute robust z-score is at least `threshold`.

    `score` is the highest such z-score and `reason` is its signal; `signals` lists every signal
    that reached the threshold.
    """
    z_score = F.abs(col("value") - col("typical")) / col("spread")
    scored = signals.join(baselines, ["ticker", "signal"]).withColumn("score", z_score)
    signal_details = struct("score", col("signal").alias("reason"), "value", "typical")
    anomalous_days = (
        scored.filter(col("score") >= threshold)
        .groupBy("ticker", "day")
        .agg(
            F.max(signal_details).alias("top"),
            sort_array(collect_set("signal")).alias("signals"),
        )
    )
    return anomalous_days.select("ticker", "day", "top.*", "signals")


def build_review_list(store: Store, trades: DataFrame, tickers: DataFrame) -> DataFrame:
    """Fit and save the baselines, and return anomalous days with their score rank in `place`."""
    signals = materialize(compute_daily_signals(trades, tickers), "day-signals")
    baselines = store.save(BASELINES, fit_baselines(signals))
    flagged = materialize(detect_anomalous_days(signals, baselines), "unusual-days")
    # Compute ranks through narrow score buckets to avoid a global sort in a single task.
    sort_key = -col("score")
    bucketed = flagged.withColumns(
        {"mildness": sort_key, "slice": magnitude_bucket(sort_key)}
    )
    ranked = SlicedFrame(bucketed, [], ["mildness", "ticker", "day"]).with_sums(
        days=lit(1)
    )
    rank = (col("days_before") + 1).alias("place")
    return ranked.select(rank, *flagged.columns).orderBy("place")


def _relative_difference(value: Column, other: Column) -> Column:
    """Approximate the log ratio of nearby prices, bounded and defined for negative prices."""
    return 2 * (value - other) / (F.abs(value) + F.abs(other))


def _unpivot_signals(df: DataFrame, signals: dict[str, Column]) -> DataFrame:
    unpivoted = df.withColumns(signals).unpivot(
        ["ticker", "day"], list(signals), "signal", "value"
    )
    return unpivoted.filter("value IS NOT NULL")
