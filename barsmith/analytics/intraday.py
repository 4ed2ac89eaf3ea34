"""Intraday statistics computed from flagged trades or minute bars."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    lag,
    log,
    posexplode,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from barsmith.functions import clock, rules
from barsmith.operators import bars
from barsmith.operators.slices import (
    PRINT_ORDER,
    TICKER_DAY_KEYS,
    split_into_slices,
    cumulative_window,
)
from barsmith.operators.smoothing import ExponentialAverage, with_exponential_averages
from barsmith.workspace import materialize

HALF_HOUR_SECONDS = 1800
HALF_HOURS_PER_SESSION = clock.REGULAR_SECONDS // HALF_HOUR_SECONDS


def compute_last_sale(
    trades: DataFrame, first_only_conditions: Iterable[int] = rules.OUT_OF_SEQUENCE
) -> DataFrame:
    """Return each ticker-day's last sale price and number of price updates.

    A trade with any of `first_only_conditions` sets the price only if it is the day's first
    eligible trade, so the stateful update rule reduces to an aggregation.
    """
    sets_price = ~rules.has_condition(rules.PRICE_EXCLUDED)
    is_eligible = rules.is_uncorrected() & (col("price") != 0) & sets_price
    sales = trades.filter(is_eligible).withColumn(
        "yields", rules.has_condition(first_only_conditions)
    )
    daily_sales = sales.groupBy("ticker", "day").agg(
        F.min(struct(*PRINT_ORDER, "yields")).alias("first"),
        bars.last_trade(~col("yields")).alias("last"),
        count_if(~col("yields")).alias("firm_sales"),
    )
    return daily_sales.select(
        "ticker",
        "day",
        coalesce("last.price", "first.price").alias("last_price"),
        coalesce("last.time_ns", "first.time_ns").alias("last_time_ns"),
        (col("firm_sales") + col("first.yields").cast("int")).alias("updates"),
    )


def compute_running_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute day-to-date volume, VWAP, high and low as of the end of each minute bar."""
    day_to_date = cumulative_window(Window.partitionBy("ticker", "day").orderBy("time"))
    running_bars = bars.merge_over_window(
        _with_day(minute_bars).withColumn("own_close", col("close")), day_to_date
    )
    running_cols = (
        col(name).alias(f"day_{name}") for name in ("volume", "vwap", "high", "low")
    )
    return running_bars.select(
        "ticker", "time", col("own_close").alias("close"), *running_cols
    )


def compute_macd(
    minute_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    Each ticker's minute bars are treated as one continuous series across days.
    """
    if not (1 <= fast < slow and signal >= 1):
        raise ValueError(
            "spans start at 1, and the fast one must be shorter than the slow one"
        )
    decay = {span: 1 - 2 / (span + 1) for span in (fast, slow, signal)}
    ema_specs = {
        f"ema{span}": ExponentialAverage("close", decay[span]) for span in decay
    }
    closes = _with_day(minute_bars).select("ticker", "day", "time", "close")
    smoothed = with_exponential_averages(closes, "ticker", "day", "time", ema_specs)

    def ema_of_ema(span: int) -> Column:
        # When the spans differ, an EMA of an EMA is a linear combination of the two individual
        # EMAs, which avoids a second pass over the series.
        weight = (span - 1) / (span - signal)
        return weight * col(f"ema{span}") + (1 - weight) * col(f"ema{signal}")

    macd = smoothed.withColumn("macd", col(f"ema{fast}") - col(f"ema{slow}"))
    if signal in (fast, slow):
        signal_spec = {"signal": ExponentialAverage("macd", decay[signal])}
        macd = with_exponential_averages(macd, "ticker", "day", "time", signal_spec)
    else:
        macd = macd.withColumn("signal", ema_of_ema(fast) - ema_of_ema(slow))
    return macd.select(
        "ticker", "time", "close", f"ema{fast}", f"ema{slow}", "macd", "signal"
    )


def compute_realized_volatility(minute_bars: DataFrame) -> DataFrame:
    """Compute realized volatility per ticker-day from log returns of regular-hours minute bars."""
    regular_bars = _with_day(minute_bars).filter(
        clock.in_regular_hours(col("time")) & (col("low") > 0)
    )
    prev_close = lag("close").over(Window.partitionBy("ticker", "day").orderBy("time"))
    log_returns = regular_bars.withColumn(
        "move", log(col("close") / prev_close)
    ).filter("move IS NOT NULL")
    return log_returns.groupBy("ticker", "day").agg(
        count("*").alias("return_count"),
        sqrt(F.sum(col("move") * col("move"))).alias("realized_vol"),
        F.max(F.abs("move")).alias("max_move"),
    )


def sum_by_half_hour(trades: DataFrame, amount: Column) -> DataFrame:
    """Sum `amount` over each ticker's eligible trades into `totals`, by regular-session half hour."""
    slot = clock.session_slot(
        clock.nanos_to_timestamp(col("time_ns")), HALF_HOUR_SECONDS
    )
    by_slot = trades.filter("update_intraday").groupBy("ticker", slot.alias("slot"))
    totals = [
        F.sum(when(col("slot") == slot, col("amount")))
        for slot in range(HALF_HOURS_PER_SESSION)
    ]
    by_ticker = by_slot.agg(F.sum(amount).alias("amount")).groupBy("ticker")
    profiles = by_ticker.agg(
        array(*(zeroifnull(total) for total in totals)).alias("totals")
    )
    return profiles.filter(array_max("totals") > 0)


def compute_volume_profile(trades: DataFrame) -> DataFrame:
    """Compute each ticker's volume distribution across half-hour slots of the regular session."""
    slot_volumes = sum_by_half_hour(trades, col("size")).select(
        "ticker", posexplode("totals").alias("slot", "volume")
    )
    ticker_window = Window.partitionBy("ticker")
    total = F.sum("volume").over(ticker_window)
    cumulative = F.sum("volume").over(cumulative_window(ticker_window.orderBy("slot")))
    return slot_volumes.withColumns(
        {"volume_share": col("volume") / total, "cumulative_share": cumulative / total}
    )


def volume_at_price(trades: DataFrame) -> DataFrame:
    """Find each ticker-day's highest-volume price and value area (the central 70% of volume)."""
    by_price = trades.filter("update_day").groupBy(*TICKER_DAY_KEYS, "price")
    price_levels = materialize(
        by_price.agg(F.sum("size").alias("shares")), "price-levels"
    )
    price, shares = col("price"), col("shares")
    sliced_levels = split_into_slices(price_levels, order=["price", "shares"])

    def weighted_percentile(percent: int) -> Column:
        meets_threshold = (col("shares_before") + shares) * 100 >= col(
            "shares_overall"
        ) * percent
        return F.min(when(meets_threshold, price)).alias(f"p{percent}_price")

    return (
        sliced_levels.with_sums(shares=shares)
        .groupBy(*TICKER_DAY_KEYS)
        .agg(
            count("*").alias("price_levels"),
            F.sum(shares).alias("volume"),
            F.min(struct(-shares, price))["price"].alias("peak_price"),
            F.max(shares).alias("peak_volume"),
            *map(weighted_percentile, (15, 50, 85)),
        )
    )


def _with_day(minute_bars: DataFrame) -> DataFrame:
    return minute_bars.withColumn("day", clock.to_market_date(col("time")))
