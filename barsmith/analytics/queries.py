"""Market analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.analytics import (
    correlation,
    daily,
    intraday,
    market,
    microstructure,
    momentum,
    resampling,
    sketches,
)
from barsmith.listings.shares import adjust_for_splits, infer_splits
from barsmith.operators.bars import build_daily_bars, build_minute_bars
from barsmith.plans.views import read_bars
from barsmith.sources.datasets import read_tickers, read_trades, read_venue_dictionary
from barsmith.storage.store import Store
from barsmith.storage.tables import DAILY_BARS


def resample_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars to 5-, 15- and 60-minute intervals."""
    return resampling.resample_minute_bars(_load_minute_bars(spark, data_dir))


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll daily bars up to weeks, months, quarters and years."""
    return resampling.build_calendar_bars(_load_daily_bars(spark, data_dir))


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pre-market, regular and after-hours bars for each ticker-day."""
    return resampling.build_session_bars(read_trades(spark, data_dir))


def filled_bar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled five-minute series for each ticker-day."""
    return resampling.build_forward_filled_bars(read_trades(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker-day's trades into bars of approximately equal volume."""
    return resampling.volume_bars(read_trades(spark, data_dir))


def last_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker-day's last sale. An out-of-sequence trade counts only if it is first."""
    return intraday.compute_last_sale(read_trades(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-date VWAP, volume, high and low for each minute."""
    return intraday.compute_running_vwap(_load_minute_bars(spark, data_dir))


def minute_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs and MACD over each ticker's full minute-bar history."""
    return intraday.compute_macd(_load_minute_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker-day's volatility and largest absolute log return from minute bars."""
    return intraday.compute_realized_volatility(_load_minute_bars(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's intraday volume distribution, for order scheduling."""
    return intraday.compute_volume_profile(read_trades(spark, data_dir))


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker-day's highest-volume price and value area."""
    return intraday.volume_at_price(read_trades(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close, overnight and open-to-close returns."""
    return_cols = ("daily_return", "overnight_return", "open_close_return")
    price_cols = ("prev_day", "prev_close", "close")
    return _load_daily_returns(spark, data_dir).select(
        "ticker", "day", *price_cols, *return_cols
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20- and 50-day moving averages and Bollinger Bands over daily closes."""
    return daily.compute_moving_average_bands(_load_daily_bars(spark, data_dir))


def daily_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index and average true range."""
    return daily.compute_rsi_and_atr(_load_daily_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery day."""
    return daily.compute_max_drawdown(_load_daily_bars(spark, data_dir))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for days with at least three times a ticker's trailing average volume."""
    return daily.detect_unusual_volume(_load_daily_bars(spark, data_dir))


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling market alpha and beta over its last 30 returns."""
    return daily.compute_rolling_beta(_load_daily_returns(spark, data_dir))


def backtest_momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly momentum quintiles, storing the intermediate daily bars and holdings."""
    store = Store.scratch(spark)
    store.save(DAILY_BARS, build_daily_bars(read_trades(spark, data_dir)))
    splits = infer_splits(read_tickers(spark, data_dir))
    adjusted = adjust_for_splits(read_bars(store, DAILY_BARS), splits)
    return momentum.compute_portfolio_performance(
        store.save(momentum.HOLDINGS, momentum.build_weekly_holdings(adjusted))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten gainers, losers and most active tickers."""
    return market.rank_top_movers(_load_daily_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers and decliners per day, with the advance-decline line."""
    return market.compute_market_breadth(_load_daily_returns(spark, data_dir))


def liquidity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers each month by price impact per dollar traded."""
    return market.compute_liquidity_deciles(_load_daily_returns(spark, data_dir))


def venue_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each venue's daily share of volume on each tape."""
    venue_lookup = read_venue_dictionary(spark, data_dir)
    return market.compute_venue_market_share(read_trades(spark, data_dir), venue_lookup)


def monthly_trade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report off-exchange, odd-lot and extended-hours shares by ticker-month, month and overall."""
    return market.compute_monthly_trade_mix(read_trades(spark, data_dir))


def tick_rule_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum buy and sell volume per minute, signed by the tick rule."""
    return microstructure.order_flow(read_trades(spark, data_dir))


def block_trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price impact of each block trade."""
    return microstructure.block_impact(read_trades(spark, data_dir))


def implied_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's monthly bid-ask spread from trade prices alone."""
    return microstructure.implied_spread(read_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size and value percentiles per ticker."""
    return sketches.estimate_trade_size_quantiles(read_trades(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per venue-day, then estimate distinct tickers per day, month and year."""
    venue_day_sketches = sketches.build_venue_day_sketches(read_trades(spark, data_dir))
    stored_sketches = Store.scratch(spark).save(
        sketches.VENUE_DAY_SKETCHES, venue_day_sketches
    )
    return sketches.estimate_active_tickers(stored_sketches)


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 1% of a month's trade messages."""
    return sketches.find_frequent_tickers(read_trades(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five peers by daily return correlation."""
    peers = correlation.find_correlated_peers(_load_daily_returns(spark, data_dir))
    return peers.select("ticker", "place", "peer", "correlation", "common_days")


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into connected components of strongly correlated mutual peers."""
    return correlation.find_correlation_clusters(_load_daily_returns(spark, data_dir))


def _load_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_minute_bars(read_trades(spark, data_dir))


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_bars(read_trades(spark, data_dir))


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_returns(_load_daily_bars(spark, data_dir))
