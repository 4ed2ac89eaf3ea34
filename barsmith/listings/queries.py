"""Entry points for running the ticker snapshot jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.analytics.daily import daily_returns
from barsmith.listings import master, shares, snapshots
from barsmith.operators.bars import build_daily_bars
from barsmith.sources.datasets import read_tickers, read_trades
from barsmith.storage.store import Store


def upsert_ticker_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker master by upserting each symbol's latest attributes in batches."""
    store = Store.scratch(spark)
    master.backfill(store, read_tickers(spark, data_dir))
    return master.read_ticker_master(store)


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the validity periods of each symbol's identity attributes."""
    history = snapshots.build_identity_history(read_tickers(spark, data_dir))
    return Store.scratch(spark).save(snapshots.TICKER_HISTORY, history)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listings, delistings and symbol changes between consecutive snapshots."""
    return snapshots.detect_listing_changes(read_tickers(spark, data_dir))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by issuer across symbol changes and share classes."""
    return snapshots.find_issuer_groups(read_tickers(spark, data_dir))


def daily_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap and turnover for each daily bar, without look-ahead bias."""
    daily_bars = build_daily_bars(read_trades(spark, data_dir))
    return shares.compute_market_caps(daily_bars, read_tickers(spark, data_dir))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust daily bars for splits inferred from jumps in shares outstanding."""
    splits = shares.infer_splits(read_tickers(spark, data_dir))
    return shares.adjust_for_splits(
        build_daily_bars(read_trades(spark, data_dir)), splits
    )


def security_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a continuous return series per security across symbol changes and splits."""
    daily_bars = build_daily_bars(read_trades(spark, data_dir))
    return shares.compute_security_returns(daily_bars, read_tickers(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, market-cap-weighted price index for each industry sector."""
    returns = daily_returns(build_daily_bars(read_trades(spark, data_dir)))
    return shares.compute_sector_index(returns, read_tickers(spark, data_dir))
