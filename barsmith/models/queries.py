"""Queries that fit models to a directory of Parquet tables and save them in the shared workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.analytics.daily import daily_returns
from barsmith.models import (
    anomalies,
    corrections,
    factors,
    garch,
    profiles,
    sectors,
    volume,
)
from barsmith.operators.bars import build_daily_bars
from barsmith.sources.datasets import read_tickers, read_trades
from barsmith.storage.store import Store
from barsmith.workspace import new_folder_path

HOLDOUT_START_DATE = dt.date(2024, 2, 15)


def return_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three risk factors from daily returns, with every ticker's loadings."""
    return factors.principal_components(
        daily_returns(build_daily_bars(read_trades(spark, data_dir)))
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model per ticker and forecast its next-day variance."""
    return garch.fit_volatility(
        daily_returns(build_daily_bars(read_trades(spark, data_dir)))
    )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast daily volumes from `holdout_start` onwards, with a model trained on earlier days."""
    daily_bars = build_daily_bars(read_trades(spark, data_dir))
    return volume.backtest(
        daily_bars, holdout_start, new_folder_path(spark, "volume-model")
    )


def predict_trade_corrections(
    spark: SparkSession, data_dir: str, holdout_start: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the correction probability of each trade from `holdout_start` onwards."""
    trades = read_trades(spark, data_dir)
    return corrections.backtest(
        trades, holdout_start, new_folder_path(spark, "correction-model")
    )


def cluster_trading_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by intraday trading profile."""
    trading_profiles = profiles.build_trading_profiles(read_trades(spark, data_dir))
    return profiles.cluster_profiles(Store.scratch(spark), trading_profiles)


def predict_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from descriptions for unlabelled and holdout tickers."""
    return sectors.impute_sectors(
        read_tickers(spark, data_dir), new_folder_path(spark, "sector-model")
    )


def anomalous_ticker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a ticker deviates sharply from its baseline, with the reason."""
    trades = read_trades(spark, data_dir)
    tickers = read_tickers(spark, data_dir)
    return anomalies.build_review_list(Store.scratch(spark), trades, tickers)
