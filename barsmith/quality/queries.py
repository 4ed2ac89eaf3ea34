"""Trade data quality jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.operators.bars import MEASURE_COLUMNS
from barsmith.quality import audits, prices, versions
from barsmith.sources.datasets import (
    read_condition_labels,
    read_table,
    read_tickers,
    read_trades,
)
from barsmith.storage.store import Store


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated or amended trades and store the latest version of each."""
    latest_df = versions.get_latest_versions(read_trades(spark, data_dir))
    stored_df = Store.scratch(spark).save(versions.LATEST_TRADES, latest_df)
    keys = ("ticker", "time_ns", col("sequence_number").cast("bigint"))
    return stored_df.select(
        *keys, "file_date", "correction", "price", "size", "copies", "amended"
    )


def apply_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cancellations and corrections, then store the corrected tape and its daily bars."""
    return versions.rebuild_corrected_tape(
        Store.scratch(spark), read_trades(spark, data_dir)
    )


def apply_correction_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades cancelled or amended by correction notices, with their old and new values."""
    notices_df = read_table(spark, data_dir, "trade_corrections")
    corrected_df = versions.apply_notices(read_trades(spark, data_dir), notices_df)
    columns = ("old_price", "old_size", "price", "size", "update_day")
    return corrected_df.filter("outcome <> 'clean'").select(
        "ticker", "time_ns", "id", "outcome", *columns
    )


def daily_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time daily bars per delivery, for backtests without look-ahead bias."""
    return versions.build_daily_bar_versions(read_trades(spark, data_dir))


def reconcile_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the regular, extended and consolidated daily bars."""
    return prices.reconcile_daily_bars(read_trades(spark, data_dir))


def official_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily bar's deviation from the official open and close."""
    return prices.official_price_check(read_trades(spark, data_dir))


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible trades whose prices are outliers relative to neighbouring trades."""
    return prices.TickFilter().bad_ticks(read_trades(spark, data_dir))


def clean_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars without the outlier ticks that would distort the high, low and VWAP."""
    bars_df = prices.TickFilter().clean_daily_bars(read_trades(spark, data_dir))
    return bars_df.select("ticker", "day", *MEASURE_COLUMNS)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker-day's longest trading gap, which may indicate a halt or feed outage."""
    return prices.trading_gaps(read_trades(spark, data_dir))


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why trades were excluded from the bars, per day."""
    return audits.exclusion_reasons(read_trades(spark, data_dir))


def condition_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale condition usage per tape, including unlabelled codes."""
    labels = read_condition_labels(spark, data_dir)
    return audits.condition_usage(read_trades(spark, data_dir), labels)


def sequence_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and out-of-order sequence numbers per ticker and day."""
    return audits.sequence_order(read_trades(spark, data_dir))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's data completeness after each delivery."""
    return audits.delivery_completeness(read_trades(spark, data_dir))


def reporting_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure venue-to-tape latency per day and venue."""
    return audits.reporting_latency(read_trades(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols with trades but no snapshot record, or a snapshot record but no trades."""
    return audits.symbol_coverage(
        read_trades(spark, data_dir), read_tickers(spark, data_dir)
    )
