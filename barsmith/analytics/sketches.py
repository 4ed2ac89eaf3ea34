"""Approximate aggregations over the full trade history, using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
    year,
)

from barsmith.analytics.resampling import explode_periods
from barsmith.functions import clock
from barsmith.functions.numbers import floor_div
from barsmith.storage.store import Table

# A KLL sketch of this size has a rank error of at most about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# HyperLogLog with 2**14 registers has a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_PARTITIONS_PER_MERGE_GROUP = 1024

VENUE_DAY_SKETCHES = Table(
    "venue_day_sketches",
    columns="exchange bigint, day date, trade_count bigint, tickers binary, year int",
    sort_by=("exchange", "day"),
    partition_by="year",
    partition_value=lambda: year("day"),
)


def estimate_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate trade size and notional percentiles per ticker. Estimates are observed values."""
    sketches = (
        trades.filter("update_intraday")
        .withColumn("merge_group", _merge_group_id())
        .groupBy("ticker", "merge_group")
        .agg(
            count("*").alias("trade_count"),
            kll_sketch_agg_bigint("size", _QUANTILE_SKETCH_SIZE).alias("size"),
            kll_sketch_agg_double(expr("price * size"), _QUANTILE_SKETCH_SIZE).alias(
                "value"
            ),
        )
        .groupBy("ticker")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            kll_merge_agg_bigint("size", _QUANTILE_SKETCH_SIZE).alias("size"),
            kll_merge_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("notional"),
        )
    )
    quantile_cols = (
        get_quantile(measure, lit(percentile / 100)).alias(f"{measure}_p{percentile}")
        for measure, get_quantile, percentiles in (
            ("size", kll_sketch_get_quantile_bigint, (50, 90, 99)),
            ("notional", kll_sketch_get_quantile_double, (50, 99)),
        )
        for percentile in percentiles
    )
    return sketches.select("ticker", "trade_count", *quantile_cols)


def build_venue_day_sketches(trades: DataFrame) -> DataFrame:
    """Build an HLL sketch of the tickers per venue and day, each a few kilobytes at most."""
    # Hash the ticker first because the sketch ignores empty strings.
    ticker_sketch = hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K)
    ticker_counts = trades.groupBy("exchange", "day", "ticker").agg(
        count("*").alias("trades")
    )
    return ticker_counts.groupBy("exchange", "day").agg(
        F.sum("trades").alias("trade_count"), ticker_sketch.alias("tickers")
    )


def estimate_active_tickers(sketches: DataFrame) -> DataFrame:
    """Estimate each venue's distinct tickers per day, month and year from the daily sketches."""
    daily = sketches.withColumns({"period": lit("day"), "period_start": col("day")})
    monthly_and_yearly = sketches.select(
        "*", explode_periods(col("day"), ("month", "year"))
    )
    return (
        daily.unionByName(monthly_and_yearly)
        .groupBy("exchange", "period", "period_start")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
        )
    )


def find_frequent_tickers(
    trades: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find all tickers with at least `min_share` of a month's trades via a frequent-items sketch.

    Counts are off by at most `max_error` times the month's trade count, so the result may include
    false positives up to `2 * max_error` below `min_share`.
    """
    max_items_tracked = math.ceil(4 / max_error)
    monthly_sketches = (
        trades.withColumn("merge_group", _merge_group_id())
        .groupBy(clock.month_key(col("day")).alias("month_key"), "merge_group")
        .agg(
            count("*").alias("trades"),
            expr(f"approx_top_k_accumulate(ticker, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("month_key")
        .agg(
            F.sum("trades").alias("month_trades"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    max_candidates = math.ceil(1 / (min_share - 2 * max_error))
    top_tickers = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return (
        monthly_sketches.select(
            "month_key", "month_trades", top_tickers.alias("ticker", "count_estimate")
        )
        .filter(col("count_estimate") >= (min_share - max_error) * col("month_trades"))
        .select("month_key", "ticker", "month_trades", "count_estimate")
    )


def _merge_group_id() -> Column:
    """Group input partitions so that no single task merges all of a key's partial sketches."""
    return floor_div(spark_partition_id(), _PARTITIONS_PER_MERGE_GROUP)
