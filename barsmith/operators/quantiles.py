"""Exact percentiles for groups of any size, without shuffling their rows.

Spark's `percentile` collects a group's distinct values in a single task, and a window sorts them in
a single task. This module instead uses a histogram, partially aggregated before the shuffle, to
find the bucket containing each target rank. Oversized buckets are split repeatedly, so only the few
rows in the final bucket are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from barsmith.functions.numbers import ceil_div, magnitude_bucket, min_max_scale
from barsmith.operators.slices import preceding_window
from barsmith.operators.small import broadcast_if_small
from barsmith.workspace import materialize

MAX_SORTED_ROWS = 100_000
_SPLIT_COUNT = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per group, with a column for each entry of `percentiles`.

    Uses the nearest-rank method: percentile p is the smallest value with at least p percent of the
    group's values at or below it. Keys must not be null, and null values are ignored. `df` is
    scanned more than once.
    """
    values = df.filter(col(value_column).isNotNull()).select(
        *keys,
        col(value_column).alias("value"),
        magnitude_bucket(col(value_column)).alias("bucket"),
    )
    targets = materialize(
        _find_target_buckets(values, keys, set(percentiles.values())), "percentiles"
    )

    needs_split = (col("count") > max_sorted_rows) & (col("low") < col("high"))
    bin_key = floor(min_max_scale(col("value"), col("low"), col("high")) * _SPLIT_COUNT)
    while not targets.filter(needs_split).isEmpty():
        targets = materialize(
            _narrow_target_ranges(values, targets, keys, bin_key), "percentiles"
        )

    resolved_targets = _narrow_target_ranges(values, targets, keys, col("value"))
    return resolved_targets.groupBy(*keys).agg(
        *(
            F.max(when(col("percent") == percentile, col("low"))).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _find_target_buckets(
    values: DataFrame, keys: Sequence[str], percentiles: set[int]
) -> DataFrame:
    """Find the bucket containing the target rank for each group and percentile."""
    candidate_buckets = (
        _build_histogram(values, keys, ["bucket"])
        .withColumn("total", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("percent", explode(lit(sorted(percentiles))))
        .withColumn(
            "rank", greatest(ceil_div(col("total") * col("percent"), 100), lit(1))
        )
    )
    return _find_bins_containing_rank(candidate_buckets, keys)


def _narrow_target_ranges(
    values: DataFrame, targets: DataFrame, keys: Sequence[str], bin_key: Column
) -> DataFrame:
    """Split each target's range into bins and keep the bin containing its rank."""
    values_in_range = values.join(
        broadcast_if_small(targets), [*keys, "bucket"]
    ).filter(col("value").between(col("low"), col("high")))
    bins = _build_histogram(
        values_in_range, [*keys, "percent"], ["bucket", "rank", bin_key.alias("part")]
    )
    return _find_bins_containing_rank(bins, keys)


def _build_histogram(
    values: DataFrame, group_keys: Sequence[str], bin_keys: Sequence[str | Column]
) -> DataFrame:
    """Return each bin's `count` and range, plus `below`, the count in its group's lower bins."""
    bins = values.groupBy(*group_keys, *bin_keys).agg(
        count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    lower_bins_window = preceding_window(Window.partitionBy(*group_keys).orderBy("low"))
    return bins.withColumn("below", zeroifnull(F.sum("count").over(lower_bins_window)))


def _find_bins_containing_rank(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank_in_bin = col("rank") - col("below")
    return bins.filter(rank_in_bin.between(1, col("count"))).select(
        *keys, "percent", "bucket", "low", "high", "count", rank_in_bin.alias("rank")
    )
