"""Helpers and size checks for results small enough to collect or broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a join's lookup side if it is within the row and byte limits.

    This avoids shuffling the other side; adaptive query execution would switch to a broadcast too
    late for that. A larger lookup side is returned unchanged, for a shuffle join with skew handling.
    """
    sample = df.limit(max_rows + 1).toArrow()
    if sample.num_rows > max_rows or sample.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(sample, df.schema))


def collect_distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Return the sorted distinct days, months or years, which are few enough to collect safely."""
    return sorted(row[0] for row in df.select(period).distinct().collect())


def split_evenly(values: list, max_chunks: int) -> list[list]:
    """Split a list into at most `max_chunks` consecutive, non-empty chunks of near-equal length."""
    boundaries = [len(values) * i // max_chunks for i in range(max_chunks + 1)]
    return [
        values[start:end]
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    ]
