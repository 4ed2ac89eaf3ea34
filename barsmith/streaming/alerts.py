"""Alerts for large price swings within a sliding window.

Trades are pre-aggregated into minute bars, so bars rather than trades are exploded into
overlapping windows. Only the windows affected by a batch are re-evaluated.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from barsmith.functions import clock
from barsmith.operators import bars
from barsmith.storage import tables
from barsmith.storage.store import Store, Table, Transaction
from barsmith.streaming.runner import PRINT_COLUMNS, StreamJob
from barsmith.streaming.state import find_overlapping_days, read_within_batch_bounds

SWING_MINUTE_BARS = tables.define_bar_table("swing_minutes", "day")

SWING_ALERTS = Table(
    "swing_alerts",
    columns="""
        ticker string, window_start timestamp, high double, low double, volume bigint,
        vwap double, count bigint, day date""",
    sort_by=("ticker", "window_start"),
    partition_by="day",
    partition_value=lambda: clock.to_market_date(col("window_start")),
)


def build_swing_alert_job(
    window_minutes: int = 5, min_ratio: float = 1.05
) -> StreamJob:
    """Build a job that alerts when high >= `min_ratio` * low in a window sliding by one minute."""
    update = partial(_update_alerts, window_minutes=window_minutes, min_ratio=min_ratio)
    input_columns = (*PRINT_COLUMNS, "update_intraday")
    return StreamJob(
        "swing-alerts", update, input_columns, appends_to=[SWING_MINUTE_BARS]
    )


def read_alerts(store: Store) -> DataFrame:
    return store.read(SWING_ALERTS).drop("day")


def _update_alerts(
    txn: Transaction, trades: DataFrame, window_minutes: int, min_ratio: float
) -> None:
    max_offset = window_minutes - 1
    write = txn.append(
        SWING_MINUTE_BARS, bars.build_minute_bars(trades.filter("price > 0"))
    )
    new_bars = write.rows()

    # Only bars on or adjacent to an already stored day can share a window with a stored bar.
    overlapping = new_bars.filter(
        col("day").isin(find_overlapping_days(write, dt.timedelta(minutes=max_offset)))
    )
    lookup_keys = overlapping.select(
        "ticker", _generate_minutes(-max_offset, max_offset).alias("time")
    )
    stored_bars = read_within_batch_bounds(
        txn.store, SWING_MINUTE_BARS, lookup_keys.withColumn("day", tables.bar_day())
    )
    matched_bars = stored_bars.join(lookup_keys, lookup_keys.columns, "semi")
    minute_bars = new_bars.withColumn("is_new", lit(True)).unionByName(
        matched_bars, allowMissingColumns=True
    )

    keys = ["ticker", "window_start"]
    windowed_bars = minute_bars.withColumn(
        "window_start", _generate_minutes(-max_offset, 0)
    )
    windows = bars.merge(windowed_bars, keys, bool_or("is_new").alias("touched"))
    alerts = windows.filter(col("touched") & (col("high") >= min_ratio * col("low")))
    # More trades can only widen a window's price range, so alerts are updated but never retracted.
    txn.upsert(SWING_ALERTS, alerts)


def _generate_minutes(min_offset: int, max_offset: int) -> Column:
    """Explode a bar's time into one timestamp per minute offset in the inclusive range."""
    start = unix_seconds("time")
    timestamps = (
        timestamp_seconds(start + 60 * offset)
        for offset in range(min_offset, max_offset + 1)
    )
    return explode(array(*timestamps))
