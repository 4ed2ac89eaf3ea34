"""Bar resampling by time interval, calendar period, trading session and volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    signum,
    struct,
    trunc,
    when,
)

from barsmith.functions import clock
from barsmith.functions.numbers import floor_div
from barsmith.operators import bars, slices

CALENDAR_PERIODS = ("week", "month", "quarter", "year")


def resample_minute_bars(
    minute_bars: DataFrame, widths: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample minute bars to epoch-aligned intervals of each given width, in minutes."""
    interval_start = clock.floor_to_interval(col("time"), col("width_minutes") * 60)
    exploded = minute_bars.withColumn("width_minutes", explode(lit(list(widths))))
    keys = ("width_minutes", "ticker", "time")
    return bars.roll_up(exploded.withColumn("time", interval_start), keys).select(
        *keys, *bars.MEASURE_COLUMNS
    )


def explode_periods(day: Column, periods: Sequence[str]) -> Column:
    """Generate a (`period`, `period_start`) row for each calendar period containing `day`."""
    period_starts = (
        struct(lit(period).alias("period"), trunc(day, period).alias("period_start"))
        for period in periods
    )
    return inline(array(*period_starts))


def build_calendar_bars(
    daily_bars: DataFrame, periods: Sequence[str] = CALENDAR_PERIODS
) -> DataFrame:
    """Roll daily bars up to calendar periods. Weeks start on Monday."""
    keys = ("period", "ticker", "period_start")
    exploded = daily_bars.select("*", explode_periods(col("day"), periods))
    rolled_up = bars.roll_up(exploded, keys, count("*").alias("trading_days"))
    return rolled_up.select(*keys, *bars.MEASURE_COLUMNS, "trading_days")


def build_session_bars(trades: DataFrame) -> DataFrame:
    """Build `pre`, `regular` and `post` bars per ticker-day, based only on New York local time."""
    slot = clock.session_slot(
        clock.nanos_to_timestamp(col("time_ns")), clock.REGULAR_SECONDS
    )
    session_trades = trades.filter("update_intraday").withColumn(
        "side", signum(slot).cast("int")
    )
    session = get(lit(["pre", "regular", "post"]), col("side") + 1).alias("session")
    session_bars = bars.aggregate_trades(session_trades, ["ticker", "day", "side"])
    return session_bars.select("ticker", "day", session, *bars.MEASURE_COLUMNS)


def build_forward_filled_bars(trades: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Build a bar for every regular-hours interval of each ticker-day that has trades.

    Empty intervals are forward-filled with the day's latest price, including pre-market prices.
    """
    width_seconds = width_minutes * 60
    slot_count = -(-clock.REGULAR_SECONDS // width_seconds)
    raw_slot = clock.session_slot(
        clock.nanos_to_timestamp(col("time_ns")), width_seconds
    )
    # Clamp pre-market trades to slot -1 and after-hours trades to slot `slot_count`.
    slot = greatest(lit(-1), least(raw_slot, lit(slot_count))).alias("slot")
    sparse_bars = bars.aggregate_trades(
        trades.filter("update_intraday"), ["ticker", "day", slot]
    )

    # Expand each bar up to the next traded slot; the day's first bar also generates earlier slots.
    day_window = Window.partitionBy("ticker", "day").orderBy("slot")
    first_slot = when(lag("slot").over(day_window).isNull(), -1).otherwise(col("slot"))
    last_slot = lead("slot", default=slot_count + 1).over(day_window) - 1
    slot_ranges = sparse_bars.withColumns({"first": first_slot, "last": last_slot})
    grid = slot_ranges.withColumn("place", explode(sequence("first", "last")))

    grid_slot = col("place")
    has_trades = col("place") == col("slot")
    return grid.filter(grid_slot.between(0, slot_count - 1)).select(
        "ticker",
        clock.local_time(
            col("day"), clock.OPEN_SECOND + grid_slot * width_seconds
        ).alias("time"),
        when(grid_slot >= col("slot"), col("close")).alias("close"),
        *(
            when(has_trades, col(name)).otherwise(0).alias(name)
            for name in ("volume", "count")
        ),
        (grid_slot > col("slot")).alias("filled"),
    )


def volume_bars(trades: DataFrame, shares: int = 5000) -> DataFrame:
    """Aggregate each ticker-day's trades into bars with a volume of approximately `shares`.

    Each trade is assigned in full to the bar containing its first share, so bar numbers may skip.
    """
    keys = ("ticker", "day", "bar_no")

    def build_bars(part: slices.SlicedFrame) -> DataFrame:
        with_running_volume = part.with_sums(shares=col("size"))
        numbered = with_running_volume.withColumn(
            "bar_no", floor_div(col("shares_before"), shares)
        )
        if not part.is_cut:
            return bars.aggregate_trades(numbered, keys)
        partial_bars = bars.aggregate_trades(numbered, [*keys, "slice"])
        return bars.merge(part.regroup(partial_bars, "bar_no"), keys)

    aggregated = slices.split_into_slices(trades.filter("update_intraday")).by_part(
        build_bars
    )
    time_bounds = col("open_ns").alias("start_ns"), col("close_ns").alias("end_ns")
    return aggregated.select(*keys, *time_bounds, *bars.MEASURE_COLUMNS)
