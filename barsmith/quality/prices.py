"""Price quality checks: bar reconciliation, official prices, outlier ticks and trading gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from barsmith.functions import clock, rules
from barsmith.functions.numbers import floor_div, sum_if
from barsmith.operators import slices
from barsmith.operators.bars import (
    first_trade,
    has_valid_prices,
    last_trade,
    aggregate_trades,
)
from barsmith.operators.filters import filter_without_pushdown
from barsmith.operators.flags import flag_by_feed


def reconcile_daily_bars(trades: DataFrame) -> DataFrame:
    """Compare the close and volume of the daily, extended and consolidated bars in one pass."""
    updates_day = col("update_day")
    updates_intraday = col("update_intraday")
    updates_last = col("update_last")
    updates_high_low = col("update_high_low")
    aggregated_df = (
        flag_by_feed(trades)
        .groupBy("ticker", "day")
        .agg(
            last_trade(updates_day)["price"].alias("day_close"),
            F.sum(when(updates_day, col("size"))).alias("day_volume"),
            last_trade(updates_intraday)["price"].alias("intra_close"),
            F.sum(when(updates_intraday, col("size"))).alias("intra_volume"),
            first_trade(updates_last)["price"].alias("open"),
            F.max(when(updates_high_low, col("price"))).alias("high"),
            F.min(when(updates_high_low, col("price"))).alias("low"),
            last_trade(updates_last)["price"].alias("close"),
            sum_if(col("update_volume"), "size").alias("volume"),
        )
    )
    cons_columns = {
        f"cons_{name}": when(has_valid_prices(), col(name))
        for name in ("close", "volume")
    }
    comparison_df = aggregated_df.withColumns(cons_columns).drop(
        "open", "high", "low", "close", "volume"
    )

    close_columns = ("day_close", "intra_close", "cons_close")
    volume_columns = ("day_volume", "intra_volume", "cons_volume")
    status = (
        when(expr(" OR ".join(f"{name} IS NULL" for name in close_columns)), "missing")
        .when(least(*close_columns) != greatest(*close_columns), "close_differs")
        .when(least(*volume_columns) != greatest(*volume_columns), "volume_differs")
        .otherwise("equal")
    )
    return comparison_df.filter(coalesce(*close_columns).isNotNull()).withColumn(
        "status", status
    )


def official_price_check(trades: DataFrame) -> DataFrame:
    """Compare the venues' official open and close prices with those of the daily bar."""
    is_valid = rules.is_uncorrected() & (col("price") > 0)
    is_official_open = is_valid & rules.has_condition(rules.OFFICIAL_OPEN)
    is_official_close = is_valid & rules.has_condition(rules.OFFICIAL_CLOSE)
    prices_df = trades.groupBy("ticker", "day").agg(
        first_trade(is_official_open)["price"].alias("official_open"),
        last_trade(is_official_close)["price"].alias("official_close"),
        first_trade(col("update_day"))["price"].alias("bar_open"),
        last_trade(col("update_day"))["price"].alias("bar_close"),
    )
    gaps = {
        f"{field}_gap": col(f"bar_{field}") / col(f"official_{field}") - 1
        for field in ("open", "close")
    }
    return prices_df.filter(
        "official_open IS NOT NULL OR official_close IS NOT NULL"
    ).withColumns(gaps)


@dataclass(frozen=True)
class TickFilter:
    """Flags eligible trades whose price deviates too far from the median of their neighbours.

    `tolerance` is the maximum relative deviation. Neighbours are the `reach` preceding and
    `reach` following trades for the same ticker and day.
    """

    reach: int = 10
    min_neighbours: int = 5
    tolerance: float = 0.1

    def bad_ticks(self, trades: DataFrame) -> DataFrame:
        """Return the outlier ticks with their `median_price` and number of `neighbours`."""
        ticks_df = self._with_neighbours(
            trades.filter("update_intraday"), slices.PRINT_ORDER
        )
        flagged_df = self._judge(ticks_df.filter(self._is_suspect()))
        output_columns = ("ticker", *slices.PRINT_ORDER, "median_price", "neighbours")
        return filter_without_pushdown(flagged_df, col("is_bad")).select(
            *output_columns
        )

    def clean_daily_bars(self, trades: DataFrame) -> DataFrame:
        """Build daily bars with outlier ticks excluded."""
        ticks_df = trades.withColumn("counts_for_day", col("update_day").cast("int"))
        order = (*slices.PRINT_ORDER, "counts_for_day")
        flagged_df = self._judge(
            self._with_neighbours(ticks_df.filter("update_intraday"), order)
        )
        valid_df = filter_without_pushdown(
            flagged_df.filter("counts_for_day = 1"), ~col("is_bad")
        )
        return aggregate_trades(valid_df, slices.TICKER_DAY_KEYS)

    def _with_neighbours(self, trades: DataFrame, order: Sequence[str]) -> DataFrame:
        return slices.split_into_slices(trades, order=order).with_neighbours(
            "price", self.reach
        )

    def _is_suspect(self) -> Column:
        """Prefilter outliers: most ticks are near the neighbour min and max, so need no median."""
        # Referencing elements individually lets Spark filter before it builds the array.
        neighbours = [col("around")[i] for i in range(2 * self.reach)]
        threshold = min(self.tolerance, 1) * 0.99
        return _exceeds_tolerance(least(*neighbours), threshold) | _exceeds_tolerance(
            greatest(*neighbours), threshold
        )

    def _judge(self, ticks_df: DataFrame) -> DataFrame:
        sorted_prices = when(self._is_suspect(), sort_array(array_compact("around")))
        has_min_neighbours = col("neighbours") >= self.min_neighbours
        is_outlier = has_min_neighbours & _exceeds_tolerance(
            col("median_price"), self.tolerance
        )
        return (
            ticks_df.withColumn("ranked", sorted_prices)
            .withColumn("neighbours", size("ranked"))
            .withColumn("median_price", _median_of_sorted(col("ranked")))
            .withColumn("is_bad", coalesce(is_outlier, lit(False)))
        )


def trading_gaps(trades: DataFrame, long_gap_minutes: int = 5) -> DataFrame:
    """Return the longest regular-hours trading gap and the long-gap count per ticker and day."""
    regular_hours_df = trades.filter("update_intraday").filter(
        clock.in_regular_hours(clock.nanos_to_timestamp(col("time_ns")))
    )
    sliced = slices.split_into_slices(regular_hours_df, order=["time_ns"])
    previous_ns = col("previous_ns")
    time_ns = col("time_ns")
    long_gap_count = count_if(
        time_ns - previous_ns >= long_gap_minutes * clock.MINUTE_NS
    )
    slice_stats_df = (
        sliced.rows.withColumn("previous_ns", lag(time_ns).over(sliced.within()))
        .groupBy("ticker", "day", "slice")
        .agg(
            F.min(time_ns).alias("time_ns"),
            F.max(time_ns).alias("last_ns"),
            F.min(_gap_struct(previous_ns, time_ns)).alias("longest_inside"),
            long_gap_count.alias("long_inside"),
        )
    )
    ticker_day_window = Window.partitionBy("ticker", "day").orderBy(time_ns)
    longest_gap = F.min(least("longest_inside", _gap_struct(previous_ns, time_ns)))
    daily_gaps_df = (
        sliced.regroup(slice_stats_df)
        .withColumn("previous_ns", lag("last_ns").over(ticker_day_window))
        .groupBy("ticker", "day")
        .agg(
            (-longest_gap["minus_length"]).alias("longest_gap_ns"),
            longest_gap["start"].alias("gap_start_ns"),
            (F.sum("long_inside") + long_gap_count).alias("long_gaps"),
        )
    )
    return daily_gaps_df.filter("longest_gap_ns IS NOT NULL")


def _gap_struct(start: Column, end: Column) -> Column:
    """Encode a gap as a struct that sorts longest first, breaking ties by earliest start."""
    gap = struct((start - end).alias("minus_length"), start.alias("start"))
    return when(start < end, gap)


def _exceeds_tolerance(reference_price: Column, tolerance: float) -> Column:
    return F.abs(col("price") - reference_price) > tolerance * F.abs(reference_price)


def _median_of_sorted(values: Column) -> Column:
    lower, upper = (
        floor_div(size(values) - offset, 2).cast("int") for offset in (1, 0)
    )
    return (get(values, lower) + get(values, upper)) / 2
