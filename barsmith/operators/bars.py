"""Price and volume bars.

In addition to its public measures, a bar stores its opening and closing trades and the exact value
traded. With that state, partial bars from separate deliveries can be merged in any order, with the
same result as aggregating all their trades at once. Every step is a plain aggregation, so rows are
partially aggregated before the shuffle and high-volume tickers do not cause skew.

Trades are ordered by time, then sequence number, then price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from barsmith.functions import clock, numbers
from barsmith.functions.rules import STANDARD_RULES, TradeConditionRules
from barsmith.operators.flags import flag_by_feed

Keys = Sequence[str | Column]

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume", "vwap", "count")
TRADE_ORDER = ("time_ns", "sequence_number", "price")

_OPEN_TRADE_COLUMNS = ("open_ns", "open_sequence", "open")
_CLOSE_TRADE_COLUMNS = ("close_ns", "close_sequence", "close")


def first_trade(condition: Column | None = None) -> Column:
    """Aggregate to the time, sequence number and price of a group's first trade."""
    return F.min(_value_if(condition, F.struct(*TRADE_ORDER)))


def last_trade(condition: Column | None = None) -> Column:
    """Aggregate to the time, sequence number and price of a group's last trade."""
    return F.max(_value_if(condition, F.struct(*TRADE_ORDER)))


def aggregate_trades(
    trades: DataFrame,
    keys: Keys,
    sets_last: Column | None = None,
    sets_high_low: Column | None = None,
    adds_volume: Column | None = None,
) -> DataFrame:
    """Build one bar per value of `keys`.

    The three conditions select which trades contribute to the open and close, the high and low,
    and the volume. VWAP and count always include every trade.
    """
    price, size = col("price"), col("size")
    aggregated = trades.groupBy(*keys).agg(
        *_unpack_struct(first_trade(sets_last), TRADE_ORDER, _OPEN_TRADE_COLUMNS),
        *_unpack_struct(last_trade(sets_last), TRADE_ORDER, _CLOSE_TRADE_COLUMNS),
        F.max(_value_if(sets_high_low, price)).alias("high"),
        F.min(_value_if(sets_high_low, price)).alias("low"),
        coalesce(F.sum(_value_if(adds_volume, size)), lit(0)).alias("volume"),
        count("*").alias("count"),
        F.sum(size).alias("total_size"),
        F.sum(numbers.value_micros(price, size)).alias("value_micros"),
        F.sum(numbers.value_remainder(price, size)).alias("value_rest"),
    )
    return aggregated.withColumn("vwap", _vwap())


def merge(bars: DataFrame, keys: Keys, *extra_aggs: Column) -> DataFrame:
    """Merge bars by `keys`, even if their trades interleave. `extra_aggs` adds aggregates."""
    open_trade = F.min(_boundary_trade(_OPEN_TRADE_COLUMNS))
    close_trade = F.max(_boundary_trade(_CLOSE_TRADE_COLUMNS))
    open_close_aggs = [
        *_unpack_struct(open_trade, _OPEN_TRADE_COLUMNS, _OPEN_TRADE_COLUMNS),
        *_unpack_struct(close_trade, _CLOSE_TRADE_COLUMNS, _CLOSE_TRADE_COLUMNS),
    ]
    return _combine(bars, keys, *open_close_aggs, *extra_aggs)


def merge_over_window(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each bar with the result of merging all bars in its window frame."""
    open_trade = F.min(_boundary_trade(_OPEN_TRADE_COLUMNS)).over(window)
    close_trade = F.max(_boundary_trade(_CLOSE_TRADE_COLUMNS)).over(window)
    merged_columns = {
        **{name: open_trade[name] for name in _OPEN_TRADE_COLUMNS},
        **{name: close_trade[name] for name in _CLOSE_TRADE_COLUMNS},
        **{
            name: agg.over(window)
            for name, agg in _order_independent_aggregates().items()
        },
    }
    return bars.withColumns(merged_columns).withColumn("vwap", _vwap())


def roll_up(bars: DataFrame, keys: Keys, *extra_aggs: Column) -> DataFrame:
    """Roll up non-overlapping bars into longer periods.

    Unlike in `merge`, timestamps cannot tie, so this needs no struct comparison and runs as a hash
    aggregation.
    """
    open_aggs = [min_by(name, "open_ns").alias(name) for name in _OPEN_TRADE_COLUMNS]
    close_aggs = [max_by(name, "close_ns").alias(name) for name in _CLOSE_TRADE_COLUMNS]
    return _combine(bars, keys, *open_aggs, *close_aggs, *extra_aggs)


def build_minute_bars(trades: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one bar per ticker and minute from the trades eligible to update intraday prices."""
    return aggregate_trades(
        trades.filter("update_intraday"), ["ticker", _minute_start(), *extra_keys]
    )


def build_daily_bars(trades: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one bar per ticker and New York day, excluding extended-hours trades."""
    return _with_day_start_time(
        aggregate_trades(trades.filter("update_day"), ["ticker", "day", *extra_keys])
    )


def roll_up_to_daily(minute_bars: DataFrame) -> DataFrame:
    """Roll minute bars up into daily bars, which therefore include extended hours."""
    return _with_day_start_time(
        roll_up(minute_bars, ["ticker", clock.to_market_date(col("time")).alias("day")])
    )


def build_consolidated_minute_bars(
    trades: DataFrame, rules: TradeConditionRules = STANDARD_RULES
) -> DataFrame:
    """Build minute bars using the consolidated rules. Publish with `publish_consolidated`."""
    return _aggregate_consolidated(trades, ["ticker", _minute_start()], rules)


def build_consolidated_daily_bars(
    trades: DataFrame, rules: TradeConditionRules = STANDARD_RULES
) -> DataFrame:
    """Build daily bars using the consolidated rules. Publish with `publish_consolidated`."""
    return _with_day_start_time(
        _aggregate_consolidated(trades, ["ticker", "day"], rules)
    )


def publish(bars: DataFrame) -> DataFrame:
    """Select the public bar columns."""
    return bars.select("ticker", "time", *MEASURE_COLUMNS)


def publish_consolidated(bars: DataFrame) -> DataFrame:
    """Filter consolidated bars with `has_valid_prices` and select the public columns."""
    return publish(bars.filter(has_valid_prices())).withColumnRenamed("count", "n")


def has_valid_prices() -> Column:
    """Return whether all four OHLC prices are non-null and non-zero.

    A later trade can change the result either way, so bars without valid prices are also stored
    and this filter is applied after the final merge.
    """
    return expr(" AND ".join(f"{name} <> 0" for name in PRICE_COLUMNS))


def _aggregate_consolidated(
    trades: DataFrame, keys: Keys, rules: TradeConditionRules
) -> DataFrame:
    return aggregate_trades(
        flag_by_feed(trades, rules),
        keys,
        sets_last=col("update_last"),
        sets_high_low=col("update_high_low"),
        adds_volume=col("update_volume"),
    )


def _combine(bars: DataFrame, keys: Keys, *extra_aggs: Column) -> DataFrame:
    base_aggs = (
        agg.alias(name) for name, agg in _order_independent_aggregates().items()
    )
    return bars.groupBy(*keys).agg(*base_aggs, *extra_aggs).withColumn("vwap", _vwap())


def _order_independent_aggregates() -> dict[str, Column]:
    """Return the aggregates for bar columns that do not depend on trade order."""
    sum_columns = ("volume", "count", "total_size", "value_micros", "value_rest")
    return {
        "high": F.max("high"),
        "low": F.min("low"),
        **{name: F.sum(name) for name in sum_columns},
    }


def _boundary_trade(columns: Sequence[str]) -> Column:
    """Return a bar's first or last trade, or null if no trade has set its prices."""
    return when(col(columns[0]).isNotNull(), F.struct(*columns))


def _vwap() -> Column:
    vwap_micros = try_divide(col("value_micros").cast("double"), col("total_size"))
    return vwap_micros / numbers.MICROS_PER_DOLLAR + try_divide(
        "value_rest", "total_size"
    )


def _minute_start() -> Column:
    return clock.floor_to_minute(col("time_ns")).alias("time")


def _with_day_start_time(bars: DataFrame) -> DataFrame:
    return bars.withColumn("time", clock.day_start(col("day")))


def _value_if(condition: Column | None, value: Column) -> Column:
    return value if condition is None else when(condition, value)


def _unpack_struct(
    struct: Column, fields: Sequence[str], aliases: Sequence[str]
) -> list[Column]:
    return [struct[field].alias(name) for field, name in zip(fields, aliases)]
