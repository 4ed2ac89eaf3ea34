"""Market microstructure metrics that depend on the order of individual trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from barsmith.functions import clock, numbers
from barsmith.functions.numbers import sum_if
from barsmith.operators import slices
from barsmith.operators.asof import sliced_asof_join
from barsmith.workspace import materialize


def order_flow(trades: DataFrame) -> DataFrame:
    """Split each minute's volume into buys and sells using the tick rule, reset each day."""
    day_window = Window.partitionBy("ticker", "day")
    segment_window = day_window.orderBy("time", "slice")
    # Classify the leading trades of each (slice, minute) segment from the preceding price or side.
    opening_tick = _tick_direction(
        col("first_price"), lag("last_price").over(segment_window)
    )
    closing_side = coalesce("last_side", "opening_tick")
    prev_side = last(closing_side, ignorenulls=True).over(
        slices.preceding_window(segment_window)
    )

    def sum_leading_volume(side: int) -> Column:
        return sum_if(col("opening_side") == side, "leading_volume")

    minute_flow = (
        _aggregate_trade_sides_by_slice(trades.filter("update_intraday"))
        .withColumn("opening_tick", opening_tick)
        .withColumn("opening_side", coalesce("opening_tick", prev_side, lit(0)))
        .groupBy("ticker", "day", "time")
        .agg(
            (F.sum("bought") + sum_leading_volume(1)).alias("buy_volume"),
            (F.sum("sold") + sum_leading_volume(-1)).alias("sell_volume"),
            sum_leading_volume(0).alias("unsigned_volume"),
        )
    )
    day_to_date = slices.cumulative_window(day_window.orderBy("time"))
    net_flow = F.sum(col("buy_volume") - col("sell_volume")).over(day_to_date)
    return minute_flow.withColumn("net_flow", net_flow).drop("day")


def block_impact(trades: DataFrame, block_size: int = 10_000) -> DataFrame:
    """Look up same-day as-of prices just before each block trade and one and five minutes after."""
    eligible_trades = trades.filter("update_intraday AND price > 0")
    blocks = eligible_trades.filter(col("size") >= block_size).select(
        "ticker", "day", *slices.PRINT_ORDER
    )
    blocks = materialize(blocks, "blocks")

    offsets_ns = {
        "price_before": -1,
        "price_1m": clock.MINUTE_NS,
        "price_5m": 5 * clock.MINUTE_NS,
    }
    lookup_times = (
        blocks.select("ticker", "day", "time_ns")
        .distinct()
        .withColumn("shift", explode(lit(list(offsets_ns.values()))))
        .withColumn("at_ns", col("time_ns") + col("shift"))
    )
    trade_prices = eligible_trades.selectExpr(
        "ticker", "day", "time_ns AS at_ns", "sequence_number", "price"
    )
    asof_prices = sliced_asof_join(
        lookup_times, trade_prices, slices.TICKER_DAY_KEYS, "at_ns"
    )
    pivoted_prices = asof_prices.groupBy("ticker", "time_ns").agg(
        *(
            F.max(when(col("shift") == offset, col("price"))).alias(name)
            for name, offset in offsets_ns.items()
        )
    )
    impact = (col("price_5m") / col("price_before") - 1).alias("impact")
    joined = blocks.join(pivoted_prices, ["ticker", "time_ns"])
    return joined.select("ticker", *slices.PRINT_ORDER, *offsets_ns, impact)


def implied_spread(trades: DataFrame, min_triples: int = 10) -> DataFrame:
    """Estimate each ticker's monthly spread from bid-ask bounce in trade prices (Roll, 1984).

    Products of consecutive price changes are summed with exact arithmetic, because the estimate
    depends on the sign of a sum that can be exactly zero.
    """
    with_neighbours = slices.split_into_slices(
        trades.filter("update_day AND price > 0")
    ).with_neighbours("price", reach=1)
    prev_price = col("around")[0]
    price = col("price")
    next_price = col("around")[1]
    to_micros = numbers.price_micros
    exact_product = numbers.exact_product(
        to_micros(price) - to_micros(prev_price),
        to_micros(next_price) - to_micros(price),
    )
    overflow_sum = sum_if(
        col("exact").isNull(), (price - prev_price) * (next_price - price)
    )
    exact_sum = zeroifnull(F.sum("exact").cast("double")) / numbers.MICROS_PER_DOLLAR**2
    total = exact_sum + overflow_sum
    monthly_stats = (
        with_neighbours.filter(prev_price.isNotNull() & next_price.isNotNull())
        .withColumns({"exact": exact_product, "month_key": clock.month_key(col("day"))})
        .groupBy("ticker", "month_key")
        .agg(count("*").alias("triples"), (total / count("*")).alias("mean_product"))
    )
    mean_product = col("mean_product")
    spread = when(mean_product < 0, 2 * sqrt(-mean_product))
    return monthly_stats.filter(col("triples") >= min_triples).withColumn(
        "spread", spread
    )


def _aggregate_trade_sides_by_slice(trades: DataFrame) -> DataFrame:
    """Sum volume by side per slice and minute.

    Trades before a slice's first price change have no side yet and count as `leading_volume`.
    """
    sliced = slices.split_into_slices(trades)
    slice_window = sliced.within()
    tick = _tick_direction(col("price"), lag("price").over(slice_window))
    time, side = col("time"), col("side")
    boundary_flags = {
        "is_first": ~time.eqNullSafe(lag(time).over(slice_window)),
        "is_last": ~time.eqNullSafe(lead(time).over(slice_window)),
    }
    segments = (
        sliced.rows.withColumn("time", clock.floor_to_minute(col("time_ns")))
        .withColumns({"tick": tick, **boundary_flags})
        .withColumn(
            "side",
            last("tick", ignorenulls=True).over(slices.cumulative_window(slice_window)),
        )
        .groupBy("ticker", "day", "slice", "time")
        .agg(
            sum_if(side == 1, "size").alias("bought"),
            sum_if(side == -1, "size").alias("sold"),
            sum_if(side.isNull(), "size").alias("leading_volume"),
            F.max(when(col("is_first"), col("price"))).alias("first_price"),
            F.max(when(col("is_last"), col("price"))).alias("last_price"),
            F.max(when(col("is_last"), side)).alias("last_side"),
        )
    )
    return sliced.regroup(segments)


def _tick_direction(price: Column, prev_price: Column) -> Column:
    return when(price > prev_price, 1).when(price < prev_price, -1)
