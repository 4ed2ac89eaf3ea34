"""Market-wide statistics: rankings, breadth, and volume by venue and trade type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping,
    lit,
    log2,
    row_number,
    try_divide,
    when,
)

from barsmith.functions import clock, rules
from barsmith.functions.numbers import floor_div, sum_if
from barsmith.operators.slices import SlicedFrame, cumulative_window
from barsmith.sources.exchanges import with_venue
from barsmith.workspace import materialize


def rank_top_movers(returns: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's `gainers`, `losers` and most `active` tickers.

    Spark applies the top-k limit in each task before the shuffle, so no task processes a full day.
    """
    daily_return = col("daily_return")
    categories = array(
        lit("active"),
        when(daily_return > 0, "gainers").when(daily_return < 0, "losers"),
    )
    is_active = col("board") == "active"
    rank_window = Window.partitionBy("day", "board").orderBy(
        when(is_active, col("volume")).desc(),
        when(~is_active, F.abs(daily_return)).desc(),
        "ticker",
    )
    return (
        returns.withColumn("board", explode(categories))
        .filter("board IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("day", "board", "place", "ticker", "close", "daily_return", "volume")
    )


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Count each day's advancing and declining tickers and compute the advance-decline line."""
    is_up = col("close") > col("prev_close")
    is_down = col("close") < col("prev_close")
    daily_breadth = returns.groupBy("day").agg(
        count_if(is_up).alias("advancers"),
        count_if(is_down).alias("decliners"),
        count_if(~is_up & ~is_down).alias("unchanged"),
        sum_if(is_up, "volume").alias("up_volume"),
        sum_if(is_down, "volume").alias("down_volume"),
    )
    # An unpartitioned window is safe here because the aggregation leaves one row per day.
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        cumulative_window(Window.orderBy("day"))
    )
    return daily_breadth.withColumn("ad_line", ad_line)


def compute_liquidity_deciles(returns: DataFrame, min_returns: int = 5) -> DataFrame:
    """Rank tickers each month by Amihud illiquidity: mean absolute return per dollar traded."""
    notional = col("vwap") * col("volume")
    monthly_stats = returns.groupBy(
        clock.month_key(col("day")).alias("month_key"), "ticker"
    ).agg(
        count("*").alias("return_count"),
        avg(notional).alias("mean_notional"),
        avg(F.abs("daily_return") / notional).alias("illiquidity"),
    )
    scored = materialize(
        monthly_stats.filter(col("return_count") >= min_returns), "illiquidity"
    )
    # Rank within narrow illiquidity buckets to avoid sorting a whole month in a single task.
    bucket = floor(log2(col("illiquidity") + 1e-300) * 8)
    sliced = SlicedFrame(
        scored.withColumn("slice", bucket), ["month_key"], ["illiquidity", "ticker"]
    )
    zero_based_rank = col("tickers_before")
    return sliced.with_sums(tickers=lit(1)).select(
        *scored.columns,
        (zero_based_rank + 1).alias("place"),
        (floor_div(10 * zero_based_rank, col("tickers_overall")) + 1)
        .cast("int")
        .alias("decile"),
    )


def compute_venue_market_share(trades: DataFrame, venue_lookup: DataFrame) -> DataFrame:
    """Compute each venue's share of consolidated volume per day and tape."""
    venue_totals = (
        trades.filter(~rules.has_condition(rules.VOLUME_EXCLUDED))
        .groupBy("day", "tape", "exchange")
        .agg(
            count("*").alias("trade_count"),
            F.sum("size").alias("volume"),
            F.sum(col("price") * col("size")).alias("notional"),
        )
    )
    volume_share = try_divide(
        "volume", F.sum("volume").over(Window.partitionBy("day", "tape"))
    )
    return with_venue(
        venue_totals.withColumn("volume_share", volume_share), venue_lookup
    ).select(
        "day",
        "tape",
        "exchange",
        "name",
        "trade_count",
        "volume",
        "notional",
        "volume_share",
    )


def compute_monthly_trade_mix(trades: DataFrame) -> DataFrame:
    """Compute the off-exchange, odd-lot and extended-hours shares of consolidated volume.

    `level` is the row's grain: `ticker` (ticker-month), `month` (subtotal) or `all` (grand total).
    """
    trade_types = {
        "off_exchange": col("trf").isNotNull(),
        "odd_lot": rules.has_condition(rules.ODD_LOT),
        "extended": rules.has_condition(rules.EXTENDED_HOURS),
    }
    # Pre-aggregate the trades, because rollup duplicates its input for every grouping level.
    ticker_totals = (
        trades.filter(~rules.has_condition(rules.VOLUME_EXCLUDED))
        .groupBy(clock.month_key(col("day")).alias("month_key"), "ticker")
        .agg(
            count("*").alias("trades"),
            F.sum("size").alias("shares"),
            *(
                sum_if(predicate, "size").alias(name)
                for name, predicate in trade_types.items()
            ),
        )
    )
    # Add a zero-valued row so that the grand total exists even when there are no trades.
    zero_row = trades.sparkSession.sql("SELECT 0 AS trades, 0 AS shares")
    padded = ticker_totals.unionByName(zero_row, allowMissingColumns=True)
    level = when(grouping("ticker") == 0, "ticker").when(
        grouping("month_key") == 0, "month"
    )
    rolled_up = padded.rollup("month_key", "ticker").agg(
        F.sum("trades").alias("trade_count"),
        F.sum("shares").alias("volume"),
        *(
            try_divide(F.sum(name), F.sum("shares")).alias(f"{name}_share")
            for name in trade_types
        ),
        level.otherwise("all").alias("level"),
    )
    return rolled_up.filter("trade_count > 0 OR level = 'all'").select(
        "level", *rolled_up.columns[:-1]
    )
