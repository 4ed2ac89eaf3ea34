"""Backtest of weekly rebalanced momentum portfolios, without trading costs or look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    lag,
    lit,
    max_by,
    min_by,
    product,
    weekday,
    year,
)

from barsmith.functions.numbers import floor_div, magnitude_bucket
from barsmith.operators.slices import SlicedFrame, cumulative_window
from barsmith.operators.small import broadcast_if_small
from barsmith.storage.store import Table
from barsmith.workspace import materialize

NUM_PORTFOLIOS = 5

HOLDINGS = Table(
    "momentum_holdings",
    columns="week_start date, quintile int, ticker string, signal double, earning double, year int",
    sort_by=("week_start", "quintile", "ticker"),
    partition_by="year",
    partition_value=lambda: year("week_start"),
)


def build_weekly_holdings(
    daily_bars: DataFrame, near_weeks: int = 1, far_weeks: int = 5
) -> DataFrame:
    """Assign tickers to weekly quintiles by their return from `far_weeks` to `near_weeks` ago.

    `daily_bars` should be split-adjusted. A holding's `earning` is its return from the week's first
    open to its last close, or 0 if the ticker does not trade that week.
    """
    if not 0 < near_weeks < far_weeks:
        raise ValueError("the signal must span earlier weeks only")
    join_keys = ["ticker", "week_start"]
    week_start = date_sub("day", weekday("day")).alias("week_start")
    open_close = min_by("open", "day").alias("open"), max_by("close", "day").alias(
        "close"
    )
    weekly_bars = materialize(
        daily_bars.filter("low > 0").groupBy("ticker", week_start).agg(*open_close),
        "weekly-bars",
    )

    def lag_closes(weeks_ago: int, alias: str) -> DataFrame:
        shifted = weekly_bars.select(
            "ticker", date_add("week_start", 7 * weeks_ago), "close"
        )
        return shifted.toDF(*join_keys, alias)

    candidates = (
        lag_closes(near_weeks, "near")
        .join(lag_closes(far_weeks, "far"), join_keys)
        .join(
            broadcast_if_small(weekly_bars.select("week_start").distinct()),
            "week_start",
        )
        .join(weekly_bars, join_keys, "left")
        .select(
            *join_keys,
            F.round(col("near") / col("far"), 9).alias("signal"),
            coalesce(col("close") / col("open") - 1, lit(0.0)).alias("earning"),
        )
    )
    # Rank within narrow signal buckets to avoid sorting a whole week in a single task.
    bucket = magnitude_bucket(col("signal"))
    bucketed = materialize(candidates.withColumn("slice", bucket), "momentum-signals")
    ranked = SlicedFrame(bucketed, ["week_start"], ["signal", "ticker"]).with_sums(
        rivals=lit(1)
    )
    quintile = 1 + floor_div(
        NUM_PORTFOLIOS * col("rivals_before"), col("rivals_overall")
    )
    return ranked.select(*candidates.columns, quintile.cast("int").alias("quintile"))


def compute_portfolio_performance(holdings: DataFrame) -> DataFrame:
    """Return each quintile's weekly `members`, `week_return`, `turnover` and cumulative `equity`."""
    prev_held_week = lag("week_start").over(
        Window.partitionBy("ticker", "quintile").orderBy("week_start")
    )
    is_new = ~prev_held_week.eqNullSafe(date_sub("week_start", 7))
    weekly_stats = (
        holdings.withColumn("is_new", is_new.cast("int"))
        .groupBy("week_start", "quintile")
        .agg(
            count("*").alias("members"),
            avg("earning").alias("week_return"),
            avg("is_new").alias("turnover"),
        )
    )
    window = cumulative_window(Window.partitionBy("quintile").orderBy("week_start"))
    return weekly_stats.withColumn(
        "equity", product(1 + col("week_return")).over(window)
    )
