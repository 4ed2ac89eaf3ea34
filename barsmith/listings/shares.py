"""Daily bars joined with point-in-time shares outstanding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    log,
    product,
    row_number,
    struct,
    when,
)

from barsmith.functions.numbers import floor_div
from barsmith.listings.snapshots import merge_snapshots
from barsmith.operators.asof import asof_join
from barsmith.operators.bars import PRICE_COLUMNS
from barsmith.operators.slices import preceding_window, cumulative_window

# A ratio of consecutive share counts at or beyond either threshold is treated as a split.
SPLIT_RISE, SPLIT_FALL = 1.4, 0.7

_SHARES_COLUMN = "share_class_shares_outstanding"


def sic_to_sector(sic_code: Column) -> Column:
    """Return the major group (first two digits) of a SIC code."""
    return floor_div(sic_code, 100).cast("int")


def compute_market_caps(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute market cap and turnover from the latest share count on or before each bar's day."""
    share_counts = _get_share_counts(tickers).withColumn("shares_date", col("day"))
    joined = asof_join(
        daily_bars.select("ticker", "day", "close", "volume"),
        share_counts,
        ["ticker"],
        "day",
    )
    return joined.select(
        "ticker",
        "day",
        "close",
        "volume",
        "shares_date",
        "shares",
        (col("close") * col("shares")).alias("market_cap"),
        (col("volume") / col("shares")).alias("turnover"),
    )


def infer_splits(tickers: DataFrame) -> DataFrame:
    """Return the `ticker`, `day` and `ratio` of each split inferred from share count changes."""
    prev_shares = lag("shares").over(Window.partitionBy("ticker").orderBy("day"))
    ratios = (
        _get_share_counts(tickers)
        .withColumn("ratio", col("shares") / prev_shares)
        .drop("shares")
    )
    return ratios.filter(_is_split(col("ratio")))


def infer_split_effective_dates(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Like `infer_splits`, but date each split by its price move instead of its snapshot."""
    closes = daily_bars.filter("close > 0").select("ticker", "day", "close")
    share_counts = _get_share_counts(tickers).withColumn("seen", col("day"))
    with_ratios = _with_split_ratio(
        asof_join(closes, share_counts, ["ticker"], "day"), "ticker"
    )
    return with_ratios.filter("split_ratio <> 1").selectExpr(
        "ticker", "day", "split_ratio AS ratio"
    )


def adjust_for_splits(daily_bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust prices and volume by `factor`, the product of all later split ratios."""
    bars = daily_bars.select("ticker", "day", *PRICE_COLUMNS, "volume")
    # A bar already reflects a same-day split, so sort it first to exclude that split's ratio.
    descending_window = Window.partitionBy("ticker").orderBy(
        desc("day"), asc_nulls_first("ratio")
    )
    factor = coalesce(
        product("ratio").over(cumulative_window(descending_window)), lit(1.0)
    )
    bars_and_splits = bars.unionByName(splits, allowMissingColumns=True).withColumn(
        "factor", factor
    )
    return bars_and_splits.filter("ratio IS NULL").select(
        "ticker",
        "day",
        "factor",
        *((col(name) / col("factor")).alias(name) for name in PRICE_COLUMNS),
        (col("volume") * col("factor")).alias("volume"),
    )


def compute_security_returns(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute split-adjusted daily returns for each security across ticker changes.

    Each bar maps to a security through its ticker's latest snapshot with both a FIGI and a share
    count. If two tickers map to one security on a day, the one with the newer snapshot is used.
    A split is assigned to the day between two snapshots whose price move best matches its ratio.
    """
    snapshots = (
        merge_snapshots(tickers, "composite_figi", _SHARES_COLUMN)
        .toDF("ticker", "day", "composite_figi", "shares")
        .filter("composite_figi IS NOT NULL AND shares > 0")
        .withColumn("seen", col("day"))
    )
    closes = daily_bars.filter("low > 0").select("ticker", "day", "close")
    security_closes = (
        asof_join(closes, snapshots, ["ticker"], "day")
        .filter("composite_figi IS NOT NULL")
        .groupBy("composite_figi", "day")
        .agg(F.max(struct("seen", "ticker", "close", "shares")).alias("listing"))
        .select("composite_figi", "day", "listing.*")
    )

    def lag_by_security(name: str) -> Column:
        return lag(name).over(Window.partitionBy("composite_figi").orderBy("day"))

    return (
        _with_split_ratio(security_closes, "composite_figi")
        .select(
            "composite_figi",
            "day",
            "ticker",
            lag_by_security("day").alias("prev_day"),
            lag_by_security("ticker").alias("prev_ticker"),
            "close",
            "split_ratio",
            (col("close") * col("split_ratio") / lag_by_security("close") - 1).alias(
                "daily_return"
            ),
        )
        .filter("prev_day IS NOT NULL")
    )


def compute_sector_index(
    returns: DataFrame, tickers: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compound each sector's daily returns, weighted by market cap at the previous close."""
    snapshots = merge_snapshots(tickers, "sic_code", _SHARES_COLUMN).toDF(
        "ticker", "prev_day", "sic_code", "shares"
    )
    daily_returns = returns.select(
        "ticker", "day", "prev_day", "prev_close", "daily_return"
    )
    weight = col("shares") * col("prev_close")
    sector_returns = (
        asof_join(daily_returns, snapshots, ["ticker"], "prev_day")
        .filter("sic_code IS NOT NULL AND shares > 0")
        .groupBy(sic_to_sector(col("sic_code")).alias("sector"), "day")
        .agg(
            count("*").alias("members"),
            (F.sum(weight * col("daily_return")) / F.sum(weight)).alias(
                "sector_return"
            ),
        )
    )
    sector_window = cumulative_window(Window.partitionBy("sector").orderBy("day"))
    cumulative_growth = product(1 + col("sector_return")).over(sector_window)
    return sector_returns.withColumn("index_level", base_level * cumulative_growth)


def _with_split_ratio(closes: DataFrame, security_key: str) -> DataFrame:
    """Add `split_ratio` to closes that have the latest `shares` and its snapshot date, `seen`.

    A new share count only shows that a split occurred since the previous snapshot. The split is
    assigned to the day in that interval whose price ratio is closest to the inverse split ratio.
    """
    security_window = Window.partitionBy(security_key).orderBy("day")
    shares_ratio = col("shares") / lag("shares").over(security_window)
    snapshot = struct("seen", "shares")
    price_moves = closes.withColumns(
        {
            "is_news": ~snapshot.eqNullSafe(lag(snapshot).over(security_window)),
            "move": col("close") / lag("close").over(security_window),
            "ratio": when(_is_split(shares_ratio), shares_ratio),
        }
    )
    price_moves = price_moves.withColumn(
        "period", count_if("is_news").over(preceding_window(security_window))
    )
    period_window = Window.partitionBy(security_key, "period")
    candidates = price_moves.withColumn("ratio", F.max("ratio").over(period_window))
    log_error = F.abs(log(col("move") * col("ratio")))
    is_best_match = (
        row_number().over(period_window.orderBy(log_error, desc("day"))) == 1
    )
    split_ratio = coalesce(when(is_best_match, col("ratio")), lit(1.0))
    return candidates.select(*closes.columns, split_ratio.alias("split_ratio"))


def _is_split(ratio: Column) -> Column:
    return (ratio >= SPLIT_RISE) | (ratio <= SPLIT_FALL)


def _get_share_counts(tickers: DataFrame) -> DataFrame:
    valid_snapshots = tickers.filter(col(_SHARES_COLUMN) > 0)
    return merge_snapshots(valid_snapshots, _SHARES_COLUMN).toDF(
        "ticker", "day", "shares"
    )
