"""A live board of each ticker's last price, day range, volume and net change.

Alongside the published metrics, each row stores state for up to three days: the latest day and the
two latest with a closing price. No other day can affect the board, even if late trades arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    row_number,
    sort_array,
    struct,
)

from barsmith.operators.bars import last_trade
from barsmith.operators.slices import cumulative_window
from barsmith.storage.store import Store, Table, Transaction
from barsmith.streaming.runner import PRINT_COLUMNS, StreamJob

_TRADE_SCHEMA = "struct<time_ns: bigint, sequence_number: decimal(20,0), price: double>"
_DAY_SCHEMA = f"""struct<
    day: date, last: {_TRADE_SCHEMA}, closing: {_TRADE_SCHEMA}, high: double, low: double, volume: bigint>"""

TICKER_BOARD = Table(
    "ticker_board",
    columns=f"""
        ticker string, day date, last_price double, last_time_ns bigint, day_high double,
        day_low double, day_volume bigint, prev_close double, net_change double,
        recent_days array<{_DAY_SCHEMA}>""",
    sort_by=("ticker",),
)


def update_board(txn: Transaction, trades: DataFrame) -> None:
    """Merge a batch of flagged trades into the board, which has one row per ticker."""
    batch_stats = (
        trades.filter("update_intraday")
        .groupBy("ticker", "day")
        .agg(
            last_trade().alias("last"),
            last_trade(col("update_day")).alias("closing"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("size").alias("volume"),
        )
    )
    stored_stats = txn.store.read(TICKER_BOARD).select("ticker", inline("recent_days"))
    daily_stats = (
        batch_stats.unionByName(stored_stats)
        .repartition("ticker")
        .groupBy("ticker", "day")
        .agg(
            *(F.max(name).alias(name) for name in ("last", "closing", "high")),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
        )
    )
    txn.replace(TICKER_BOARD, _build_board(_filter_relevant_days(daily_stats)))


BOARD_JOB = StreamJob(
    "ticker-board",
    update_board,
    reads=(*PRINT_COLUMNS, "update_intraday", "update_day"),
)


def read_board(store: Store) -> DataFrame:
    return store.read(TICKER_BOARD).drop("recent_days")


def _filter_relevant_days(daily_stats: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy("ticker").orderBy(desc("day"))
    is_latest = row_number().over(newest_first) == 1
    running_close_count = count("closing").over(cumulative_window(newest_first))
    is_relevant = is_latest | (col("closing").isNotNull() & (running_close_count <= 2))
    return daily_stats.withColumn("matters", is_relevant).filter("matters")


def _build_board(daily_stats: DataFrame) -> DataFrame:
    day_struct = struct("day", "last", "closing", "high", "low", "volume")
    ticker_history = daily_stats.groupBy("ticker").agg(
        sort_array(collect_list(day_struct), asc=False).alias("recent_days")
    )
    latest = get("recent_days", 0)
    prev_close = get("recent_days", 1)["closing"]["price"]
    return ticker_history.withColumns(
        {
            "day": latest["day"],
            "last_price": latest["last"]["price"],
            "last_time_ns": latest["last"]["time_ns"],
            "day_high": latest["high"],
            "day_low": latest["low"],
            "day_volume": latest["volume"],
            "prev_close": prev_close,
            "net_change": latest["last"]["price"] - prev_close,
        }
    )
