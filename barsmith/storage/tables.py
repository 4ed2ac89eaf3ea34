"""Table definitions for the market database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, year

from barsmith.functions import clock
from barsmith.operators import bars
from barsmith.sources.datasets import SCHEMAS
from barsmith.sources.exchanges import CSV_OPTIONS
from barsmith.storage.store import Table

PUBLIC_BAR_COLUMNS = """
    ticker string, time timestamp, open double, high double, low double, close double,
    volume bigint, vwap double, count bigint"""

# The public bar columns, followed by the aggregation state needed to merge bars.
BAR_COLUMNS = f"""{PUBLIC_BAR_COLUMNS},
    open_ns bigint, open_sequence decimal(20,0), close_ns bigint, close_sequence decimal(20,0),
    total_size bigint, value_micros decimal(38,0), value_rest double"""


def bar_day() -> Column:
    return clock.to_market_date(col("time"))


def bar_month() -> Column:
    return clock.month_key(bar_day())


def bar_year() -> Column:
    return year(bar_day())


def define_bar_table(name: str, partition_by: str) -> Table:
    """Define a table of mergeable bars, partitioned by New York `day`, `month` or `year`."""
    partition_type, partition_value = {
        "day": ("date", bar_day),
        "month": ("int", bar_month),
        "year": ("int", bar_year),
    }[partition_by]
    return Table(
        name,
        columns=f"{BAR_COLUMNS}, {partition_by} {partition_type}",
        sort_by=("ticker", "time"),
        partition_by=partition_by,
        partition_value=partition_value,
        merge=partial(bars.merge, keys=["ticker", "time", partition_by]),
        merges_by_sort_key=True,
        shards=1 if partition_by == "day" else 16,
    )


def get_partitions_for_days(table: Table, days: Iterable[dt.date]) -> set[str]:
    """Return a date-partitioned table's partition values for the given New York dates."""
    date_format = {"day": "%Y-%m-%d", "month": "%Y%m", "year": "%Y"}[table.partition_by]
    return {day.strftime(date_format) for day in days}


def _define_quarantine_table(name: str) -> Table:
    columns = "file_name string, line_no bigint, reason string, line string"
    return Table(name, columns, sort_by=("file_name", "line_no"))


def _define_ledger_table(name: str) -> Table:
    return Table(name, "file_name string, loaded_at timestamp", sort_by=("file_name",))


# Feed identifiers are unsigned 64-bit integers, so they require a decimal type.
TRADES = Table(
    "trades",
    columns="""
        sequence_number decimal(20,0), tape tinyint, id decimal(20,0), ticker string,
        time_ns bigint, time_participant_ns bigint, time_trf_ns bigint, price double, size bigint,
        conditions array<smallint>, correction smallint, exchange bigint, trf bigint,
        update_intraday boolean, update_day boolean, file_date date, file_name string, day date""",
    sort_by=("ticker", "time_ns"),
    partition_by="day",
)

TICKERS = Table(
    "tickers",
    columns=f"{SCHEMAS['tickers']}, year int",
    sort_by=("ticker", "snapshot_date"),
    partition_by="year",
    partition_value=lambda: year("snapshot_date"),
)

MINUTE_BARS = define_bar_table("agg1m", "month")
DAILY_BARS = define_bar_table("agg1d", "year")
EXTENDED_DAILY_BARS = define_bar_table("agg1d_intra", "year")
CONSOLIDATED_MINUTE_BARS = define_bar_table("agg1m_cons", "month")
CONSOLIDATED_DAILY_BARS = define_bar_table("agg1d_cons", "year")

LIVE_BARS = (MINUTE_BARS, DAILY_BARS, EXTENDED_DAILY_BARS)
CONSOLIDATED_BARS = (CONSOLIDATED_MINUTE_BARS, CONSOLIDATED_DAILY_BARS)
ALL_BARS = (*LIVE_BARS, *CONSOLIDATED_BARS)
MARKET_DATA_TABLES = (TICKERS, TRADES, *ALL_BARS)

TRADE_QUARANTINE = _define_quarantine_table("trade_quarantine")
TICKER_QUARANTINE = _define_quarantine_table("ticker_quarantine")
LOADED_TRADE_FILES = _define_ledger_table("loaded_trade_files")
LOADED_TICKER_FILES = _define_ledger_table("loaded_ticker_files")
LOAD_AUDIT_TABLES = (
    TRADE_QUARANTINE,
    TICKER_QUARANTINE,
    LOADED_TRADE_FILES,
    LOADED_TICKER_FILES,
)

EXCHANGES = Table(
    "exchanges", f"{SCHEMAS['exchanges']}, source_rows bigint", sort_by=("id",)
)
EXCHANGE_CSV = Table(
    "exchange_csv",
    columns=f"response_id bigint, position int, {SCHEMAS['exchanges']}",
    sort_by=("response_id", "position"),
    format="csv",
    options=CSV_OPTIONS,
)
UNUSABLE_RESPONSES = Table(
    "unusable_responses",
    columns="response_id bigint, fetched_at timestamp, problem string",
    sort_by=("response_id",),
)
