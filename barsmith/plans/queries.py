"""Jobs that read a directory of Parquet tables and build tables in a new store.

Each function returns its result as read back from that store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barsmith.functions import clock
from barsmith.functions.rules import STANDARD_RULES
from barsmith.operators import bars
from barsmith.plans import amendments, export
from barsmith.plans.bar_tables import append_trades, create_bar_tables
from barsmith.plans.compaction import compact
from barsmith.plans.inventory import collect_row_counts, totals_by_partition
from barsmith.plans.views import register_views
from barsmith.sources.datasets import (
    read_table,
    read_tickers,
    read_trades,
    read_venue_labels,
)
from barsmith.storage import tables
from barsmith.storage.store import Store, Table
from barsmith.workspace import materialize, new_folder_path

ROWS_IN_SPAN_SQL = """
    SELECT 'trades' AS table_name, ticker, time_ns, day, price, size AS volume, 1L AS count
    FROM trades_between(:start, :stop)
    UNION ALL SELECT 'agg1m', ticker, time_ns, day, close, volume, count
    FROM agg1m_between(:start, :stop)
    UNION ALL SELECT 'agg1d', ticker, time_ns, day, close, volume, count
    FROM agg1d_between(:start, :stop)
    UNION ALL SELECT 'agg1d_intra', ticker, time_ns, day, close, volume, count
    FROM agg1d_intra_between(:start, :stop)
"""


def store_flagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trades by New York date with both eligibility flags, so bar jobs need no rules."""
    stored_df = Store.scratch(spark).save(tables.TRADES, read_trades(spark, data_dir))
    return stored_df.select(
        "ticker",
        "time_ns",
        col("sequence_number").cast("bigint"),
        "price",
        "size",
        "update_intraday",
        "update_day",
        clock.floor_to_minute(col("time_ns")).alias("minute_start"),
        clock.day_start(col("day")).alias("day_start"),
        clock.day_key(col("day")).alias("day_key"),
    )


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one-minute bars built from trades eligible to update intraday prices."""
    bars_df = bars.build_minute_bars(read_trades(spark, data_dir))
    return bars.publish(Store.scratch(spark).save(tables.MINUTE_BARS, bars_df))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily bars by New York date, excluding extended-hours trades."""
    bars_df = bars.build_daily_bars(read_trades(spark, data_dir))
    return bars.publish(Store.scratch(spark).save(tables.DAILY_BARS, bars_df))


def daily_bars_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store minute bars and roll them up into daily bars that include extended hours."""
    store = Store.scratch(spark)
    minute_df = store.save(
        tables.MINUTE_BARS, bars.build_minute_bars(read_trades(spark, data_dir))
    )
    return bars.publish(
        store.save(tables.EXTENDED_DAILY_BARS, bars.roll_up_to_daily(minute_df))
    )


def consolidated_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store minute bars using the consolidated rules (separate price and volume eligibility)."""
    bars_df = bars.build_consolidated_minute_bars(read_trades(spark, data_dir))
    stored_df = Store.scratch(spark).save(tables.CONSOLIDATED_MINUTE_BARS, bars_df)
    return bars.publish_consolidated(stored_df)


def consolidated_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily bars using the consolidated rules."""
    bars_df = bars.build_consolidated_daily_bars(read_trades(spark, data_dir))
    stored_df = Store.scratch(spark).save(tables.CONSOLIDATED_DAILY_BARS, bars_df)
    return bars.publish_consolidated(stored_df)


def export_ticker_bars(
    spark: SparkSession, data_dir: str, ticker: str = "A"
) -> DataFrame:
    """Store all consolidated minute bars and export one ticker's bars in the client format."""
    store = Store.scratch(spark)
    bars_df = bars.build_consolidated_minute_bars(read_trades(spark, data_dir))
    store.save(tables.CONSOLIDATED_MINUTE_BARS, bars_df)
    return export.read_formatted_bars(store, ticker)


def export_all_ticker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every ticker's minute bars as text, bucketed for single-ticker lookups."""
    store = Store.scratch(spark)
    store.save(tables.MINUTE_BARS, bars.build_minute_bars(read_trades(spark, data_dir)))
    export.export_all(store)
    return export.read_export(store)


def merge_partial_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store partial daily bars per file date, then merge them without rereading the trades."""
    store = Store.scratch(spark)
    with store.transaction() as txn:
        delivery_bars_df = bars.build_daily_bars(
            read_trades(spark, data_dir), "file_date"
        )
        txn.append(tables.DAILY_BARS, delivery_bars_df, fragment_by="file_date")
    partial_bars_df = store.read_unmerged(tables.DAILY_BARS)
    merged_df = bars.merge(
        partial_bars_df, ["ticker", "time"], count("*").alias("partials")
    )
    return merged_df.select("ticker", "time", *bars.MEASURE_COLUMNS, "partials")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate fragments per delivery, compact, and compare row counts before and after."""
    store = Store.scratch(spark)
    trades = read_trades(spark, data_dir)
    writes = (
        (tables.TRADES, trades, "file_date"),
        (tables.MINUTE_BARS, bars.build_minute_bars(trades, "file_date"), "file_date"),
        (tables.DAILY_BARS, bars.build_daily_bars(trades, "file_date"), "file_date"),
        (tables.TICKERS, read_tickers(spark, data_dir), "snapshot_date"),
    )
    with store.transaction() as txn:
        for table, df, date_column in writes:
            txn.append(table, df, fragment_by=date_column)
    target_tables = [table for table, _, _ in writes]
    join_keys = ["table_name", "partition_key"]
    counts_df = totals_by_partition(store, target_tables).select(*join_keys, "rows")
    counts_df = materialize(counts_df, "fragmented-totals")
    compact(
        store, target_tables, row_counts=collect_row_counts(counts_df, target_tables)
    )
    before_df = counts_df.withColumnRenamed("rows", "rows_before")
    after_df = totals_by_partition(store, target_tables).withColumnRenamed(
        "rows", "rows_after"
    )
    return before_df.join(after_df, join_keys, "full").fillna(
        0, ["rows_before", "rows_after"]
    )


def upsert_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store minute bars built from on-time trades, then upsert the late-arriving trades."""
    store = Store.scratch(spark)
    trades = read_trades(spark, data_dir)
    store.save(
        tables.MINUTE_BARS, bars.build_minute_bars(trades.filter(~amendments.is_late()))
    )
    return amendments.upsert_trades(
        store, trades.filter(amendments.is_late()), data_dir
    )


def retract_trade_file(
    spark: SparkSession, data_dir: str, file_date: dt.date = dt.date(2024, 1, 16)
) -> DataFrame:
    """Store the trades and their daily bars, then retract the `file_date` delivery from both."""
    return amendments.retract_delivery(
        _create_populated_store(spark, data_dir, tables.DAILY_BARS), file_date
    )


def restate_bars_for_new_rules(
    spark: SparkSession, data_dir: str, added_codes: Iterable[int] = (13, 37)
) -> DataFrame:
    """Store the trades and their daily bars, then restate both with more conditions excluded."""
    store = _create_populated_store(spark, data_dir, tables.DAILY_BARS)
    return amendments.restate(store, STANDARD_RULES.also_excluding(day=added_codes))


def query_time_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2024, 1, 31, 19, 30, 30),
    stop: dt.datetime = dt.datetime(2024, 2, 7, 10, 0, 30),
) -> DataFrame:
    """Store the trades and live bars, then query each table in SQL for a New York time range."""
    register_views(_create_populated_store(spark, data_dir, *tables.LIVE_BARS))
    params = {"start": clock.in_market_zone(start), "stop": clock.in_market_zone(stop)}
    return spark.sql(ROWS_IN_SPAN_SQL, params)


def _create_populated_store(
    spark: SparkSession, data_dir: str, *bar_tables: Table
) -> Store:
    """Create a store populated with all trades and the given bar tables."""
    store = Store.scratch(spark)
    create_bar_tables(store, bar_tables)
    with store.transaction() as txn:
        append_trades(txn, read_trades(spark, data_dir))
    return store
