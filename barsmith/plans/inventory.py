"""Control totals over the stored tables, for validating a load, rebuild or compaction."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from barsmith.functions import clock
from barsmith.plans.views import read_bars
from barsmith.storage.store import NULL_PARTITION, Store, Table
from barsmith.storage.tables import (
    DAILY_BARS,
    EXTENDED_DAILY_BARS,
    LIVE_BARS,
    MINUTE_BARS,
    TICKERS,
    TRADES,
)


def totals_by_ticker(
    store: Store, tables: Sequence[Table] = (TICKERS, TRADES, *LIVE_BARS)
) -> DataFrame:
    """Return row count, volume, notional and price range per table, partition and ticker."""
    return (
        _union_tables(store, tables)
        .groupBy("table_name", "partition_key", "ticker")
        .agg(
            count("*").alias("row_count"),
            F.sum("volume").alias("volume"),
            F.sum("notional").alias("notional"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
    )


def trades_by_day(store: Store) -> DataFrame:
    """Return the stored trades' counts, volume and time range per day and ticker."""
    return (
        store.read(TRADES)
        .groupBy("day", "ticker")
        .agg(
            count("*").alias("trade_count"),
            count_if("update_intraday").alias("intraday_count"),
            count_if("update_day").alias("day_count"),
            F.sum("size").alias("volume"),
            F.min("time_ns").alias("first_ns"),
            F.max("time_ns").alias("last_ns"),
        )
    )


def totals_by_partition(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Return the physical (unmerged) row count and volume of each partition."""
    by_partition = _union_tables(store, tables).groupBy("table_name", "partition_key")
    return by_partition.agg(count("*").alias("rows"), F.sum("volume").alias("volume"))


def collect_row_counts(
    totals_df: DataFrame, tables: Sequence[Table]
) -> dict[str, dict[str, int]]:
    """Collect row counts from `totals_by_partition`, keyed by table name and partition value."""
    partition_counts = totals_df.select("table_name", "partition_key", "rows").collect()
    return {
        table.name: {
            _partition_value(table, key): row_count
            for table_name, key, row_count in partition_counts
            if table_name == table.name
        }
        for table in tables
    }


def compare_trades_with_bars(store: Store) -> DataFrame:
    """Join trade counts to the three live bar tables by ticker and day, for reconciliation."""
    join_keys = ["ticker", "day"]
    grouped_minute_bars = read_bars(store, MINUTE_BARS).groupBy(join_keys)
    summary_dfs = (
        trades_by_day(store).drop("volume", "first_ns", "last_ns"),
        grouped_minute_bars.agg(
            count("*").alias("minutes"), F.sum("volume").alias("minute_volume")
        ),
        *(
            read_bars(store, table)
            .select(*join_keys, "close", "volume")
            .toDF(*join_keys, f"{prefix}_close", f"{prefix}_volume")
            for prefix, table in (("day", DAILY_BARS), ("intra", EXTENDED_DAILY_BARS))
        ),
    )
    joined_df = reduce(
        lambda left, right: left.join(right, join_keys, "full"), summary_dfs
    )
    count_columns = [
        "trade_count",
        "intraday_count",
        "day_count",
        "minutes",
        "minute_volume",
    ]
    return joined_df.fillna(0, count_columns)


def _union_tables(store: Store, tables: Sequence[Table]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (_read_with_common_schema(store, table) for table in tables),
    )


def _partition_value(table: Table, key: int | None) -> str:
    """Convert a `partition_key` back to the value used in the partition's directory name."""
    if key is None:
        return NULL_PARTITION
    return str(dt.date.fromisoformat(str(key)) if table.partition_by == "day" else key)


def _read_with_common_schema(store: Store, table: Table) -> DataFrame:
    if table is TICKERS:
        volume, notional, high, low = "bigint(null)", *["double(null)"] * 3
    elif table is TRADES:
        volume = "size"
        notional = "price * size"
        high = "price"
        low = "price"
    else:
        volume = "volume"
        notional = "vwap * volume"
        high = "high"
        low = "low"
    partition_col = col(table.partition_by)
    partition_key = (
        clock.day_key(partition_col) if table.partition_by == "day" else partition_col
    )
    return store.read_unmerged(table).select(
        lit(table.name).alias("table_name"),
        partition_key.alias("partition_key"),
        "ticker",
        expr(volume).alias("volume"),
        expr(notional).alias("notional"),
        expr(high).alias("high"),
        expr(low).alias("low"),
    )
