"""Python readers and SQL views for querying stored tables in full or by time range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from barsmith.functions import clock
from barsmith.functions.rules import register_sql_functions
from barsmith.operators import bars
from barsmith.plans.bar_tables import get_active_rules
from barsmith.storage import tables
from barsmith.storage.store import Partitions, Store, Table

# SQL templates that derive the partition value from the New York date {0}.
_PARTITION_SQL = {
    "day": "{0}",
    "month": "year({0}) * 100 + month({0})",
    "year": "year({0})",
}


def read_bars(store: Store, table: Table, partitions: Partitions = None) -> DataFrame:
    """Read bars with valid prices and add the New York `day` column the analytics expect."""
    bars_df = store.read(table, partitions)
    return bars_df.filter(bars.has_valid_prices()).withColumn("day", tables.bar_day())


def read_between(
    store: Store, table: Table, start: dt.datetime, stop: dt.datetime
) -> DataFrame:
    """Return the trades or bars in `[start, stop)`, pruning partitions outside that range.

    Naive datetimes are interpreted as New York time. Bars are filtered on their start time.
    """
    first_day = clock.in_market_zone(start).date()
    last_day = clock.in_market_zone(stop).date()
    days = (
        first_day + dt.timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    partitions = tables.get_partitions_for_days(table, days)
    bounds = map(clock.epoch_ns, (start, stop))
    if table is tables.TRADES:
        df, time_col, (lower, upper) = (
            store.read(table, partitions),
            col("time_ns"),
            bounds,
        )
    else:
        df = read_bars(store, table, partitions)
        time_col = col("time")
        lower, upper = (clock.nanos_to_timestamp(lit(bound)) for bound in bounds)
    return df.filter((time_col >= lower) & (time_col < upper))


def register_views(store: Store) -> None:
    """Register current table snapshots as temp views and the store's rules as SQL functions.

    The trade and bar views all expose `time`, `time_ns` and `day`. Each also has a table-valued
    function such as `trades_between(start, stop)`, which takes two timestamps and scans only the
    partitions in that range.
    """
    for table in (
        *tables.MARKET_DATA_TABLES,
        *tables.LOAD_AUDIT_TABLES,
        tables.EXCHANGES,
    ):
        _build_view(store, table).createOrReplaceTempView(table.name)
    for table in (tables.TRADES, *tables.ALL_BARS):
        store.spark.sql(_build_range_function_sql(table))
    register_sql_functions(store.spark, get_active_rules(store))


def _build_view(store: Store, table: Table) -> DataFrame:
    if table in tables.ALL_BARS:
        time_ns = (unix_micros("time") * 1000).alias("time_ns")
        columns = (
            "ticker",
            "time",
            *bars.MEASURE_COLUMNS,
            time_ns,
            "day",
            table.partition_by,
        )
        df = read_bars(store, table).select(*columns)
        return (
            df.withColumnRenamed("count", "n")
            if table in tables.CONSOLIDATED_BARS
            else df
        )
    df = store.read(table)
    if table is tables.TRADES:
        time_columns = ("time", "time_participant", "time_trf")
        return df.withColumns(
            {c: clock.nanos_to_timestamp(col(f"{c}_ns")) for c in time_columns}
        )
    return (
        df.withColumn("time", col("snapshot_date")) if table is tables.TICKERS else df
    )


def _build_range_function_sql(table: Table) -> str:
    def to_partition_sql(timestamp: str) -> str:
        local_seconds = (
            f"unix_seconds(from_utc_timestamp({timestamp}, '{clock.MARKET_ZONE}'))"
        )
        day = f"date_from_unix_date(int(floor({local_seconds} / {clock.DAY_SECONDS})))"
        return _PARTITION_SQL[table.partition_by].format(day)

    lower = to_partition_sql("start")
    upper = to_partition_sql("timestamp_micros(unix_micros(stop) - 1)")
    # Filter on each table's physical time column so the predicate is pushed down to the scan.
    predicate = "time >= start AND time < stop"
    if table is tables.TRADES:
        predicate = "time_ns >= unix_micros(start) * 1000 AND time_ns < unix_micros(stop) * 1000"
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {table.name}_between(start TIMESTAMP, stop TIMESTAMP)
        RETURNS TABLE RETURN SELECT * FROM {table.name}
        WHERE {table.partition_by} >= {lower} AND {table.partition_by} <= {upper} AND {predicate}"""
