"""Amendments to stored data: late-arriving trades, retracted deliveries and rule changes.

Each job updates the trades and every existing bar table in a single commit, rewrites only the
affected files or partitions, and returns the bars that changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from barsmith.functions.rules import TradeConditionRules
from barsmith.operators import bars
from barsmith.operators.flags import FEED_FLAGS, LIVE_FLAGS, flag_by_feed, flag_trades
from barsmith.operators.small import collect_distinct_periods
from barsmith.plans.bar_tables import (
    list_bar_tables,
    build_bars,
    set_active_rules,
    get_active_rules,
)
from barsmith.storage import tables
from barsmith.storage.files import is_in_first_file
from barsmith.storage.store import Store, Transaction
from barsmith.workspace import materialize


def is_late() -> Column:
    """Return whether a flagged trade was delivered after its trade date."""
    return col("file_date") > col("day")


def upsert_trades(store: Store, trades: DataFrame, delivery_id: str) -> DataFrame:
    """Merge late trades into the store. Idempotent per `delivery_id`.

    Return the affected minute bars as stored, with `late_count` and the `action`: `update` or
    `insert`.
    """
    rules = get_active_rules(store)
    idempotency_key = f"late-trades:{delivery_id}"
    late_trades = materialize(flag_trades(trades, rules), "late-trades")
    if not store.noted(idempotency_key):
        with store.transaction() as txn:
            if store.has(tables.TRADES):
                txn.append(tables.TRADES, late_trades)
            for table in list_bar_tables(store):
                txn.upsert(table, build_bars(table, late_trades, rules))
            txn.note(idempotency_key)

    table = tables.MINUTE_BARS
    keys = ["ticker", "time"]
    late_counts = bars.build_minute_bars(late_trades).select(
        *keys, col("count").alias("late_count")
    )
    months = tables.get_partitions_for_days(
        table, collect_distinct_periods(late_trades, "day")
    )
    action = when(col("count") > col("late_count"), "update").otherwise("insert")
    affected_bars = store.read(table, months).join(late_counts, keys)
    return affected_bars.select(
        *keys, action.alias("action"), "late_count", *bars.MEASURE_COLUMNS
    )


def retract_delivery(store: Store, file_date: dt.date) -> DataFrame:
    """Delete the trades delivered on `file_date`.

    Aggregates such as high and open cannot be reversed, so the affected days are rebuilt. The files
    stay in the ledger so that a backfill does not reload them. Return the daily bars that lost
    trades, with `removed_count` and the `action`: `update` or `delete`.
    """
    is_retracted = col("file_date").eqNullSafe(lit(file_date))
    retracted_groups = _read_trades(store).filter(is_retracted).groupBy("ticker", "day")
    removed_counts = materialize(
        retracted_groups.agg(count_if("update_day").alias("removed_count")), "removed"
    )
    if days := collect_distinct_periods(removed_counts, "day"):
        with store.transaction() as txn:
            remaining_trades = store.read(tables.TRADES, days).filter(~is_retracted)
            _overwrite_days(txn, days, remaining_trades, get_active_rules(store))

    restated_bars = _read_daily_bars(store, days)
    affected_bars = removed_counts.filter("removed_count > 0").join(
        restated_bars, ["ticker", "day"], "left"
    )
    return affected_bars.select(
        "ticker", "day", _action_column(), "removed_count", *bars.MEASURE_COLUMNS
    )


def restate(store: Store, rules: TradeConditionRules) -> DataFrame:
    """Activate new rules and recompute flags and bars for the days on which any flag changes.

    Return the daily bars that differ, with their old close, volume and count and the `action`:
    `update`, `delete`, or `insert` where the new rules are more lenient.
    """
    days = _find_days_with_changed_flags(
        _read_trades(store), get_active_rules(store), rules
    )
    old_bars = materialize(_read_daily_bars(store, days), "old-bars")
    with store.transaction() as txn:
        set_active_rules(txn, rules)
        if days:
            _overwrite_days(
                txn, days, flag_trades(store.read(tables.TRADES, days), rules), rules
            )

    old_names = {name: f"old_{name}" for name in bars.MEASURE_COLUMNS}
    new_bars = _read_daily_bars(store, days)
    joined = old_bars.withColumnsRenamed(old_names).join(
        new_bars, ["ticker", "day"], "full"
    )
    unchanged_sql = " AND ".join(
        f"{name} <=> {old_name}" for name, old_name in old_names.items()
    )
    action = (
        when(col("old_count").isNull(), "insert")
        .otherwise(_action_column())
        .alias("action")
    )
    return joined.filter(f"NOT ({unchanged_sql})").select(
        "ticker",
        "day",
        action,
        "old_close",
        "old_volume",
        "old_count",
        *bars.MEASURE_COLUMNS,
    )


def _read_trades(store: Store) -> DataFrame:
    if not store.has(tables.TRADES) and any(map(store.files, tables.ALL_BARS)):
        raise ValueError(f"{store.root} holds no trades to build its bars from")
    return store.read(tables.TRADES)


def _find_days_with_changed_flags(
    stored_trades: DataFrame,
    old_rules: TradeConditionRules,
    new_rules: TradeConditionRules,
) -> list[dt.date]:
    """Return the days on which `new_rules` change a flag on any stored trade.

    One changed trade is enough, so a day's other files are scanned only if its first file has none.
    """
    flags = (*LIVE_FLAGS, *FEED_FLAGS)
    # Compare flags individually so the optimizer can prune unchanged feed rules from the plan.
    unchanged_sql = " AND ".join(f"{flag} <=> old_{flag}" for flag in flags)

    def find_changed_days(condition: Column) -> list[dt.date]:
        before = flag_by_feed(stored_trades.filter(condition), old_rules)
        before = before.withColumns({f"old_{flag}": col(flag) for flag in flags})
        after = flag_by_feed(flag_trades(before, new_rules), new_rules)
        return collect_distinct_periods(after.filter(f"NOT ({unchanged_sql})"), "day")

    in_first_file = is_in_first_file(stored_trades)
    days = find_changed_days(in_first_file)
    in_changed_day = coalesce(col("day").isin(days), lit(False))
    return sorted(days + find_changed_days(~in_first_file & ~in_changed_day))


def _overwrite_days(
    txn: Transaction,
    days: Sequence[dt.date],
    trades: DataFrame,
    rules: TradeConditionRules,
) -> None:
    """Overwrite the trades for `days` and rebuild those days in every bar table."""
    stored_trades = txn.replace(tables.TRADES, trades, days).rows()
    for table in list_bar_tables(txn.store):
        partitions = tables.get_partitions_for_days(table, days)
        unaffected_bars = txn.store.read(table, partitions).filter(
            ~tables.bar_day().isin(days)
        )
        rebuilt_bars = table.conform(build_bars(table, stored_trades, rules))
        txn.replace(table, unaffected_bars.unionByName(rebuilt_bars), partitions)


def _read_daily_bars(store: Store, days: Sequence[dt.date]) -> DataFrame:
    stored_bars = store.read(
        tables.DAILY_BARS, tables.get_partitions_for_days(tables.DAILY_BARS, days)
    )
    daily_bars = stored_bars.select(
        "ticker", tables.bar_day().alias("day"), *bars.MEASURE_COLUMNS
    )
    return daily_bars.filter(col("day").isin(days))


def _action_column() -> Column:
    return when(col("count").isNull(), "delete").otherwise("update").alias("action")
