"""Keep every bar table in sync with the stored trades, using the store's active rules.

New trades are appended as partial bars, so cost scales with the new data rather than the table
size. Partial bars in a fragmented partition are merged on read until the partition is compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from barsmith.functions.rules import TradeConditionRules
from barsmith.operators import bars
from barsmith.operators.flags import flag_trades
from barsmith.storage import tables
from barsmith.storage.store import Store, Table, Transaction

_RULES_KEY = "rules"


def get_active_rules(store: Store) -> TradeConditionRules:
    """Return the rules used for the store's flags and bars, defaulting to the standard rules."""
    return TradeConditionRules(**store.noted(_RULES_KEY, {}))


def set_active_rules(txn: Transaction, rules: TradeConditionRules) -> None:
    """Save the rules for later jobs. The same commit must update the stored rows to match."""
    txn.note(_RULES_KEY, asdict(rules))


def list_bar_tables(store: Store) -> list[Table]:
    return [table for table in tables.ALL_BARS if store.has(table)]


def build_bars(
    table: Table, trades: DataFrame, rules: TradeConditionRules
) -> DataFrame:
    """Aggregate flagged trades into rows for the given bar table."""
    builders: dict[str, Callable[[], DataFrame]] = {
        tables.MINUTE_BARS.name: lambda: bars.build_minute_bars(trades),
        tables.DAILY_BARS.name: lambda: bars.build_daily_bars(trades),
        tables.EXTENDED_DAILY_BARS.name: lambda: bars.roll_up_to_daily(
            bars.build_minute_bars(trades)
        ),
        tables.CONSOLIDATED_MINUTE_BARS.name: lambda: bars.build_consolidated_minute_bars(
            trades, rules
        ),
        tables.CONSOLIDATED_DAILY_BARS.name: lambda: bars.build_consolidated_daily_bars(
            trades, rules
        ),
    }
    return builders[table.name]()


def create_bar_tables(store: Store, requested_tables: Sequence[Table]) -> None:
    """Create missing bar tables and backfill them from stored trades. Later loads update them."""
    missing_tables = [table for table in requested_tables if not store.has(table)]
    with store.transaction() as txn:
        txn.create(*missing_tables)
        if missing_tables and store.has(tables.TRADES):
            append_bars(txn, store.read(tables.TRADES), missing_tables)


def append_trades(txn: Transaction, trades: DataFrame) -> None:
    """Flag trades using the active rules, append them, and update every existing bar table."""
    trades_write = txn.append(
        tables.TRADES, flag_trades(trades, get_active_rules(txn.store))
    )
    if existing_tables := list_bar_tables(txn.store):
        append_bars(txn, trades_write.rows(), existing_tables)


def append_bars(txn: Transaction, trades: DataFrame, into: Sequence[Table]) -> None:
    """Append bars built from flagged trades, reusing newly written minute bars for the rollup."""
    rules = get_active_rules(txn.store)
    rollup_table = tables.EXTENDED_DAILY_BARS
    reuse_minute_bars = rollup_table in into and tables.MINUTE_BARS in into
    writes = {
        table.name: txn.append(table, build_bars(table, trades, rules))
        for table in into
        if not (reuse_minute_bars and table is rollup_table)
    }
    if reuse_minute_bars:
        txn.append(
            rollup_table, bars.roll_up_to_daily(writes[tables.MINUTE_BARS.name].rows())
        )
