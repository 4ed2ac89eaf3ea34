"""Full rebuild of the market database from its raw files."""

from __future__ import annotations

import datetime as dt

from barsmith.functions.labels import VENUES, Enumeration
from barsmith.functions.rules import STANDARD_RULES, TradeConditionRules
from barsmith.plans.bar_tables import set_active_rules
from barsmith.plans.compaction import compact
from barsmith.plans.ingest import TradeLoader, load_ticker_files
from barsmith.storage import tables
from barsmith.storage.files import Folder
from barsmith.storage.store import Store


def reset(
    store: Store,
    rules: TradeConditionRules = STANDARD_RULES,
    consolidated: bool = False,
) -> None:
    """Drop and recreate the ticker, trade and bar tables, and clear the load history."""
    bar_tables = tables.ALL_BARS if consolidated else tables.LIVE_BARS
    with store.transaction() as txn:
        txn.drop(*tables.MARKET_DATA_TABLES, *tables.LOAD_AUDIT_TABLES)
        txn.create(tables.TICKERS, tables.TRADES, *bar_tables)
        set_active_rules(txn, rules)


def rebuild(
    store: Store,
    trade_path: str,
    ticker_path: str,
    cutoff: dt.date | None = None,
    venues: Enumeration = VENUES,
    rules: TradeConditionRules = STANDARD_RULES,
    consolidated: bool = False,
) -> None:
    """Reset the store, load tickers, load trades and their bars newest first, and compact.

    A failure in any stage raises and aborts the run. Data already committed stays readable,
    and a backfill can resume from that point.
    """
    for path in (trade_path, ticker_path):
        if not Folder(store.spark, path).exists(""):
            raise FileNotFoundError(path)
    reset(store, rules, consolidated)
    load_ticker_files(store, ticker_path)
    TradeLoader(store, trade_path, cutoff, venues).backfill()
    compact(store, tables.MARKET_DATA_TABLES)
