"""The command line: `python -m barsmith STORE COMMAND ...`."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from barsmith.functions.labels import VENUES, Enumeration
from barsmith.functions.rules import SIGNATURES
from barsmith.plans import amendments, export, ingest, venues
from barsmith.plans.bar_tables import create_bar_tables, get_active_rules
from barsmith.plans.compaction import compact
from barsmith.plans.rebuild import rebuild
from barsmith.plans.views import register_views
from barsmith.session import build_session
from barsmith.sources import exchanges
from barsmith.storage import tables
from barsmith.storage.store import Store
from barsmith.streaming.files import watch_trade_files

_BAR_TABLES = {table.name: table for table in tables.ALL_BARS}
_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    options.run(Store(build_session(options.master), options.store), options)


def _rebuild(store: Store, options: Namespace) -> None:
    """Reset the store, load all ticker and trade files, build the bars and compact."""
    folders = (options.trades, options.tickers)
    labels = _read_venue_labels(store, options)
    rebuild(store, *folders, options.cutoff, labels, consolidated=options.consolidated)


def _load_trades(store: Store, options: Namespace) -> None:
    """Load the trade files not yet loaded, newest first, and update the bars."""
    loader = _create_trade_loader(store, options)
    if not options.strict:
        loader.backfill()
    elif failed := loader.load_strictly().filter("status = 'failed'").first():
        raise SystemExit(
            f"{failed.file_name}, line {failed.bad_line_no}: invalid {failed.reason}"
        )


def _watch(store: Store, options: Namespace) -> None:
    """Load trade files and update the bars as the files arrive, until interrupted."""
    loader = _create_trade_loader(store, options)
    watch_trade_files(loader, processingTime=options.every).awaitTermination()


def _load_tickers(store: Store, options: Namespace) -> None:
    """Load the ticker snapshot files not yet loaded."""
    ingest.load_ticker_files(store, options.tickers)


def _load_exchanges(store: Store, options: Namespace) -> None:
    """Build the venue CSV and dictionary from the newest usable JSON download."""
    usable = exchanges.usable_responses(
        exchanges.read_responses(store.spark, options.downloads)
    )
    if usable.isEmpty():
        raise SystemExit(f"no usable venue list in {options.downloads}")
    venues.publish_exchange_csv(
        store, usable.orderBy(desc("fetched_at"), "response_id").limit(1)
    )
    venues.load_exchange_dictionary(store, store.path(tables.EXCHANGE_CSV))


def _retract(store: Store, options: Namespace) -> None:
    """Withdraw one date's delivery from the trades and the bars."""
    _write_or_show(amendments.retract_delivery(store, options.file_date), options)


def _redefine(store: Store, options: Namespace) -> None:
    """Redefine one rule in SQL, and restate the stored flags and bars."""
    rules = get_active_rules(store).redefining(options.rule, options.body)
    _write_or_show(amendments.restate(store, rules), options)


def _compact(store: Store, options: Namespace) -> None:
    """Rewrite fragmented partitions into few sorted files."""
    compact(store, (*tables.MARKET_DATA_TABLES, *tables.LOAD_AUDIT_TABLES))


def _export(store: Store, options: Namespace) -> None:
    """Export one ticker's bars in client format, or all tickers' into the store."""
    table = _BAR_TABLES[options.table]
    if options.ticker is not None:
        _write_or_show(
            export.read_formatted_bars(store, options.ticker, table).orderBy("time_ms"),
            options,
        )
    else:
        export.export_all(store, table)
        print(store.path(export.BAR_EXPORT))


def _sql(store: Store, options: Namespace) -> None:
    """Run a query over the stored tables and the rule functions."""
    register_views(store)
    _write_or_show(store.spark.sql(options.query), options)


def _create_trade_loader(store: Store, options: Namespace) -> ingest.TradeLoader:
    create_bar_tables(
        store, tables.ALL_BARS if options.consolidated else tables.LIVE_BARS
    )
    return ingest.TradeLoader(
        store, options.trades, options.cutoff, _read_venue_labels(store, options)
    )


def _read_venue_labels(store: Store, options: Namespace) -> Enumeration:
    if not options.venue_labels:
        return VENUES
    return Enumeration.from_table(store.spark.read.parquet(options.venue_labels))


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.json(options.output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsmith", description="Trades and bars on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    parser.add_argument("store", help="root folder of the stored tables")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    trades, tickers, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    trades.add_argument("trades", help="folder of trade files")
    trades.add_argument(
        "--cutoff", type=dt.date.fromisoformat, help="last file date to load"
    )
    trades.add_argument(
        "--consolidated", action="store_true", help="keep consolidated bars too"
    )
    trades.add_argument(
        "--venue-labels", help="Parquet table of code and label, if not standard"
    )
    tickers.add_argument("tickers", help="folder of ticker snapshot files")
    output.add_argument(
        "--output", help="new folder for all rows as JSON, instead of a preview"
    )

    command(_rebuild, trades, tickers)
    loading = command(_load_trades, trades)
    loading.add_argument(
        "--strict", action="store_true", help="halt at the first malformed file"
    )
    command(_watch, trades).add_argument(
        "--every", default="1 minute", help="how often to look"
    )
    command(_load_tickers, tickers)
    command(_load_exchanges).add_argument(
        "downloads", help="JSON file, or folder of them"
    )
    command(_retract, output).add_argument("file_date", type=dt.date.fromisoformat)
    redefining = command(_redefine, output)
    redefining.add_argument("rule", choices=SIGNATURES)
    redefining.add_argument("body", help="SQL expression over the rule's parameters")
    command(_compact)
    exporting = command(_export, output)
    exporting.add_argument("--ticker")
    exporting.add_argument(
        "--table", choices=_BAR_TABLES, default=tables.MINUTE_BARS.name
    )
    command(_sql, output).add_argument("query")
    return parser
