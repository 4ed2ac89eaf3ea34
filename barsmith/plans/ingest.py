"""Ingestion of raw trade and ticker files into the store.

A file's valid rows, its quarantined lines and its entry in the loaded-files ledger are committed
atomically, so a load can be interrupted at any point and safely rerun.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    current_timestamp,
    lit,
    when,
)

from barsmith.functions import clock
from barsmith.functions.labels import VENUES, Enumeration
from barsmith.plans.bar_tables import append_trades
from barsmith.sources import lines
from barsmith.sources.delimited import accepted, rejected
from barsmith.sources.ticker_files import TICKER_FORMAT
from barsmith.sources.trade_files import file_date, parse_trades
from barsmith.storage import tables
from barsmith.storage.files import Folder
from barsmith.storage.store import Store, Table, Transaction

log = logging.getLogger(__name__)

# A compressed file is read by a single task; staging it as several files parallelizes later steps.
_ROWS_PER_STAGED_FILE = 500_000


@dataclass
class TradeLoader:
    """Loads the trade files under `path` that are dated on or before `cutoff`, newest first.

    Files are read in batches of `dates_per_commit` dates, which keeps the cluster utilized while
    making recent days available early. Trades are flagged using the store's rules, and every
    existing bar table is updated in the same commit.
    """

    store: Store
    path: str
    cutoff: dt.date | None = None
    venues: Enumeration = VENUES
    dates_per_commit: int = 20

    def __post_init__(self) -> None:
        self.folder = Folder(self.store.spark, self.path)

    def last_due_date(self) -> dt.date:
        """Return the cutoff date, defaulting to the current date in New York."""
        return self.cutoff or clock.today()

    def backfill(self, max_commits: int | None = None) -> None:
        """Load pending files, quarantining invalid lines. Stop after `max_commits` batches."""
        for batch in self._groups()[:max_commits]:
            with self.store.transaction() as txn:
                self.load(txn, batch)

    def load_strictly(self) -> DataFrame:
        """Load whole files by descending date and name, stopping before the first invalid file.

        Return each file's `status`: `loaded`, `failed`, `not_reached`, or `skipped` if it is
        undated or past the cutoff. The failed file's row includes its first invalid line number
        and the rejection reason.
        """
        for batch in self._groups():
            with self.store.transaction() as txn:
                failure = self._add_until_failure(txn, batch)
            if failure:
                return self._strict_report(failure)
        return self._strict_report(None)

    def pending(self, file_names: Sequence[str]) -> list[str]:
        """Return the unloaded files dated on or before the cutoff, in load order."""
        return _find_unloaded_files(
            self.store, tables.LOADED_TRADE_FILES, self._due(file_names)
        )

    def load(self, txn: Transaction, file_names: list[str]) -> None:
        """Load the given files within a transaction, quarantining invalid lines."""
        parsed_df = self._read(txn, file_names)
        self._add(txn, parsed_df, file_names)
        txn.append(tables.TRADE_QUARANTINE, _get_rejected_lines(parsed_df))

    def report(self) -> DataFrame:
        """Return each file's date, `status`, load rank, and loaded and rejected row counts.

        `status` is `loaded`, `pending`, `future` (past the cutoff) or `undated`.
        """
        ledger_df = self.store.read(tables.LOADED_TRADE_FILES)
        status = (
            when(col("loaded_at").isNotNull(), "loaded")
            .when(col("file_date").isNull(), "undated")
            .when(col("load_rank").isNull(), "future")
            .otherwise("pending")
        )
        files_df = self._listing().join(ledger_df, "file_name", "left")
        report_df = files_df.select(
            "file_name", "file_date", status.alias("status"), "load_rank"
        )
        count_tables = {
            "rows_loaded": tables.TRADES,
            "rows_rejected": tables.TRADE_QUARANTINE,
        }
        for name, table in count_tables.items():
            counts_df = (
                self.store.read(table).groupBy("file_name").agg(count("*").alias(name))
            )
            report_df = report_df.join(counts_df, "file_name", "left")
        return report_df.fillna(0, list(count_tables))

    def _strict_report(self, failure: Row | None) -> DataFrame:
        failed_file, line_no, reason = failure or (None, None, None)
        is_failed = col("file_name") == lit(failed_file)
        status = (
            when(is_failed, "failed")
            .when(col("status") == "loaded", "loaded")
            .when(col("status") == "pending", "not_reached")
            .otherwise("skipped")
        )
        return self.report().select(
            "file_name",
            status.alias("status"),
            "rows_loaded",
            when(is_failed, lit(line_no).cast("bigint")).alias("bad_line_no"),
            when(is_failed, lit(reason).cast("string")).alias("reason"),
        )

    def _due(self, file_names: Sequence[str]) -> list[str]:
        """Return the files dated on or before the cutoff, sorted by date and name descending."""
        dated_files = ((file_date(name), name) for name in file_names)
        cutoff = self.last_due_date()
        eligible_files = [
            (date, name) for date, name in dated_files if date and date <= cutoff
        ]
        return [name for _, name in sorted(eligible_files, reverse=True)]

    def _groups(self) -> list[list[str]]:
        """Split the pending files into batches, one per commit."""
        ranks = _rank_file_dates(self.pending(self.folder.files()))
        batches = groupby(
            ranks, key=lambda name: (ranks[name] - 1) // self.dates_per_commit
        )
        return [list(file_names) for _, file_names in batches]

    def _listing(self) -> DataFrame:
        file_names = self.folder.files()
        ranks = _rank_file_dates(self._due(file_names))
        columns = {
            "file_name": pa.array(file_names, pa.string()),
            "file_date": pa.array(map(file_date, file_names), pa.date32()),
            "load_rank": pa.array(map(ranks.get, file_names), pa.int32()),
        }
        return self.store.spark.createDataFrame(pa.table(columns))

    def _read(self, txn: Transaction, names: list[str]) -> DataFrame:
        """Parse the files during the scan and stage one row per line."""
        log.info(
            "loading %d trade files, %s back to %s", len(names), names[0], names[-1]
        )
        scan = lines.scan_files(self.store.spark, self.folder, names)
        scan = replace(scan, lines=lines.strip_carriage_returns(scan.lines))
        parsed_df = parse_trades(scan, self.venues, every_line=True)
        return txn.stage(parsed_df, maxRecordsPerFile=str(_ROWS_PER_STAGED_FILE))

    def _add_until_failure(self, txn: Transaction, file_names: list[str]) -> Row | None:
        """Append the files before the first invalid file; return its first error, if any."""
        parsed_df = self._read(txn, file_names)
        file_order = array_position(lit(file_names), col("file_name"))
        if (
            failure := _get_rejected_lines(parsed_df)
            .orderBy(file_order, "line_no")
            .drop("line")
            .first()
        ):
            log.error("%s, line %d: invalid %s", *failure)
            file_names = file_names[: file_names.index(failure.file_name)]
            parsed_df = parsed_df.filter(col("file_name").isin(file_names))
        self._add(txn, parsed_df, file_names)
        return failure

    def _add(
        self, txn: Transaction, parsed_df: DataFrame, file_names: list[str]
    ) -> None:
        _record_loaded_files(txn, tables.LOADED_TRADE_FILES, file_names)
        append_trades(txn, accepted(parsed_df))


def load_ticker_files(store: Store, path: str) -> None:
    """Incrementally load the snapshot files under `path`, quarantining invalid records."""
    folder = Folder(store.spark, path)
    if not (
        file_names := _find_unloaded_files(
            store, tables.LOADED_TICKER_FILES, folder.files()
        )
    ):
        return
    log.info("loading %d ticker files", len(file_names))
    with store.transaction() as txn:
        _record_loaded_files(txn, tables.LOADED_TICKER_FILES, file_names)
        scan = lines.scan_files(store.spark, folder, file_names)
        records_df = lines.join_quoted_lines(
            lines.add_line_numbers(txn.stage(scan.lines))
        )
        parsed_df = TICKER_FORMAT.parse(
            replace(scan, lines=lines.strip_carriage_returns(records_df))
        )
        snapshots_df = accepted(parsed_df).withColumnRenamed(
            "file_date", "snapshot_date"
        )
        txn.append(tables.TICKERS, snapshots_df)
        txn.append(tables.TICKER_QUARANTINE, rejected(parsed_df))


def _rank_file_dates(file_names: Sequence[str]) -> dict[str, int]:
    """Map each file name to the 1-based dense rank of its date. Input must be in load order."""
    by_date = enumerate(groupby(file_names, key=file_date), start=1)
    return {name: rank for rank, (_, group) in by_date for name in group}


def _get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected data lines. Headers and empty lines fail parsing but are not errors."""
    return rejected(
        lines.add_line_numbers(parsed_df).filter("line_no > 1 AND line <> ''")
    )


def _find_unloaded_files(
    store: Store, ledger: Table, file_names: list[str]
) -> list[str]:
    """Return the file names missing from the ledger. The collect is bounded by the input size."""
    if not store.has(ledger):
        return file_names
    unloaded_df = _create_file_names_df(store.spark, file_names).join(
        store.read(ledger), "file_name", "anti"
    )
    unloaded_names = {row.file_name for row in unloaded_df.collect()}
    return [name for name in file_names if name in unloaded_names]


def _record_loaded_files(
    txn: Transaction, ledger: Table, file_names: Sequence[str]
) -> None:
    files_df = _create_file_names_df(txn.store.spark, file_names)
    txn.append(ledger, files_df.withColumn("loaded_at", current_timestamp()))


def _create_file_names_df(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
