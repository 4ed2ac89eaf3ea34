"""Ingest trade files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsmith.plans.ingest import TradeLoader
from barsmith.storage import tables
from barsmith.storage.files import escape_glob
from barsmith.storage.store import Transaction
from barsmith.streaming.runner import FILE_SOURCE_OPTIONS, StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_trade_files(loader: TradeLoader, **trigger: str | bool) -> StreamingQuery:
    """Load each new file in the loader's directory. Files must be complete when they appear.

    The stream shares the load ledger with backfills, so no file is loaded twice. A future-dated
    file is skipped; a backfill on or after its date will load it.
    """

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        file_names = [
            row.path.removeprefix(f"{loader.folder.path}/") for row in batch.collect()
        ]
        if pending := loader.pending(file_names):
            loader.load(txn, pending)

    # The source is only used to discover new files; it never reads their content.
    reader = loader.store.spark.readStream.format("binaryFile").schema(
        _BINARY_FILE_SCHEMA
    )
    file_stream = reader.options(**FILE_SOURCE_OPTIONS).load(
        escape_glob(loader.folder.path)
    )
    job = StreamJob(
        "trade-files",
        load_batch,
        ["path"],
        (*tables.MARKET_DATA_TABLES, *tables.LOAD_AUDIT_TABLES),
    )
    return job.start(loader.store, file_stream, **trigger)
